"""Connected components of a graph whose edges lie in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import clearing, written


@clearing
def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node on an edge; the component is its smallest node.

    Each round, nodes take the smallest label that a neighbour's parent
    offers, offer it to their own parent as well, and then skip to their
    parent's parent. That halves the distance to the smallest node, so the
    rounds grow with the logarithm of a component's diameter. Labels and
    edges are joined from written tables, so a node with very many edges is
    split over tasks by adaptive execution, and minima are pre-aggregated.

    Null nodes and self-links are ignored, repeated edges count once. Nodes
    may be of any type that can be ordered.
    """
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null and u <> v")
    both = written(links.union(links.select("v", "u")).distinct(), "edges")
    parents = written(both.groupBy(F.col("u").alias("node"))
                      .agg(F.least(F.min("v"), F.first("u")).alias("parent")), "parents")
    while True:
        grand = written(parents.join(parents.select(F.col("node").alias("parent"), F.col("parent").alias("top")), "parent")
                        .select("node", "parent", "top"), "grandparents")
        offers = (both.join(grand.select(F.col("node").alias("v"), F.col("top").alias("offer")), "v")
                  .groupBy("u").agg(F.min("offer").alias("offer")).withColumnRenamed("u", "node"))
        offers = grand.join(offers, "node").select(
            "node", "parent", "top", F.least("top", "offer").alias("offer"))
        offers = written(offers, "offers")
        nothing = F.lit(None).cast(grand.schema["node"].dataType)
        parents = written(
            offers.select("node", F.col("parent").alias("old"), F.col("offer").alias("parent"))
            .union(offers.where("offer < top").select(F.col("parent").alias("node"), nothing.alias("old"), F.col("offer").alias("parent")))
            .groupBy("node").agg(F.min("parent").alias("parent"), F.max("old").alias("old")), "parents")
        if parents.where("parent <> old").isEmpty():
            return written(parents.select("node", F.col("parent").alias("component")), "components", lasting=True)
