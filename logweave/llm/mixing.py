"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words. A document is first taken in as
many whole copies as all of its source can be. For the rest each document
has an inclusion probability p, which grows with its length, and a random
number u between 0 and 1 that depends only on the document. Ranked by the odds of u divided by the odds of
p, the first documents that fill the rest of the target get one more copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.staging import clearing, written

#: A source is repeated at most this often.
MOST_COPIES = 3
WEIGHTS = (5, 2, 1)
#: Documents whose length differs by less than one such step of a doubling share a probability.
LENGTH_STEPS = 8
#: The cut-off of a source is searched in so many steps of its ranks, and again within one of them.
STEPS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source from (source, source_size).

    Sources in code point order, null last, take the weights in turn and
    share the total size by them. No target exceeds ``most`` times the
    source's size; what lies above is shared again among the others. That
    ends at ``min(most * size, c * weight)`` with one c for all, which sorting by
    size over weight finds. One row per source passes through one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    return (sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * F.lit(float(most))).alias("most"))
            .withColumn("full_at", F.col("most") / F.col("weight"))
            # The level if all sources before this one stop at their limit.
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def length_class(size: Column) -> Column:
    """The length rounded down to a step, so that a source has few classes however many documents it has."""
    return F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(size, F.lit(1))) * LENGTH_STEPS + 1e-9) / LENGTH_STEPS)


def inclusion_rates(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """(rate_of, rate): each source's factor from length class to inclusion probability.

    With ``min(1, rate * class)`` as probabilities the expected number of
    words is the source's ``rest``. Classes that reach 1 are the longest ones.
    """
    classes = (rows.where("size > 0").groupBy("source", length_class(F.col("size")).alias("class")).agg(F.sum("size").alias("words"))
               .join(targets, F.col("source").eqNullSafe(F.col("of"))).select("of", "rest", "class", "words"))
    longest = Window.partitionBy("of").orderBy(F.desc("class"))
    certain = F.coalesce(F.sum("words").over(longest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = F.sum(F.col("class") * F.col("words")).over(longest.rowsBetween(0, Window.unboundedFollowing))
    return (classes.withColumn("rate", (F.col("rest") - certain) / onward).where(F.col("rate") * F.col("class") <= 1 + 1e-12)
            .groupBy(F.col("of").alias("rate_of")).agg(F.max_by("rate", "class").alias("rate")))


def last_taken(rows: DataFrame, rounds: int = 3) -> DataFrame:
    """(taken_of, last): of each source the last document, in the order of ``key``, that fills its ``rest``.

    ``rows`` has source, size, rest and ``key``, whose first field is a rank from
    0 to 1. Ranks are counted in steps, then those within the step that holds
    the cut-off in finer steps, and so on, so that in the end only a few
    documents of a source have to be put in order. The document that crosses
    the target is taken if that ends nearer to it.
    """
    cut = rows.groupBy("source").agg(F.lit(0).cast("long").alias("step"), F.lit(0).cast("long").alias("before"))
    for depth in range(rounds + 1):
        cut = written(cut.withColumnRenamed("source", "of"), "cuts")
        inside = rows.join(cut, F.col("source").eqNullSafe(F.col("of")))
        inside = inside.where(F.floor(F.col("key.rank") * float(STEPS ** depth)) == F.col("step"))
        last = depth == rounds
        step = F.col("key") if last else F.floor(F.col("key.rank") * float(STEPS ** (depth + 1)))
        counts = inside.groupBy("source", step.alias("step")).agg(
            F.sum("size").alias("words"), F.first("rest").alias("rest"), F.first("before").alias("before"), F.first(F.col("step")).alias("cell"))
        upto = Window.partitionBy("source").orderBy("step")
        filled = F.col("before") + F.sum("words").over(upto)
        if last:
            key_type = rows.schema["key"].dataType
            # Nulls come first, so this lies below all documents of the step.
            below = F.struct(*[(F.max("cell") / float(STEPS ** depth) if f.name == "rank" else F.lit(None).cast(f.dataType)).alias(f.name)
                               for f in key_type])
            taken = F.when(F.col("filled") - F.col("rest") <= F.col("words") / 2, F.col("step"))
            return (counts.withColumn("filled", filled).groupBy(F.col("source").alias("taken_of"))
                    .agg(F.coalesce(F.max(taken), below).alias("last")))
        cut = (counts.withColumn("filled", filled).where("filled > rest").groupBy("source")
               .agg(F.min(F.struct("step", (F.col("filled") - F.col("words")).alias("before"))).alias("cut")).select("source", "cut.*"))


@clearing
def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 0,
                with_rows: bool = False) -> DataFrame:
    """One row per document with the number of copies that the mix takes.

    Sizes are words. Documents without words take no copies, and a null
    source is a source of its own. Repeated rows are drawn together. Reruns
    with one seed agree. Each source ends within half of one document of its
    target. Within a source, long documents are drawn more often, in
    proportion to their length as far as that stays below certainty.

    Each document is decided by itself against a table with one row per
    source, so with ``with_rows`` the whole input row can be handed on in a
    column ``row`` without moving texts between tasks.

    Returns doc_id, source, size, source_size, target, copies, taken and ``row``.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                        F.xxhash64(text_col, F.lit(seed)).alias("tie"), *[F.struct("*").alias("row")] * with_rows)
    rows = written(sized.select("doc_id", "source", "size", "tie"), "sizes", lasting=True)
    sizes = written(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rest = F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    targets = written(source_targets(sizes, weights, most).withColumn("whole", F.floor(ratio + 1e-9)).select(
        F.col("source").alias("of"), "source_size", "target", "whole", rest.alias("rest")), "targets")
    rates = written(inclusion_rates(rows, targets), "rates")
    targets = written(targets.join(rates, F.col("of").eqNullSafe(F.col("rate_of")), "left"), "targets")

    p = F.least(F.greatest(F.coalesce("rate", F.lit(0.0)) * length_class(F.col("size")), F.lit(1e-9)), F.lit(1 - 1e-9))
    drawn = F.when(F.col("doc_id").isNull(), F.col("tie")).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    u = (F.pmod(drawn, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = (u / (1 - u)) / (p / (1 - p))
    # From 0 to 1, in the order of the odds.
    key = F.struct((odds / (1 + odds)).alias("rank"), "doc_id", "tie").alias("key")

    def ranked(df: DataFrame, targets: DataFrame) -> DataFrame:
        return df.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("*", key)

    last = last_taken(ranked(rows, targets).where("size > 0 and rest > 0").select("source", "size", "rest", "key"))
    decisions = written(targets.join(last, F.col("of").eqNullSafe(F.col("taken_of")), "left"), "decisions", lasting=True)
    more = F.coalesce(F.col("key") <= F.col("last"), F.lit(False)).cast("long")
    copies = F.when(F.col("size") > 0, F.col("whole") + more).otherwise(0)
    return ranked(sized if with_rows else rows, decisions).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"), *["row"] * with_rows)
