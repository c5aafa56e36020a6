"""Prepares a corpus for training: from raw documents to balanced shards.

Each stage takes the documents that the stage before it kept, with all their
columns, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.decontamination import benchmark_passages, without_spans
from logweave.llm.language import UNKNOWN, detect_language, fit_languages
from logweave.llm.mixing import mix_sources
from logweave.llm.near_duplicates import near_duplicates
from logweave.llm.sharding import shard_documents
from logweave.llm.staging import clearing, numbered, written
from logweave.sources.tables import read_table

#: Documents whose language is less certain than this are rejected.
LEAST_CERTAIN = 0.4


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter and those in no language the model knows well enough.

    Null and empty texts have no letter. Rows are judged by their text alone, so repeated ones share their fate.
    """
    found = docs.select(F.struct("*").alias("doc"), detect_language(F.col("text"), fit_languages(docs), docs).alias("found"))
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_CERTAIN)).select("doc.*")


@clearing
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones.

    Rows are compared one by one, whatever their ids: of similar rows with
    the same id the first one stays, and one without an id only stays if no
    row of its group has one. Null and empty texts are similar to nothing.
    """
    docs = numbered(docs)
    near = near_duplicates(docs, id_col="row", text_col="doc.text").where("doc_id <> component_id")
    near = written(near.select(F.col("doc_id").alias("row"), F.col("component_id").alias("component")), "near")
    firsts = near.select(F.col("component").alias("row"), "component").distinct()
    members = written(near.union(firsts).join(docs.select("row", "doc.doc_id"), "row"), "members")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    stay = members.groupBy("component").agg(best.alias("best")).select("best.row")
    copies = written(members.select("row").join(stay, "row", "left_anti"), "copies", lasting=True)
    return docs.join(copies, "row", "left_anti").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of benchmark items out of the texts; documents with no word left go.

    Texts without a passage stay as they are, null and empty ones included. A
    column ``n_chars``, if there is one, follows the text.
    """
    found = benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    left = F.coalesce(F.col("hits.n_hit") == 0, F.lit(True)) | (F.col("hits.n_hit") < F.col("hits.n_words"))
    text = without_spans(F.col("doc.text"), F.col("hits.spans"))
    changed = {"text": text} | {f.name: F.length(text).cast(f.dataType) for f in docs.schema if f.name == "n_chars"}
    return found.where(left).select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that sources reach their target weights.

    Documents without a word are never taken; a null source is one of its own.
    """
    copies = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return mix_sources(docs, with_rows=True).where("copies > 0").select("row", F.explode(copies)).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every document of the mix, repeated and empty ones included."""
    return shard_documents(docs)


STAGES = [
    ("language", with_known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
