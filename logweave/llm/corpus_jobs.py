"""One job per corpus operator, each over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import personal_data as pii
from logweave.llm import secrets as keys
from logweave.llm.clustering import cluster_vectors
from logweave.llm.decontamination import benchmark_passages
from logweave.llm.exact_dedup import exact_duplicates
from logweave.llm.language import detect_language, fit_languages
from logweave.llm.mixing import mix_sources
from logweave.llm.near_duplicates import near_duplicates
from logweave.llm.packing import pack_sequences
from logweave.llm.quality import fit_quality, quality_score
from logweave.llm.sharding import shard_documents
from logweave.llm.staging import written
from logweave.llm.tokens import token_pieces
from logweave.llm.url_filter import filter_urls
from logweave.llm.whitening import whiten
from logweave.sources.tables import read_table

#: Documents with at least this quality count as good.
GOOD = 0.3

#: (decision, host with its subdomains, path prefix)
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def fold(doc_id: Column | str, folds: int) -> Column:
    """A document's fold, the same in every run and table."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("row_no")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside fold 0."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), quality_score(F.col("text"), model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 of 100 runs of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), size=4, percent=85)


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def found_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", pii.personal_data(F.col("text"), pii.fit_personal_data(docs), docs).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    return found.select("doc_id", *[count_kind(base, k).alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", keys.secrets(F.col("text"), keys.fit_secrets(docs), docs).alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count_kind(base, k).alias(f"n_{k}") for k in keys.KINDS[:3]],
                        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    hits = benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return hits.select("doc.doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                       "hits.items_sha256", (F.col("hits.n_hit") > 0).alias("contaminated"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    rules = spark.createDataFrame([(host, path, decision) for decision, host, path in URL_RULES], "host string, path string, decision string")
    return filter_urls(read_table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents outside fold 2."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), detect_language(F.col("text"), model, docs).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four strongest directions of all, at unit variance."""
    return whiten(read_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in token sequences of 2048."""
    pieces = token_pieces(read_table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), F.monotonically_increasing_id().alias("item"))
    pieces = written(pieces, "pieces")
    return pieces.join(pack_sequences(pieces), "item").drop("item")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's nearest of eight centroids, with a digest of that centroid."""
    found = cluster_vectors(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.transform("centroid", lambda c: c.cast("string")), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
