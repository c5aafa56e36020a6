"""Exact duplicates by naming text blocks.

Every text is cut into blocks of a fixed number of characters. The distinct
blocks are sorted and numbered, which gives each block an integer name.
Then adjacent names are paired and the distinct pairs numbered in the same
way, again and again, until one name is left of each text. Two texts end
with the same name after the same number of steps exactly when they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import written

BLOCK_CHARS = 4096

#: One space stands for each run of space, tab, LF, VT, FF and CR.
BLANKS = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def numbered(distinct: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """A written table with an integer for every row of ``distinct``, in sorted order per partition.

    Partition and place make the number, so none is given twice; writing the
    table settles the numbers before anything reads them.
    """
    rows = distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())
    return written(rows.select(*keep, "name"), "names")


def text_names(rows: DataFrame, texts: DataFrame, block_chars: int) -> DataFrame:
    """(row_no, depth, name): equal depth and name exactly for equal texts.

    ``rows`` has row_no and the digests of the row's blocks, ``texts`` the
    normalised texts. A digest only carries a block's name back to its row:
    blocks are told apart by their characters, and the job stops if two
    different blocks ever share a digest.
    """
    blocks = texts.select(F.explode(block_texts(F.col("text"), block_chars)).alias("block"))
    names = numbered(blocks.distinct().withColumn("digest", F.unhex(F.sha2("block", 256))), ["block"], ["digest"])
    names = names.groupBy("digest").agg(F.min("name").alias("name"), F.count("*").alias("blocks"))
    names = names.select("digest", F.when(F.col("blocks") == 1, F.col("name")).otherwise(
        F.raise_error(F.lit("two different blocks share a digest"))).cast("long").alias("name"))
    names = written(names, "names")

    items = rows.select("row_no", F.size("digests").alias("left"), F.posexplode("digests").alias("place", "digest"))
    items = written(items.join(names, "digest").select("row_no", "left", "place", "name"), "items")
    done = items.where("left = 1").select("row_no", F.lit(0).alias("depth"), "name")
    depth = 0
    while not (items := items.where("left > 1")).isEmpty():
        depth += 1
        even = F.col("place") % 2 == 0
        pairs = written(items.groupBy("row_no", "left", F.expr("place div 2").cast("int").alias("place")).agg(
            F.max(F.when(even, F.col("name"))).alias("one"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("two")), "pairs")
        names = numbered(pairs.select("one", "two").distinct(), ["one", "two"], ["one", "two"])
        items = written(pairs.join(names, ["one", "two"]).select(
            "row_no", F.expr("cast((left + 1) div 2 as int)").alias("left"), "place", "name"), "items")
        done = done.union(items.where("left = 1").select("row_no", F.lit(depth).alias("depth"), "name"))
    return done


def block_texts(text: Column, block_chars: int) -> Column:
    """The text's blocks in order; an empty text has one empty block."""
    many = F.greatest(F.lit(1), F.ceil(F.length(text) / F.lit(block_chars))).cast("int")
    return F.transform(F.sequence(F.lit(0), many - 1),
                       lambda i: F.substring(text, i * block_chars + 1, F.lit(block_chars)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Texts are equal when they match after every run of blanks is replaced by
    one space; null counts as empty. The row with the smallest id stays; if
    an id occurs more than once with equal texts, each of its rows counts in
    ``group_size`` and one of them is kept. Other columns are not read, so
    they may have any name. An empty table gives no rows.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the
    normalised text) and row_no, which tells rows with one id apart.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    rows = written(texts.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.transform(block_texts(F.col("text"), block_chars), lambda b: F.unhex(F.sha2(b, 256))).alias("digests")), "rows")
    named = text_names(rows.select("row_no", "digests"), texts, block_chars)
    named = written(named.join(rows.drop("digests"), "row_no"), "named")
    groups = written(named.groupBy("depth", "name").agg(
        F.min(F.struct("doc_id", "row_no")).alias("keep"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["depth", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("keep.row_no")).alias("kept"), "text_sha256", "row_no")
