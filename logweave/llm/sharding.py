"""Sharding by best-fit-decreasing bin packing.

Groups of equal texts stay together. Sorted from large to small, each unit
enters the shard whose remaining room fits it most tightly, found in a
balanced tree of the shards' remaining room. With a given capacity that
takes few shards. With a given number of shards the smallest capacity at which
everything fits is searched for, which makes them nearly equal.

The number of packed units is bounded whatever the number of documents:
a group enters by itself only if it is large compared to a shard, the many
small groups enter in bundles, and a group larger than a shard is cut.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.staging import written

#: A group is packed by itself from this fraction of a shard on.
LARGE = 1 / 64
#: Bundles of small groups, and pieces of groups that exceed a shard, per shard.
PIECES = 256
#: Rows numbered together within a shard.
RUN_ROWS = 65_536


class Node:
    __slots__ = ("key", "rank", "left", "right")

    def __init__(self, key: tuple[int, int], rank: float):
        self.key, self.rank, self.left, self.right = key, rank, None, None


class Rooms:
    """The bins' remaining room as a randomised balanced search tree of (room, bin)."""

    def __init__(self):
        self.root: Node | None = None
        self.random = random.Random(1)

    def split(self, node: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
        """The keys below ``key``, and the others."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, rest = self.split(node.right, key)
            return node, rest
        rest, node.left = self.split(node.left, key)
        return rest, node

    def join(self, low: Node | None, high: Node | None) -> Node | None:
        if low is None or high is None:
            return low or high
        if low.rank < high.rank:
            low.right = self.join(low.right, high)
            return low
        high.left = self.join(low, high.left)
        return high

    def add(self, room: int, bin_: int) -> None:
        low, high = self.split(self.root, (room, bin_))
        self.root = self.join(self.join(low, Node((room, bin_), self.random.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the bin with the least room that still fits ``size``."""
        node, best = self.root, None
        while node:
            if node.key[0] >= size:
                best, node = node.key, node.left
            else:
                node = node.right
        if best:
            low, rest = self.split(self.root, best)
            _, high = self.split(rest, (best[0], best[1] + 1))
            self.root = self.join(low, high)
        return best


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each unit; ``sizes`` must fall. One that exceeds ``capacity`` has a bin of its own."""
    rooms, bins, out = Rooms(), 0, []
    for size in sizes:
        room, bin_ = rooms.take_tightest(size) or (capacity, bins)
        bins = max(bins, bin_ + 1)
        rooms.add(room - size, bin_)
        out.append(bin_)
    return out


def pack_into(sizes: list[int], bins: int) -> list[int]:
    """Best fit at the smallest capacity found that needs no more than ``bins`` bins."""
    low = max(-(-sum(sizes) // bins), max(sizes, default=1), 1)
    high = 2 * low
    while max(found := best_fit(sizes, high), default=0) >= bins:
        high *= 2
    while low < high:
        middle = (low + high) // 2
        tried = best_fit(sizes, middle)
        if max(tried, default=0) < bins:
            found, high = tried, middle
        else:
            low = middle + 1
    return found


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus eight for its length; null has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                    capacity: int | None = None) -> DataFrame:
    """One row per document with its shard and its place in it.

    Shards are nearly equal in bytes. With a ``capacity`` in bytes there are as
    few shards of at most that size as best fit finds, whatever ``shards`` says;
    only a document that is larger by itself exceeds it. Documents with equal
    texts share a shard unless all of them together exceed one. Null and empty texts
    count as equal. Every row of a repeated id is placed. Other columns are
    not read. Places are numbered from 0 without gaps; rows with the same id
    and text may swap places between runs.

    Returns doc_id, size, text_crc32, shard, slot.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(docs.select(F.col(id_col).alias("doc_id"), document_size(F.col(text_col)).alias("size"),
                               F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("twins")), "sizes")
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    if capacity:
        shards = max(1, -(-(total or 0) // capacity))
    fair = capacity or (total or 0) / shards
    # At most shards / LARGE groups can be large.
    large = [(r.twins, 1 if r.total <= fair else PIECES) for r in
             rows.groupBy("twins").agg(F.sum("size").alias("total")).where(F.col("total") >= fair * LARGE).collect()]
    large = F.broadcast(docs.sparkSession.createDataFrame(large, "twins long, pieces int"))

    unit = (F.when(F.col("pieces").isNull(), F.pmod(F.xxhash64("twins"), F.lit(PIECES * shards)))
            .otherwise(F.xxhash64("twins", F.pmod(F.xxhash64("doc_id"), F.col("pieces")))))
    rows = rows.join(large, "twins", "left").select("doc_id", "size", "text_crc32", unit.alias("unit"))
    # At most PIECES * shards bundles, as many pieces, and the large groups.
    units = rows.groupBy("unit").agg(F.sum("size").alias("total")).collect()
    units.sort(key=lambda r: (-r.total, r.unit))
    sizes = [r.total for r in units]
    places = [(r.unit, shard) for r, shard in zip(units, best_fit(sizes, capacity) if capacity else pack_into(sizes, shards))]
    places = docs.sparkSession.createDataFrame(places, "unit long, shard int")
    run = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(max(64, (count or 0) // (shards * RUN_ROWS))))
    rows = rows.join(F.broadcast(places), "unit").select("doc_id", "size", "text_crc32", "shard", run.alias("run"))
    return with_slots(rows)


def with_slots(rows: DataFrame) -> DataFrame:
    """Numbers the rows of each shard from 0, run by run, without a sort of a whole shard."""
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(rows.groupBy("shard", "run").agg(F.count("*").alias("rows"))
                     .select("shard", "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")), "starts")
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")))
