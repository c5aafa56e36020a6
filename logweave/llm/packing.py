"""Packing pieces of text into training sequences by hierarchical best fit.

Items are dealt at random into groups, so that each has the same mix of
lengths. Within a group the longest items go first, each into the fullest
sequence that still has room for it. Nearly full sequences are done. The
emptiest ones of all groups go up as items of the next round, where a few
groups are packed as one, until a single group is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.staging import written

#: Items packed together in the first round.
GROUP_ITEMS = 1 << 18
#: Groups that become one in each further round.
MERGED = 16
#: Sequences with less than this share of room are done.
NEARLY_FULL = 1 / 256
#: A group hands up at most so many sequences. At most one of them is half
#: empty, so more would find no partner in the next round.
HANDED_UP = 4096


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset in the bin) of each size, taken in order, and the room left in each bin.

    Bins are kept by their room. The bits of one number tell which rooms
    occur, so the tightest bin is found without a search.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, occur = [], 0
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        fitting = occur >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                occur ^= 1 << room
        else:
            room, bin_ = capacity, len(rooms)
            rooms.append(capacity)
        bins[i], offsets[i] = bin_, capacity - room
        rooms[bin_] = left = room - size
        by_room[left].append(bin_)
        occur |= 1 << left
    return bins, offsets, np.array(rooms, np.int64)


def packed_groups(items: DataFrame, groups: int, capacity: int) -> DataFrame:
    """(item, bin, offset, fill) of items dealt into ``groups``; bins are named by their first item.

    ``fill`` is set in a bin's first row if the bin goes up into the next round.
    """
    def pack(group: pa.Table) -> pa.Table:
        size, item = group["size"].to_numpy(), group["item"].to_numpy()
        order = np.lexsort((item, -size))
        size, item = size[order], item[order]
        bins, offsets, rooms = best_fit(size, capacity)
        first = np.unique(bins, return_index=True)[1]
        up = np.argsort(-rooms, kind="stable")[:HANDED_UP]
        up = up[rooms[up] >= capacity * NEARLY_FULL]
        fill = np.zeros(len(size), np.int64)
        fill[first[up]] = capacity - rooms[up]
        return pa.table({"item": item, "bin": item[first][bins], "offset": offsets, "fill": pa.array(fill, mask=fill == 0)})

    dealt = items.withColumn("dealt", F.pmod(F.xxhash64("item"), F.lit(groups)))
    return written(dealt.groupBy("dealt").applyInArrow(pack, "item long, bin long, offset long, fill long"), "packed")


def pack_sequences(items: DataFrame, item_col: str = "item", size_col: str = "length", capacity: int = 2048,
                   group_items: int = GROUP_ITEMS) -> DataFrame:
    """The sequence of every item, and its place there: sequences have no gaps and hold at most ``capacity``.

    ``item_col`` must name each row by a long of its own. Sizes are whole
    numbers from 1 to ``capacity``; a larger, smaller or null size is an error.
    An empty table gives no rows. Other columns are not read.

    Returns item, sequence_id, offset.
    """
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col(size_col).cast("long").alias("size"))
    count, wrong = items.agg(F.count("*"), F.count_if(~F.coalesce(F.col("size").between(1, capacity), F.lit(False)))).first()
    if wrong:
        raise ValueError(f"{wrong} items have no size from 1 to {capacity}")
    groups = max(1, -(-count // group_items))
    packed = packed_groups(items, groups, capacity)
    places, up = packed.select("item", F.col("bin").alias("sequence_id"), "offset"), packed
    while groups > 1:
        groups = -(-groups // MERGED)
        up = packed_groups(up.where("fill is not null").select(F.col("bin").alias("item"), F.col("fill").alias("size")), groups, capacity)
        # Only sequences that joined another one have a new name.
        joined = up.where("bin <> item").select(F.col("item").alias("sequence_id"), F.col("bin").alias("into"), F.col("offset").alias("behind"))
        places = places.join(joined, "sequence_id", "left").select(
            "item", F.coalesce("into", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("behind", F.lit(0))).alias("offset"))
    return places
