"""Near duplicates: an exact join of documents on the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse incidence matrix; the product of the
matrix with its transpose holds the overlaps of all pairs. Only blocks of it
that can hold a similar pair are worked out:

1. N-grams are put in one fixed order, the common ones last. Two documents
   of similarity t or more share an n-gram among the first
   ``n - ceil(t * n) + 1`` of each, n being a document's own size. Only these
   entries of the matrix take part in the search.
2. In every column (n-gram) each document is paired with the column's pivot,
   so a group of m copies gives about m pairs and not m * m.
3. The overlaps of these pairs are accumulated, first over the entries of the
   search and, where the sizes of both sets still allow the similarity, over
   the whole sets.
4. Documents that did not end in their pivot's component are then paired with
   every other component's documents in the column. What is left out are only
   pairs that are already connected, so the components are exact.
5. Texts made of few distinct n-grams crowd the same columns. Where it saves
   work, a column is divided by the n-gram that two documents share next, up to
   three times, so that only documents with several n-grams in common are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.staging import clearing, releasing, small_batches, written
from logweave.llm.words import NOT_SPACE, set_hash, shingle_hashes, split_words, text_slices

#: N-grams counted in at least so many documents are ordered after the others.
COMMON_FROM = 6
#: A task compares this many n-grams at a time, which bounds its memory.
COUNTED_TOGETHER = 2_000_000
#: Cells of the table of common n-grams, two megabytes.
CELLS = 1 << 21

#: Columns are divided by up to so many further n-grams.
DEEPER = 3
#: A column is divided if it gives so many times more pairs than the parts would have rows.
WORTH_DIVIDING = 4

#: Bits for each document, and at most, in the map that tells whose n-gram sets are needed: 32 megabytes.
BITS_EACH, MOST_BITS = 8, 1 << 28


def text_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    for _, data, offsets in text_slices(texts):
        words = split_words(data, offsets, NOT_SPACE)
        for a, b in zip(words.first[:-1], words.first[1:]):
            yield np.unique(shingle_hashes(words.hashes[a:b], size))


def common_classes(docs: DataFrame, size: int) -> np.ndarray:
    """For every cell of n-gram hashes, an order class: the more documents hold its commonest one, the higher.

    Each task counts over its documents and reports n-grams that it met more
    than once. The order only has to be the same for all documents for the
    join to be exact, so rare n-grams missed here, or raised by a common one
    in their cell, cost time and no result. The table has a fixed size.
    """
    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.sort(np.concatenate([*sets, np.zeros(0, np.uint64)]))
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        many = np.diff(np.append(first, len(grams)))
        return pa.RecordBatch.from_arrays([pa.array(grams[first[many > 1]].view(np.int64)), pa.array(many[many > 1])], ["gram", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room = [], 0
        for batch in batches:
            for found in text_shingles(batch.column(0), size):
                held.append(found)
                room += len(found)
                if room > COUNTED_TOGETHER:
                    yield repeated(held)
                    held, room = [], 0
        yield repeated(held)

    counted = docs.select("text").mapInArrow(releasing(count), "gram long, docs long").groupBy("gram").agg(F.sum("docs").alias("docs"))
    cells = counted.where(F.col("docs") >= COMMON_FROM).groupBy(F.pmod("gram", F.lit(CELLS)).alias("cell")).agg(F.max("docs").alias("docs"))
    with small_batches(docs.sparkSession):
        cells = cells.toArrow()
    classes = np.zeros(CELLS, np.uint8)
    classes[cells["cell"].to_numpy()] = np.log2(cells["docs"].to_numpy()).astype(np.uint8) + 1
    return classes


def ordered(grams: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The n-grams with common ones last, else by hash."""
    return grams[np.argsort(classes[(grams & np.uint64(CELLS - 1)).astype(np.int64)], kind="stable")]


def overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Common n-grams of each pair: entries of both rows are merged, equal neighbours add up."""
    def entries(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        size = np.diff(rows.offsets.to_numpy())
        return np.repeat(np.arange(len(rows)), size), rows.flatten().to_numpy(zero_copy_only=False)

    (i, a), (j, b) = entries(left), entries(right)
    pair, gram = np.concatenate([i, j]), np.concatenate([a, b])
    order = np.lexsort((gram, pair))
    pair, gram = pair[order], gram[order]
    same = (pair[1:] == pair[:-1]) & (gram[1:] == gram[:-1])
    return np.bincount(pair[1:][same], minlength=len(left))


def similar_pairs(pairs: DataFrame, sets: DataFrame, alike: Fraction) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, from their whole n-gram sets."""
    p, q = alike.numerator, alike.denominator

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                a, b = part.column("a_grams"), part.column("b_grams")
                union = np.diff(a.offsets.to_numpy()) + np.diff(b.offsets.to_numpy())
                both = overlaps(a, b)
                keep = pa.array(q * both >= p * (union - both))
                yield pa.RecordBatch.from_arrays([part.column("a").filter(keep), part.column("b").filter(keep)], ["a", "b"])

    a = sets.select(F.col("node").alias("a"), F.col("grams").alias("a_grams"))
    b = sets.select(F.col("node").alias("b"), F.col("grams").alias("b_grams"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "a_grams", "b_grams").mapInArrow(releasing(product), "a long, b long")


def least_shared(n: Column, percent: int) -> Column:
    """The fewest n-grams that a set of ``n`` has in common with any similar one."""
    return F.ceil(n * percent / F.lit(100))


def firsts_of(nodes: DataFrame, found: DataFrame, heads: DataFrame) -> DataFrame:
    return found.join(heads.join(nodes, "node"), ["node", "doc_id"]).select("node", "n", "firsts")


def promising_pairs(pairs: DataFrame, found: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The pairs that can still be similar by the overlap of their first n-grams.

    Of two sets, all common n-grams up to where the first of the two parts
    ends are counted; behind it lie at most ``ceil(t * n) - 1 - DEEPER`` more.
    """
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    firsts = written(firsts_of(nodes, found, heads), "firsts")
    side = lambda x: firsts.select(F.col("node").alias(x), F.col("n").alias(f"{x}_n"), F.col("firsts").alias(f"{x}_firsts"))
    behind = F.greatest(least_shared(F.greatest("a_n", "b_n"), percent) - 1 - DEEPER, F.lit(0))
    most = F.size(F.array_intersect("a_firsts", "b_firsts")) + behind
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(most * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent).select("a", "b"))


def divided(entries: DataFrame, firsts: DataFrame, shared: int, percent: int) -> DataFrame:
    """Entries of columns that stand for one more n-gram than the ``shared`` ones of the given columns.

    A document enters one column for each n-gram that may come next among
    those it has in common with a similar one, and one for "no other", if its
    set is so small that the n-grams so far may be all.
    """
    place = F.col("n") - F.col("left") + shared - 1
    after = F.concat(F.slice("firsts", (place + 2).cast("int"), F.size("firsts")), F.array(F.lit(None).cast("long")))
    rows = entries.join(firsts.select("node", "firsts"), "node").select(
        "gram", "node", "n", "part", place.alias("place"), F.posexplode(after).alias("further", "next"))
    behind = F.when(F.col("next").isNull(), 0).otherwise(F.col("n") - F.col("place") - 1 - F.col("further"))
    return (rows.select(F.xxhash64("gram", "next").alias("gram"), "node", "n", (behind + shared).alias("left"), "part")
            .where(F.col("left") >= least_shared(F.col("n"), percent)))


def pairs_apart(entries: DataFrame, found: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share a column, may be similar and are in different components so far.

    In each column, documents outside the component with the most documents
    there are paired with all others.
    """
    could = F.least("left", "room") * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    steps = F.col("left") - least_shared(F.col("n"), percent) + 2
    pairs = None
    for shared in range(1, DEEPER + 2):
        columns = (entries.groupBy("gram", "part").agg(F.count("*").alias("docs"), F.sum(steps).alias("steps"))
                   .groupBy("gram").agg(F.max_by("part", "docs").alias("home"), F.sum("docs").alias("docs"),
                                        (F.sum("docs") - F.max("docs")).alias("strays"), F.sum("steps").alias("steps"))
                   .where("strays > 0"))
        columns = written(columns, "columns")
        strays = written(entries.join(columns.select("gram", "home"), "gram").where("part <> home").select(
            "gram", F.col("node").alias("b"), F.col("n").alias("m"), F.col("left").alias("room"), F.col("part").alias("other")), "strays")
        here = entries.withColumnRenamed("node", "a").join(strays, "gram").where("part <> other").where(could)
        # Sizes alone rule out most pairs of a column, so those that remain are counted before any is written.
        dense = columns.where(F.col("docs") * F.col("strays") > F.col("steps") * WORTH_DIVIDING).where(F.lit(shared <= DEEPER))
        dense = (here.join(dense.select("gram", "steps"), "gram").groupBy("gram", "steps").count()
                 .where(F.col("count") > F.col("steps") * WORTH_DIVIDING).select("gram"))
        dense = written(dense, "dense")
        here = here.join(dense, "gram", "left_anti").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = here if pairs is None else pairs.union(here)
        if dense.isEmpty():
            break
        entries = written(entries.join(dense, "gram", "left_semi"), "crowded")
        firsts = firsts_of(entries.select("node").distinct(), found, heads)
        entries = written(divided(entries, firsts, shared, percent), "entries")
    return pairs.distinct()


def needed_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, grams) of at least the documents in ``nodes`` (doc_id, node).

    A bit map tells the scan which documents to work on, so that texts are not
    shuffled. Documents that it lets through by chance are dropped by the
    joins that follow.
    """
    size_of_map = min(MOST_BITS, 1 << max(16, (BITS_EACH * nodes.count()).bit_length()))
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(size_of_map))
    marks = nodes.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size_of_map // 64, np.int64)
    bits[marks["word"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((bits[slots >> 6] >> (slots & 63)) & 1 == 1))
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                grams = [g.view(np.int64) for g in text_shingles(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(grams, pa.list_(pa.int64()))], ["doc_id", "grams"])

    found = docs.select("doc_id", slot.alias("slot"), "text").mapInArrow(releasing(sets), "doc_id long, grams array<long>")
    return written(found.join(nodes, "doc_id").select("node", "grams"), "sets")


@clearing
def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: its number of distinct n-grams and its component of similar documents.

    Words are lower-cased runs of non-blank characters; a document's set are
    its distinct runs of ``size`` words, or all its words as one run when it
    has fewer. Documents are linked when
    ``100 * intersection >= percent * union``. ``component_id`` is the
    smallest doc_id that links lead to, the document itself included.

    Null, empty and blank texts have no n-grams and are linked with nothing.
    Ids are longs and name one document each; if one comes twice, the first
    of its texts found stands for it in comparisons. Other columns are not
    read. N-grams and sets are compared by 64-bit hashes.

    Returns doc_id, n_shingles, component_id.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    alike = Fraction(percent, 100)
    shared = docs.sparkSession.sparkContext.broadcast(common_classes(docs, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sizes, nodes, firsts = [], [], []
                for grams in text_shingles(part.column("text"), size):
                    n = len(grams)
                    sizes.append(n)
                    nodes.append(set_hash(grams) if n else None)
                    need = -(-n * alike.numerator // alike.denominator)
                    firsts.append(ordered(grams, classes)[:n - need + 1 + DEEPER].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(firsts, pa.list_(pa.int64()))], ["doc_id", "n", "node", "firsts"])

    found = written(docs.mapInArrow(releasing(describe), "doc_id long, n long, node long, firsts array<long>"), "incidence")
    heads = written(found.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "heads")
    entries = found.select("node", "n", F.posexplode("firsts").alias("place", "gram"))
    entries = entries.where(F.col("n") - F.col("place") >= least_shared(F.col("n"), percent))
    columns = entries.groupBy("gram").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot <> last")
    columns = written(columns.select("gram"), "columns")
    # Copies of one set are a single node here. What is left of a set from the n-gram on bounds the overlap.
    entries = entries.select("gram", "node", "n", (F.col("n") - F.col("place")).alias("left"))
    entries = written(entries.join(columns, "gram", "left_semi").distinct(), "entries")
    # The set with the fewest rare n-grams before this one is the nearest to what its copies have in common.
    pivots = written(entries.groupBy("gram").agg(F.min(F.struct(F.col("n") - F.col("left"), "node", "n", "left")).alias("pivot")).select(
        "gram", F.col("pivot.node").alias("a"), F.col("pivot.n").alias("m"), F.col("pivot.left").alias("room")), "pivots")
    could = F.least("left", "room") * (100 + percent) >= (F.col("n") + F.col("m")) * percent

    @clearing
    def links_of(pairs: DataFrame) -> DataFrame:
        pairs = written(promising_pairs(pairs, found, heads, percent), "promising")
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        sets = needed_sets(docs, written(heads.join(nodes, "node"), "nodes"), size)
        return written(similar_pairs(pairs, sets, alike), "links", lasting=True)

    tried = written(entries.join(pivots, "gram").where("node <> a").where(could)
                    .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct(), "pairs")
    links = links_of(tried)
    parts = connected_components(links)

    entries = written(entries.join(parts, "node", "left").select(
        "gram", "node", "n", "left", F.coalesce("component", "node").alias("part")), "entries")
    rest = pairs_apart(entries, found, heads, percent)
    rest = written(rest.join(tried, ["a", "b"], "left_anti"), "pairs")
    more = links_of(rest)
    if not more.isEmpty():
        parts = connected_components(links.union(more))

    nodes = found.join(parts, "node", "left").select("doc_id", "n", "node", F.coalesce("component", "node").alias("part"))
    nodes = written(nodes, "members", lasting=True)
    smallest = written(nodes.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id")), "smallest", lasting=True)
    return nodes.join(smallest, "part", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
