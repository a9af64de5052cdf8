"""Find benchmark items inside documents, also when some words were changed.

An item is compared with windows of a document that are as long as the item, by their
edit distance in words. To find the windows that can be near, each item is cut into
one piece more than the edits it may have: whatever the edits are, they leave one piece
whole. So every window near an item holds one of its pieces word for word, moved by half
of the edits at most, and only windows around such shared pieces are compared. No near
window is missed, and no item has a say in how another one is aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import words as W

MAX_CHANGED = 0.2
ITEMS_AT_ONCE = 20_000
"""Items are shipped to the tasks in blocks of at most about this many."""
FLAGS = 1 << 22
PAIRS_AT_ONCE = 1 << 17
"""Places of shared pieces are followed up in blocks of about this many."""
CELLS_AT_ONCE = 1 << 22
"""Windows are compared in blocks of about this many words."""


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; ``most + 1`` if there are more.

    Both hold one text, or equally many texts of one length as rows. The table of
    distances between beginnings is filled along its diagonals of equal total length, for
    all rows at once, and only where at most ``most`` edits can lead and come back from.
    """
    a, b = np.atleast_2d(a), np.atleast_2d(b)[:, ::-1]
    n, m = a.shape[1], b.shape[1]
    out = np.full(len(a), most + 1)
    if abs(n - m) > most:
        return out
    band = (most + abs(n - m)) // 2
    middle = band + 1
    # Column middle + k: the latest distance between i words of a and i - k of b.
    row = np.abs(np.arange(-middle, middle + 1))
    row[[0, -1]] = n + m + 1
    cost, left = np.tile(row.astype(np.int32), (len(a), 1)), np.arange(len(a))
    for both in range(2, n + m + 1):
        low, high = max(-band, 2 - both, both - 2 * m), min(band, both - 2, 2 * n - both)
        low += (low + both) % 2
        high -= (high + both) % 2
        if low > high:
            continue
        i, j, size = (both + low) // 2, (both - low) // 2, (high - low) // 2 + 1
        differs = a[:, i - 1 : i - 1 + size] != b[:, m - j : m - j + size]
        at, end = middle + low, middle + high
        beside = np.minimum(cost[:, at - 1 : end : 2], cost[:, at + 1 : end + 2 : 2]) + 1
        cost[:, at : end + 1 : 2] = np.minimum(cost[:, at : end + 1 : 2] + differs, beside)
        if both % 16 == 0:
            near = cost.min(axis=1) <= most
            if not near.all():
                a, b, cost, left = a[near], b[near], cost[near], left[near]
                if not len(left):
                    return out
    out[left] = np.minimum(cost[:, middle + n - m], most + 1)
    return out


class Pieces(NamedTuple):
    """Pieces of one length: sorted distinct hashes, and for each the items that have it and where."""

    flags: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    item: np.ndarray
    offset: np.ndarray


class Items:
    """Benchmark items, indexed by their pieces."""

    def __init__(self, ids: list[int], texts: pa.Array) -> None:
        found = W.find_words(texts, lower=True)
        self.ids, self.hashes, self.first = np.array(ids, dtype=object), W.word_hashes(found), found.first
        self.sizes = np.diff(found.first)
        self.most = (MAX_CHANGED * self.sizes).astype(np.int64)
        lengths = self.sizes // (self.most + 1)
        self.pieces = {}
        for length in np.unique(lengths[self.sizes > 0]).tolist():
            own = np.flatnonzero((lengths == length) & (self.sizes > 0))
            item = np.repeat(own, self.most[own] + 1)
            offset = (np.arange(len(item)) - np.repeat(np.cumsum(self.most[own] + 1) - self.most[own] - 1, self.most[own] + 1)) * length
            begin = self.first[item] + offset
            keys = W.range_hashes(self.hashes, begin, begin + length, W.GRAM_BASE)
            order = np.argsort(keys, kind="stable")
            hashes, first = np.unique(keys[order], return_index=True)
            flags = np.zeros(FLAGS, dtype=bool)
            flags[(hashes % np.uint64(FLAGS)).astype(np.int64)] = True
            self.pieces[length] = Pieces(flags, hashes, np.append(first, len(keys)), item[order], offset[order])

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(text, item, first word, words, distance) of windows near an item, as arrays."""
        text_of = W.run_lengths_to_index(first)
        for length, pieces in self.pieces.items():
            grams, at = W.gram_hashes(hashes, first, length)
            maybe = np.flatnonzero(pieces.flags[(grams % np.uint64(FLAGS)).astype(np.int64)])
            which = np.minimum(np.searchsorted(pieces.hashes, grams[maybe]), len(pieces.hashes) - 1)
            same = pieces.hashes[which] == grams[maybe]
            at, which = at[maybe[same]], which[same]
            ends = np.cumsum(pieces.first[which + 1] - pieces.first[which])
            begin = 0
            while begin < len(at):
                done = ends[begin - 1] if begin else 0
                end = max(int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")), begin + 1)
                counts = np.diff(ends[begin:end], prepend=done)
                entry = np.repeat(pieces.first[which[begin:end]] - (ends[begin:end] - counts - done), counts) + np.arange(counts.sum())
                place = np.repeat(at[begin:end], counts)
                yield from self._compared(hashes, first, text_of, pieces.item[entry], place - pieces.offset[entry], text_of[place])
                begin = end

    def _compared(self, hashes, first, text_of, item, start, text) -> Iterator[tuple[np.ndarray, ...]]:
        """The windows near ``item`` that begin at ``start`` or up to half of the item's edits beside it."""
        for n in np.unique(self.sizes[item]).tolist():
            own = self.sizes[item] == n
            most = int(self.most[item[own][0]])
            moved = np.arange(-(most // 2), most // 2 + 1)
            starts, texts = (start[own][:, None] + moved).ravel(), np.repeat(text[own], len(moved))
            inside = (starts >= first[texts]) & (starts + n <= first[texts + 1])
            pairs = np.unique(starts[inside] * len(self.sizes) + np.repeat(item[own], len(moved))[inside])
            step = max(CELLS_AT_ONCE // n, 1)
            for begin in range(0, len(pairs), step):
                starts, items = np.divmod(pairs[begin : begin + step], len(self.sizes))
                words = np.arange(n)
                distance = edit_distance(self.hashes[self.first[items][:, None] + words], hashes[starts[:, None] + words], most)
                near = distance <= most
                if near.any():
                    starts, items = starts[near], items[near]
                    yield text_of[starts], self.ids[items], starts - first[text_of[starts]], np.full(len(starts), n), distance[near]


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Documents that hold a benchmark item with at most ``MAX_CHANGED`` of its words changed.

    One row per document and item: the ids, ``start`` and ``words`` of the nearest
    window, and its ``distance`` in words. Words are split at ASCII white space and A-Z
    lower-cased. Items without words, and null or empty texts, match nothing; rows
    with a null id are treated like others. Documents are read once per block of
    items, and never shuffled as a whole.
    """
    items = items.select(F.col(item_col).cast("long").alias("item"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        part = _matches(docs, own)
        found = part if found is None else found.union(part)
    best = found.groupBy("id", "item").agg(F.min(F.struct("distance", "start", "words")).alias("m"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "m.start", "m.words", "m.distance")


def _matches(docs: DataFrame, items: pa.Table) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items.column("item").to_pylist(), items.column("text").to_pylist()))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Items(shared.value[0], pa.array(shared.value[1], pa.string()))
        for batch in rows:
            for begin, end in W.slices(batch.column("text")):
                texts = W.find_words(batch.column("text").slice(begin, end - begin), lower=True)
                found = list(known.matches(W.word_hashes(texts), texts.first))
                if found:
                    text, item, start, words, distance = (np.concatenate(c) for c in zip(*found))
                    ids = batch.column("id").take(pa.array(text + begin))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(item, pa.int64()), *(pa.array(c, pa.int32()) for c in (start, words, distance))],
                        names=["id", "item", "start", "words", "distance"])

    return docs.mapInArrow(run, "id long, item long, start int, words int, distance int")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the item and its place."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
