"""Near-duplicate documents by an inverted join on MinHash signatures.

Each distinct shingle set gets a signature of ``COORDINATES`` minima. Sets are
posted under every (coordinate, value) pair. Two sets as similar as the
threshold agree in at least ``match_floor`` coordinates (but for a chance of
``MISS`` at most), so they also meet if each set leaves out its
``match_floor - 1`` most frequent postings. That keeps very common passages from
drawing unrelated documents together. Sets that still meet are compared on
their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import batches as B
from lakesync.llm import words as W
from lakesync.llm.components import connected_components
from lakesync.sources import fs

COORDINATES = 24
MISS = 1e-5
BLOCK = 500
"""Sets that meet are compared in blocks of about this many against each other."""
BLOCK_SHINGLES = 1_000_000
COLUMNS = 4096

SETS = "id long, n_shingles long, set_a long, set_b long, signature array<long>"


def match_floor(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """Coordinates in which two sets of this similarity agree, but for a chance of ``miss``."""
    below = 0.0
    for k in range(coordinates + 1):
        below += comb(coordinates, k) * similarity**k * (1 - similarity) ** (coordinates - k)
        if below > miss:
            return max(k, 1)
    return coordinates


def multipliers(n: int) -> np.ndarray:
    return W.mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes."""
    for begin, end in W.slices(texts):
        found = W.find_words(texts.slice(begin, end - begin), lower=True)
        hashes = W.word_hashes(found)
        grams, at = W.gram_hashes(hashes, found.first, size)
        first = np.searchsorted(at, found.first)
        for i in range(end - begin):
            a, b = found.first[i], found.first[i + 1]
            if b - a >= size:
                yield np.unique(grams[first[i] : first[i + 1]])
            elif b > a:
                yield W.range_hashes(hashes[a:b], np.array([0]), np.array([b - a]), W.GRAM_BASE)
            else:
                yield hashes[:0]


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document, its number of shingles, a 128-bit name of the set and its signature."""
    factors = multipliers(COORDINATES)
    index = (np.arange(COORDINATES, dtype=np.uint64) << np.uint64(40)).astype(np.int64)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            n, a, b, signatures = [], [], [], []
            for s in shingle_sets(batch.column("text"), size):
                n.append(len(s))
                a.append(W.mix(s).sum(dtype=np.uint64))
                b.append(np.bitwise_xor.reduce(W.mix(s * W.BYTE_BASE)) if len(s) else 0)
                low = (s[:, None] * factors).min(axis=0) >> np.uint64(24) if len(s) else np.zeros(COORDINATES, np.uint64)
                signatures.append(low.astype(np.int64) | index)
            flat = pa.array(np.concatenate(signatures) if signatures else np.zeros(0, np.int64))
            offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(np.array(a, np.uint64).view(np.int64)),
                 pa.array(np.array(b, np.uint64).view(np.int64)), pa.ListArray.from_arrays(offsets, flat)],
                names=["id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.mapInArrow(run, SETS)


def meeting_cells(sets: DataFrame, floor: int) -> DataFrame:
    """Pairs (cell, id): sets that can be similar share a cell.

    A cell is named by the smallest id posted under one of its values. Postings
    that a single set has are only counted, never compared.
    """
    posted = sets.select("id", F.explode("signature").alias("value"))
    common = posted.groupBy("value").count().where("count > 1")
    kept = (
        posted.join(common, "value")
        .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("count", "value"))).alias("v"))
        .where(F.size("v") >= floor)
        .select("id", F.explode(F.slice("v", F.lit(1), F.size("v") - (floor - 1))).alias("v"))
        .select("id", "v.value")
    )
    kept = kept.checkpoint()
    cells = kept.groupBy("value").agg(F.min("id").alias("cell"), F.count("*").alias("n")).where("n > 1").drop("n")
    return kept.join(cells, "value").select("cell", "id").distinct()


def in_blocks(cells: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal the sets of large cells into blocks, so that each pair of blocks meets in one group."""
    cells = cells.join(sets.select("id", "n_shingles"), "id").checkpoint()
    sizes = cells.groupBy("cell").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.count("*").alias("n")).where("n > 1").drop("n")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    return (
        cells.join(sizes, "cell").withColumn("block", block)
        .select("cell", "id", "block", F.explode(others).alias("other"))
        .select("cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id")
    )


def similar_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set it is connected to by links of at least ``percent`` similarity.

    The sizes of all intersections come from products of 0/1 matrices, a few
    thousand shingles at a time; shingles of one set only are left out.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets], dtype=np.int64)
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    group = np.cumsum(new) - 1
    shared = np.bincount(group)[group] > 1
    group, owner = group[shared], owner[shared]
    group = np.cumsum(np.append(True, group[1:] != group[:-1])) - 1 if len(group) else group
    common = np.zeros((n, n), dtype=np.float32)
    for begin in range(0, int(group[-1]) + 1 if len(group) else 0, COLUMNS):
        a, b = np.searchsorted(group, [begin, begin + COLUMNS])
        part = np.zeros((n, min(COLUMNS, int(group[-1]) + 1 - begin)), dtype=np.float32)
        part[owner[a:b], group[a:b] - begin] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (size[:, None] + size[None, :] - common)
    root = np.arange(n)
    for i in range(n):
        if root[i] == i:
            reached, edge = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
            reached[i] = edge[i] = True
            while edge.any():
                edge = linked[edge].any(axis=0) & ~reached
                reached |= edge
            root[reached] = i
    return root


def confirmed_links(groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the full sets of each group; every linked set gets a link to the first of its cluster."""
    keys = ["cell", "low", "high"]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, offsets in B.whole_groups(rows, keys):
            ids = B.column(table, "id").to_numpy()
            sets = shingle_sets(B.column(table, "text"), size)
            a, b = [ids[:0]], [ids[:0]]
            for begin, end in zip(offsets[:-1], offsets[1:]):
                own = [next(sets) for _ in range(end - begin)]
                if end - begin > 1:
                    root = similar_links(own, percent)
                    far = np.flatnonzero(root != np.arange(len(root)))
                    a.append(ids[begin:end][far])
                    b.append(ids[begin:end][root[far]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    texts = groups.join(docs, "id").repartition(*keys).sortWithinPartitions(*keys)
    return texts.select(*keys, "id", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` percent alike.

    Returns one row per input row: the id, ``n_shingles`` (size of the set),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (true for that document). Words are split at ASCII white space and
    A-Z lower-cased. A text with fewer words than a shingle is one shingle; a null
    or empty text has no shingles and no links. Rows that share an id count as one
    node of the graph. A null id belongs to no group: its ``component_id`` is null
    and the row is kept. Equal sets are collapsed before any comparison.
    """
    spark: SparkSession = docs.sparkSession
    fs.work_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    every = describe_sets(docs, shingle).checkpoint()
    name = ["set_a", "set_b", "n_shingles"]
    sets = every.where("n_shingles > 0 and id is not null").groupBy(*name).agg(F.min(F.struct("id", "signature")).alias("s"))
    sets = sets.select(*name, "s.id", "s.signature").checkpoint()
    # A smaller set can only be this similar to an equal one.
    open_sets = sets.where(F.col("n_shingles") * (100 - percent) >= percent)
    groups = in_blocks(meeting_cells(open_sets, match_floor(percent / 100)), sets)
    roots = connected_components(confirmed_links(groups, docs, shingle, percent).union(
        every.where("n_shingles > 0 and id is not null").join(sets.select(*name, F.col("id").alias("first")), name)
        .where("id != first").select("id", "first")))
    return (
        every.select("id", "n_shingles").join(roots.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 85 percent alike."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85, shingle=3)
