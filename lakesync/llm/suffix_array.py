"""Find passages that occur more than once in a corpus, with a sparse suffix array.

Only suffixes that begin at selected words are kept. The selection depends on the
words alone: among ``GAP`` neighbouring runs of ``SEED`` words, the one with the
smallest hash is selected. So every passage of ``SEED + GAP - 1`` words has a selected
suffix at the same place in each copy. Suffixes whose seed is repeated are sorted by
their words, over all tasks. Each is compared with the one before it, word by word to
the right and to the left. Matches of one document that overlap by a seed are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import words as W
from lakesync.sources import fs

SEED = 12
GAP = 39
SUFFIX = "seed long, after binary, before binary, id long, at int"


def selected(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words at which suffixes are kept, and the hashes of their seeds."""
    grams, at = W.gram_hashes(hashes, first, SEED)
    ranks = np.full(len(hashes) + GAP, np.iinfo(np.uint64).max, dtype=np.uint64)
    ranks[at] = grams
    low, place = ranks[: len(hashes)].copy(), np.arange(len(hashes))
    for step in range(1, GAP):
        smaller = np.flatnonzero(ranks[step : step + len(hashes)] < low)
        low[smaller] = ranks[smaller + step]
        place[smaller] = smaller + step
    last = np.repeat(first[1:], np.diff(first))
    whole = np.arange(len(hashes)) + SEED + GAP - 1 <= last
    places = np.unique(place[whole])
    return places, ranks[places]


def seeds(docs: DataFrame) -> DataFrame:
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for begin, end in W.slices(batch.column("text")):
                found = W.find_words(batch.column("text").slice(begin, end - begin), lower=True)
                at, seed = selected(W.word_hashes(found), found.first)
                owner = np.searchsorted(found.first, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(owner + begin)), pa.array((at - found.first[owner]).astype(np.int32)), pa.array(seed.view(np.int64))],
                    names=["id", "at", "seed"])

    return docs.mapInArrow(run, "id long, at int, seed long")


def suffixes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The words after and before each wanted place, two bytes each; 0 stands beyond the text."""
    kind = lambda width: pa.binary(2 * width)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            places = batch.column("places")
            for begin, end in W.slices(batch.column("text")):
                found = W.find_words(batch.column("text").slice(begin, end - begin), lower=True)
                hashes = W.word_hashes(found)
                grams, where = W.gram_hashes(hashes, found.first, SEED)
                own = places.slice(begin, end - begin)
                sizes = np.array([len(p) for p in own])
                ids, at = np.repeat(np.arange(end - begin), sizes), own.flatten().to_numpy().astype(np.int64)
                place = at + found.first[ids]
                inside = place + SEED <= found.first[ids + 1]
                ids, at, place = ids[inside], at[inside], place[inside]
                short = np.concatenate([np.zeros(GAP, np.uint16), (hashes % np.uint64(65535)).astype(np.uint16) + np.uint16(1), np.zeros(SEED + GAP, np.uint16)])
                ahead, behind = np.arange(SEED + GAP), -1 - np.arange(GAP)
                after, before = short[place[:, None] + GAP + ahead], short[place[:, None] + GAP + behind]
                after[place[:, None] + ahead >= found.first[ids + 1][:, None]] = 0
                before[place[:, None] + behind < found.first[ids][:, None]] = 0
                fixed = lambda m: pa.Array.from_buffers(kind(m.shape[1]), len(m), [None, pa.py_buffer(np.ascontiguousarray(m))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[np.searchsorted(where, place)].view(np.int64)), fixed(after), fixed(before),
                     batch.column("id").take(pa.array(ids + begin)), pa.array(at.astype(np.int32))],
                    names=["seed", "after", "before", "id", "at"])

    places = wanted.groupBy("id").agg(F.collect_list("at").alias("places"))
    return docs.join(places, "id").select("id", "text", "places").mapInArrow(run, SUFFIX)


def reach(words: np.ndarray) -> np.ndarray:
    """How many words each row has in common with the one before it."""
    same = (words[1:] == words[:-1]) & (words[1:] != 0)
    return np.where(same.all(axis=1), words.shape[1], same.argmin(axis=1))


def neighbour_matches(ordered: DataFrame, edges: dict[int, dict]) -> DataFrame:
    """Matches of neighbouring suffixes: ``id``, ``start``, ``end`` and the other document, both ways.

    ``edges`` has the last suffix before each partition.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = edges.get(TaskContext.get().partitionId())
        for batch in rows:
            if not batch.num_rows:
                continue
            if edge:
                batch = pa.Table.from_batches([pa.RecordBatch.from_pylist([edge], schema=batch.schema), batch]).combine_chunks().to_batches()[0]
            edge = batch.slice(batch.num_rows - 1).to_pylist()[0]
            table = lambda c: np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(batch.num_rows, -1)
            seed, ids, at = (batch.column(c).to_numpy() for c in ("seed", "id", "at"))
            pairs = np.flatnonzero(seed[1:] == seed[:-1])
            right, left = reach(table("after"))[pairs], reach(table("before"))[pairs]
            out = []
            for own, other in ((pairs + 1, pairs), (pairs, pairs + 1)):
                out.append([ids[own], at[own] - left, at[own] + right, ids[other]])
            ids_, start, end, other = (np.concatenate(c) for c in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(ids_), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(other)],
                                             names=["id", "start", "end", "other"])

    return ordered.mapInArrow(run, "id long, start int, end int, other long")


def last_suffixes(ordered: DataFrame) -> dict[int, dict]:
    """For each partition, the last suffix of the nearest partition before it that has any."""
    row = F.struct("seed", "after", "before", "id", "at")
    last = {r["p"]: r["last"] for r in ordered.groupBy(F.spark_partition_id().alias("p")).agg(F.max(row).alias("last")).collect()}
    edges, held = {}, None
    for p in range(max(last, default=-1) + 1):
        if held:
            edges[p] = held.asDict()
        held = last.get(p, held)
    return edges


def repeated_passages(docs: DataFrame, least: int = SEED + GAP - 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of at least ``least`` words that also occur elsewhere in the corpus.

    One row per run: the id, ``start`` and ``words`` (counted in words) and ``other_id``,
    a document that has words of the run too (it can be the same one). All copies are
    reported, the first included. Words are split at ASCII white space and A-Z
    lower-cased. Null, empty and short texts have no runs. Rows with a null id are left
    out; rows that share an id are read as versions of one document.
    """
    fs.work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    every = seeds(docs)
    common = every.groupBy("seed").count().where("count > 1").select("seed")
    order = ["seed", "after", "before", "id", "at"]
    ordered = suffixes(docs, every.join(common, "seed")).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    spans = neighbour_matches(ordered, last_suffixes(ordered)).groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end", "other"))).alias("spans"))

    def join(done, span):
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["other"].alias("other"))
        grows = (F.size(done) > 0) & (span["start"] + SEED <= last["end"])
        return F.when(grows, F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.array_append(done, span))

    none = F.array().cast("array<struct<start:int,end:int,other:bigint>>")
    runs = spans.select("id", F.explode(F.aggregate("spans", none, join)).alias("r")).where(F.col("r.end") - F.col("r.start") >= least)
    return runs.select(F.col("id").alias(id_col), "r.start", (F.col("r.end") - F.col("r.start")).alias("words"), F.col("r.other").alias("other_id"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
