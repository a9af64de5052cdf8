"""Score texts with a weighted backoff automaton learned from the corpus.

States are histories, arcs are words. Each word is a state, and each pair of words
seen at least twice an arc from the state of the first one. Where a state has no arc
for a word, its failure arc leads to the root, at the price of a weight. The
root has an arc for every word of the training texts and one for all unseen words
together. One walk from left to right carries the state and adds up logarithms.

Counts are discounted by the share of words seen once, so the probabilities of
all next words sum to one. They cover the whole corpus. Words and pairs are frequent if
they make up at least a fixed share of all tokens, so there are at most 1 / share
of them at any corpus size; these are shipped to the tasks. All other words and pairs
stay in distributed tables and are joined to the places where they occur. That is
possible as the weight of a text is a sum: of each word at the root, of each word's
failure arc, and of what an arc gains over failing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log10
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import words as W
from lakesync.llm.tables import stored
from lakesync.sources import fs

SHARE = 1e-6
"""Words and pairs that make up this share of all tokens are shipped to the tasks instead of joined: a million of each at most."""
SEEN = 2
"""Pairs that occur this often are arcs."""
PASSES = 2
"""Pairs are joined in this many turns (a power of two), each with its share of the pairs, so that one turn's shuffle files are gone before the next."""
HELD = 1_000_000
"""Tokens that a task counts at a time."""
SENT = 1 << 16
"""Counts leave a task in batches of this many, so that Spark holds few of them at once."""
SLICE = 1 << 19
"""Bytes of text split at a time; the arrays of a slice this small stay in the processor's cache."""
END = np.uint64(1)
"""Stands for the end of a text among word hashes."""


def tokens(texts: pa.Array) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """Words of all texts, their hashes with an end token after each text, and the offsets of the texts."""
    found = W.find_words(texts, lower=True)
    ends = found.first[1:]
    return found, np.insert(W.word_hashes(found), ends, END), found.first + np.arange(len(found.first))


class Automaton:
    """Arc weights as base-10 logarithms: ``self[state * size + word]``, for one arc or an array of them.

    States and words are numbers of frequent words. ``size - 1`` is the root as a
    state; as a word it is any other word, whose weight at the root is added later.
    ``free`` is what the arcs of each state leave to its failure arc; without it,
    ``pairs`` are all arcs there are.
    """

    def __init__(self, words: np.ndarray, pairs: dict[int, int], total: int, discount: float, free: np.ndarray | None = None) -> None:
        self.size = len(words) + 1
        self.arcs = np.array(sorted(pairs), dtype=np.int64)
        state, word = np.divmod(self.arcs, self.size)
        share = (np.array([pairs[a] for a in self.arcs.tolist()], dtype=np.int64) - discount) / words[state]
        if free is None:
            free = 1 - np.bincount(state, share, minlength=len(words))
        root = (words - discount) / max(total, 1)
        self.root, self.failure = np.append(np.log10(root), 0.0), np.append(np.log10(free), 0.0)
        self.gain = np.append(np.log10(1 + share / (free[state] * root[word])), 0.0)

    def __getitem__(self, arcs: Any) -> Any:
        state, word = np.divmod(arcs, self.size)
        return self.root[word] + self.failure[state] + self.gain[numbered(arcs, self.arcs)]


def numbered(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Position of each hash among the frequent ones, or their number if it isn't one."""
    if not len(frequent):
        return np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at, len(frequent))


def pair_keys(hashes: np.ndarray) -> np.ndarray:
    """One hash for each word and the next one."""
    return (hashes[:-1] << np.uint64(1)) ^ hashes[1:]


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs, and how often two tokens follow each other in a text.

    Columns ``word`` (hash), ``next`` (null for the count of a single token) and ``n``. Both
    come from one reading of the texts. Each task adds up its own counts first.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in rows:
            for begin, end in W.slices(batch.column("text"), SLICE):
                held.append(tokens(batch.column("text").slice(begin, end - begin))[1])
                size += len(held[-1])
                if size > HELD:
                    hashes, held, size = np.concatenate(held), [], 0
                    yield from counted(hashes)
        if held:
            yield from counted(np.concatenate(held))

    def counted(hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        words, n = np.unique(hashes, return_counts=True)
        yield from in_parts(words, pa.nulls(len(words), pa.int64()), n)
        first = np.flatnonzero(hashes[:-1] != END)
        _, at, n = np.unique(pair_keys(hashes)[first], return_index=True, return_counts=True)
        at = first[at]
        yield from in_parts(hashes[at], pa.array(hashes[at + 1].view(np.int64)), n)

    def in_parts(words: np.ndarray, following: pa.Array, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows = pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), following, pa.array(n)], names=["word", "next", "n"])
        for begin in range(0, len(n), SENT):
            yield rows.slice(begin, SENT)

    return docs.select("text").mapInArrow(run, "word long, next long, n long").groupBy("word", "next").agg(F.sum("n").alias("n"))


def others(docs: DataFrame, frequent: np.ndarray, turn: int | None = None) -> DataFrame:
    """Every occurrence of a word that is not among the frequent ones: ``id``, ``tag`` and ``key``.

    With a ``turn``, every such pair whose key belongs to that turn instead.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for begin, end in W.slices(batch.column("text"), SLICE):
                _, keys, first = tokens(batch.column("text").slice(begin, end - begin))
                owner = np.repeat(np.arange(begin, end), np.diff(first))
                if turn is not None:
                    pairs = pair_keys(keys)
                    at = np.flatnonzero((keys[:-1] != END) & (pairs & np.uint64(PASSES - 1) == turn))
                    keys, owner = pairs[at], owner[at]
                rare = numbered(keys, shared.value) == len(shared.value)
                owner = pa.array(owner[rare])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(owner), batch.column("tag").take(owner), pa.array(keys[rare].view(np.int64))], names=["id", "tag", "key"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, tag long, key long")


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probability of every text under a model of the training texts.

    Returns one row per input row: the id, ``n_tokens`` (words and one end), ``n_known`` (those that occur in
    training), ``train_tokens``, ``base_score`` (each token by its smoothed frequency
    alone) and ``score`` (the automaton). Words are split at ASCII white space and A-Z
    lower-cased. A null or empty text is its end alone. Rows that share an id, or have
    none, are told apart by their texts.
    """
    fs.work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("tag", F.xxhash64("text"))
    training = training.select(F.col(text_col).cast("string").alias("text"))
    counted = stored(count_tokens(training).where(F.col("next").isNull() | (F.col("n") >= SEEN)), "token-counts")
    words, arcs = counted.where("next is null").drop("next"), counted.where("next is not null")
    total, distinct, once, twice = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    taken = arcs.groupBy("word").agg(F.sum(F.col("n") - discount).alias("taken"))
    words = stored(words.join(taken, "word", "left").select("word", "n", (1 - F.coalesce("taken", F.lit(0.0)) / F.col("n")).alias("free")), "word-states")
    is_frequent = F.col("n") >= SHARE * total
    top = words.where(is_frequent).toArrow()
    hashes = np.asarray(top.column("word"), dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    frequent, counts, free = hashes[order], np.asarray(top.column("n"), dtype=np.int64)[order], np.asarray(top.column("free"), dtype=np.float64)[order]
    top = arcs.where(is_frequent).toArrow()
    ends = [np.asarray(top.column(c), dtype=np.int64).view(np.uint64) for c in ("word", "next")]
    pairs = dict(zip((numbered(ends[0], frequent) * (len(frequent) + 1) + numbered(ends[1], frequent)).tolist(), top.column("n").to_pylist()))
    frequent_pairs = np.sort((ends[0] << np.uint64(1)) ^ ends[1])
    shared = docs.sparkSession.sparkContext.broadcast((frequent, counts, free, pairs))
    below = log10(total + 0.1 * (distinct + 1))

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, free, pairs = shared.value
        automaton = Automaton(counts, pairs, total, discount, free)
        base = np.append(np.log10(counts + 0.1) - below, 0.0)
        for batch in rows:
            for begin, end in W.slices(batch.column("text"), SLICE):
                _, hashes, first = tokens(batch.column("text").slice(begin, end - begin))
                numbers = numbered(hashes, frequent)
                known = np.add.reduceat((numbers < len(frequent)).astype(np.int64), first[:-1])
                states = np.roll(numbers, 1)
                states[first[:-1]] = len(frequent)
                score = np.add.reduceat(automaton[states * automaton.size + numbers], first[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(begin, end - begin), batch.column("tag").slice(begin, end - begin), pa.array(np.diff(first)),
                     pa.array(known), pa.array(np.add.reduceat(base[numbers], first[:-1])), pa.array(score)],
                    names=["id", "tag", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    walked = docs.mapInArrow(run, f"id {kind}, tag long, n_tokens long, n_known long, base_score double, score double")
    seen = F.coalesce("n", F.lit(0))
    root_arc = F.log10(F.when(seen > 0, seen - discount).otherwise(max(discount * distinct, 1)) / max(total, 1))
    text = ["id", "tag"]
    # The model's keys are unique and dealt evenly by hash, so each task can hold its part of them; the many occurrences need no sort.
    parts = [docs.groupBy(*text).agg(F.count("*").alias("copies"))]
    parts.append(stored(others(docs, frequent).join(words.withColumnRenamed("word", "key").hint("shuffle_hash"), "key", "left").groupBy(*text).agg(
        F.sum((seen > 0).cast("long")).alias("n_known"), F.sum(F.log10(seen + 0.1) - below).alias("base_score"),
        F.sum(root_arc + F.log10(F.coalesce("free", F.lit(1.0)))).alias("score")), "rare-words"))
    following = words.select(F.col("word").alias("next"), ((F.col("n") - discount) / max(total, 1)).alias("root"))
    before = words.select("word", (F.col("n") * F.col("free")).alias("left"))
    gains = stored(arcs.where(~is_frequent).join(before, "word").join(following, "next").select(
        F.shiftleft("word", 1).bitwiseXOR(F.col("next")).alias("key"),
        F.log10(1 + (F.col("n") - discount) / (F.col("left") * F.col("root"))).alias("gain")), "pair-gains")
    for turn in range(PASSES):
        own = gains.where(F.col("key").bitwiseAND(F.lit(PASSES - 1)) == turn)
        parts.append(stored(others(docs, frequent_pairs, turn).join(own.hint("shuffle_hash"), "key").groupBy(*text).agg(F.sum("gain").alias("score")), "gained"))
    joined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Equal rows were added up together, so each gets its part of their sum.
    joined = stored(joined.groupBy(*text).agg(
        *(F.coalesce(F.sum(c) / F.sum("copies"), F.lit(0.0)).alias(f"more_{c}") for c in ("n_known", "base_score", "score"))), "joined-sums")
    joined = joined.select(F.col("id").alias("same_id"), F.col("tag").alias("same_tag"), *joined.columns[2:])
    return walked.join(joined, F.col("id").eqNullSafe(F.col("same_id")) & (F.col("tag") == F.col("same_tag")), "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.col("more_n_known").cast("long")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + F.col("more_base_score")).alias("base_score"),
        (F.col("score") + F.col("more_score")).alias("score"))


def is_held_out(id_col: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a tenth of them is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_texts(docs, docs.where(~is_held_out()))
    return scored.select("doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
