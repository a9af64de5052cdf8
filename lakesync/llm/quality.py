"""Quality rules for documents: counted signs of junk, and a learned verdict.

The verdict comes from a logistic regression over hashed word and character
n-grams. It is trained on rows labelled good or bad, its probabilities are
calibrated on labelled rows kept out of training, and fixed thresholds turn them
into a decision. Weights are shipped to the tasks, which score Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import words as W
from lakesync.llm.training import calibrate, fit_logistic, labelled_sample

BUCKETS = 1 << 12
WORD_GRAMS = (1, 2)
CHAR_GRAM = 3
FEATURES = BUCKETS * 2 + 2
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_GOOD = 0.5

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, good double"


class Grams(NamedTuple):
    """Hashed n-grams of several texts: bucket and text of each."""

    bucket: np.ndarray
    text: np.ndarray


def word_grams(found: W.Words, hashes: np.ndarray) -> Grams:
    buckets, texts, owner = [], [], found.text_of_word()
    for n in WORD_GRAMS:
        grams, at = W.gram_hashes(hashes, found.first, n)
        buckets.append((grams % np.uint64(BUCKETS)).astype(np.int32))
        texts.append(owner[at])
    return Grams(np.concatenate(buckets), np.concatenate(texts))


def char_grams(found: W.Words) -> Grams:
    """N-grams of the UTF-8 bytes that lie in one text."""
    data = found.data.astype(np.uint32)
    n = max(len(data) - CHAR_GRAM + 1, 0)
    code = data[:n] * 0
    for i in range(CHAR_GRAM):
        code = code * np.uint32(257) + data[i : i + n]
    code = (code * np.uint32(2654435761)) >> np.uint32(20)
    owner = np.repeat(np.arange(len(found.first) - 1), np.diff(found.text_starts))
    inside = owner[:n] == owner[CHAR_GRAM - 1 :] if n else owner[:0].astype(bool)
    return Grams(code[inside].astype(np.int32), owner[:n][inside])


def mean_weights(grams: Grams, weights: np.ndarray, n: int) -> np.ndarray:
    total = np.bincount(grams.text, minlength=n)
    return np.bincount(grams.text, weights[grams.bucket], minlength=n) / np.maximum(total, 1)


def shape(found: W.Words, hashes: np.ndarray) -> np.ndarray:
    """Share of distinct words and logarithm of the length, per text."""
    out = np.zeros((len(found.first) - 1, 2))
    for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
        out[i] = len(np.unique(hashes[a:b])) / max(b - a, 1), np.log1p(b - a) / 10
    return out


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Relative frequencies of all buckets, one row per text; for training."""
    rows = []
    for begin, end in W.slices(texts):
        found = W.find_words(texts.slice(begin, end - begin))
        hashes, n = W.word_hashes(found), end - begin
        part = np.zeros((n, FEATURES), dtype=np.float32)
        for k, grams in enumerate((word_grams(found, hashes), char_grams(found))):
            counts = np.bincount(grams.text * BUCKETS + grams.bucket, minlength=n * BUCKETS).reshape(n, BUCKETS)
            part[:, k * BUCKETS : (k + 1) * BUCKETS] = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        part[:, -2:] = shape(found, hashes)
        rows.append(part)
    return np.concatenate(rows) if rows else np.zeros((0, FEATURES), dtype=np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> tuple[np.ndarray, float, float, float]:
    """Train on at most ``rows`` labelled documents: weights, bias and calibration (slope, offset).

    A fifth of the sample is kept for the calibration. Without labels of both
    kinds every document counts as good.
    """
    sample = labelled_sample(docs, labels, rows)
    y = np.asarray(sample.column("label"), dtype=np.float64)
    if len(np.unique(y)) < 2:
        return np.zeros(FEATURES), 0.0, 0.0, 20.0
    x = feature_matrix(sample.column("text").combine_chunks())
    held = np.arange(len(y)) % 5 == 0
    weights, bias = fit_logistic(x[~held], y[~held])
    return weights, bias, *calibrate(x[held] @ weights + bias, y[held])


def repeated_words(grams: np.ndarray) -> int:
    """Words covered by windows that occur more than once."""
    if len(np.unique(grams)) == len(grams):
        return 0
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    steps = np.zeros(len(grams) + REPEAT_WINDOW, dtype=np.int64)
    at = np.flatnonzero(counts[which] > 1)
    steps[at] += 1
    steps[at + REPEAT_WINDOW] -= 1
    return int((np.cumsum(steps) > 0).sum())


def repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, model: tuple[np.ndarray, float, float, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and the calibrated probability ``good`` of every document.

    ``word_chars`` counts characters in words, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line and
    ``n_repeat_words`` the words in runs of 8 that occur more than once. A null or
    empty text has zero counts. One row per input row.
    """
    weights, bias, slope, offset = model

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for begin, end in W.slices(batch.column("text")):
                texts, n = batch.column("text").slice(begin, end - begin), end - begin
                found = W.find_words(texts)
                hashes = W.word_hashes(found)
                per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags))[found.text_starts])
                letters = per_text(~W.SPACE[found.data] & ((found.data & 0xC0) != 0x80))
                grams, at = W.gram_hashes(hashes, found.first, REPEAT_WINDOW)
                cut = np.searchsorted(at, found.first)
                repeats = [repeated_words(grams[a:b]) for a, b in zip(cut[:-1], cut[1:])]
                score = (mean_weights(word_grams(found, hashes), weights[:BUCKETS], n)
                         + mean_weights(char_grams(found), weights[BUCKETS : 2 * BUCKETS], n) + shape(found, hashes) @ weights[-2:] + bias)
                good = 1 / (1 + np.exp(-np.clip(slope * score + offset, -500, 500)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(begin, n), pa.array(np.diff(found.first)), pa.array(letters), pa.array(per_text(SYMBOL[found.data])),
                     pa.array([repeated_lines(t) for t in texts.to_pylist()], pa.int64()), pa.array(repeats, pa.int64()), pa.array(good)],
                    names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "good"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, {MEASURES}").withColumnRenamed("id", id_col)


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("good") >= MIN_GOOD))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, learned from the labels table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return judge(measure(docs, fit_quality(docs, labels)))
