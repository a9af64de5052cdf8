"""Find toxic words with a linear-chain conditional random field.

Each word is tagged toxic or not from hashed features of its form. The tag of a
word also depends on its neighbours' tags through transition weights. Marginal
probabilities come from forward and backward passes, kept as log-odds and
computed for all words of a slice at once: every sweep carries the odds one word
further, and sweeps go on until nothing changes any more.

Documents carry one label each. Words for training are labelled from them: a
word is toxic if it stands in a toxic document and a feature of it is found
almost only in toxic ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.llm import words as W
from lakesync.llm.tables import stored
from lakesync.llm.training import fit_logistic

BUCKETS = 1 << 18
PREFIXES = (4, 5)
MIN_DOCUMENTS = 6
MIN_SHARE = 0.9
TOLERANCE = 1e-6
THRESHOLD = 0.3
DOUBT = -2.0
SPANS = "array<struct<start:int,end:int>>"


class Tagger(NamedTuple):
    """Feature weights, bias, transition weights (0 to 1, 1 to 0, 1 to 1) and document weights."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray


def features(found: W.Words, hashes: np.ndarray) -> np.ndarray:
    """Hashed features of each word: the whole word, and how it begins."""
    columns = [hashes]
    for n in PREFIXES:
        end = np.minimum(found.starts + n, found.ends)
        columns.append(W.mix(W.range_hashes(found.data, found.starts, end, W.BYTE_BASE) + np.uint64(n)))
    return np.stack([(c % np.uint64(BUCKETS)).astype(np.int32) for c in columns], axis=1)


def carried(odds: np.ndarray, enter: float, leave: float, stay: float) -> np.ndarray:
    """Log-odds of a tag given the log-odds of the tag beside it."""
    return np.logaddexp(enter, stay + odds) - np.logaddexp(0.0, leave + odds)


def marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds that each word is toxic: from the words before, from those after, and together."""
    enter, leave, stay = moves
    starts = first[:-1][first[:-1] < first[1:]]
    ends = first[1:][first[:-1] < first[1:]] - 1

    def sweep(edge: np.ndarray, step: int, enter: float, leave: float) -> np.ndarray:
        """Odds that reach each word from the neighbour on one side."""
        reached = np.zeros(len(scores))
        open_at = np.arange(len(scores))
        closed = np.zeros(len(scores), dtype=bool)
        closed[edge] = True
        open_at = open_at[~closed]
        while len(open_at):
            beside = open_at - step
            new = carried(scores[beside] + reached[beside], enter, leave, stay)
            changed = np.abs(new - reached[open_at]) > TOLERANCE
            reached[open_at] = new
            after = open_at[changed] + step
            after = after[(after >= 0) & (after < len(scores))]
            open_at = after[~closed[after]]
        return reached

    before = sweep(starts, 1, enter, leave)
    behind = sweep(ends, -1, leave, enter)
    return before, behind, scores + before + behind


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def sample_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents: ``place`` (by a hash of the id), ``text`` and ``toxic``.

    Only ids are sorted. Of rows that share an id, one text is taken.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"))
    chosen = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).orderBy(order, "doc_id").limit(rows)
    chosen = chosen.select("doc_id", "label", F.row_number().over(Window.orderBy(order, "doc_id", "label")).alias("place"))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("place").agg(F.min("text").alias("text"), F.max("label").cast("double").alias("toxic"))


def over_words(sample: DataFrame, schema: str, describe: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list]) -> DataFrame:
    """Columns that ``describe`` makes of a slice of documents, the features of their words, and the offsets of the documents."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for begin, end in W.slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                found = W.find_words(part.column("text"), lower=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in describe(part, features(found, W.word_hashes(found)), found.first)], names=names)

    return sample.mapInArrow(run, schema)


def telling_features(sample: DataFrame) -> np.ndarray:
    """Which features, by kind and bucket, are found almost only in toxic documents. Spark counts the documents."""

    def count(part: pa.RecordBatch, columns: np.ndarray, first: np.ndarray) -> list:
        owner, toxic = np.repeat(np.arange(len(first) - 1), np.diff(first)), np.asarray(part.column("toxic"))
        kinds = np.arange(columns.shape[1]) * BUCKETS
        pairs = np.unique((columns + kinds).astype(np.int64) * len(toxic) + owner[:, None])
        feature, which = np.unique(pairs // len(toxic), return_inverse=True)
        return [feature, np.bincount(which, minlength=len(feature)), np.bincount(which, toxic[pairs % len(toxic)], minlength=len(feature))]

    counts = over_words(sample, "feature long, n long, toxic double", count).groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    found = counts.where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") >= MIN_SHARE * F.col("n"))).select("feature").toArrow()
    marked = np.zeros((1 + len(PREFIXES)) * BUCKETS, dtype=bool)
    marked[np.asarray(found.column("feature"))] = True
    return marked.reshape(-1, BUCKETS)


def fit_chain(columns: np.ndarray, first: np.ndarray, tags: np.ndarray, steps: int = 40, rate: float = 0.5) -> tuple[np.ndarray, float, np.ndarray]:
    """Raise the likelihood of the tags by gradient steps scaled per weight."""
    weights, bias, moves = np.zeros(BUCKETS), -4.0, np.array([0.0, 0.0, 0.0])
    seen, seen_moves, seen_bias = np.full(BUCKETS, 1e-8), np.full(3, 1e-8), 1e-8
    joined = np.ones(len(tags), dtype=bool)
    joined[first[:-1][first[:-1] < len(tags)]] = False
    right = np.flatnonzero(joined)
    left = right - 1
    pairs = np.array([((1 - tags[left]) * tags[right]).sum(), (tags[left] * (1 - tags[right])).sum(), (tags[left] * tags[right]).sum()])
    for _ in range(steps):
        scores = weights[columns].sum(axis=1) + bias
        before, behind, odds = marginals(scores, first, moves)
        error = tags - sigmoid(odds)
        a, b = (scores + before)[left], (scores + behind)[right]
        logs = np.stack([0 * a, moves[0] + b, moves[1] + a, moves[2] + a + b])
        logs = np.exp(logs - logs.max(axis=0))
        expected = (logs / logs.sum(axis=0))[1:].sum(axis=1)
        slope = sum(np.bincount(columns[:, k], error, minlength=BUCKETS) for k in range(columns.shape[1])) - 0.01 * weights
        seen += slope**2
        weights += rate * slope / np.sqrt(seen)
        change = pairs - expected - 0.01 * moves
        seen_moves += change**2
        moves = moves + rate * 0.5 * change / np.sqrt(seen_moves)
        total = error.sum()
        seen_bias += total**2
        bias += rate * total / np.sqrt(seen_bias)
    return weights, bias, moves


def document_signals(odds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What the marginals say about each document: expected number of toxic words and their share.

    Words below ``DOUBT`` don't count, or very long clean texts would add up to a toxic one.
    """
    chance = np.where(odds > DOUBT, sigmoid(odds), 0.0)
    total = np.diff(np.append(0, np.cumsum(chance))[first])
    return np.stack([np.minimum(total, 2.0), 20 * total / np.maximum(np.diff(first), 20)], axis=1)


def fit_tagger(docs: DataFrame, labels: DataFrame, rows: int = 8000, chain_words: int = 400_000) -> Tagger:
    """Train on at most ``rows`` labelled documents.

    Words are labelled 1 if they stand in a toxic document and have a telling feature.
    The chain is trained on documents with at most ``chain_words`` words together; only
    the features of these words reach the driver, never a text. Without documents of
    both kinds, every document gets the share of toxic labels as its score.
    """
    sample = stored(sample_texts(docs, labels, rows), "toxicity-sample")
    sizes = over_words(sample, "place int, toxic double, n long", lambda part, _, first: [part.column("place"), part.column("toxic"), np.diff(first)])
    sizes = sizes.toArrow().sort_by("place")
    place, toxic, n = (np.asarray(sizes.column(c)) for c in ("place", "toxic", "n"))
    if len(np.unique(toxic)) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        return Tagger(np.zeros(BUCKETS), -20.0, np.zeros(3), np.array([0.0, 0.0, 20.0 * (share - 0.5)]))
    marked = telling_features(sample)
    fits = n <= chain_words
    fits[fits] = np.cumsum(n[fits]) <= chain_words
    chosen = sample.join(F.broadcast(sample.sparkSession.createDataFrame([(int(p),) for p in place[fits]], "place int")), "place")
    chain = over_words(chosen, "place int, columns binary", lambda part, columns, first: [
        part.column("place"), [columns[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]]).toArrow().sort_by("place")
    columns = np.frombuffer(b"".join(chain.column("columns").to_pylist()), np.int32).reshape(-1, len(marked))
    telling = marked[np.arange(len(marked)), columns].any(axis=1)
    tags = (telling & (np.repeat(toxic[fits], n[fits]) > 0)).astype(np.float64)
    weights, bias, moves = fit_chain(columns, np.append(0, np.cumsum(n[fits])), tags)

    def signals(part: pa.RecordBatch, columns: np.ndarray, first: np.ndarray) -> list:
        odds = marginals(weights[columns].sum(axis=1) + bias, first, moves)[2]
        return [part.column("place"), *document_signals(odds, first).T]

    seen = over_words(sample, "place int, total double, share double", signals).toArrow().sort_by("place")
    slope, offset = fit_logistic(np.stack([np.asarray(seen.column(c)) for c in ("total", "share")], axis=1), toxic)
    return Tagger(weights, bias, moves, np.append(slope, offset))


def spans_of(found: W.Words, hits: np.ndarray, n: int) -> list[list[dict]]:
    """Character offsets of the hit words in their texts; neighbours become one span."""
    letters = np.append(0, np.cumsum((found.data & 0xC0) != 0x80))
    out: list[list[dict]] = [[] for _ in range(n)]
    owner = np.searchsorted(found.first, hits, side="right") - 1
    last = (-1, -2)
    for word, text in zip(hits.tolist(), owner.tolist()):
        base = letters[found.text_starts[text]]
        end = int(letters[found.ends[word]] - base)
        if last == (text, word - 1):
            out[text][-1]["end"] = end
        else:
            out[text].append({"start": int(letters[found.starts[word]] - base), "end": end})
        last = (text, word)
    return out


def score_toxicity(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans`` (toxic words, character offsets) to every row.

    Only the text is used. A null or empty text gets the score of a text without
    toxic words. Columns named ``score`` or ``spans`` are replaced.
    """
    used = np.flatnonzero(tagger.weights)
    shared = docs.sparkSession.sparkContext.broadcast((used, tagger.weights[used].astype(np.float32)))
    bias, moves, document = tagger.bias, tagger.moves, tagger.document

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS)
        weights[shared.value[0]] = shared.value[1]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in rows:
            for begin, end in W.slices(batch.column(text_col)):
                n = end - begin
                found = W.find_words(batch.column(text_col).slice(begin, n), lower=True)
                scores = weights[features(found, W.word_hashes(found))].sum(axis=1) + bias
                odds = marginals(scores, found.first, moves)[2]
                score = sigmoid(document_signals(odds, found.first) @ document[:2] + document[2])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(begin, n) for c in kept), pa.array(score), pa.array(spans_of(found, np.flatnonzero(odds > 0), n), kind)],
                    names=[*kept, "score", "spans"])

    rows = docs.drop("score", "spans").withColumn(text_col, F.col(text_col).cast("string"))
    kept = rows.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{schema}, score double, spans {SPANS}")


def is_held_out(id_col: str = "doc_id"):
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs.select("doc_id", "text"), fit_tagger(docs, labels.where(~is_held_out())))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
