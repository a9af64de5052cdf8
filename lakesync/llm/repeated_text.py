"""Remove passages that already occur earlier in a corpus, by relative Lempel-Ziv parsing.

The reference is the corpus itself, indexed in blocks by *anchors*. The anchor
of a window of words is its smallest run of ``ANCHOR`` words by hash, so equal
windows have equal anchors at equal places. Neighbouring windows with one
anchor form a segment, and a segment is looked up only in the block that holds
its anchor:

* a segment that occurs as a whole at an earlier place is a match;
* the first place of each segment is checked window by window against the other
  segments of its anchor, because a match may begin or end inside a segment.

Each document is then parsed greedily from left to right: from each word that a
match covers, the match that reaches farthest becomes the next factor. Factors
are what is removed; the words between them stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import batches as B
from lakesync.llm import words as W
from lakesync.llm.tables import stored

ANCHOR = 6
SEGMENT = "id long, start int, windows int, anchor long, content long"
FACTOR = "array<struct<start:int,length:int,source_id:long,source_start:int>>"
PARSED = f"id long, n_words long, n_removed long, factors {FACTOR}, kept_text string"


def window_segments(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor's hash."""
    size = min(ANCHOR, window)
    grams, at = W.gram_hashes(hashes, first, size)
    ranks = np.full(len(hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    ranks[at] = grams
    last = np.repeat(first[1:], np.diff(first))
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= last)
    if not len(starts):
        return starts, starts, grams[:0]
    span = len(hashes) - window + 1
    low, place = ranks[:span].copy(), np.arange(span)
    for step in range(1, window - size + 1):
        other = ranks[step : step + span]
        smaller = other < low
        low[smaller] = other[smaller]
        place[smaller] = np.flatnonzero(smaller) + step
    low, place = low[starts], place[starts]
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)))
    return starts[new], np.diff(np.append(new, len(starts))), low[new]


def segments(docs: DataFrame, window: int) -> DataFrame:
    """All segments of all documents, with a hash of their words."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids = batch.column("id")
            for begin, end in W.slices(batch.column("text")):
                found = W.find_words(batch.column("text").slice(begin, end - begin))
                hashes = W.word_hashes(found)
                start, count, anchor = window_segments(hashes, found.first, window)
                owner = np.searchsorted(found.first, start, side="right") - 1
                content = W.range_hashes(hashes, start, start + count + window - 1, W.GRAM_BASE)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner + begin)), pa.array((start - found.first[owner]).astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=["id", "start", "windows", "anchor", "content"])

    return docs.mapInArrow(run, SEGMENT)


def segment_windows(places: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The hash of every window of the given segments (id, start, windows, anchor)."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            wanted = B.column(batch, "wanted").to_pylist()
            for begin, end in W.slices(batch.column("text")):
                found = W.find_words(batch.column("text").slice(begin, end - begin))
                hashes = W.word_hashes(found)
                ids, starts, anchors, places_ = [], [], [], []
                for i in range(begin, end):
                    for w in wanted[i]:
                        at = np.arange(w["start"], w["start"] + w["windows"])
                        places_.append(at + found.first[i - begin])
                        starts.append(at)
                        anchors.append(np.full(len(at), w["anchor"], dtype=np.int64))
                        ids.append(np.full(len(at), i))
                if places_:
                    at = np.concatenate(places_)
                    inside = at + window <= len(hashes)
                    at = at[inside]
                    content = W.range_hashes(hashes, at, at + window, W.GRAM_BASE)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(np.concatenate(ids)[inside])), pa.array(np.concatenate(starts)[inside].astype(np.int32)),
                         pa.array(np.concatenate(anchors)[inside]), pa.array(content.view(np.int64))],
                        names=["id", "start", "anchor", "content"])

    wanted = places.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("wanted"))
    return docs.join(wanted, "id").select("id", "text", "wanted").mapInArrow(run, "id long, start int, anchor long, content long")


def earlier_places(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First places of each content, and the rows that have an earlier place, with it."""
    key = ["anchor", "content"]
    windows = [F.first("windows").alias("windows")] if "windows" in found.columns else []
    first = found.groupBy(*key).agg(F.min(F.struct("id", "start")).alias("source"), F.count("*").alias("n"), *windows)
    repeated = first.where("n > 1").select(*key, "source")
    return first, found.join(repeated, key).where(F.struct("id", "start") > F.col("source"))


def greedy_factors(matches: list[dict]) -> list[dict]:
    """Cover the words of all matches (start, length, source_id, source_start) from left to right.

    Matches that continue each other at the same distance from their source are
    joined first, so a long copy is one factor.
    """
    joined: dict[tuple, list[int]] = {}
    spans = []
    for m in sorted(matches, key=lambda m: m["start"]):
        way = (m["source_id"], m["source_start"] - m["start"])
        end = m["start"] + m["length"]
        if way in joined and m["start"] <= joined[way][1]:
            joined[way][1] = max(joined[way][1], end)
        else:
            joined[way] = span = [m["start"], end, *way]
            spans.append(span)
    factors, at, best = [], -1, None
    for span in [*spans, None]:
        while best and (span is None or span[0] > at) and best[1] > at:
            factors.append({"start": at, "length": best[1] - at, "source_id": best[2], "source_start": at + best[3]})
            at, best = best[1], None
        if span and span[1] > at:
            at = max(at, span[0])
            best = span if best is None or span[1] > best[1] else best
    return factors


def parse(docs: DataFrame, matches: DataFrame) -> DataFrame:
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, found in zip(batch.column("text"), batch.column("matches").to_pylist()):
                words = (text.as_py() or "").encode().split()
                factors = greedy_factors(found or [])
                kept, at, removed = [], 0, 0
                for f in factors:
                    kept += words[at : f["start"]]
                    at = f["start"] + f["length"]
                    removed += len(words[f["start"] : at])
                kept += words[at:]
                out.append((len(words), removed, factors, b" ".join(kept).decode()))
            n, removed, factors, kept = zip(*out) if out else ([], [], [], [])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(factors, kind), pa.array(kept, pa.string())],
                names=["id", "n_words", "n_removed", "factors", "kept_text"])

    found = matches.groupBy("id").agg(F.collect_list(F.struct("start", "length", "source_id", "source_start")).alias("matches"))
    known = docs.where("id is not null").join(found, "id", "left").select("id", "text", "matches")
    nameless = docs.where("id is null").select("id", "text", F.lit(None).cast(found.schema["matches"].dataType).alias("matches"))
    return known.union(nameless).mapInArrow(run, PARSED)


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a run of ``window`` words that also begins at an earlier place.

    Earlier means a smaller id, or the same id and an earlier word. Returns one row
    per input row: the id, ``n_words``, ``n_removed``, ``factors`` (the removed runs
    with the place they were copied from, counted in words) and ``kept_text`` (the
    other words joined by single spaces). Words are split at ASCII white space. A
    null or empty text has no words and an empty ``kept_text``. Rows with a null id
    are returned whole and are no source for others. Rows that share an id are read
    as versions of one document: a place removed in one is removed in all.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    every = segments(docs.where("id is not null"), window)
    common = every.groupBy("anchor").count().where("count > 1").select("anchor")
    found = stored(every.join(common, "anchor"), "segments")
    first, copies = earlier_places(found)
    mixed = first.groupBy("anchor").count().where("count > 1").select("anchor")
    bounds = first.join(mixed, "anchor").select("source.id", "source.start", "windows", "anchor")
    _, edges = earlier_places(stored(segment_windows(bounds, docs, window), "windows"))
    place = ["source.id as source_id", "source.start as source_start"]
    matches = copies.selectExpr("id", "start", f"windows + {window - 1} as length", *place).union(
        edges.selectExpr("id", "start", f"{window} as length", *place))
    return parse(docs, matches).withColumnRenamed("id", id_col)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words seen earlier are gone."""
    docs = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "factors")
