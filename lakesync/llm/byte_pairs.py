"""Byte-level BPE: texts to token ids and back, with a public vocabulary file.

A text is cut into pieces by the vocabulary's split pattern. The bytes of a
piece form a doubly linked list of symbols. A queue hands out the adjacent pairs
by merge rank; an entry whose symbols have changed since it was queued is
skipped. Each worker process remembers the pieces it has met, up to
``REMEMBERED``, from one task to the next.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REMEMBERED = 600_000

WHITE = "\t-\r \x85\xa0"
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
NUMBERS = "0-9²³¹¼½¾"
WIDE_WHITE = WHITE + "\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BEYOND = re.compile("[^\x00-\u024f]")
"""Texts without such characters are split with plain character ranges, which is faster."""


def split_pattern(white: str, letters: str, numbers: str) -> str:
    """Contractions, letters, numbers, other signs (each with a space before), white space."""
    return (f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{white}{letters}{numbers}]+"
            f"|[{white}]+(?![^{white}])|[{white}]+")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    from U+0100 on, in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


def load_vocabulary(path: str) -> dict:
    """Read a tokenizer file: merges by symbol ids, bytes of each id, special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters, ids = byte_letters(), spec["model"]["vocab"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = {i: t.encode() if t in special else bytes(letters[c] for c in t) for t, i in (ids | special).items()}
    return {
        "merges": {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)},
        "bytes": {b: ids[c] for c, b in letters.items()},
        "texts": texts,
        "special": special,
    }


def merge_symbols(symbols: list[int], merges: dict) -> list[int]:
    """Merge adjacent symbols, lowest rank first and leftmost among equals."""
    n = len(symbols)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    queue = [(merges[p][0], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in merges]
    heapq.heapify(queue)
    while queue:
        rank, i = heapq.heappop(queue)
        j = after[i]
        found = merges.get((symbols[i], symbols[j])) if j >= 0 and symbols[i] >= 0 else None
        if found is None or found[0] != rank:
            continue
        symbols[i], symbols[j] = found[1], -1
        after[i] = after[j]
        if after[i] >= 0:
            before[after[i]] = i
            _queue(queue, merges, symbols, i, after[i])
        if before[i] >= 0:
            _queue(queue, merges, symbols, before[i], i)
    return [s for s in symbols if s >= 0]


def _queue(queue: list, merges: dict, symbols: list[int], i: int, j: int) -> None:
    found = merges.get((symbols[i], symbols[j]))
    if found:
        heapq.heappush(queue, (found[0], i))


class Encoder(dict):
    """Token ids by piece; a piece is worked out when it is first asked for."""

    def __init__(self, vocabulary: dict) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.near = re.compile(split_pattern(WHITE, LETTERS, NUMBERS))
        self.wide = regex.compile(split_pattern(WIDE_WHITE, r"\p{L}", r"\p{N}"))
        names = sorted(vocabulary["special"], key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def __missing__(self, piece: str) -> tuple[int, ...]:
        of = self.vocabulary["bytes"]
        ids = tuple(merge_symbols([of[b] for b in piece.encode()], self.vocabulary["merges"]))
        if len(self) < REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        parts = self.special.split(text) if self.special else [text]
        out: list[int] = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.vocabulary["special"][part])
            elif part:
                pieces = (self.wide if BEYOND.search(part) else self.near).findall(part)
                out += chain.from_iterable(map(self.__getitem__, pieces))
        return out


def encode(docs: DataFrame, vocabulary: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text: the id and ``ids`` (array of int), one row per input row.

    A null or empty text has no tokens. Special tokens that a text spells out are
    encoded as such; none are added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.setdefault("encoder", None) or Encoder(shared.value)
        shared.value["encoder"] = encoder
        for batch in rows:
            found = [np.array(encoder.encode(t.as_py() or ""), dtype=np.int32) for t in batch.column("text")]
            offsets = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
            flat = np.concatenate(found) if found else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], names=["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, vocabulary: dict, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that the token ids spell; bytes that are not UTF-8 become U+FFFD.

    Null or no ids give an empty text. All other columns are kept.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary["texts"])
    fields = [f for f in tokens.schema.fields if f.name != text_col]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = shared.value.__getitem__
        for batch in rows:
            texts = [b"".join(map(spell, ids.values.to_pylist() if ids.is_valid else [])).decode("utf-8", "replace") for ids in batch.column(ids_col)]
            kept = [batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=[*(f.name for f in fields), text_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return tokens.select(*(F.col(f"`{f.name}`") for f in fields)).mapInArrow(run, f"{schema}, `{text_col}` string")


def default_vocabulary(name: str = "byte_bpe_50k.json") -> dict:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of each document and of the text decoded from them."""
    vocabulary = default_vocabulary()
    tokens = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    return decode(tokens, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
