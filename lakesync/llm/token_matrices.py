"""Byte-level BPE for whole batches of texts: token ids and back, with a public rank file.

All pieces of a batch of texts are found at once from the classes of its
characters. Equal pieces are encoded once. Pieces of similar length are the rows of
a padded matrix of token ids; in every round each row joins its leftmost pair of
lowest rank, and the row closes up by one place. The id that a pair becomes is its
rank, read from a hash table. Token ids are kept as little-endian unsigned 32-bit
integers, the usual form of token files.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.words import CHUNK_BYTES, find_bytes, mix, slices

OTHER, LETTER, NUMBER, WHITE = range(4)
CLASSES = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", WHITE: r"\p{White_Space}+"}
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
"""What follows an apostrophe in a contraction."""

NONE = np.int32(2**31 - 1)
EMPTY = np.uint64(2**64 - 1)
PAD = 255
"""A byte that no UTF-8 text holds."""
LONGEST_ROW = 64
"""Longer pieces are encoded one by one, all places of a pair at a time."""
DECODED = 1 << 18
"""So many tokens are spelled at once, which bounds the memory of a worker."""


class Pairs(NamedTuple):
    """A hash table from pairs of token ids to the id that each becomes. A pair whose slot is taken is in the next free one."""

    keys: np.ndarray
    ids: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair becomes, NONE where it isn't joined."""
        wanted = join_ids(left, right).ravel()
        found = np.full(len(wanted), NONE)
        open_, slot = np.arange(len(wanted)), mix(wanted) & np.uint64(len(self.keys) - 1)
        while len(open_):
            held = self.keys[slot]
            hit = held == wanted[open_]
            found[open_[hit]] = self.ids[slot[hit]]
            on = ~hit & (held != EMPTY)
            open_, slot = open_[on], (slot[on] + np.uint64(1)) & np.uint64(len(self.keys) - 1)
        return found.reshape(left.shape)


def join_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))


def hash_pairs(left: np.ndarray, right: np.ndarray, ids: np.ndarray) -> Pairs:
    size = 1 << (4 * len(ids) + 1).bit_length()
    table = Pairs(np.full(size, EMPTY), np.full(size, NONE))
    keys = join_ids(left, right)
    slot = mix(keys) & np.uint64(size - 1)
    while len(keys):
        free = np.flatnonzero(table.keys[slot] == EMPTY)
        _, one = np.unique(slot[free], return_index=True)
        placed = free[one]
        table.keys[slot[placed]], table.ids[slot[placed]] = keys[placed], ids[placed]
        rest = np.ones(len(keys), dtype=bool)
        rest[placed] = False
        keys, ids, slot = keys[rest], ids[rest], (slot[rest] + np.uint64(1)) & np.uint64(size - 1)
    return table


class Vocabulary(NamedTuple):
    """A rank file as arrays; ``spelled[begins[i]:begins[i + 1]]`` are the bytes of token i."""

    of_byte: np.ndarray
    pairs: Pairs
    spelled: np.ndarray
    begins: np.ndarray
    unjoined: dict[bytes, int]
    classes: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: on each line a token in Base64 and its rank, which is also its id."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    joins = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    left, right, ids = np.array(joins, dtype=np.int32).reshape(-1, 3).T
    of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
    of_byte[PAD] = -1
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    made = Vocabulary(of_byte, hash_pairs(left, right, ids), np.frombuffer(b"".join(tokens), np.uint8),
                      np.append(0, np.cumsum([len(t) for t in tokens])), {}, character_classes())
    whole = np.array([i for i, t in enumerate(tokens) if t and PAD not in t])
    counts, _ = encode_pieces(made.spelled, made.begins[whole], made.begins[whole + 1], made)
    return made._replace(unjoined={tokens[i]: int(i) for i in whole[counts > 1]})


def character_classes() -> np.ndarray:
    """OTHER, LETTER, NUMBER or WHITE for each code point."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for name, pattern in CLASSES.items():
        for run in regex.finditer(pattern, every):
            classes[run.start() : run.end()] = name
    return classes


def find_pieces(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where each piece of the texts begins, in bytes.

    A piece is a contraction, or a run of letters, numbers or other signs with the
    space before it, or white space. The last character of white space before a
    word is a piece of its own unless it is a space, which goes to the word.
    """
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(points)
    kind = classes[points]
    edge = np.zeros(n + 3, dtype=bool)
    edge[np.searchsorted(at, offsets)] = True
    edge[n:] = True
    begins = edge.copy()
    begins[1:n] |= kind[1:] != kind[:-1]
    white = kind == WHITE
    after = 1 + np.flatnonzero(white[:-1] & ~white[1:] & ~edge[1:n])
    begins[after - 1] = True
    begins[after[points[after - 1] == ord(" ")]] = False
    quote = np.flatnonzero((points == ord("'")) & begins[:n])
    ahead = np.append(points, [0, 0, 0])
    for ending in ENDINGS:
        fits = np.ones(len(quote), dtype=bool)
        for i, letter in enumerate(ending, 1):
            fits &= (ahead[quote + i] == ord(letter)) & ~edge[quote + i]
        begins[quote[fits] + 1] = False
        begins[quote[fits] + 1 + len(ending)] = True
    return at[begins[:n]]


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes ``first[i], first[i] + 1, ...``, ``counts[i]`` of them for each i."""
    ends = np.cumsum(counts)
    return np.repeat(first - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def encode_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each piece has, and all token ids in the order of the pieces."""
    lengths = ends - starts
    counts, first = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
    found: list[np.ndarray] = []
    size = shortest = 0
    width = 8
    while shortest < LONGEST_ROW:
        chosen = np.flatnonzero((lengths > shortest) & (lengths <= width))
        if len(chosen):
            letters, same = distinct_rows(padded(data, starts[chosen], lengths[chosen], width))
            n, ids = merge_rows(vocabulary.of_byte[letters], vocabulary.pairs)
            counts[chosen], first[chosen] = n[same], (size + np.cumsum(n) - n)[same]
            found.append(ids)
            size += len(ids)
        shortest, width = width, 2 * width
    for i in np.flatnonzero(lengths > LONGEST_ROW):
        found.append(merge_long(vocabulary.of_byte[data[starts[i] : ends[i]]], vocabulary.pairs))
        counts[i], first[i] = len(found[-1]), size
        size += len(found[-1])
    if vocabulary.unjoined:
        for i in np.flatnonzero((counts > 1) & (lengths <= max(map(len, vocabulary.unjoined)))):
            whole = vocabulary.unjoined.get(data[starts[i] : ends[i]].tobytes())
            if whole is not None:
                found.append(np.array([whole], dtype=np.int32))
                counts[i], first[i] = 1, size
                size += 1
    return counts, np.concatenate([*found, np.zeros(0, np.int32)])[spread(first, counts)]


def padded(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """A row of ``width`` bytes for each piece."""
    room = np.append(data, np.zeros(width, np.uint8))
    rows = np.lib.stride_tricks.sliding_window_view(room, width)[starts]
    rows[np.arange(width) >= lengths[:, None]] = PAD
    return rows


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a byte matrix, and which of them each row is."""
    parts = np.ascontiguousarray(rows).view(np.uint64)
    _, one, same = np.unique(parts[:, 0], return_index=True, return_inverse=True)
    for part in parts.T[1:]:
        _, more = np.unique(part, return_inverse=True)
        _, one, same = np.unique(join_ids(same, more), return_index=True, return_inverse=True)
    return rows[one], same


def merge_rows(symbols: np.ndarray, pairs: Pairs) -> tuple[np.ndarray, np.ndarray]:
    """Join pairs in every row until none is left: the number of tokens of each row, and all ids in row order."""
    counts = np.zeros(len(symbols), dtype=np.int64)
    rows = np.arange(len(symbols))
    ended: list[tuple[np.ndarray, np.ndarray]] = []
    joined = pairs.find(symbols[:, :-1], symbols[:, 1:])
    while len(rows):
        width = symbols.shape[1]
        if width > 1:
            at = joined.argmin(axis=1)
            new = joined[np.arange(len(rows)), at]
            done = new == NONE
        else:
            done = np.ones(len(rows), dtype=bool)
        if done.any():
            real = symbols[done] >= 0
            counts[rows[done]] = real.sum(axis=1)
            ended.append((rows[done], symbols[done][real]))
            if done.all():
                break
            rows, symbols, joined, at, new = rows[~done], symbols[~done], joined[~done], at[~done], new[~done]
        line = np.arange(len(rows))
        symbols[line, at] = new
        symbols = without(symbols, at + 1)
        joined = without(joined, at)
        left, right = line[at > 0], line[at < width - 2]
        joined[left, at[left] - 1] = pairs.find(symbols[left, at[left] - 1], new[left])
        joined[right, at[right]] = pairs.find(new[right], symbols[right, at[right] + 1])
    out = np.zeros(counts.sum(), dtype=np.int32)
    begins = np.cumsum(counts) - counts
    for which, ids in ended:
        out[spread(begins[which], counts[which])] = ids
    return counts, out


def without(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A matrix without one element of each row."""
    keep = np.ones(rows.shape, dtype=bool)
    keep[np.arange(len(rows)), at] = False
    return rows[keep].reshape(len(rows), rows.shape[1] - 1)


def merge_long(symbols: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Join the pairs of one long piece.

    All places of the lowest pair are joined in one go, which gives what joining them
    one after the other would, unless a joined token makes a still lower pair with a
    neighbour. Then only the first place is joined.
    """
    joined = pairs.find(symbols[:-1], symbols[1:])
    while len(joined) and (lowest := joined.min()) != NONE:
        at = np.flatnonzero(joined == lowest)
        run = np.cumsum(np.append(True, np.diff(at) > 1))
        at = at[(at - at[np.searchsorted(run, run)]) % 2 == 0]
        if len(at) > 1:
            ahead = np.append(symbols, -1)[at + 2]
            behind = np.where(np.append(-9, at[:-1]) + 2 == at, lowest, symbols[at - 1])
            behind[0] = symbols[at[0] - 1] if at[0] else -1
            merged = np.full(len(at), lowest)
            if min(pairs.find(merged, ahead).min(), pairs.find(behind, merged).min()) < lowest:
                at = at[:1]
        symbols[at] = lowest
        symbols = np.delete(symbols, at + 1)
        joined = np.delete(joined, np.minimum(at, len(joined) - 1))
        at = at - np.arange(len(at))
        for i in (at[at > 0] - 1, at[at < len(joined)]):
            joined[i] = pairs.find(symbols[i], symbols[i + 1])
    return symbols


def safe_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``offsets`` with more cuts in very long texts, each where white space begins: no piece reaches over it."""
    extra = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        at = start + CHUNK_BYTES
        while at < end:
            white = np.isin(data[at - 1 : min(at + CHUNK_BYTES, end)], np.frombuffer(b" \n", np.uint8))
            found = np.flatnonzero(white[1:] & ~white[:-1] & (data[at - 1 : at + len(white) - 2] < 128) & (data[at - 1 : at + len(white) - 2] > 32))
            if len(found):
                extra.append(at + found[0])
            at = (extra[-1] if len(found) else at) + CHUNK_BYTES
    return np.sort(np.append(offsets, extra)).astype(np.int64) if extra else offsets


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each text has, and the ids of all."""
    data, offsets = find_bytes(texts)
    cuts = safe_cuts(data, offsets)
    ids, totals = [np.zeros(0, np.int32)], np.zeros(len(cuts), dtype=np.int64)
    begin = 0
    while begin < len(cuts) - 1:
        end = max(int(np.searchsorted(cuts, cuts[begin] + CHUNK_BYTES, side="right")) - 1, begin + 1)
        part, edges = data[cuts[begin] : cuts[end]], cuts[begin : end + 1] - cuts[begin]
        starts = find_pieces(part, edges, vocabulary.classes)
        counts, found = encode_pieces(part, starts, np.append(starts[1:], len(part)), vocabulary)
        upto = np.append(0, np.cumsum(counts))
        totals[begin + 1 : end + 1] = totals[begin] + upto[np.searchsorted(starts, edges[1:])]
        ids.append(found)
        begin = end
    return np.diff(totals[np.searchsorted(cuts, offsets, side="right") - 1]), np.concatenate(ids)


def spell(ids: np.ndarray, offsets: np.ndarray, spelled: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens, and how many of them belong to each text."""
    lengths = begins[ids + 1] - begins[ids]
    upto = np.append(0, np.cumsum(lengths))
    parts = [spelled[spread(begins[ids[i : i + DECODED]], lengths[i : i + DECODED])] for i in range(0, len(ids), DECODED)]
    return np.concatenate([*parts, np.zeros(0, np.uint8)]), np.diff(upto[offsets])


def packed(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A column of byte strings that lie one after the other in ``values``."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each text: id, ``n_tokens`` and ``tokens`` (binary, 4 bytes for each id), one row per input row.

    A null or empty text has no tokens. Special tokens are neither added nor
    recognised. Bytes that are not UTF-8 are read as U+FFFD.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                rows = batch.slice(a, b - a)
                counts, ids = encode_texts(rows.column("text"), shared.value)
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(counts), packed(ids.astype("<u4"), 4 * counts)],
                                                 names=["id", "n_tokens", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.make_valid_utf8(F.col(f"`{text_col}`").cast("string")).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, tokens binary").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, vocabulary: Vocabulary, tokens_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids spell; no or null tokens give none. All other columns are kept."""
    shared = tokens.sparkSession.sparkContext.broadcast((vocabulary.spelled, vocabulary.begins))
    fields = [f for f in tokens.schema.fields if f.name != bytes_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled, begins = shared.value
        for batch in batches:
            for a, b in slices(batch.column(tokens_col)):
                rows = batch.slice(a, b - a)
                data, offsets = find_bytes(rows.column(tokens_col))
                values, lengths = spell(data.view("<u4"), offsets // 4, spelled, begins)
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in fields), packed(values, lengths)],
                                                 names=[*(f.name for f in fields), bytes_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return tokens.select(*(F.col(f"`{f.name}`") for f in fields)).mapInArrow(run, f"{schema}, `{bytes_col}` binary")


def default_vocabulary(name: str = "byte_bpe_50k.tiktoken") -> Vocabulary:
    """A rank file of the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of each document and of the bytes decoded from them."""
    vocabulary = default_vocabulary()
    tokens = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
    return decode(tokens, vocabulary).select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
