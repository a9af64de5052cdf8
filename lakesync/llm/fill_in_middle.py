"""Fill-in-middle examples: a text is cut in three parts and its middle is moved to the end.

A model that learns from such examples can fill a gap between given text before
and after it. The parts are marked by sentinels and exchanged inside one buffer:
two neighbouring blocks change places when each is reversed and then both together
are. The same rotations, backwards, give the exact text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.words import find_bytes, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)

LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = True


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks ``start:middle`` and ``middle:end`` in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def move_middle(text: bytes, cut: int, end: int, form: str) -> bytearray:
    """The example of a text whose middle is ``text[cut:end]``.

    ``psm`` puts prefix, suffix, middle; ``spm`` puts suffix, prefix, middle.
    """
    buffer = bytearray(text)
    buffer[end:end] = SUFFIX
    buffer[cut:cut] = MIDDLE
    buffer[0:0] = PREFIX
    middle, suffix = cut + MARK, end + 2 * MARK
    rotate(buffer, middle, suffix, len(buffer))
    if form == "spm":
        rotate(buffer, 0, middle, middle + len(buffer) - suffix)
    return buffer


def put_back(example: bytes, form: str) -> bytearray:
    """The text that ``move_middle`` was given."""
    buffer = bytearray(example)
    middle = buffer.index(MIDDLE)
    if form == "spm":
        prefix = buffer.index(PREFIX)
        rotate(buffer, 0, prefix, middle)
    suffix = buffer.index(SUFFIX)
    rotate(buffer, suffix, middle, len(buffer))
    end = suffix + len(buffer) - middle
    for at in (end, suffix, 0):
        del buffer[at : at + MARK]
    return buffer


def draws(id_col: str, seed: int) -> Column:
    """Four repeatable random numbers below 2**32 for each id, the first digits of a SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))


def binary_column(values: list[bytes | bytearray], kind: pa.DataType) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(v) for v in values])).astype(np.int32)
    return pa.Array.from_buffers(kind, len(values), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(values))])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """One example per input row: id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Texts are cut between units: runs of the letters A-Z and a-z, and single other
    characters. The cuts and the form depend on the id and the seed alone, so rows
    that share an id are cut by the same numbers. ``plain_percent`` of the texts
    stay as they are, and so do null texts (taken as empty), empty ones and those
    that contain a sentinel themselves; their lengths are null. ``spm_percent`` of
    the others start with the suffix.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text")):
                yield examples(batch.slice(a, b - a), plain_percent, spm_percent)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
                       draws(id_col, seed).alias("draws"))
    made = rows.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return made.withColumnRenamed("id", id_col)


def examples(rows: pa.RecordBatch, plain_percent: int, spm_percent: int) -> pa.RecordBatch:
    data, offsets = find_bytes(rows.column("text"))
    character = (data & 0xC0) != 0x80
    letter = LETTER[data]
    inside = np.zeros(len(data), dtype=bool)
    inside[1:] = letter[1:] & letter[:-1]
    inside[offsets[offsets < len(data)]] = False
    units = np.append(np.flatnonzero(character & ~inside), len(data))
    first = np.searchsorted(units[:-1], offsets)
    n = np.diff(first)
    chars = np.append(0, np.cumsum(character))
    h = np.asarray(rows.column("draws").flatten()).reshape(-1, 4)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1) + first[:-1, None]
    # The unit after a text's last one begins where the next text does.
    cut, end = units[cuts[:, 0]], units[cuts[:, 1]]
    raw = data.tobytes()
    forms, outputs = [], []
    for i, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        text = raw[start:stop]
        if not text or h[i, 2] % 100 >= 100 - plain_percent or PREFIX in text or SUFFIX in text or MIDDLE in text:
            forms.append("plain")
            outputs.append(text)
        else:
            forms.append("spm" if h[i, 3] % 100 < spm_percent else "psm")
            outputs.append(move_middle(text, int(cut[i]) - start, int(end[i]) - start, forms[-1]))
    plain = np.array([f == "plain" for f in forms])
    return pa.RecordBatch.from_arrays(
        [rows.column("id"), pa.array(n), pa.array(forms), pa.array(chars[cut] - chars[offsets[:-1]], mask=plain),
         pa.array(chars[end] - chars[cut], mask=plain), binary_column(outputs, pa.string())],
        names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restore(examples: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the text that each example (``form``, ``output``) was made from; all other columns are kept."""
    fields = [f for f in examples.schema.fields if f.name != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("output")):
                rows = batch.slice(a, b - a)
                outputs = rows.column("output").cast(pa.binary()).to_pylist()
                texts = [o if f == "plain" else put_back(o, f) for o, f in zip(outputs, rows.column("form").to_pylist())]
                yield pa.RecordBatch.from_arrays([*(rows.column(f.name) for f in fields), binary_column(texts, pa.string())],
                                                 names=[*(f.name for f in fields), text_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return examples.select(*(F.col(f"`{f.name}`") for f in fields)).mapInArrow(run, f"{schema}, `{text_col}` string")


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the fill-in-middle example of each document and of the text restored from it."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return restore(made).select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                                F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
