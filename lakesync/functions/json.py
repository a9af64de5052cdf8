"""Semi-structured text columns: JSON objects, JSON arrays and Python dict literals.

Parsing is Spark's own JSON reader (``from_json``) with every leaf read as
text, so a value of an unexpected type never fails a whole record; callers
convert the text fields they need. Only text that Spark's reader rejects and
that might be a Python dict literal (``None``, ``True``, single quotes) goes
through a vectorised pandas UDF, and that UDF receives NULL for every other
row.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.text import col_of, to_long_or_null

CORRUPT = "_corrupt_record"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "true"}


def _whole_object(c: Column, fields: list[str]) -> Column:
    """A struct of text fields; NULL unless the whole text is one well-formed JSON object.

    Spark's reader stops at the end of the first value. The text is therefore read
    as the first of two array elements, so anything that follows the object shows.
    """
    record = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    schema = T.StructType([T.StructField("items", T.ArrayType(record)), T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(F.concat(F.lit('{"items":['), c, F.lit(",null]}")), schema, _OPTIONS)
    ok = c.rlike(r"^\s*\{") & parsed[CORRUPT].isNull() & (F.size(parsed["items"]) == 2)
    return F.when(ok, F.get(parsed["items"], F.lit(0)))


def parse_object(c: str | Column, fields: list[str]) -> Column:
    """Top-level fields of a JSON object as text (objects and arrays as their JSON text).

    The result is NULL unless the whole text is one well-formed JSON object;
    single-quoted names and strings are accepted, Python literals are not.
    """
    return _whole_object(col_of(c), fields)


def is_json_object(c: str | Column) -> Column:
    """True when the whole text is one well-formed JSON object (single quotes allowed)."""
    return _whole_object(col_of(c), ["_any"]).isNotNull()


def json_integer(c: str | Column, field: str) -> Column:
    """A top-level field that is written as an integer; NULL for text, fractions and anything else."""
    return F.from_json(col_of(c), T.StructType([T.StructField(field, T.LongType())]), {"allowSingleQuotes": "true"})[field]


def _literal_to_json(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    try:
        return json.dumps(value, ensure_ascii=False)
    except (TypeError, ValueError):
        return None


def _dicts_to_json(texts: pd.Series) -> pd.Series:
    """JSON text of a Python dict literal, NULL for anything else."""
    return texts.map(_literal_to_json)


# Marked nondeterministic only so that the optimizer never copies the call
# into a pushed-down filter: each row is converted once.
python_dict_to_json = F.pandas_udf(_dicts_to_json, T.StringType()).asNondeterministic()


def json_bool(c: Column) -> Column:
    """A JSON boolean read as text ('true' / 'false') to a boolean; anything else NULL."""
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


PAYLOAD_FIELDS = ["zipcode", "zip_code_type", "city", "state", "issuer", "active", "extra"]


def with_payload_record(df: DataFrame, text: str, out: str = "rec") -> DataFrame:
    """Add ``out``: the typed address-and-issuer record of a JSON or Python-dict text column.

    zipcode and issuer.code are read as integers when they are whole numbers
    or digit strings; extra.tags as a list of strings; every absent or null
    field is NULL, and so is every field of a null parent; text that is
    neither JSON nor a dict literal gives a NULL record. Each parse is its own
    projected column, so every row is parsed once per step, not once per field.
    """
    ok, js, top, iss, ext = "_p_ok", "_p_json", "_p_top", "_p_issuer", "_p_extra"
    staged = (
        df.withColumn(ok, is_json_object(text))
        .withColumn(js, F.when(F.col(ok), F.col(text)).otherwise(python_dict_to_json(F.when(~F.col(ok), F.col(text)))))
        .withColumn(top, parse_object(js, PAYLOAD_FIELDS))
        .withColumn(iss, F.from_json(F.col(top)["issuer"], "code string, name string"))
        .withColumn(ext, F.from_json(F.col(top)["extra"], "note string, tags string"))
    )
    t, i, e = F.col(top), F.col(iss), F.col(ext)
    record = F.when(
        t.isNotNull(),
        F.struct(
            to_long_or_null(t["zipcode"]).alias("zipcode"),
            t["zip_code_type"].alias("zip_code_type"),
            t["city"].alias("city"),
            t["state"].alias("state"),
            json_bool(t["active"]).alias("active"),
            to_long_or_null(i["code"]).alias("issuer_code"),
            i["name"].alias("issuer_name"),
            e["note"].alias("extra_note"),
            F.from_json(e["tags"], "array<string>").alias("extra_tags"),
        ),
    )
    return staged.withColumn(out, record).drop(ok, js, top, iss, ext)
