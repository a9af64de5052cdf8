"""Payload parsing against independent plain-Python parsers over the whole payload table."""

import ast
import io
import json
import math
import re
import tokenize

import pytest
from pyspark.sql import functions as F

from lakesync.functions.json import is_json_object, json_integer, parse_object, with_payload_record
from data_paths import sf_dir

JSON_NAMES = {"true": "True", "false": "False", "null": "None"}


def strict_or_single_quoted(text):
    """A JSON object (single quotes allowed), or None; Python literals are rejected."""
    if text is None:
        return None
    try:
        v = json.loads(text)
        return v if isinstance(v, dict) else None
    except ValueError:
        pass
    try:
        tokens = list(tokenize.generate_tokens(io.StringIO(text).readline))
    except (tokenize.TokenError, SyntaxError, IndentationError):
        return None
    out = []
    for tok in tokens:
        if tok.type == tokenize.NAME:
            if tok.string not in JSON_NAMES:
                return None
            out.append((tok.type, JSON_NAMES[tok.string]))
        else:
            out.append((tok.type, tok.string))
    try:
        v = ast.literal_eval(tokenize.untokenize(out))
    except (ValueError, SyntaxError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def json_or_python(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
        return v if isinstance(v, dict) else None
    except ValueError:
        pass
    try:
        v = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def as_long(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def issuer_of(d):
    i = d.get("issuer") if d else None
    return i if isinstance(i, dict) else {}


@pytest.fixture(scope="module")
def table(spark):
    return [r.asDict() for r in spark.read.parquet(f"{sf_dir('0.01')}/asset_payloads.parquet").collect()]


def by_id(df):
    return {r["payload_id"]: r.asDict() for r in df.collect()}


def null_safe(t):
    return tuple((x is None, x if x is not None else 0) for x in t)


def test_only_whole_objects_count(spark):
    texts = ['{"city": "a"}', " {'city': 'a'} ", '{"city": "a"} junk', '{"city": "a"}, {"city": "b"}', '{"city": "a"}] x', '{"city": "a"',
             '[{"city": "a"}]', "null", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = dict(df.select("i", parse_object("t", ["city"])["city"]).collect())
    assert [got[i] for i in range(len(texts))] == ["a", "a"] + [None] * 8
    assert [r[0] for r in df.orderBy("i").select(is_json_object("t")).collect()] == [True, True] + [False] * 8


def test_integer_field_is_not_read_from_text(spark):
    df = spark.createDataFrame([('{"z": 12}',), ('{"z": "12"}',), ('{"z": 1.5}',), ("{'z': 7}",)], "t string")
    assert [r[0] for r in df.select(json_integer("t", "z")).collect()] == [12, None, None, 7]


def test_only_digits_are_read_as_zip_codes(spark):
    texts = ["01310", " 1310", "1310 ", "+1310", "-1310", "1310\\n", "", "13a"]
    rows = [(i, f'{{"zipcode": "{t}"}}') for i, t in enumerate(texts)] + [(8, '{"zipcode": 1310}')]
    df = with_payload_record(spark.createDataFrame(rows, "id int, payload string"), "payload")
    assert {r.id: r.zip for r in df.select("id", F.col("rec.zipcode").alias("zip")).collect()} == {0: 1310, 8: 1310} | dict.fromkeys(range(1, 8))
