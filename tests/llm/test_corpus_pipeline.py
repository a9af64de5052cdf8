"""All stages of the corpus pipeline over a small made-up corpus with odd rows."""

import random

import corpus_pipeline

from .conftest import ODD

WORDS = [a + b + c for a in ("ba", "do", "fi", "gu") for b in ("ra", "se", "ti", "vo") for c in ("m", "n", "lk", "st")]


def test_each_stage_takes_effect_and_clean_texts_stay(spark, tmp_path):
    rng = random.Random(6)
    clean = [" ".join(rng.choices(WORDS, k=60)) for _ in range(150)]
    toxic = [" ".join([*rng.choices(WORDS, k=30), "éblorgh", "éblorgh", *rng.choices(WORDS, k=30)]) for _ in range(50)]
    item = " ".join(rng.choices(WORDS, k=40))
    special = [clean[0] + " end", f"{clean[1]} {item} {clean[2]}", "write to jo.doe@mail.example.com about " + clean[3][:80]]
    texts = [*clean, *toxic, *special, *ODD]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)] + [(None, "a row without an id", None, None, None), (5, clean[5], "en", "web", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 150)) for i in range(200)] + [(6, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: found.get(i) for i in range(150)} == dict(enumerate(clean))
    assert not set(found) & set(range(150, 200))  # toxic
    assert 200 not in found and 201 not in found  # a near copy, a benchmark item
    assert "jo.doe" not in found[202] and found[202].endswith(clean[3][:80])
    assert found[None] == "a row without an id"


def stage_input(spark, rows):
    """Documents with extra columns that are named like an operator's own."""
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, score string, component_id int, _row string")


def test_copies_are_told_apart_without_ids(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(rng.choices(WORDS, k=80)) for _ in range(3))
    extra = ("s", "x", 7, "r")
    rows = [(9, a, *extra), (4, a, *extra), (4, a + " end", *extra), (4, b, *extra), (None, b, *extra), (None, c, *extra), (None, c, *extra),
            (5, None, *extra), (5, None, *extra), (6, "", *extra)]
    docs = stage_input(spark, rows)
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert out.schema == docs.schema
    got = sorted((str(r.doc_id), (r.text or "").removesuffix(" end")) for r in out.collect())
    assert got == sorted([("4", a), ("4", b), ("None", c), ("5", ""), ("5", ""), ("6", "")])


def test_only_the_row_with_the_benchmark_item_goes(spark, tmp_path):
    rng = random.Random(9)
    item, clean, other = (" ".join(rng.choices(WORDS, k=40)) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    extra = ("s", "x", 7, "r")
    docs = stage_input(spark, [(1, clean, *extra), (1, f"{other} {item}", *extra), (None, item, *extra), (None, other, *extra), (2, None, *extra)])
    out = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(str, out.collect())) == sorted(map(str, docs.where(~docs.text.contains(item) | docs.text.isNull()).collect()))


def test_masking_keeps_columns_of_any_name(spark):
    docs = stage_input(spark, [(1, "write to jo.doe@mail.example.com now", "s", "x", 7, "r"), (None, None, None, None, None, None)])
    out = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()}
    assert out[1] == (1, "write to [email] now", "s", "x", 7, "r") and out[None] == (None,) * 6
