"""Card numbers inside very long runs of numbers, against a plain search at every number; training matches."""

import random

from pyspark.sql import functions as F

from lakesync.llm import personal_data


def passes(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def test_every_number_of_a_long_run_is_tried(spark, table):
    rng = random.Random(4)
    digits = "".join(rng.choices("0123456789", k=20_000))  # made up for the test
    expected = [(2 * i, 2 * (i + n) - 1) for i in range(len(digits)) for n in range(13, 20) if i + n <= len(digits) and passes(digits[i : i + n])]
    docs = table([" ".join(digits), None, "", "no number", "1 2"])
    found = {r.doc_id: r.cards for r in personal_data.add_inside(docs, "cards", "card").collect()}
    assert [(s.start, s.end) for s in found[0]] == expected
    assert found[0][0].value == " ".join(digits)[expected[0][0] : expected[0][1]]
    assert not any(found[i] for i in range(1, 5))


def test_check_digits(spark):
    rng = random.Random(5)
    numbers = ["".join(rng.choices("0123456789", k=rng.randint(13, 19))) for _ in range(500)]  # made up for the test
    rows = spark.createDataFrame([(n,) for n in numbers], "digits string")
    got = rows.select("digits", personal_data.passes_luhn(rows.digits).alias("right")).collect()
    assert {r.digits: r.right for r in got} == {n: passes(n) for n in numbers}


def test_matches_of_all_documents_train_the_detector(spark):
    # Made-up numbers: every text has one phone number, and every tenth of them is too short to be one.
    docs = spark.range(6000).select(F.concat(F.lit("call +1 555 "), F.when(F.col("id") % 10 == 0, "1").otherwise("010 9999")).alias("text"))
    phones = personal_data.candidates(docs).where(F.col("f.kind") == personal_data.KINDS.index("phone"))
    counts = {r.label: r.n for r in phones.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    assert counts == {1.0: 5400, 0.0: 600}
