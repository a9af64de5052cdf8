"""Proposal backfill, cast rejects and the approval model."""

import tempfile

from pyspark.sql import functions as F

from lakesync.plans import proposals
from data_paths import sf_dir

DATA = sf_dir("0.01")


def rows(df):
    return sorted(tuple("~NULL~" if v is None else v for v in r) for r in df.collect())


def test_backfill_round_trip_keeps_every_row(spark):
    out = proposals.backfill_proposals_from_csv(spark, DATA)
    direct = proposals.backfill_values(spark.read.parquet(f"{DATA}/proposal_dump.parquet"))
    assert out.columns == proposals.TARGET_COLUMNS
    assert rows(out) == rows(direct)
    dump = spark.read.parquet(f"{DATA}/proposal_dump.parquet")
    assert out.count() == dump.count()


def test_cast_rejects_are_exactly_the_blanked_values(spark):
    dump = spark.read.parquet(f"{DATA}/proposal_dump.parquet")
    rejects = {(r["id"], r["column_name"]): r["raw_value"]
               for r in proposals.proposal_cast_rejects(spark, DATA).collect()}
    raw = {r["id"]: r for r in dump.collect()}
    for (rid, col), raw_value in rejects.items():
        assert raw[rid][col] == raw_value
        assert raw_value.strip() != ""
    blank_int = 0
    for rid, r in raw.items():
        for col in ("aprovado", "score"):
            v = r[col]
            if v is not None and v.strip() != "" and not v.strip().lstrip("+-").isdigit():
                blank_int += 1
                assert (rid, col) in rejects
    assert blank_int > 0


def test_model_scores_every_proposal_with_good_held_out_auc(spark):
    model_dir = tempfile.mkdtemp(prefix="model-")
    scored = proposals.proposal_approval_model(spark, DATA, model_dir=model_dir)
    labels = proposals.model_frame(proposals.backfill_values(spark.read.parquet(f"{DATA}/proposal_dump.parquet")))
    joined = scored.join(labels.select("id", "label", "is_test"), "id").where("is_test AND label IS NOT NULL")
    pairs = [(r["p_approve"], r["label"]) for r in joined.collect()]
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert wins / (len(pos) * len(neg)) >= 0.80
    assert scored.count() == spark.read.parquet(f"{DATA}/proposal_dump.parquet").count()
    assert scored.where((F.col("p_approve") < 0) | (F.col("p_approve") > 1)).count() == 0
    again = proposals.proposal_approval_model(spark, DATA, model_dir=tempfile.mkdtemp(prefix="model-"))
    diff = scored.join(again.withColumnRenamed("p_approve", "p2"), "id").select(
        F.max(F.abs(F.col("p_approve") - F.col("p2")))).first()[0]
    assert diff <= 0.01
