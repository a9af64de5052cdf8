"""Credit proposals dumped as pipe-delimited text: backfill into the raw layout, checks, model.

The dump arrives as text, so every column is a string. The backfill parses
date-times, canonicalises integer text, strips long text and adds lineage
constants, all as column expressions in one projection without a shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.functions.text import (
    clean_quoted_text as quoted_text,
    int_or_blank,
    normalize_datetime_text,
    strip_outer_whitespace,
    strip_truncate,
)
from lakesync.operators.frames import stamp_constants
from lakesync.plans.tables import read_table
from lakesync.sources import fs
from lakesync.sources.delimited import read_delimited, write_delimited

DUMP_COLUMNS = [
    "id", "created", "updated", "id_proposta", "id_contrato", "data", "credor", "produto", "valor_face",
    "valor_presente", "prazo", "retencao", "tac", "milestones", "id_sacado", "status", "aprovado",
    "assinatura_digital", "score", "fluxo_medio_meses", "prazo_minimo", "spread_prazo", "prazo_esperado",
    "fundo", "rating",
]
# Target column order of the raw proposals table.
TARGET_COLUMNS = [
    "created", "updated", "id_proposta", "id_contrato", "data", "credor", "produto", "valor_face",
    "valor_presente", "prazo", "retencao", "tac", "milestones", "id_sacado", "status", "aprovado",
    "assinatura_digital", "score", "fluxo_medio_meses", "prazo_minimo", "spread_prazo", "prazo_esperado",
    "id", "fundo", "rating", "sys_commit_time", "sys_file_date", "sys_file_name", "sys_operation",
    "sys_commit_timestamp", "sys_transaction_id", "id_controle_data_lake",
]
DATETIME_COLUMNS = ["created", "updated"]
INTEGER_COLUMNS = ["aprovado", "assinatura_digital", "score", "fluxo_medio_meses", "prazo_minimo",
                   "spread_prazo", "prazo_esperado", "id"]
LONG_TEXT_COLUMNS = ["milestones"]
DEFAULT_LOAD_DAY = "2024-03-01"
DEFAULT_FILE_NAME = "proposals.csv"


def backfill_values(df: DataFrame, load_day: str = DEFAULT_LOAD_DAY, file_name: str = DEFAULT_FILE_NAME) -> DataFrame:
    """The dump's rows shaped into the raw target layout (every column text)."""
    def value(c: str):
        if c in DATETIME_COLUMNS:
            return normalize_datetime_text(c).alias(c)
        if c in INTEGER_COLUMNS:
            return int_or_blank(c).alias(c)
        if c in LONG_TEXT_COLUMNS:
            return strip_truncate(c).alias(c)
        return F.col(c)

    constants = {
        "sys_commit_time": f"{load_day} 00:00:00",
        "sys_file_date": load_day,
        "sys_file_name": file_name,
        "sys_operation": "r",
        "sys_commit_timestamp": f"{load_day} 00:00:00",
        "sys_transaction_id": "1",
        "id_controle_data_lake": "1",
    }
    body = [value(c) for c in TARGET_COLUMNS if c not in constants]
    return stamp_constants(df.select(*body), constants).select(*TARGET_COLUMNS)


def backfill_proposals_from_csv(spark: SparkSession, data_dir: str, load_day: str = DEFAULT_LOAD_DAY,
                                file_name: str = DEFAULT_FILE_NAME, out_dir: str | None = None) -> DataFrame:
    """Write the dump as pipe-delimited text, read it back as strings, shape it and write the result.

    Returns the written result read back, one row per dump row.
    """
    work = out_dir or fs.new_work_dir(spark, "proposals")
    dump = read_table(spark, data_dir, "proposal_dump").select(*DUMP_COLUMNS)
    write_delimited(dump, f"{work}/dump")
    text = read_delimited(spark, f"{work}/dump", DUMP_COLUMNS)
    write_delimited(backfill_values(text, load_day, file_name), f"{work}/raw")
    return read_delimited(spark, f"{work}/raw", TARGET_COLUMNS)


def cast_rejects(df: DataFrame) -> DataFrame:
    """Every non-blank raw value that the backfill turns into '' (integers) or NULL (date-times)."""
    checks = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 (int_or_blank(c) == "").alias("rejected"))
        for c in INTEGER_COLUMNS if c != "id"
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                 normalize_datetime_text(c).isNull().alias("rejected"))
        for c in DATETIME_COLUMNS
    ]
    cells = df.select("id", F.inline(F.array(*checks)))
    blank = F.coalesce(strip_outer_whitespace("raw_value") == "", F.lit(True))
    return cells.where(F.col("rejected") & ~blank).select("id", "column_name", "raw_value")


def proposal_cast_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Proposal values the backfill's casts cannot read, written beside the backfill output."""
    work = out_dir or fs.new_work_dir(spark, "proposals")
    rejects = cast_rejects(read_table(spark, data_dir, "proposal_dump"))
    rejects.write.mode("overwrite").parquet(f"{work}/rejects")
    return spark.read.parquet(f"{work}/rejects")


def proposal_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate per product and month of creation, from the backfilled values."""
    df = backfill_values(read_table(spark, data_dir, "proposal_dump"))
    month = F.substring("created", 1, 7)
    agg = df.groupBy("produto", month.alias("month")).agg(
        F.count(F.lit(1)).alias("proposals"),
        F.count(F.when(F.col("aprovado") == "1", 1)).alias("approved"),
        F.count(F.when(F.col("aprovado") == "0", 1)).alias("rejected"),
    )
    decided = F.col("approved") + F.col("rejected")
    return agg.select(
        "produto", "month", "proposals", "approved", "rejected",
        (F.col("proposals") - decided).alias("unknown"),
        F.when(decided > 0, F.col("approved") / decided).alias("approval_rate"),
    )


def clean_quoted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposal milestones made safe for a quoted export."""
    df = read_table(spark, data_dir, "proposal_dump")
    return df.select("id", quoted_text("milestones").alias("milestones_clean"))


# ------------------------------------------------------------------ model

NUMERIC_FEATURES = ["valor_face", "valor_presente", "prazo", "retencao", "tac", "score", "fluxo_medio_meses",
                    "prazo_minimo", "spread_prazo", "prazo_esperado", "assinatura_digital"]
CATEGORICAL_FEATURES = ["produto", "credor", "fundo"]


def model_frame(df: DataFrame) -> DataFrame:
    """Label, hold-out flag and raw features of each backfilled proposal.

    Numbers that do not parse become NULL with a 0/1 indicator, so missing
    values carry information instead of dropping rows.
    """
    label = F.when(F.col("aprovado") == "1", 1.0).when(F.col("aprovado") == "0", 0.0)
    id_num = F.col("id").try_cast("bigint")
    cols = [F.col("id"), label.alias("label"), (F.pmod(id_num, F.lit(5)) == 0).alias("is_test")]
    for c in NUMERIC_FEATURES:
        v = F.trim(F.col(c)).try_cast("double")
        cols += [F.coalesce(v, F.lit(0.0)).alias(f"{c}_v"), v.isNull().cast("double").alias(f"{c}_missing")]
    for c in CATEGORICAL_FEATURES:
        cols.append(F.coalesce(F.nullif(F.lower(F.trim(F.col(c))), F.lit("")), F.lit("(missing)")).alias(f"{c}_cat"))
    return df.select(*cols)


def proposal_approval_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn approval from proposal fields and score every proposal.

    Labelled rows whose id is divisible by 5 are held out; the model (a
    gradient-boosted tree pipeline, trained on the executors) learns from the
    other labelled rows and is saved with its held-out area under the ROC curve.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    frame = model_frame(backfill_values(read_table(spark, data_dir, "proposal_dump")))
    labelled = frame.where(F.col("label").isNotNull())
    train = labelled.where(~F.col("is_test"))
    test = labelled.where(F.col("is_test"))
    indexers = [StringIndexer(inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    features = [f"{c}_v" for c in NUMERIC_FEATURES] + [f"{c}_missing" for c in NUMERIC_FEATURES] + \
        [f"{c}_oh" for c in CATEGORICAL_FEATURES]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7)
    model = Pipeline(stages=[*indexers, encoder, assembler, gbt]).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    out = model_dir or fs.new_work_dir(spark, "proposal-model")
    model.write().overwrite().save(f"{out}/model")
    fs.write_marker(spark, f"{out}/metrics.json", json.dumps({"test_auc": auc}))
    scored = model.transform(frame)
    return scored.select("id", vector_to_array("probability")[1].alias("p_approve"))


# Backfill rules in DuckDB terms: integer text canonicalised or '', and date-times
# 'yyyy-MM-dd HH:mm:ss' (fraction dropped) or NULL.
_INT_SQL = ("coalesce(CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') "
            "THEN CAST(TRY_CAST(trim({c}, ' \t\n\r') AS BIGINT) AS VARCHAR) END, '')")
_DATETIME_SQL = ("CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?$') "
                 "AND try_strptime(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL "
                 "THEN substr({c}, 1, 10) || ' ' || substr({c}, 12, 8) END")

# Milestones made safe for a quoted export.
CLEAN_QUOTED_TEXT_SQL = r"""
SELECT id, substr(replace(regexp_replace(milestones, '[\r\n\t]', ' ', 'g'), '"', ''), 1, 16380) AS milestones_clean
FROM proposal_dump
"""

# Approval counts and rate per product and month of the backfilled creation time.
PROPOSAL_APPROVAL_RATES_SQL = f"""
WITH b AS (SELECT produto, substr({_DATETIME_SQL.format(c="created")}, 1, 7) AS month,
                  {_INT_SQL.format(c="aprovado")} AS aprovado FROM proposal_dump)
SELECT produto, month, count(*) AS proposals,
       count(*) FILTER (WHERE aprovado = '1') AS approved, count(*) FILTER (WHERE aprovado = '0') AS rejected,
       count(*) - count(*) FILTER (WHERE aprovado IN ('0', '1')) AS unknown,
       CASE WHEN count(*) FILTER (WHERE aprovado IN ('0', '1')) > 0
            THEN count(*) FILTER (WHERE aprovado = '1') / count(*) FILTER (WHERE aprovado IN ('0', '1'))::DOUBLE
       END AS approval_rate
FROM b GROUP BY 1, 2
"""

# Non-blank raw values that the backfill's integer and date-time rules cannot read.
PROPOSAL_CAST_REJECTS_SQL = " UNION ALL ".join(
    [f"SELECT id, '{c}' AS column_name, {c} AS raw_value FROM proposal_dump "
     f"WHERE {c} IS NOT NULL AND trim({c}, ' \t\n\r') <> '' AND {_INT_SQL.format(c=c)} = ''"
     for c in INTEGER_COLUMNS if c != "id"]
    + [f"SELECT id, '{c}' AS column_name, {c} AS raw_value FROM proposal_dump "
       f"WHERE {c} IS NOT NULL AND trim({c}, ' \t\n\r') <> '' AND ({_DATETIME_SQL.format(c=c)}) IS NULL"
       for c in DATETIME_COLUMNS])


# The backfilled dump in the raw target layout, loaded on 2024-03-01 from proposals.csv.
BACKFILL_PROPOSALS_SQL = "SELECT " + ", ".join(
    [(_DATETIME_SQL.format(c=c) if c in DATETIME_COLUMNS
      else _INT_SQL.format(c=c) if c in INTEGER_COLUMNS
      else f"substr(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), 1, 16380)" if c in LONG_TEXT_COLUMNS
      else c) + f" AS {c}"
     for c in TARGET_COLUMNS[:25]]
    + ["'2024-03-01 00:00:00' AS sys_commit_time", "'2024-03-01' AS sys_file_date",
       "'proposals.csv' AS sys_file_name", "'r' AS sys_operation", "'2024-03-01 00:00:00' AS sys_commit_timestamp",
       "'1' AS sys_transaction_id", "'1' AS id_controle_data_lake"]) + " FROM proposal_dump"
