"""Clean a document corpus in stages; each stage reads the Parquet table that the one before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm import byte_pairs, toxicity
from lakesync.llm.decontamination import find_items
from lakesync.llm.near_duplicates import near_duplicates
from lakesync.llm.personal_data import find_personal_data, fit_detector, redact
from lakesync.llm.tables import stored
from lakesync.sources import fs


ROW = "_row"
OWN = ["doc_id", "text", "n_chars"]


def neutral(docs: DataFrame) -> DataFrame:
    """Extra columns under neutral names, so that none clashes with what an operator adds."""
    return docs.toDF(*(c if c in OWN else f"_column{i}" for i, c in enumerate(docs.columns)))


def numbered(docs: DataFrame) -> DataFrame:
    """Rows with a number each, stored with them: rows that share an id or have none are told apart by it."""
    return stored(neutral(docs).withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the tagger scores as toxic go. It learns from the labels table.

    Null and empty texts stay, and so does every clean copy of an id.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    rows = neutral(docs)
    scored = toxicity.score_toxicity(rows, toxicity.fit_tagger(rows, labels))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(*rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays: the one with the smallest id, null ids last.

    Rows are compared by their texts, also those that share an id or have none. Texts
    without words are in no group and stay.
    """
    rows = numbered(docs)
    groups = near_duplicates(rows, id_col=ROW).select(ROW, "component_id").join(rows.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW))
    stay = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return rows.join(stay, ROW, "left_semi").drop(ROW).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that hold a benchmark item go; other rows of the same id stay."""
    rows = numbered(docs)
    leaks = find_items(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=ROW).select(ROW).distinct()
    return rows.join(leaks, ROW, "left_anti").drop(ROW).toDF(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data in the texts is replaced by its kind; all documents stay."""
    rows = neutral(docs)
    masked = redact(find_personal_data(rows, fit_detector(rows)))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*rows.columns).toDF(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, with the text that they decode to."""
    vocabulary = byte_pairs.default_vocabulary()
    return byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_pairs", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fs.new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
