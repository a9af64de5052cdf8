"""Source-database catalog to table contracts.

The catalog is four relations: objects (tables and views), their columns,
the type names, and index membership. Everything here runs over the whole
catalog at once as joins and aggregations; nothing is fetched per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Source type name renamed when a contract is generated.
TYPE_RENAMES = {"bit": "int"}


def join_column_types(columns: DataFrame, types: DataFrame) -> DataFrame:
    """Columns with their type name; columns whose type is unknown are dropped.

    The type table is a small dimension, so the planner broadcasts it when
    its size estimate is under the broadcast limit.
    """
    t = types.select("user_type_id", F.col("name").alias("type_name"))
    return columns.join(t, "user_type_id")


def key_columns(index_columns: DataFrame, indexes: DataFrame) -> DataFrame:
    """Distinct (object_id, column_id) that belong to a primary-key index."""
    pk = indexes.where(F.col("is_primary_key")).select("object_id", "index_id")
    return index_columns.join(pk, ["object_id", "index_id"]).select("object_id", "column_id").distinct()


def flag_keys(columns: DataFrame, keys: DataFrame) -> DataFrame:
    """Columns with ``primary_key``: true when in any primary-key index, else false.

    A column in several indexes gives one row, and key wins over non-key,
    because the key side is distinct per column before the join.
    """
    k = keys.withColumn("_pk", F.lit(True))
    out = columns.join(k, ["object_id", "column_id"], "left")
    return out.withColumn("primary_key", F.coalesce(F.col("_pk"), F.lit(False))).drop("_pk")


def contract_columns(objects: DataFrame, columns: DataFrame, types: DataFrame, index_columns: DataFrame,
                     indexes: DataFrame) -> DataFrame:
    """One row per kept (object, column): names, contract type, key flag and 1-based ordinal."""
    cols = columns.dropDuplicates(["object_id", "column_id"])
    typed = join_column_types(cols, types)
    flagged = flag_keys(typed, key_columns(index_columns.dropDuplicates(), indexes.dropDuplicates()))
    data_type = F.col("type_name")
    for src, dst in TYPE_RENAMES.items():
        data_type = F.when(F.lower(F.col("type_name")) == src, F.lit(dst)).otherwise(data_type)
    obj = objects.select("object_id", "schema_name", "table_name")
    joined = flagged.join(obj, "object_id")
    ordinal = F.row_number().over(Window.partitionBy("object_id").orderBy("column_id"))
    return joined.select(
        "object_id",
        "schema_name",
        "table_name",
        F.concat(F.lower("schema_name"), F.lit("/"), F.lower("table_name"), F.lit(".json")).alias("contract_file"),
        ordinal.cast("int").alias("ordinal"),
        F.col("name").alias("column_name"),
        data_type.alias("data_type"),
        F.col("primary_key"),
    )


def extract_query(alias: str | Column = "t", ends: str = "", hint: str = "") -> Column:
    """The query that reads a table's kept columns (``cols``) in full; ``ends`` stands before and after it."""
    alias = F.lit(alias) if isinstance(alias, str) else alias
    names = F.transform("cols", lambda c: F.concat(alias, F.lit("."), c["column_name"]))
    return F.concat(F.lit(f"{ends}select "), F.array_join(names, ", "), F.lit(" from "), F.col("schema_name"),
                    F.lit("."), F.col("table_name"), F.lit(" "), alias, F.lit(f"{hint}{ends}"))


def contract_documents(rows: DataFrame, query: Column | None = None) -> DataFrame:
    """One contract document (JSON text) per object from its kept columns.

    ``rows`` may name the ``alias`` of each table ('t' otherwise), and ``query`` its
    full-extract query. Columns are gathered per table, so a group holds one table's
    width of entries (bounded by the source database's column limit), never table data.
    """
    if "alias" not in rows.columns:
        rows = rows.withColumn("alias", F.lit("t"))
    entry = F.struct(
        F.col("ordinal"),
        F.col("table_name").alias("table_name"),
        F.col("column_name").alias("column_name"),
        F.col("data_type").alias("data_type"),
        F.col("primary_key").alias("primary_key"),
        F.lit(False).alias("row_num"),
        F.lit(False).alias("column_where"),
        F.col("alias"),
        F.lit(False).alias("column_operation"),
    )
    grouped = rows.groupBy("object_id", "schema_name", "table_name", "contract_file", "alias").agg(
        F.sort_array(F.collect_list(entry)).alias("cols"))
    grouped = grouped.withColumn("query_full", extract_query() if query is None else query)
    body = F.struct(
        F.col("table_name").alias("table"),
        F.col("query_full"),
        F.lit("").alias("query_delta"),
        F.transform("cols", lambda c: c.dropFields("ordinal")).alias("columns"),
    )
    return grouped.select("object_id", "contract_file", "query_full", F.size("cols").cast("long").alias("columns"), F.to_json(body).alias("body"))


def own_files(documents: DataFrame) -> DataFrame:
    """``documents`` with a file for each: where tables share a ``contract_file``, the object id is added to its name."""
    tables = F.count(F.lit(1)).over(Window.partitionBy("contract_file"))
    named = F.concat(F.regexp_replace("contract_file", r"\.json$", ""), F.lit("-"), F.col("object_id").cast("string"), F.lit(".json"))
    return documents.withColumn("contract_file", F.when(tables > 1, named).otherwise(F.col("contract_file")))
