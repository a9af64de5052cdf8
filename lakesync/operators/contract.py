"""Table contracts: which columns a table has, their source types and keys.

A contract document is JSON in one of two shapes: an object with the column
list under ``columns`` (plus ``table``, ``query_full`` and friends), or a bare
list of columns. Each column carries ``column_name``, ``data_type`` and
``primary_key``. Contracts drive the casts of the trusted zone and the key of
the merge.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.functions.text import clean_string, clean_text, empty_to_null

CONTRACT_COLUMN_TYPE = "array<struct<column_name:string,data_type:string,primary_key:boolean>>"

# Lineage columns every trusted table carries after its contract columns.
SYSTEM_COLUMNS = ["sys_commit_time", "sys_file_date", "sys_file_name", "sys_operation", "sys_commit_timestamp"]

# Source type names (lower case, without length or precision) and their Spark types.
INT_TYPES = ("int", "integer", "smallint", "tinyint", "bit")
LONG_TYPES = ("bigint", "serial", "bigserial", "smallserial")
FRACTIONAL_TYPES = ("numeric", "decimal", "double", "float", "real", "money", "smallmoney", "currency")
TEXT_TYPES = ("text", "ntext")


@dataclass(frozen=True)
class ContractColumn:
    name: str
    data_type: str
    primary_key: bool = False


@dataclass(frozen=True)
class Contract:
    table: str | None
    columns: tuple[ContractColumn, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def keys(self) -> list[str]:
        return [c.name for c in self.columns if c.primary_key]

    @property
    def target_columns(self) -> list[str]:
        return self.names + SYSTEM_COLUMNS


def parse_contract_docs(docs: DataFrame, body: str = "body", path: str = "path") -> DataFrame:
    """Parse contract documents of either shape, one output row per document.

    Columns: path, table_name, shape ('object', 'list' or NULL when malformed)
    and columns (the column list, NULL when malformed).
    """
    v = F.try_parse_json(F.col(body))
    kind = F.schema_of_variant(v)
    as_object = F.try_variant_get(v, "$.columns", CONTRACT_COLUMN_TYPE)
    as_list = F.try_variant_get(v, "$", CONTRACT_COLUMN_TYPE)
    shape = (
        F.when(kind.startswith("OBJECT") & as_object.isNotNull(), F.lit("object"))
        .when(kind.startswith("ARRAY") & as_list.isNotNull(), F.lit("list"))
    )
    file_stem = F.regexp_replace(F.element_at(F.split(F.col(path), "/"), -1), r"\.json$", "")
    table = F.coalesce(F.try_variant_get(v, "$.table", "string"), file_stem)
    return docs.select(
        F.col(path).alias("path"),
        F.when(shape.isNotNull(), table).alias("table_name"),
        shape.alias("shape"),
        F.when(shape == "object", as_object).when(shape == "list", as_list).alias("columns"),
    )


def load_contract(docs: DataFrame, contract_path: str) -> Contract:
    """Read one contract document into a driver-side Contract.

    Only the named document's column list reaches the driver: it is a schema
    (tens to hundreds of entries), not table data.
    """
    parsed = parse_contract_docs(docs.where(F.col("path") == contract_path))
    rows = (
        parsed.select("table_name", F.posexplode_outer("columns").alias("pos", "c"))
        .select("table_name", "pos", "c.column_name", "c.data_type", "c.primary_key")
        .collect()
    )
    if not rows:
        raise ValueError(f"contract {contract_path!r} not found or malformed")
    table = rows[0]["table_name"]
    cols = tuple(
        ContractColumn(r["column_name"], r["data_type"] or "", bool(r["primary_key"]))
        for r in sorted(rows, key=lambda r: (r["pos"] is None, r["pos"]))
        if r["column_name"] is not None
    )
    return Contract(table, cols)


def base_type(data_type: str) -> str:
    return (data_type or "").strip().lower().split("(")[0].strip()


def spark_type_for(col: ContractColumn) -> T.DataType:
    """The Spark type a contract column takes in the trusted zone."""
    name = base_type(col.data_type)
    if "sys_commit_time" in col.name.lower():
        return T.TimestampType()
    if name in INT_TYPES:
        return T.IntegerType()
    if name in LONG_TYPES:
        return T.LongType()
    if name in FRACTIONAL_TYPES:
        spec = (col.data_type or "").lower().replace(" ", "")
        if name in ("decimal", "numeric") and "(" in spec:
            precision, scale = spec[spec.index("(") + 1 : spec.index(")")].split(",")
            return T.DecimalType(int(precision), int(scale))
        return T.DoubleType()
    return T.StringType()


def cast_column(c: Column, col: ContractColumn, source_type: T.DataType | None = None) -> Column:
    """Cast and clean one column as its contract type says.

    Blank text becomes NULL before the cast and again after cleaning, and a
    value that does not convert becomes NULL rather than failing the job.
    """
    if isinstance(source_type, T.StringType):
        c = empty_to_null(c)
    target = spark_type_for(col)
    if not isinstance(target, T.StringType):
        return c.try_cast(target)
    if base_type(col.data_type) in TEXT_TYPES:
        return empty_to_null(clean_text(c))
    return empty_to_null(clean_string(c))


def cast_by_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Cast and clean every contract column in one projection.

    Columns are matched without regard to case; other columns pass through.
    """
    wanted = {c.name.lower(): c for c in contract.columns}
    out = []
    for f in df.schema.fields:
        cc = wanted.get(f.name.lower())
        if cc is None:
            out.append(F.col(f"`{f.name}`"))
        else:
            out.append(cast_column(F.col(f"`{f.name}`"), cc, f.dataType).alias(cc.name))
    return df.select(*out)


def align_to_columns(df: DataFrame, columns: list[str], types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Select ``columns`` in order, matching names without regard to case.

    Columns the frame lacks are added as NULL (typed when ``types`` says so);
    columns not listed are dropped.
    """
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    types = types or {}
    out = []
    for name in columns:
        src = by_lower.get(name.lower())
        if src is not None:
            out.append(F.col(f"`{src}`").alias(name))
        else:
            out.append(F.lit(None).cast(types.get(name, T.StringType())).alias(name))
    return df.select(*out)
