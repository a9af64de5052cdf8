import json

from pyspark.sql import types as T

from lakesync.operators.contract import (
    Contract,
    ContractColumn,
    align_to_columns,
    cast_by_contract,
    load_contract,
    parse_contract_docs,
    spark_type_for,
)

OBJECT_DOC = json.dumps({
    "table": "TB_X", "query_full": "", "query_delta": "",
    "columns": [
        {"table_name": "TB_X", "column_name": "id", "data_type": "bigint", "primary_key": True},
        {"table_name": "TB_X", "column_name": "qty", "data_type": "int", "primary_key": False},
        {"table_name": "TB_X", "column_name": "amount", "data_type": "decimal(19,4)", "primary_key": False},
        {"table_name": "TB_X", "column_name": "note", "data_type": "text", "primary_key": False},
        {"table_name": "TB_X", "column_name": "day", "data_type": "date", "primary_key": False},
    ],
})
LIST_DOC = json.dumps([
    {"column_name": "a", "data_type": "int", "primary_key": True},
    {"column_name": "b", "data_type": "int", "primary_key": True},
])


def docs(spark):
    rows = [("c/ledger/x.json", OBJECT_DOC), ("c/bare/y.json", LIST_DOC),
            ("c/bad.json", '{"table": "t", "columns": [{"col'), ("c/empty.json", '{"table": "e", "columns": []}'),
            ("c/num.json", "5")]
    return spark.createDataFrame(rows, "path string, body string")


def test_both_shapes_and_malformed(spark):
    got = {r["path"]: r for r in parse_contract_docs(docs(spark)).collect()}
    assert got["c/ledger/x.json"]["shape"] == "object" and got["c/ledger/x.json"]["table_name"] == "TB_X"
    assert got["c/bare/y.json"]["shape"] == "list" and got["c/bare/y.json"]["table_name"] == "y"
    assert got["c/bad.json"]["shape"] is None and got["c/bad.json"]["columns"] is None
    assert got["c/num.json"]["shape"] is None
    assert got["c/empty.json"]["columns"] == []


def test_load_contract_keeps_order_and_composite_keys(spark):
    c = load_contract(docs(spark), "c/bare/y.json")
    assert c.names == ["a", "b"] and c.keys == ["a", "b"]
    x = load_contract(docs(spark), "c/ledger/x.json")
    assert x.names == ["id", "qty", "amount", "note", "day"] and x.keys == ["id"]


def t(name, col="c"):
    return spark_type_for(ContractColumn(col, name))


def test_type_mapping_uses_exact_names():
    assert t("bigint") == T.LongType()
    assert t("int") == T.IntegerType() and t("bit") == T.IntegerType()
    assert t("interval") == T.StringType()
    assert t("money") == T.DoubleType() and t("float") == T.DoubleType()
    assert t("decimal(19,4)") == T.DecimalType(19, 4)
    assert t("varchar", "sys_commit_timestamp") == T.TimestampType()


def test_cast_by_contract_nulls_blanks_and_bad_numbers(spark):
    contract = load_contract(docs(spark), "c/ledger/x.json")
    df = spark.createDataFrame(
        [("3000000000", " 7 ", "1.5", " a|b\nc ", "2024-03-01"), ("x", "", "bad", "   ", None)],
        "id string, QTY string, amount string, note string, day string")
    out = cast_by_contract(df, contract).collect()
    assert out[0]["id"] == 3000000000 and out[0]["qty"] == 7 and float(out[0]["amount"]) == 1.5
    assert out[0]["note"] == "ab c"
    assert out[1]["id"] is None and out[1]["qty"] is None and out[1]["amount"] is None and out[1]["note"] is None


def test_align_fills_missing_and_drops_extra_ignoring_case(spark):
    df = spark.createDataFrame([(1, "x", "z")], "ID long, a string, c string")
    out = align_to_columns(df, ["id", "a", "b"], {"b": T.DoubleType()})
    assert out.columns == ["id", "a", "b"]
    assert out.schema["b"].dataType == T.DoubleType()
    assert tuple(out.first()) == (1, "x", None)


def test_contract_properties():
    c = Contract("t", (ContractColumn("k", "int", True), ContractColumn("v", "varchar")))
    assert c.target_columns[-5:] == ["sys_commit_time", "sys_file_date", "sys_file_name", "sys_operation",
                                     "sys_commit_timestamp"]
