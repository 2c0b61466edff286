"""What steps of a job share: tables kept between steps, and lines that are split once."""

from __future__ import annotations

from pyspark.sql import functions as F

from supplyplan.operators.exports import export_lines
from supplyplan.operators.orders import sheet_lines
from supplyplan.session import checkpoint_dir, cut_lineage


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_kept_tables_are_read_column_by_column_from_shared_storage(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "", {"x": 1})]
    kept = cut_lineage(spark.createDataFrame(rows, "n long, name string, more map<string,long>"))
    assert sorted(kept.collect(), key=str) == sorted(
        spark.createDataFrame(rows, "n long, name string, more map<string,long>").collect(), key=str)
    folder = checkpoint_dir(spark).removeprefix("file:").rstrip("/")
    assert kept.inputFiles() and all(folder in name for name in kept.inputFiles())
    assert "ReadSchema: struct<n:bigint>" in kept.select("n")._jdf.queryExecution().executedPlan().toString()


def test_sheet_lines_are_split_once_however_they_are_filtered(spark):
    places = spark.createDataFrame([(1, 1, "o", 'Item,Amount\nbolt,2\n"a,b",3\nnut,0\n,4\nnut,-1\nx')],
                                   "command_id long, tenant_id long, order_name string, sheet string")
    lines = sheet_lines(places).where(F.col("reason").isNull() & (F.col("amount") != 0))
    assert {(r["item"], r["amount"]) for r in lines.collect()} == {("bolt", 2), ("a,b", 3)}
    assert _plan(lines).count("substring_index(") <= 4


def test_export_lines_are_split_once_however_they_are_filtered(spark):
    files = spark.createDataFrame([(1, 1, "s", bytearray(b'header\nName,Quantity\nbolt,2\n"a,b",3\nnut,x'))],
                                  "command_id long, tenant_id long, site_name string, content binary")
    lines = export_lines(files, files, spark.createDataFrame([("bolt",), ("a,b",)], "item string")).where("known")
    assert {(r["item"], r["amount"]) for r in lines.collect()} == {("bolt", 2), ("a,b", 3)}
    assert _plan(lines).count("substring_index(") <= 4
