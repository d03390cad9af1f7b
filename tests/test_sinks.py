import json
import os
import tempfile

from salesflow.operators.quality import quality_report
from salesflow.sinks.files import replace_table, report_document, write_json_document
from salesflow.sinks.jdbc import JdbcTarget, read_jdbc_table, replace_jdbc_table


def test_report_json_round_trip(spark):
    df = spark.createDataFrame([(1, "Ámbar del Sur"), (1, None)], "a bigint, city string")
    folder = tempfile.mkdtemp(prefix="salesflow-test-")
    path = write_json_document(spark, report_document(quality_report({"stores": df})), f"{folder}/report.json")
    text = open(path, encoding="utf-8").read()
    doc = json.loads(text)
    assert text.startswith("{\n    ")
    assert doc["stores"]["n_rows"] == 2 and doc["stores"]["dtypes"] == {"a": "bigint", "city": "string"}
    assert doc["stores"]["nulls"] == [{"column_name": "city", "n_nulls": 1, "null_pct": 50.0}]


def test_replace_table_replaces_instead_of_appending(spark):
    folder = tempfile.mkdtemp(prefix="salesflow-test-")
    df = spark.createDataFrame([(1,), (2,)], "a bigint")
    replace_table(df, f"{folder}/t")
    assert replace_table(df, f"{folder}/t").count() == 2


def test_jdbc_replace_in_embedded_derby(spark):
    """An in-process Derby database (no server, no port) stands in for the relational target."""
    folder = tempfile.mkdtemp(prefix="salesflow-test-")
    target = JdbcTarget(f"jdbc:derby:{os.path.join(folder, 'db')};create=true",
                        {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    df = spark.createDataFrame([(1, "Con promoción", 2.5), (2, None, None)], "id bigint, label string, x double")
    assert replace_jdbc_table(df, target, "ventas_limpia") == 2
    assert replace_jdbc_table(df, target, "ventas_limpia") == 2
    back = sorted(read_jdbc_table(spark, target, "ventas_limpia").collect())
    assert [tuple(r) for r in back] == [(1, "Con promoción", 2.5), (2, None, None)]
