"""File sinks: tables replaced as a whole, and the quality report as one JSON document."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


#: Parquet codec of written tables; it takes less room than Spark's default.
CODEC = "zstd"


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path``, replacing what is there, and return the table read back.

    Each write replaces the whole folder, so a rerun after a failure leaves one complete copy.
    """
    options = {"compression": CODEC} if fmt == "parquet" else {}
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def report_document(report: DataFrame, tables: dict[str, DataFrame] | None = None) -> dict:
    """The quality report (one row per table) as a dict keyed by table name.

    The report has one row per table, so gathering it on the driver is bounded by the catalog.
    With ``tables``, each table's column types are listed in the table's column order.
    """
    doc: dict = {}
    for row in report.collect():
        d = row.asDict(recursive=True)
        name = d.pop("table_name")
        d["nulls"] = [dict(e) for e in (d.get("nulls") or [])]
        if tables is not None and name in tables and d.get("dtypes"):
            order = [c for c in tables[name].columns if c in d["dtypes"]]
            d["dtypes"] = {c: d["dtypes"][c] for c in order}
        doc[name] = d
    return doc


def write_json_document(spark: SparkSession, doc: dict, path: str) -> str:
    """Save ``doc`` as one indented UTF-8 JSON file at ``path``, on whatever file system the path names."""
    text = json.dumps(doc, indent=4, ensure_ascii=False, default=str)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(at, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return path
