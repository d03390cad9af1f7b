"""Code tables for categorical text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.quality import union_all

# The categorical columns of the raw tables, as (table, column).
CATEGORICAL_COLUMNS = (
    ("daily_sales", "family"),
    ("stores", "city"),
    ("stores", "state"),
    ("stores", "type"),
    ("holiday_events", "type"),
    ("holiday_events", "locale"),
    ("holiday_events", "locale_name"),
)


def encode_categoricals(tables: dict[str, DataFrame], columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """(column_name 'table.column', value, code): each distinct non-null value with its 0-based
    position among the column's distinct values in code-point order.

    Values are made distinct per column first (a grouped aggregate), so the numbering window only
    sees each column's distinct values, partitioned by column.
    """
    distinct = union_all([
        tables[t].where(F.col(c).isNotNull()).select(F.lit(f"{t}.{c}").alias("column_name"), F.col(c).alias("value")).distinct()
        for t, c in columns
    ])
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", "value", (F.dense_rank().over(w) - 1).cast("int").alias("code"))
