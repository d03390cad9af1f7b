"""Relational database sink over JDBC.

The address and credentials always come from the caller.  Writes replace the named table; the
number of parallel connections and the insert batch size are bounded so a large table does not
open one connection per partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    properties: dict = field(default_factory=dict)
    max_connections: int = 8
    batch_size: int = 10_000


def replace_jdbc_table(df: DataFrame, target: JdbcTarget, table: str) -> int:
    """Replace ``table`` with the rows of ``df``; returns the number of rows written.

    At most ``max_connections`` tasks write at a time.  It is an error if the database
    then holds another number of rows than the frame.
    """
    props = dict(target.properties)
    props.setdefault("batchsize", str(target.batch_size))
    props.setdefault("numPartitions", str(target.max_connections))
    df.write.jdbc(target.url, table, mode="overwrite", properties=props)
    stored, expected = count_jdbc_rows(df.sparkSession, target, table), df.count()
    if stored != expected:
        raise RuntimeError(f"{table}: {expected} rows were written, but {stored} are stored")
    return stored


def count_jdbc_rows(spark: SparkSession, target: JdbcTarget, table: str) -> int:
    query = f"(SELECT COUNT(*) AS n FROM {table}) t"
    row = spark.read.jdbc(target.url, query, properties=dict(target.properties)).first()
    return int(row[0])


def read_jdbc_table(spark: SparkSession, target: JdbcTarget, table: str) -> DataFrame:
    return spark.read.jdbc(target.url, table, properties=dict(target.properties))
