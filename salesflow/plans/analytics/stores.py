"""Stores beside their peers, and sales totals at every level of time, place and product family."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.expressions import decimal_sum, exact_mean, safe_div
from salesflow.plans.reference import dmean, over_wide


def store_peer_benchmark(wide: DataFrame) -> DataFrame:
    """Each store's mean sales of a family against the other stores of its cluster.

    Returns cluster, store_nbr, family, avg_sales, n_peers, peer_avg (every peer weighs the same) and
    ratio.  The peers' sum adds the stores before and after each one instead of subtracting its own
    mean from a total, which would lose the digits of small peers beside a large store.
    """
    own = wide.where("cluster IS NOT NULL").groupBy("cluster", "store_nbr", "family").agg(exact_mean("sales").alias("avg_sales"))
    group = Window.partitionBy("cluster", "family")
    place = F.col("store_nbr")
    before = group.orderBy(place.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    after = group.orderBy(place.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    mean = F.col("avg_sales")
    others = F.coalesce(F.sum(mean).over(before), F.lit(0.0)) + F.coalesce(F.sum(mean).over(after), F.lit(0.0))
    return (
        own.withColumn("n_peers", F.count(F.lit(1)).over(group) - 1)
        .withColumn("peer_avg", safe_div(others, F.col("n_peers")))
        .withColumn("ratio", safe_div("avg_sales", "peer_avg"))
    )


STORE_PEER_BENCHMARK_SQL = over_wide("""
SELECT a.cluster, a.store_nbr, a.family, a.avg_sales, count(b.store_nbr) AS n_peers, avg(b.avg_sales) AS peer_avg,
       a.avg_sales / NULLIF(avg(b.avg_sales), 0) AS ratio
FROM a LEFT JOIN a b ON a.cluster = b.cluster AND a.family = b.family AND a.store_nbr <> b.store_nbr
GROUP BY 1, 2, 3, 4
""", ctes=f"a AS (SELECT cluster, store_nbr, family, {dmean('sales')} AS avg_sales FROM wide WHERE cluster IS NOT NULL GROUP BY 1, 2, 3)")

TIMES = {"all": [], "year": ["year"], "month": ["year", "month"]}
PLACES = {"all": [], "state": ["state"], "city": ["state", "city"], "store": ["state", "city", "store_nbr"]}


def sales_cube(wide: DataFrame) -> DataFrame:
    """total_sales and n_rows for every combination of a time level, a place level and with or without family.

    Columns that a grouping does not use are null; the level columns tell these from unknown places.
    Sales are first reduced to one row per month, store and family.  These are the finest grouping's own rows,
    far more than those of any other grouping; the others are made of them.
    """
    keys = ["year", "month", "state", "city", "store_nbr", "family"]
    finest = wide.select("*", F.year("date").alias("year"), F.month("date").alias("month")).groupBy(*keys).agg(
        decimal_sum("sales").alias("_sum"), F.count(F.lit(1)).alias("_rows")
    )
    sets = [[*t, *p, *f] for t in TIMES.values() for p in PLACES.values() for f in ([], ["family"])]
    coarser = [s for s in sets if s != keys]

    def level(all_levels: dict[str, list[str]]):
        """The finest level whose last column is grouped by."""
        name = F.lit("all")
        for level_name, columns in all_levels.items():
            if columns:
                name = F.when(F.grouping(columns[-1]) == 0, level_name).otherwise(name)
        return name

    totals = finest.groupingSets([[F.col(c) for c in s] for s in coarser], *keys).agg(
        level(TIMES).alias("time_level"), level(PLACES).alias("place_level"), (F.grouping("family") == 0).alias("by_family"),
        F.sum("_sum").cast("double").alias("total_sales"), F.sum("_rows").alias("n_rows"),
    ).select("time_level", "place_level", "by_family", *keys, "total_sales", "n_rows")
    return totals.unionByName(finest.select(
        F.lit("month").alias("time_level"), F.lit("store").alias("place_level"), F.lit(True).alias("by_family"), *keys,
        F.col("_sum").cast("double").alias("total_sales"), F.col("_rows").alias("n_rows"),
    ))


def _cube_sql() -> str:
    keys, parts = ["year", "month", "state", "city", "store_nbr", "family"], []
    for time, t in TIMES.items():
        for place, p in PLACES.items():
            for family in ([], ["family"]):
                used = [*t, *p, *family]
                columns = ", ".join(k if k in used else f"NULL AS {k}" for k in keys)
                group = f" GROUP BY {', '.join(used)}" if used else " HAVING count(*) > 0"
                parts.append(
                    f"SELECT '{time}' AS time_level, '{place}' AS place_level, {bool(family)} AS by_family, {columns}, "
                    f"CAST(sum(s) AS DOUBLE) AS total_sales, CAST(sum(n) AS BIGINT) AS n_rows FROM f{group}"
                )
    finest = """f AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, state, city, store_nbr, family,
                 sum(CAST(sales AS DECIMAL(38,12))) AS s, count(*) AS n FROM wide GROUP BY ALL)"""
    return over_wide(" UNION ALL ".join(parts), ctes=finest)


SALES_CUBE_SQL = _cube_sql()
