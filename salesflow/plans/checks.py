"""Do the five raw tables fit together?  Checks to run before they are joined.

Each check lists items of one table and whether they find their partner in another.  What fails would
stay unmatched in the joined table; nothing is changed or rejected here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesflow.operators.cleaning import standardize_dates
from salesflow.operators.joins import checked_broadcast
from salesflow.schemas import DAILY_SALES, DAILY_TRANSACTIONS, HOLIDAY_EVENTS, OIL_PRICES, ROW_ORDER, STORES

CHECKS = ("sale_store", "sale_transactions", "transactions_sale", "sale_oil", "holiday_place")


def checked_items(raw: dict[str, DataFrame]) -> DataFrame:
    """Every checked item: check_name, the columns that name it (others null) and ``failed``."""
    tables = {n: standardize_dates(df).drop(ROW_ORDER) for n, df in raw.items()}
    sales, stores, traffic = tables[DAILY_SALES], tables[STORES], tables[DAILY_TRANSACTIONS]

    known = stores.select("store_nbr", F.lit(True).alias("known")).distinct()
    sale_store = sales.where("store_nbr IS NOT NULL").dropDuplicates().join(checked_broadcast(known), "store_nbr", "left")

    # One grouping tells for every store and day which of the two tables has it.
    pair = ["date", "store_nbr"]
    sides = sales.select(*pair, F.lit(True).alias("sold"), F.lit(False).alias("counted")).unionByName(
        traffic.select(*pair, F.lit(False).alias("sold"), F.lit(True).alias("counted"))
    )
    days = sides.where("date IS NOT NULL AND store_nbr IS NOT NULL").groupBy(*pair).agg(
        F.max("sold").alias("sold"), F.max("counted").alias("counted")
    )

    first, last = tables[OIL_PRICES].agg(F.min("date"), F.max("date")).first()
    priced = F.lit(False) if first is None else F.col("date").between(F.lit(first), F.lit(last))

    places = stores.select(F.lit("Regional").alias("locale"), F.col("state").alias("locale_name")).union(
        stores.select(F.lit("Local"), "city")
    )
    events = tables[HOLIDAY_EVENTS].where(F.col("locale").isin("Regional", "Local")).dropDuplicates()
    placed = events.join(checked_broadcast(places.distinct().withColumn("known", F.lit(True))), ["locale", "locale_name"], "left")

    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        sale_store.select(F.lit("sale_store").alias("check_name"), "id", *pair, F.col("known").isNull().alias("failed")),
        days.where("sold").select(F.lit("sale_transactions").alias("check_name"), *pair, (~F.col("counted")).alias("failed")),
        days.where("counted").select(F.lit("transactions_sale").alias("check_name"), *pair, (~F.col("sold")).alias("failed")),
        sales.where("date IS NOT NULL").select("date").distinct().select(F.lit("sale_oil").alias("check_name"), "date", (~priced).alias("failed")),
        placed.select(
            F.lit("holiday_place").alias("check_name"), "date", "locale", "locale_name", "description", F.col("known").isNull().alias("failed")
        ),
    ])


def cross_table_check(raw: dict[str, DataFrame], failures_path: str) -> DataFrame:
    """(check_name, n_checked, n_failed) for every check; the failed items are written to ``failures_path``.

    The counts are observed while the failures are written, so the tables are read once.
    """
    items, seen = checked_items(raw), Observation()
    counts = [F.count_if(F.col("check_name") == c).alias(c) for c in CHECKS]
    failed = [F.count_if((F.col("check_name") == c) & F.col("failed")).alias(f"{c}_failed") for c in CHECKS]
    items.observe(seen, *counts, *failed).where("failed").drop("failed").write.mode("overwrite").partitionBy("check_name").parquet(failures_path)
    found = seen.get
    rows = [(c, found[c], found[f"{c}_failed"]) for c in CHECKS]
    return items.sparkSession.createDataFrame(rows, "check_name string, n_checked long, n_failed long")


_PARSED = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date, '%Y-%m-%d')::DATE END"

CROSS_TABLE_CHECK_SQL = f"""
WITH s AS (SELECT DISTINCT * REPLACE ({_PARSED} AS date) FROM daily_sales),
t AS (SELECT DISTINCT {_PARSED} AS date, store_nbr FROM daily_transactions),
h AS (SELECT DISTINCT * REPLACE ({_PARSED} AS date) FROM holiday_events),
o AS (SELECT min({_PARSED}) AS a, max({_PARSED}) AS z FROM oil_prices),
p AS (SELECT DISTINCT date, store_nbr FROM s WHERE date IS NOT NULL AND store_nbr IS NOT NULL),
q AS (SELECT * FROM t WHERE date IS NOT NULL AND store_nbr IS NOT NULL)
SELECT 'sale_store' AS check_name, count(*) AS n_checked,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM stores x WHERE x.store_nbr = s.store_nbr)) AS n_failed
FROM s WHERE store_nbr IS NOT NULL
UNION ALL SELECT 'sale_transactions', (SELECT count(*) FROM p), (SELECT count(*) FROM (FROM p EXCEPT FROM q))
UNION ALL SELECT 'transactions_sale', (SELECT count(*) FROM q), (SELECT count(*) FROM (FROM q EXCEPT FROM p))
UNION ALL SELECT 'sale_oil', count(*), count(*) FILTER (WHERE a IS NULL OR d.date < a OR d.date > z)
FROM (SELECT DISTINCT date FROM s WHERE date IS NOT NULL) d, o
UNION ALL SELECT 'holiday_place', count(*), count(*) FILTER (WHERE NOT CASE locale
    WHEN 'Regional' THEN coalesce(locale_name IN (SELECT state FROM stores WHERE state IS NOT NULL), false)
    ELSE coalesce(locale_name IN (SELECT city FROM stores WHERE city IS NOT NULL), false) END)
FROM h WHERE locale IN ('Regional', 'Local')
"""
