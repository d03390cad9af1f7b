"""Quantiles and distinct counts of sales for any period, from small sketches stored per day and store.

Medians and distinct counts of days don't add up to those of a month.  Sketches do: those of any days and
stores merge into the sketch of all their sales, so a report on a new period reads a small table of
sketches and not the sales.  New days are added without touching earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that a quantile sketch keeps at its finest level; ranks are then off by less than a hundredth.
ACCURACY = 400
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_sketches(sales: DataFrame) -> DataFrame:
    """One row per date and store: n_sales, amounts (quantile sketch) and families (distinct-count sketch).

    Missing amounts are left out, missing families are not counted as one.
    """
    known = sales.where(F.col("sales").isNotNull() & ~F.isnan("sales"))
    return known.groupBy("date", "store_nbr").agg(
        F.count("*").alias("n_sales"),
        F.kll_sketch_agg_double(F.col("sales").cast("double"), ACCURACY).alias("amounts"),
        F.hll_sketch_agg("family").alias("families"),
    )


def sales_profile(sketches: DataFrame, *by: str | Column) -> DataFrame:
    """Per group of ``by``: n_sales, n_families, and the amounts that the QUANTILES of all sales stay within.

    ``by`` can be made of the date and the store; filter ``sketches`` by date first for a single period.
    """
    merged = sketches.groupBy(*by).agg(
        F.sum("n_sales").alias("n_sales"),
        F.hll_sketch_estimate(F.hll_union_agg("families")).alias("n_families"),
        F.kll_merge_agg_double("amounts", ACCURACY).alias("amounts"),
    )
    values = (F.kll_sketch_get_quantile_double("amounts", F.lit(share)).alias(name) for name, share in QUANTILES.items())
    return merged.select("*", *values).drop("amounts")


def with_rank_error(profile: DataFrame, sales: DataFrame, *by: str) -> DataFrame:
    """``profile`` with rank_error, by how much of a group's sales its worst quantile misses the true place.

    This reads all ``sales``, which need the columns ``by``; it serves to check the sketches, not to use them.
    """
    known = sales.where(F.col("sales").isNotNull() & ~F.isnan("sales")).select(*by, "sales")
    share = lambda condition: F.avg(condition.cast("double"))
    miss = lambda name, at: F.greatest(
        share(F.col("sales") < F.col(name)) - at, at - share(F.col("sales") <= F.col(name)), F.lit(0.0)
    )
    errors = known.join(profile.select(*by, *QUANTILES), list(by)).groupBy(*by).agg(
        F.greatest(*(miss(name, at) for name, at in QUANTILES.items())).alias("rank_error")
    )
    return profile.join(errors, list(by))
