"""Promotion uplift per product family."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.expressions import change_pct, exact_mean, promo_label, round_half_away
from salesflow.functions.measures import mean
from salesflow.operators.ranking import top_k
from salesflow.plans.reference import dmean, over_wide, round2

# Labels of the promotion status, as the source reports them (precomposed accented o).
WITH_PROMO = "Con promoción"
WITHOUT_PROMO = "Sin promoción"


def promo_comparison(wide: DataFrame, with_label: str = WITH_PROMO, without_label: str = WITHOUT_PROMO) -> DataFrame:
    """family, promo_status and avg_sales (2 dp), sorted by family then status."""
    labelled = wide.withColumn("promo_status", promo_label("onpromotion", with_label, without_label))
    return (
        labelled.groupBy("family", "promo_status")
        .agg(round_half_away(mean(wide, "sales")).alias("avg_sales"))
        .orderBy(F.col("family").asc_nulls_last(), "promo_status")
    )


PROMO_COMPARISON_SQL = over_wide(f"""
SELECT family, CASE WHEN onpromotion > 0 THEN '{WITH_PROMO}' ELSE '{WITHOUT_PROMO}' END AS promo_status,
       {round2(dmean("sales"))} AS avg_sales
FROM wide GROUP BY 1, 2 ORDER BY 1, 2
""")


def promo_uplift(comparison: DataFrame, with_label: str = WITH_PROMO, without_label: str = WITHOUT_PROMO) -> DataFrame:
    """Families with both statuses: no_promo_avg, promo_avg and change_pct from the rounded means."""
    status = F.col("promo_status")
    sides = comparison.groupBy("family").agg(
        F.max(F.when(status == without_label, F.col("avg_sales"))).alias("no_promo_avg"),
        F.max(F.when(status == with_label, F.col("avg_sales"))).alias("promo_avg"),
        F.count_if(status == without_label).alias("_n"),
        F.count_if(status == with_label).alias("_p"),
    )
    return (
        sides.where((F.col("_n") > 0) & (F.col("_p") > 0))
        .select("family", "no_promo_avg", "promo_avg", change_pct("promo_avg", "no_promo_avg").alias("change_pct"))
        .orderBy(F.col("change_pct").desc_nulls_last(), F.col("family").asc_nulls_last())
    )


_COMPARISON = f"""
c AS (SELECT family, CASE WHEN onpromotion > 0 THEN '{WITH_PROMO}' ELSE '{WITHOUT_PROMO}' END AS s,
             {round2(dmean("sales"))} AS a FROM wide GROUP BY 1, 2),
u AS (SELECT n.family, n.a AS no_promo_avg, p.a AS promo_avg,
             {round2("(p.a - n.a) / NULLIF(n.a, 0) * 100")} AS change_pct
      FROM c n JOIN c p ON n.family IS NOT DISTINCT FROM p.family
      WHERE n.s = '{WITHOUT_PROMO}' AND p.s = '{WITH_PROMO}')
"""

PROMO_UPLIFT_SQL = over_wide("SELECT * FROM u ORDER BY change_pct DESC NULLS LAST, family", ctes=_COMPARISON)


def promo_mean_uplift(uplift: DataFrame) -> DataFrame:
    """mean_change_pct: the plain mean of the families' change_pct values."""
    return uplift.agg(exact_mean("change_pct").alias("mean_change_pct"))


def promo_top_families(uplift: DataFrame, k: int = 5) -> DataFrame:
    """The k families with the largest uplift, ties by family."""
    return top_k(uplift, "change_pct", k, "family")


PROMO_MEAN_UPLIFT_SQL = over_wide(
    f"SELECT {dmean('change_pct')} AS mean_change_pct FROM u", ctes=_COMPARISON
)

PROMO_TOP_FAMILIES_SQL = over_wide(
    "SELECT * FROM u ORDER BY change_pct DESC NULLS LAST, family LIMIT 5", ctes=_COMPARISON
)
