"""Holiday effects on sales.

A national holiday date is a date on which the event calendar has a row with type 'Holiday'
and locale 'National'; transferred holidays still count on their own date, and the other event
types do not.  The whole calendar counts, not just the first event joined into the wide table.
The calendar is bounded by the number of days it covers, so its date list is broadcast and the
sales never shuffle for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.expressions import (
    change_pct,
    decimal_sum,
    pct_change_expr,
    round_half_away,
    safe_div,
)
from salesflow.functions.measures import mean, n_rows, total
from salesflow.operators.joins import event_dates, event_window_join, flag_event_dates, join_calendar_lookup
from salesflow.plans.reference import PARSED_HOLIDAYS_SQL, dmean, dsum, over_wide, round2


def is_national_holiday(type_col: str = "type", locale_col: str = "locale") -> Column:
    return (F.col(type_col) == F.lit("Holiday")) & (F.col(locale_col) == F.lit("National"))


def national_holiday_dates(events: DataFrame) -> DataFrame:
    """Distinct non-null dates of national public holidays."""
    return event_dates(events, is_national_holiday())


NATIONAL_HOLIDAY_DATES_SQL = f"""
WITH parsed AS ({PARSED_HOLIDAYS_SQL})
SELECT DISTINCT date FROM parsed WHERE type = 'Holiday' AND locale = 'National' AND date IS NOT NULL
"""


def national_holiday_flags(wide: DataFrame, holidays: DataFrame) -> DataFrame:
    """id, date, sales and is_holiday for every wide row."""
    return flag_event_dates(wide.select("id", "date", "sales"), holidays, "is_holiday")


NATIONAL_HOLIDAY_FLAGS_SQL = over_wide("""
SELECT id, w.date, sales, h.date IS NOT NULL AS is_holiday FROM wide w LEFT JOIN holidays h ON w.date = h.date
""", holidays=True)


def holiday_vs_normal(wide: DataFrame, holidays: DataFrame) -> DataFrame:
    """is_holiday, total_sales and avg_sales (2 dp) and n_rows on national holidays and other days."""
    flagged = flag_event_dates(wide, holidays, "is_holiday")
    return flagged.groupBy("is_holiday").agg(
        round_half_away(total(wide, "sales").cast("double")).alias("total_sales"),
        round_half_away(mean(wide, "sales")).alias("avg_sales"),
        n_rows(wide).alias("n_rows"),
    )


HOLIDAY_VS_NORMAL_SQL = over_wide(f"""
SELECT h.date IS NOT NULL AS is_holiday, {round2(dsum("sales"))} AS total_sales, {round2(dmean("sales"))} AS avg_sales,
       COUNT(*) AS n_rows
FROM wide w LEFT JOIN holidays h ON w.date = h.date GROUP BY 1
""", holidays=True)


def holiday_window_pairs(wide: DataFrame, holidays: DataFrame, days: int = 3) -> DataFrame:
    """Each sale paired with every national holiday within ``days`` days, with the signed offset."""
    return event_window_join(wide.select("id", "date", "family", "sales"), holidays, days).select(
        "id", "date", "family", "sales", "holiday_date", "day_offset"
    )


HOLIDAY_WINDOW_PAIRS_SQL = over_wide("""
SELECT id, w.date, family, sales, h.date AS holiday_date, CAST(w.date - h.date AS INTEGER) AS day_offset
FROM wide w JOIN holidays h ON w.date BETWEEN h.date - 3 AND h.date + 3
""", holidays=True)


def holiday_window_profile(wide: DataFrame, holidays: DataFrame, days: int = 3) -> DataFrame:
    """family, day_offset and avg_sales (2 dp) around national holidays, sorted by both keys.

    Sales are first reduced to one row per (date, family) with their sum and count, so the band
    join multiplies that small table rather than the fact; a sale near two holidays counts once
    per holiday.
    """
    per_day = wide.groupBy("date", "family").agg(total(wide, "sales").alias("_sum"), n_rows(wide).alias("_n"))
    pairs = event_window_join(per_day, holidays, days)
    return (
        pairs.groupBy("family", "day_offset")
        .agg(round_half_away(safe_div(F.sum("_sum").cast("double"), F.sum("_n"))).alias("avg_sales"))
        .orderBy(F.col("family").asc_nulls_last(), "day_offset")
    )


HOLIDAY_WINDOW_PROFILE_SQL = over_wide(f"""
SELECT family, CAST(w.date - h.date AS INTEGER) AS day_offset, {round2(dmean("sales"))} AS avg_sales
FROM wide w JOIN holidays h ON w.date BETWEEN h.date - 3 AND h.date + 3
GROUP BY 1, 2 ORDER BY 1, 2
""", holidays=True)


def _family_sides(wide: DataFrame, holidays: DataFrame) -> DataFrame:
    flagged = flag_event_dates(wide, holidays, "is_holiday")
    on, off = F.col("is_holiday"), ~F.col("is_holiday")
    return flagged.groupBy("family").agg(
        n_rows(wide, on).alias("_hr"), n_rows(wide, off).alias("_nr"),
        mean(wide, "sales", on).alias("_hm"), mean(wide, "sales", off).alias("_nm"),
    )


def holiday_sensitivity(wide: DataFrame, holidays: DataFrame) -> DataFrame:
    """family, holiday_avg, normal_avg (each 2 dp) and change_pct from the rounded means.

    One conditional aggregate per family replaces a pivot; a family seen on one side keeps the
    other side's mean and the change null.
    """
    sides = _family_sides(wide, holidays)
    h = round_half_away(F.col("_hm"))
    n = round_half_away(F.col("_nm"))
    return sides.select(
        "family", h.alias("holiday_avg"), n.alias("normal_avg"), change_pct(h, n).alias("change_pct")
    ).orderBy(F.col("change_pct").desc_nulls_last(), F.col("family").asc_nulls_last())


_FLAGGED = "f AS (SELECT family, h.date IS NOT NULL AS hol, sales FROM wide w LEFT JOIN holidays h ON w.date = h.date)"

HOLIDAY_SENSITIVITY_SQL = over_wide(f"""
SELECT family, holiday_avg, normal_avg,
       {round2("(holiday_avg - normal_avg) / NULLIF(normal_avg, 0) * 100")} AS change_pct
FROM (SELECT family,
             {round2(dmean("CASE WHEN hol THEN sales END"))} AS holiday_avg,
             {round2(dmean("CASE WHEN NOT hol THEN sales END"))} AS normal_avg
      FROM f GROUP BY family)
ORDER BY change_pct DESC NULLS LAST, family
""", holidays=True, ctes=_FLAGGED)


def holiday_sensitivity_exact(wide: DataFrame, holidays: DataFrame) -> DataFrame:
    """Families seen on and off national holidays: unrounded means and change_pct (2 dp)."""
    sides = _family_sides(wide, holidays).where((F.col("_hr") > 0) & (F.col("_nr") > 0))
    return sides.select(
        "family", F.col("_hm").alias("holiday_avg"), F.col("_nm").alias("normal_avg"),
        change_pct(F.col("_hm"), F.col("_nm")).alias("change_pct"),
    ).orderBy(F.col("change_pct").desc_nulls_last(), F.col("family").asc_nulls_last())


HOLIDAY_SENSITIVITY_EXACT_SQL = over_wide(f"""
SELECT family, holiday_avg, normal_avg,
       {round2("(holiday_avg - normal_avg) / NULLIF(normal_avg, 0) * 100")} AS change_pct
FROM (SELECT family,
             {dmean("CASE WHEN hol THEN sales END")} AS holiday_avg,
             {dmean("CASE WHEN NOT hol THEN sales END")} AS normal_avg,
             count(*) FILTER (WHERE hol) AS hr, count(*) FILTER (WHERE NOT hol) AS nr
      FROM f GROUP BY family)
WHERE hr > 0 AND nr > 0 ORDER BY change_pct DESC NULLS LAST, family
""", holidays=True, ctes=_FLAGGED)


def holiday_family_means(wide: DataFrame, holidays: DataFrame) -> DataFrame:
    """family, is_holiday and the unrounded mean of sales on each side that occurs."""
    flagged = flag_event_dates(wide, holidays, "is_holiday")
    return flagged.groupBy("family", "is_holiday").agg(mean(wide, "sales").alias("avg_sales"))


HOLIDAY_FAMILY_MEANS_SQL = over_wide(f"""
SELECT family, h.date IS NOT NULL AS is_holiday, {dmean("sales")} AS avg_sales
FROM wide w LEFT JOIN holidays h ON w.date = h.date GROUP BY 1, 2
""", holidays=True)


def holiday_scope_effects(wide: DataFrame, events: DataFrame) -> DataFrame:
    """Sales under national, regional and local holidays, each only where it applies, against ordinary days.

    Returns scope, n_rows, total_sales, avg_sales and change_pct over the mean of scope 'None', the
    rows that no holiday covers.  A row under several scopes counts in each.  Sales are first summed
    per day and place, so the calendar meets that small table and not the sales.
    """
    public = events.where(F.col("type") == "Holiday")
    per_place = wide.groupBy("date", "state", "city").agg(
        decimal_sum("sales").alias("_sum"), F.count("sales").alias("_known"), F.count(F.lit(1)).alias("_rows")
    )
    scopes = {"National": ["date"], "Regional": ["date", "state"], "Local": ["date", "city"]}
    for scope, keys in scopes.items():
        place = [F.col("locale_name").alias(k) for k in keys[1:]]
        days = public.where(F.col("locale") == scope).select("date", *place).distinct()
        per_place = join_calendar_lookup(per_place, days.withColumn(scope, F.lit(scope)), keys)
    found = F.array_compact(F.array(*scopes))
    named = per_place.withColumn("scope", F.explode(F.when(F.size(found) > 0, found).otherwise(F.array(F.lit("None")))))
    totals = named.groupBy("scope").agg(
        F.sum("_rows").alias("n_rows"), F.sum("_sum").cast("double").alias("total_sales"),
        safe_div(F.sum("_sum").cast("double"), F.sum("_known")).alias("avg_sales"),
    )
    normal = F.max(F.when(F.col("scope") == "None", F.col("avg_sales"))).over(Window.partitionBy())
    change = F.when(F.col("scope") != "None", pct_change_expr("avg_sales", F.col("_normal")) * 100)
    return totals.withColumn("_normal", normal).select("scope", "n_rows", "total_sales", "avg_sales", change.alias("change_pct"))


# The holiday rows of the cleaned calendar, with the place each applies to.
_SCOPES = """
e AS (SELECT DISTINCT coalesce(date, (SELECT date FROM (
              SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM parsed) WHERE date IS NOT NULL GROUP BY date)
          ORDER BY n DESC, date LIMIT 1)) AS date, locale, locale_name
      FROM (SELECT DISTINCT * FROM parsed) WHERE type = 'Holiday'),
s AS (SELECT 'National' AS scope, sales FROM wide w WHERE EXISTS (
          SELECT 1 FROM e WHERE e.date = w.date AND locale = 'National')
      UNION ALL SELECT 'Regional', sales FROM wide w WHERE EXISTS (
          SELECT 1 FROM e WHERE e.date = w.date AND locale = 'Regional' AND e.locale_name = w.state)
      UNION ALL SELECT 'Local', sales FROM wide w WHERE EXISTS (
          SELECT 1 FROM e WHERE e.date = w.date AND locale = 'Local' AND e.locale_name = w.city)
      UNION ALL SELECT 'None', sales FROM wide w WHERE NOT EXISTS (
          SELECT 1 FROM e WHERE e.date = w.date AND (locale = 'National'
              OR (locale = 'Regional' AND e.locale_name = w.state) OR (locale = 'Local' AND e.locale_name = w.city)))),
g AS (SELECT scope, count(*) AS n_rows, {total} AS total_sales, {mean} AS avg_sales FROM s GROUP BY scope)
""".format(total=dsum("sales"), mean=dmean("sales"))

HOLIDAY_SCOPE_EFFECTS_SQL = over_wide("""
SELECT scope, n_rows, total_sales, avg_sales, CASE WHEN scope <> 'None' THEN
       (avg_sales - (SELECT avg_sales FROM g WHERE scope = 'None')) / NULLIF((SELECT avg_sales FROM g WHERE scope = 'None'), 0) * 100 END AS change_pct
FROM g
""", holidays=True, ctes=_SCOPES)
