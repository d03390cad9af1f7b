"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale used when summing doubles exactly, so that sums do not depend on how rows are split into
# partitions.  Amounts carry at most three decimals; interpolated prices keep all digits that matter.
SUM_SCALE = 12
SUM_TYPE = T.DecimalType(38, SUM_SCALE)

# Year-month-day text with optional zero padding: four-digit year, one or two digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """Text ``yyyy-M-d`` naming a real day becomes a DATE; anything else becomes null.

    Other layouts, words, impossible days and text with surrounding spaces give null rather than
    an error, so one bad value never stops a job.
    """
    text = col_of(c).cast("string")
    # Behind the strict pattern, Spark's date cast reads exactly year-month-day with optional
    # zero padding, and try_cast turns impossible days into null.
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date")).otherwise(F.lit(None).cast("date"))


def round_half_away(c: str | Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero, on the double's actual value.

    ``round(x, 2)`` would round the printed decimal (1.005 -> 1.01) although the stored double is
    below the half; scaling first rounds what is stored.
    """
    factor = float(10 ** digits)
    return F.round(col_of(c) * F.lit(factor)) / F.lit(factor)


def decimal_sum(c: str | Column) -> Column:
    """Exact decimal sum of a numeric column (null if it has no values)."""
    return F.sum(col_of(c).cast(SUM_TYPE))


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column computed in decimal, so it is the same for any partitioning."""
    return decimal_sum(c).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values: the exact sum divided by their count; null if none."""
    x = col_of(c)
    return F.try_divide(exact_sum(x), F.count(x).cast("double"))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """``a / b``, null when ``b`` is zero or null (instead of infinity or an error)."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def pct_change_expr(current: str | Column, previous: str | Column) -> Column:
    """Fractional change ``(current - previous) / previous``; null for a null or zero previous."""
    prev = col_of(previous).cast("double")
    return F.try_divide(col_of(current).cast("double") - prev, prev)


def change_pct(new: str | Column, base: str | Column, digits: int = 2) -> Column:
    """Percentage change of ``new`` over ``base``, rounded half away from zero."""
    return round_half_away(pct_change_expr(new, base) * F.lit(100.0), digits)


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson correlation over pairs where both values are known.

    Null with fewer than two pairs or when either side is constant; ``corr`` would raise a
    division error under ANSI mode there.
    """
    x, y = col_of(a).cast("double"), col_of(b).cast("double")
    sxy = F.regr_sxy(y, x)
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(denom > 0, sxy / denom)


def promo_label(onpromotion: str | Column, with_label: str, without_label: str) -> Column:
    """``with_label`` when something is on promotion, else ``without_label`` (nulls included)."""
    return F.when(col_of(onpromotion) > 0, F.lit(with_label)).otherwise(F.lit(without_label))
