"""Whole-column statistics that fill gaps: exact and approximate medians, and modes.

Each statistic is a single scalar per column, so it is read back to the driver as one small row
and used as a literal; no table passes through the driver.

The exact median does not use Spark's ``percentile``/``median`` aggregate, which gathers every
distinct value of the column into the one task that finishes a global aggregate.  It narrows
down on the middle ranks instead:

1. a mergeable quantile sketch (``percentile_approx``, map-side partial aggregation) proposes a
   value bracket around the middle ranks;
2. one counting pass proves that the middle ranks fall inside the bracket (values below it and
   inside it are counted exactly); if the sketch missed, the bracket is widened and retried;
3. once a bracket holds at most ``_DIRECT_READ_ROWS`` values, they are numbered in order by a
   window bounded by that size and the middle values are picked.

Each pass shrinks the bracket by about the sketch's accuracy (10,000), so even 10^12 values need
only a few passes, and no task ever holds more than the bracket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_C, _V = "_column", "_value"
_ACCURACY = 10_000
# A bracket with at most this many values is ranked exactly in one bounded window.
_DIRECT_READ_ROWS = 200_000
_MAX_PASSES = 12

_ORDERED_AS_TEXT = (T.StringType, T.DateType, T.BooleanType)


@dataclass
class _Bracket:
    """Values v with lo <= v <= hi (None = unbounded) of one column; ``below`` lie under lo."""

    column: str
    n: int
    lo: float | None = None
    hi: float | None = None
    below: int = 0
    inside: int = 0
    slack: float = 2.0
    found: dict = field(default_factory=dict)

    @property
    def ranks(self) -> tuple[int, int]:
        return (self.n - 1) // 2, self.n // 2

    @property
    def open_ranks(self) -> list[int]:
        return [r for r in sorted(set(self.ranks)) if r not in self.found]


def _inside(b: _Bracket, v: Column) -> Column:
    cond = F.lit(True)
    if b.lo is not None:
        cond = cond & (v >= F.lit(b.lo))
    if b.hi is not None:
        cond = cond & (v <= F.lit(b.hi))
    return cond


def _narrow(df: DataFrame, brackets: list[_Bracket]) -> None:
    """One sketch pass and one counting pass over the open brackets.

    The counting pass checks the proposal exactly: values below it, inside it, and equal to
    either end.  A wanted rank that falls on an end value is resolved at once (this is what
    settles columns dominated by one value, such as zeros); the others continue in the open
    interval between the ends.  A proposal that misses a wanted rank widens the next one.
    """
    props = []
    for b in brackets:
        ranks = b.open_ranks
        eps = b.slack / _ACCURACY
        p_lo = max(0.0, (ranks[0] - b.below) / max(b.inside, 1) - eps)
        p_hi = min(1.0, (ranks[-1] - b.below + 1) / max(b.inside, 1) + eps)
        v = F.col(b.column).cast("double")
        props.append(F.percentile_approx(F.when(_inside(b, v), v), F.array(F.lit(p_lo), F.lit(p_hi)), _ACCURACY))
    got = df.agg(*[p.alias(f"_q{i}") for i, p in enumerate(props)]).first()
    _check(df, [(b, (got[f"_q{i}"][0], got[f"_q{i}"][1])) for i, b in enumerate(brackets)])


def _check(df: DataFrame, proposed: list) -> None:
    """Count values below, inside and at the ends of each proposed bracket and move into it."""
    brackets = [b for b, _ in proposed]
    proposals = [p for _, p in proposed]
    checks = []
    for i, (b, (lo, hi)) in enumerate(zip(brackets, proposals)):
        v = F.col(b.column).cast("double")
        checks += [
            F.count_if(_inside(b, v) & (v < F.lit(lo))).alias(f"_lt{i}"),
            F.count_if((v >= F.lit(lo)) & (v <= F.lit(hi))).alias(f"_in{i}"),
            F.count_if(v == F.lit(lo)).alias(f"_eqlo{i}"),
            F.count_if(v == F.lit(hi)).alias(f"_eqhi{i}"),
        ]
    counted = df.agg(*checks).first()
    for i, (b, (lo, hi)) in enumerate(zip(brackets, proposals)):
        start = b.below + int(counted[f"_lt{i}"])
        inside = int(counted[f"_in{i}"])
        eq_lo, eq_hi = int(counted[f"_eqlo{i}"]), int(counted[f"_eqhi{i}"])
        ranks = b.open_ranks
        if not (start <= ranks[0] and start + inside > ranks[-1]):
            b.slack *= 4
            continue
        for r in ranks:
            if r < start + eq_lo:
                b.found[r] = lo
            elif r >= start + inside - eq_hi:
                b.found[r] = hi
        if lo == hi or not b.open_ranks:
            b.inside = 0
            continue
        b.lo, b.hi = math.nextafter(lo, math.inf), math.nextafter(hi, -math.inf)
        b.below, b.inside = start + eq_lo, inside - eq_lo - eq_hi


def _pick(df: DataFrame, brackets: list[_Bracket]) -> None:
    """Number each small bracket's values in order and take the values at the open ranks."""
    todo = [b for b in brackets if b.open_ranks]
    if not todo:
        return
    parts = [
        df.select(F.lit(b.column).alias(_C), F.col(b.column).cast("double").alias(_V)).where(
            F.col(_V).isNotNull() & _inside(b, F.col(_V))
        )
        for b in todo
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    numbered = rows.withColumn("_r", F.row_number().over(Window.partitionBy(_C).orderBy(_V)) - 1)
    wanted = None
    for b in todo:
        cond = (F.col(_C) == F.lit(b.column)) & F.col("_r").isin([r - b.below for r in b.open_ranks])
        wanted = cond if wanted is None else (wanted | cond)
    by_column = {b.column: b for b in todo}
    for r in numbered.where(wanted).select(_C, "_r", _V).collect():
        b = by_column[r[_C]]
        b.found[int(r["_r"]) + b.below] = r[_V]


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each numeric column's non-null values; None for an all-null column.

    The median is the middle value, or the mean of the two middle values for an even count.
    Callers should pass a persisted or freshly written table: it is scanned a few times.
    """
    if not columns:
        return {}
    # First pass: counts, and a sketch bracket around the middle that the counting pass checks.
    eps = 2.0 / _ACCURACY
    first = df.agg(
        *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(columns)],
        *[
            F.percentile_approx(F.col(c).cast("double"), F.array(F.lit(max(0.0, 0.5 - eps)), F.lit(min(1.0, 0.5 + eps))), _ACCURACY).alias(f"_q{i}")
            for i, c in enumerate(columns)
        ],
    ).first()
    brackets = []
    proposals = []
    for i, c in enumerate(columns):
        n = int(first[f"_n{i}"])
        if n:
            b = _Bracket(c, n, inside=n)
            brackets.append(b)
            proposals.append(None if n <= _DIRECT_READ_ROWS else tuple(first[f"_q{i}"]))
    checked = [(b, p) for b, p in zip(brackets, proposals) if p is not None]
    if checked:
        _check(df, checked)
    for _ in range(_MAX_PASSES):
        open_brackets = [b for b in brackets if b.open_ranks and b.inside > _DIRECT_READ_ROWS]
        if not open_brackets:
            break
        _narrow(df, open_brackets)
    _pick(df, brackets)
    result: dict[str, float | None] = {c: None for c in columns}
    for b in brackets:
        lo, hi = (b.found[r] for r in b.ranks)
        result[b.column] = lo if lo == hi else (lo + hi) / 2.0
    return result


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = _ACCURACY) -> dict[str, float | None]:
    """Approximate medians from a mergeable quantile sketch; rank error at most n / accuracy."""
    if not columns:
        return {}
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in columns]
    ).first()
    return {c: (None if row[c] is None else float(row[c])) for c in columns}


def modes(df: DataFrame, columns: list[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; ties go to the smallest value.

    Text, date and boolean columns are counted together in one aggregation over their text
    form, whose order matches theirs.  Other types are counted one column at a time.
    Counting is a grouped aggregate with map-side partial counts, so a value that fills a third
    of the table costs no more than any other.
    """
    result: dict[str, object] = {}
    if not columns:
        return result
    types = {f.name: f.dataType for f in df.schema.fields}
    as_text = [c for c in columns if isinstance(types[c], _ORDERED_AS_TEXT)]
    typed = [c for c in columns if c not in as_text]
    if as_text:
        rows = (
            df.select(*[F.col(c).cast("string").alias(c) for c in as_text])
            .unpivot([], as_text, _C, _V)
            .where(F.col(_V).isNotNull())
            .groupBy(_C, _V)
            .agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(_C)
            .agg(F.min_by(_V, F.struct((-F.col("_n")).alias("a"), F.col(_V).alias("b"))).alias(_V))
            .collect()
        )
        found = {r[_C]: r[_V] for r in rows}
        for c in as_text:
            result[c] = found.get(c)
    for c in typed:
        row = (
            df.where(F.col(c).isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.min_by(c, F.struct((-F.col("_n")).alias("a"), F.col(c).alias("b"))).alias(_V))
            .first()
        )
        result[c] = None if row is None else row[_V]
    return result


def typed_literal(value: object, dtype: T.DataType) -> Column:
    """A literal of the column's type; text forms from :func:`modes` are cast back."""
    if value is None:
        return F.lit(None).cast(dtype)
    return F.lit(value).cast(dtype)
