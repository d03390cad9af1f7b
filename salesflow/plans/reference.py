"""DuckDB reference SQL shared by the analyses' own reference queries.

``WIDE_SQL`` computes the finished wide table from the five raw tables (registered as views
under their names); each analysis states its result as a query over it.
"""

from __future__ import annotations

from pathlib import Path

WIDE_SQL = (Path(__file__).with_name("wide_reference.sql")).read_text(encoding="utf-8")

# Dates that are national public holidays in the cleaned holiday calendar.
NATIONAL_HOLIDAYS_SQL = """
SELECT DISTINCT date FROM (
    SELECT coalesce(date, (SELECT date FROM (
               SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM parsed) WHERE date IS NOT NULL GROUP BY date)
           ORDER BY n DESC, date LIMIT 1)) AS date, type, locale
    FROM (SELECT DISTINCT * FROM parsed)
)
WHERE type = 'Holiday' AND locale = 'National' AND date IS NOT NULL
"""

PARSED_HOLIDAYS_SQL = """
SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
       type, locale, locale_name, description, transferred
FROM holiday_events
"""

# Exact sum and mean as the Spark side computes them: in decimal, then to double.
def dsum(expr: str) -> str:
    return f"CAST(SUM(CAST({expr} AS DECIMAL(38,12))) AS DOUBLE)"


def dmean(expr: str) -> str:
    return f"(CAST(SUM(CAST({expr} AS DECIMAL(38,12))) AS DOUBLE) / NULLIF(COUNT({expr}), 0))"


def round2(expr: str) -> str:
    return f"(round(({expr}) * 100.0) / 100.0)"


def over_wide(query: str, holidays: bool = False, ctes: str = "") -> str:
    """``query`` with ``wide`` (and optionally ``holidays``, the national dates) defined.

    ``ctes`` adds further named subqueries after those.
    """
    parts = [f"wide AS ({WIDE_SQL})"]
    if holidays:
        parts += [f"parsed AS ({PARSED_HOLIDAYS_SQL})", f"holidays AS ({NATIONAL_HOLIDAYS_SQL})"]
    if ctes:
        parts.append(ctes.strip())
    return "WITH " + ",\n".join(parts) + "\n" + query
