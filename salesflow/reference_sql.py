"""DuckDB reference SQL for the jobs in :mod:`salesflow.jobs` that clean and profile tables.

Each constant states, over the raw tables registered as views under their names, what the job
of the same name returns; the tests run both and compare.  Queries over cleaned tables reuse the
named subqueries of the wide-table reference (``plans/wide_reference.sql``).
"""

from __future__ import annotations

from salesflow.plans.reference import WIDE_SQL, dmean
from salesflow.schemas import DATED_TABLES, RAW_SCHEMAS

# The named subqueries of the wide-table reference, without its final SELECT.
WIDE_CTES = WIDE_SQL[: WIDE_SQL.rindex("SELECT DISTINCT * FROM sales_fixed")]

_PARSE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
)


def _parse(c: str = "date") -> str:
    return _PARSE.format(c=c)


def _median(expr: str, table: str) -> str:
    return (
        f"(SELECT avg(v) FROM (SELECT v, row_number() OVER (ORDER BY v) - 1 AS r, count(*) OVER () AS n "
        f"FROM (SELECT {expr} AS v FROM {table} WHERE {expr} IS NOT NULL)) WHERE r IN ((n - 1) // 2, n // 2))"
    )


def _mode(col: str, table: str) -> str:
    return (
        f"(SELECT {col} FROM (SELECT {col}, count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY {col}) "
        f"ORDER BY n DESC, {col} LIMIT 1)"
    )


STANDARDIZE_DATES_SQL = f"""
SELECT id, {_parse()} AS date, store_nbr, family, sales, onpromotion FROM daily_sales
"""

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM daily_sales"

OIL_DAILY_CALENDAR_SQL = WIDE_CTES + "SELECT date, dcoilwtico FROM oil_cal"

OIL_INTERPOLATE_SQL = WIDE_CTES + "SELECT date, v AS dcoilwtico FROM oil_line"

OIL_REPAIR_SQL = WIDE_CTES + "SELECT date, dcoilwtico FROM oil_clean"

IMPUTE_MEDIAN_SALES_SQL = f"""
SELECT id, date, store_nbr, family, coalesce(sales, {_median("sales", "daily_sales")}) AS sales, onpromotion
FROM daily_sales
"""

IMPUTE_MODE_FAMILY_SQL = f"""
SELECT id, date, store_nbr, coalesce(family, {_mode("family", "daily_sales")}) AS family, sales, onpromotion
FROM daily_sales
"""

CLEAN_SALES_TABLE_SQL = WIDE_CTES + "SELECT * FROM sales_clean"

CLEAN_TRANSACTIONS_TABLE_SQL = WIDE_CTES + "SELECT * FROM tx_clean"

CLEAN_STORE_LIST_SQL = WIDE_CTES + "SELECT * FROM stores_clean"

UNIFY_STAR_SQL = WIDE_CTES + "SELECT * FROM joined"

FILL_CONSTANTS_SQL = WIDE_CTES + "SELECT * FROM filled"

LOAD_RAW_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, {len(s.fields)}::BIGINT AS n_columns FROM {t}"
    for t, s in RAW_SCHEMAS.items()
)

NULL_PROFILE_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS n_nulls, "
    f"round(count(*) FILTER (WHERE {f.name} IS NULL) / count(*) * 100.0 * 100.0) / 100.0 AS null_pct FROM {t}"
    for t, s in RAW_SCHEMAS.items()
    for f in s.fields
) + "\n) WHERE n_nulls > 0"

DUPLICATE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, n AS n_rows, n - d AS n_duplicates, "
    f"round((n - d) / NULLIF(n, 0) * 100.0 * 100.0) / 100.0 AS duplicate_pct "
    f"FROM (SELECT (SELECT count(*) FROM {t}) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS d)"
    for t in RAW_SCHEMAS
)

DATE_RANGE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, min({_parse()}) AS min_date, max({_parse()}) AS max_date FROM {t}"
    for t in DATED_TABLES
)

SALES_SUMMARY_STATS_SQL = f"""
SELECT count(sales) AS n_values, min(sales) AS min_sales, max(sales) AS max_sales,
       {dmean("sales")} AS mean_sales,
       {_median("sales", "daily_sales")} AS median_sales,
       {_mode("sales", "daily_sales")} AS mode_sales
FROM daily_sales
"""

_CATEGORICAL = (
    ("daily_sales", "family"), ("stores", "city"), ("stores", "state"), ("stores", "type"),
    ("holiday_events", "type"), ("holiday_events", "locale"), ("holiday_events", "locale_name"),
)

ENCODE_CATEGORICALS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS column_name, value, CAST(dense_rank() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM {t} WHERE {c} IS NOT NULL)"
    for t, c in _CATEGORICAL
)

FIRST_EVENT_PER_DATE_SQL = WIDE_CTES + """
SELECT date, type, locale, locale_name, description, transferred
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY rn) AS k FROM hol_distinct)
WHERE k = 1
"""

_WIDE_COLS = (
    "id", "date", "store_nbr", "family", "sales", "onpromotion", "city", "state", "store_type", "cluster",
    "transactions", "dcoilwtico", "holiday_type", "locale", "locale_name", "description", "transferred",
)

RESIDUAL_NULLS_SQL = (
    f"WITH wide AS ({WIDE_SQL})\nSELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_nulls FROM wide" for c in _WIDE_COLS
    )
    + "\n) WHERE n_nulls > 0"
)

SALES_STREAM_INGEST_SQL = f"""
SELECT DISTINCT id, {_parse()} AS date, store_nbr, family, sales, onpromotion FROM daily_sales
"""

STORE_TOTALS_STREAM_SQL = """
SELECT store_nbr,
       CASE WHEN count(sales) > 0 THEN CAST(SUM(CAST(sales AS DECIMAL(38,12))) AS DOUBLE) END AS total_sales,
       count(*) AS n_rows
FROM (SELECT DISTINCT * FROM daily_sales) GROUP BY store_nbr
"""

SALES_UPSERT_BY_KEY_SQL = f"""
SELECT id, date, store_nbr, family, sales, onpromotion FROM (
    SELECT *, row_number() OVER (PARTITION BY date, store_nbr, family
                                 ORDER BY id DESC, sales DESC NULLS LAST, onpromotion DESC NULLS LAST) AS k
    FROM (SELECT DISTINCT id, {_parse()} AS date, store_nbr, family, sales, onpromotion FROM daily_sales)
    WHERE date IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL)
WHERE k = 1
"""

TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
    f"'{f.dataType.simpleString()}' AS data_type, (SELECT count(*) FROM {t}) AS n_rows, {len(s.fields)} AS n_columns"
    for t, s in RAW_SCHEMAS.items()
    for i, f in enumerate(s.fields)
)


def _audit_frame(name: str, frame: str, cols: list[str]) -> str:
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
    return f"SELECT '{name}' AS t, count(*) AS n, ({nulls}) AS z FROM ({frame})"


_AUDIT_COLUMNS = {t: [f.name for f in s.fields] for t, s in RAW_SCHEMAS.items()}
_PARSED = {
    "daily_sales": "SELECT * FROM sales_parsed",
    "stores": "SELECT * FROM stores",
    "holiday_events": "SELECT date, type, locale, locale_name, description, transferred FROM hol_parsed",
    "oil_prices": f"SELECT {_parse()} AS date, dcoilwtico FROM oil_prices",
    "daily_transactions": f"SELECT {_parse()} AS date, store_nbr, transactions FROM daily_transactions",
}
_DEDUPED = {
    "daily_sales": "SELECT * FROM sales_distinct",
    "stores": "SELECT * FROM stores_distinct",
    "holiday_events": "SELECT date, type, locale, locale_name, description, transferred FROM hol_distinct",
    "oil_prices": "SELECT * FROM oil_distinct",
    "daily_transactions": "SELECT * FROM tx_distinct",
}
_CLEANED = {
    "daily_sales": "SELECT * FROM sales_clean",
    "stores": "SELECT * FROM stores_clean",
    "holiday_events": "SELECT date, type, locale, locale_name, description, transferred FROM hol_clean",
    "oil_prices": "SELECT * FROM oil_clean",
    "daily_transactions": "SELECT * FROM tx_clean",
}


def _audit_stage(stage: str, before: dict, after: dict) -> str:
    parts = []
    for t, cols in _AUDIT_COLUMNS.items():
        b = _audit_frame(t, before[t], cols)
        a = _audit_frame(t, after[t], cols)
        parts.append(
            f"SELECT '{stage}' AS stage, '{t}' AS table_name, b.n AS n_rows_before, a.n AS n_rows_after, "
            f"{len(cols)} AS n_columns, b.z AS n_nulls_before, a.z AS n_nulls_after "
            f"FROM ({b}) b JOIN ({a}) a ON a.t = b.t"
        )
    return "\nUNION ALL\n".join(parts)


# Rows and null cells before and after each cleaning stage, per table.
CLEANING_AUDIT_SQL = WIDE_CTES + "\nUNION ALL\n".join([
    _audit_stage("dates", {t: f"SELECT * FROM {t}" for t in _AUDIT_COLUMNS}, _PARSED),
    _audit_stage("duplicates", _PARSED, _DEDUPED),
    _audit_stage("nulls", _DEDUPED, _CLEANED),
])

_JOINED_NULLS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS c, count(*) FILTER (WHERE {c} IS NULL) AS n FROM joined" for c in _WIDE_COLS
)

# Shape, repeats, date range and nulls of the joined table before its final fill.
VALIDATE_WIDE_SQL = WIDE_CTES + f"""
SELECT (SELECT count(*) FROM joined) AS n_rows,
       {len(_WIDE_COLS)} AS n_columns,
       (SELECT n FROM joined_repeats) AS n_duplicates,
       (SELECT min(date) FROM joined) AS min_date,
       (SELECT max(date) FROM joined) AS max_date,
       coalesce((SELECT list({{'column_name': c, 'n_nulls': n,
                               'null_pct': round(n / (SELECT count(*) FROM joined) * 100.0 * 100.0) / 100.0}}
                             ORDER BY n DESC, c)
                 FROM ({_JOINED_NULLS}) WHERE n > 0),
                []) AS nulls
"""
