"""Declared schemas of the five raw retail inputs and of the wide sales table.

Raw files arrive with dates as text and nothing enforced, so every table is read with a
declared schema instead of inferred types.  The nullability flags record which columns the
source guarantees to be filled; the cleaning policy uses them to decide which integer columns
can receive a (possibly fractional) median and therefore become DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import types as T

DAILY_SALES = "daily_sales"
STORES = "stores"
HOLIDAY_EVENTS = "holiday_events"
OIL_PRICES = "oil_prices"
DAILY_TRANSACTIONS = "daily_transactions"

TABLE_NAMES = (DAILY_SALES, STORES, HOLIDAY_EVENTS, OIL_PRICES, DAILY_TRANSACTIONS)
DATED_TABLES = (DAILY_SALES, HOLIDAY_EVENTS, OIL_PRICES, DAILY_TRANSACTIONS)


def _field(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


RAW_SCHEMAS: dict[str, T.StructType] = {
    DAILY_SALES: T.StructType([
        _field("id", T.LongType(), False),
        _field("date", T.StringType()),
        _field("store_nbr", T.LongType()),
        _field("family", T.StringType()),
        _field("sales", T.DoubleType()),
        _field("onpromotion", T.LongType()),
    ]),
    STORES: T.StructType([
        _field("store_nbr", T.LongType(), False),
        _field("city", T.StringType(), False),
        _field("state", T.StringType(), False),
        _field("type", T.StringType(), False),
        _field("cluster", T.LongType(), False),
    ]),
    HOLIDAY_EVENTS: T.StructType([
        _field("date", T.StringType(), False),
        _field("type", T.StringType(), False),
        _field("locale", T.StringType(), False),
        _field("locale_name", T.StringType(), False),
        _field("description", T.StringType(), False),
        _field("transferred", T.BooleanType(), False),
    ]),
    OIL_PRICES: T.StructType([
        _field("date", T.StringType(), False),
        _field("dcoilwtico", T.DoubleType()),
    ]),
    DAILY_TRANSACTIONS: T.StructType([
        _field("date", T.StringType(), False),
        _field("store_nbr", T.LongType(), False),
        _field("transactions", T.LongType()),
    ]),
}

# Columns of the finished wide table, in order.
WIDE_COLUMNS = (
    "id", "date", "store_nbr", "family", "sales", "onpromotion",
    "city", "state", "store_type", "cluster", "transactions", "dcoilwtico",
    "holiday_type", "locale", "locale_name", "description", "transferred",
)

# Column holding each row's position in its source file; used where "first in file order"
# matters and excluded from every profile and duplicate check.
ROW_ORDER = "_row_order"
