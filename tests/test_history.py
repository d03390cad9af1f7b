"""The history of deliveries against a replay of each moment; all records are made up for the test."""

import datetime as dt
import random

from salesflow.plans.history import sales_history, sales_known_at
from salesflow.plans.upsert import KEY

LINES = "line_id long, table_name string, file_name string, arrived_at timestamp, line string"


def test_every_moment_equals_a_replay(spark):
    draw, start = random.Random(5), dt.datetime(2020, 1, 1)
    at = lambda hour: start + dt.timedelta(hours=hour)
    rows = []
    for i in range(300):
        record = f"{draw.randrange(12)},2017-1-{draw.randrange(1, 4)},{draw.randrange(1, 3)},A,{draw.randrange(3)},0"
        rows.append((i, "daily_sales", f"f{i % 7}", at(draw.randrange(10)), record))
    rows += [(900, "daily_sales", "f", start, "1,n/a,1,A,5,0"), (901, "daily_sales", "f", start, "x,2017-01-01,1,A,5,0"), (902, "oil_prices", "f", start, "2017-01-01,5")]
    history = sales_history(spark.createDataFrame(rows, LINES)).cache()
    assert history.count() == history.select(*KEY, "known_from").distinct().count()
    for hour in range(-1, 11):
        known = {}
        seen = set()
        for line_id, _, _, arrived, record in sorted(rows[:300], key=lambda r: (r[3], r[0])):
            number, date, store, family, sales, _ = record.split(",")
            if arrived <= at(hour) and record not in seen:
                seen.add(record)
                key, version = (date, int(store)), (int(number), arrived, line_id, float(sales))
                known[key] = max(known.get(key, version), version)
        found = {(f"{r.date.year}-{r.date.month}-{r.date.day}", r.store_nbr): (r.id, r.sales) for r in sales_known_at(history, at(hour)).collect()}
        assert found == {key: (v[0], v[3]) for key, v in known.items()}
