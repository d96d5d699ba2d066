"""A feed where one shop-item pair holds far more than a third of the rows: results stay whole and exact."""

from __future__ import annotations

import datetime as dt

from shopcast import expected_sql as X
from shopcast import jobs
from tests.compare import assert_same
from tests.fixtures import write_tables


def test_hot_pair(spark, scratch):
    loaded = dt.datetime(2015, 11, 2, tzinfo=dt.timezone.utc)
    rows = []
    # Made-up records: pair (31, 17) sells on every day of 2015, several times a day.
    day = dt.date(2015, 1, 1)
    while day < dt.date(2015, 11, 1):
        for k in range(6):
            rows.append((day.isoformat(), None, 31, 17, 5.0 + k, float(1 + k % 3), loaded))
        day += dt.timedelta(days=1)
    for i in range(400):
        d = dt.date(2015, 1 + i % 10, 1 + i % 28)
        rows.append((d.isoformat(), None, i % 7, 1 + i % 11, 10.0, 1.0, loaded))
    products = [(i, f"item {i}", i % 3) for i in range(20)]
    categories = [(0, "c0"), (1, "c1"), (2, "c2")]
    grid = [(1000 + i, i % 7, i % 12) for i in range(60)] + [(2000, 31, 17)]
    folder = write_tables(spark, scratch, rows, products, categories, grid)
    hot = sum(1 for r in rows if (r[2], r[3]) == (31, 17))
    assert hot > len(rows) / 3
    for name, sql in [
        ("monthly_features", X.MONTHLY_FEATURES_SQL),
        ("last_record_per_pair", X.LAST_RECORD_PER_PAIR_SQL),
        ("last_value_baseline", X.LAST_VALUE_BASELINE_SQL),
        ("parse_sale_dates", X.PARSE_SALE_DATES_SQL),
    ]:
        assert_same(getattr(jobs, name)(spark, folder), folder, sql)
