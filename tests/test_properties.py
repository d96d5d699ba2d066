"""Random small feeds: the monthly features and the baseline agree with their SQL statements."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopcast import expected_sql as X
from shopcast import jobs
from tests.compare import assert_same
from tests.fixtures import write_tables

# Made-up feeds: dirty dates, missing and NaN prices, returns, null shops, unknown items.
DATES = st.one_of(
    st.none(),
    st.sampled_from(["", "n/a", "2015-02-30", "31.10.2015", " 2015-10-05 ", "2015-10-31", "2015-11-01", "1999-12-31"]),
    st.dates(dt.date(2012, 11, 1), dt.date(2015, 11, 15)).map(lambda d: d.isoformat()),
)
PRICES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, 0.5, 3.0, 250.0, 1e6]))
COUNTS = st.sampled_from([-2.0, -1.0, 0.0, 1.0, 1.0, 2.0, 5.0, 30.0])
ROW = st.tuples(DATES, st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 6), PRICES, COUNTS)


def _feed(rows):
    loaded = dt.datetime(2015, 11, 20, tzinfo=dt.timezone.utc)
    return [(d, None, s, i, p, c, loaded) for d, s, i, p, c in rows]


PRODUCTS = [(0, "a", 1), (1, "b", None), (2, "c", 2), (3, "d", 9), (4, " e ", 1), (5, "a", 2)]
CATEGORIES = [(1, "x"), (2, "y")]
GRID = [(10, 0, 0), (11, 1, 2), (12, 2, 2), (13, 2, 2), (14, 3, 6), (15, 0, 4)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40), repeat=st.integers(1, 3))
def test_random_feeds_match_sql(spark, rows, repeat):
    folder = tempfile.mkdtemp(prefix="shopcast-prop-")
    sales = _feed(rows) * repeat  # repeated loads of the same records
    write_tables(spark, folder, sales, PRODUCTS, CATEGORIES, GRID)
    for name, sql in [
        ("monthly_features", X.MONTHLY_FEATURES_SQL),
        ("unmatched_monthly_groups", X.UNMATCHED_MONTHLY_GROUPS_SQL),
        ("last_record_per_pair", X.LAST_RECORD_PER_PAIR_SQL),
        ("last_value_baseline", X.LAST_VALUE_BASELINE_SQL),
        ("build_features", X.BUILD_FEATURES_SQL),
    ]:
        assert_same(getattr(jobs, name)(spark, folder), folder, sql)
    assert os.path.isdir(folder)
