"""Each SQL-describable job against its DuckDB statement, on clean and odd tables."""

from __future__ import annotations

import pytest

from shopcast import expected_sql as X
from shopcast import jobs
from tests.compare import assert_same

CASES = {
    "item_info": X.ITEM_INFO_SQL,
    "daily_sales_calendar": X.DAILY_SALES_CALENDAR_SQL,
    "monthly_features": X.MONTHLY_FEATURES_SQL,
    "sorted_monthly_features": X.SORTED_MONTHLY_FEATURES_SQL,
    "monthly_units": X.MONTHLY_UNITS_SQL,
    "monthly_mean_price": X.MONTHLY_MEAN_PRICE_SQL,
    "monthly_first_value": X.MONTHLY_FIRST_VALUE_SQL,
    "clipped_monthly_units": X.CLIPPED_MONTHLY_UNITS_SQL,
    "unmatched_monthly_groups": X.UNMATCHED_MONTHLY_GROUPS_SQL,
    "parse_sale_dates": X.PARSE_SALE_DATES_SQL,
    "filter_positive_sales": X.FILTER_POSITIVE_SALES_SQL,
    "filter_non_negative_sales": X.FILTER_NON_NEGATIVE_SALES_SQL,
    "october_sales": X.OCTOBER_SALES_SQL,
    "october_sale_days": X.OCTOBER_SALE_DAYS_SQL,
    "daily_month_fields": X.DAILY_MONTH_FIELDS_SQL,
    "ingest_sales": X.INGEST_SALES_SQL,
    "ingest_dimensions": X.INGEST_DIMENSIONS_SQL,
    "split_sales": X.SPLIT_SALES_SQL,
    "split_three_way": X.SPLIT_THREE_WAY_SQL,
    "build_features": X.BUILD_FEATURES_SQL,
    "build_features_three_way": X.BUILD_FEATURES_THREE_WAY_SQL,
    "last_record_per_pair": X.LAST_RECORD_PER_PAIR_SQL,
    "grid_last_record": X.GRID_LAST_RECORD_SQL,
    "sum_by_grid_id": X.SUM_BY_GRID_ID_SQL,
    "last_value_baseline": X.LAST_VALUE_BASELINE_SQL,
    "baseline_grid_rmse": X.BASELINE_GRID_RMSE_SQL,
    "grid_join_scored": X.GRID_JOIN_SCORED_SQL,
    "evaluation_frame": X.EVALUATION_FRAME_SQL,
    "grid_rmse": X.GRID_RMSE_SQL,
    "grid_month_panel": X.GRID_MONTH_PANEL_SQL,
    "model_inputs": X.MODEL_INPUTS_SQL,
    "incremental_features_merge": X.MONTHLY_FEATURES_SQL,
    "stream_ingest_sales": X.INGEST_SALES_SQL,
    "stream_split_sales": X.SPLIT_SALES_SQL,
    "stream_monthly_features": X.MONTHLY_FEATURES_SQL,
    "stream_last_value_baseline": X.LAST_VALUE_BASELINE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_small(spark, small_dir, name):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_odd(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, CASES[name])
