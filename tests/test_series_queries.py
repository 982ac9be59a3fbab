"""The series jobs against DuckDB reference SQL, with large blocks and with blocks small
enough that every series is cut and the halo copies carry the windows across the cuts."""

from __future__ import annotations

import pytest

from fluxcast.plans import archive_series as A
from oracle import assert_matches_sql

CASES = [
    (A.lag_features, A.LAG_FEATURES_SQL),
    (A.forward_fill_limit, A.FORWARD_FILL_LIMIT_SQL),
    (A.rolling_max, A.ROLLING_MAX_SQL),
    (A.rolling_mean, A.ROLLING_MEAN_SQL),
    (A.rolling_std, A.ROLLING_STD_SQL),
    (A.first_difference, A.FIRST_DIFFERENCE_SQL),
    (A.second_difference, A.SECOND_DIFFERENCE_SQL),
    (A.threshold_crossing, A.THRESHOLD_CROSSING_SQL),
    (A.rolling_crossing_count, A.ROLLING_CROSSING_COUNT_SQL),
    (A.lookahead_max_label, A.LOOKAHEAD_MAX_LABEL_SQL),
    (A.feature_set, A.FEATURE_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_windows_match_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_windows_independent_of_blocks(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir, block_rows=3000), odd_dir, sql)


def test_complete_rows(spark, sf001):
    assert_matches_sql(A.complete_feature_rows(spark, sf001), sf001, A.COMPLETE_ROWS_SQL)


@pytest.mark.parametrize("job,sql", [
    (A.calendar_partitions, A.CALENDAR_PARTS_SQL),
    (A.upsample_grid, A.UPSAMPLE_GRID_SQL),
    (A.take_rows, A.TAKE_ROWS_SQL),
    (A.hourly_features, A.HOURLY_FEATURES_SQL),
], ids=["calendar", "grid", "take_rows", "hourly"])
def test_series_tables_match_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
