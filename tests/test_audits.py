"""Archive audits against DuckDB reference SQL on the table copy with nulls and repeats."""

from __future__ import annotations

import datetime as dt

import pytest
from fluxcast.plans import audits as A
from oracle import assert_matches_sql, duck

CASES = [
    (A.archive_rows_ingest, A.ARCHIVE_ROWS_INGEST_SQL),
    (A.unit_scaled, A.UNIT_SCALE_SQL),
    (A.quality_mask, A.QUALITY_MASK_SQL),
    (A.flag_audit, A.FLAG_AUDIT_SQL),
    (A.negative_value_audit, A.NEGATIVE_VALUE_AUDIT_SQL),
    (A.null_profile, A.NULL_PROFILE_SQL),
    (A.distinct_flags, A.DISTINCT_FLAGS_SQL),
    (A.time_bounds, A.TIME_BOUNDS_SQL),
    (A.latest_row, A.LATEST_ROW_SQL),
    (A.gap_audit, A.GAP_AUDIT_SQL),
    (A.order_audit, A.ORDER_AUDIT_SQL),
    (A.describe, A.DESCRIBE_SQL),
    (A.data_quality_report, A.DATA_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_matches_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_order_and_gap_audits_independent_of_blocks(spark, sf001):
    assert_matches_sql(A.order_audit(spark, sf001, block_rows=500), sf001, A.ORDER_AUDIT_SQL)
    assert_matches_sql(A.gap_audit(spark, sf001, block_rows=500), sf001, A.GAP_AUDIT_SQL)


def test_describe_approx_within_one_percent_of_rank(spark, sf001):
    got = {r["detector_id"]: r for r in A.describe_approx(spark, sf001).collect()}
    exact = duck(sf001, A.DESCRIBE_SQL).set_index("detector_id")
    sorted_vals = duck(sf001, """
        SELECT detector_id, list(x ORDER BY x) AS xs FROM (
          SELECT detector_id, CASE WHEN isnan(xrsb_flux) THEN NULL ELSE xrsb_flux * 1000000.0 END AS x
          FROM (SELECT *, row_number() OVER (PARTITION BY detector_id, time
                                             ORDER BY received_at DESC, source_file DESC) AS rn
                FROM flux_readings) WHERE rn = 1) WHERE x IS NOT NULL GROUP BY detector_id""")
    for _, row in sorted_vals.iterrows():
        det, xs = row["detector_id"], list(row["xs"])
        n = len(xs)
        g = got[det]
        assert g["count"] == exact.loc[det, "count"]
        for q, name in zip((0.25, 0.5, 0.75), ("q25", "q50", "q75")):
            target = int(q * (n - 1) + 0.5)
            ranks = [i for i, v in enumerate(xs) if v == g[name]]
            assert ranks, name
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_disorder_within_one_bulk_load(spark):
    # A detector whose days all arrive at once, then a late file, made up for the test.
    day = lambda d, m: dt.datetime(2024, 1, d, 0, m)
    load, late = dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2)
    rows = [(1, day(d, m), load, "a") for d in range(1, 9) for m in range(3)] + [(1, day(4, 1), load, "b"), (1, day(2, 0), late, "c")]
    got = A.disordered_rows(spark.createDataFrame(rows, "detector_id long, time timestamp, received_at timestamp, source_file string"))
    assert sorted((r["time"], r["prev_time"]) for r in got.collect()) == [(day(2, 0), day(8, 2)), (day(4, 1), day(4, 1))]
