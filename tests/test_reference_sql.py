"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, rows_of_duck, rows_of_spark
from tests.conftest import register
from textscreen.jobs import JOBS
from textscreen.plans.reference_sql import reference_sql

REFERENCE = reference_sql()
# Jobs whose reference states only part of the result: compare these columns.
PARTIAL = {"bloom_false_positive_audit_exact": ("bloom_false_positive_audit", ["distinct_keys", "true_hits"]),
           "moderate_live_chat_verdicts": ("moderate_live_chat", ["record_id", "user_id", "username", "text", "status", "learned"])}
# Jobs whose result is approximate by design are checked separately.
APPROXIMATE = {"approx_hourly_users"}
SCALES = ["sf0.01", "sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(n for n in REFERENCE if n not in APPROXIMATE))
def test_matches_reference(spark, duck, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    register(duck, folder)
    job_name, columns = PARTIAL.get(name, (name, None))
    result = JOBS[job_name](spark, folder)
    columns = columns or result.columns
    got = rows_of_spark(result.select(*columns), columns)
    want = rows_of_duck(duck, REFERENCE[name], columns)
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, f"spark-only {only_spark}\nduckdb-only {only_duck}"
    assert len(got) == len(want)


def test_approximate_users_within_bounds(spark, duck, data_dir):
    folder = f"{data_dir}/sf0.01"
    register(duck, folder)
    got = {r["hour_start"]: (r["messages"], r["users"]) for r in
           JOBS["approx_hourly_users"](spark, folder).collect()}
    want = rows_of_duck(duck, REFERENCE["approx_hourly_users"], ["hour_start", "messages", "users"])
    assert len(got) == len(want)
    for hour, messages, users in want:
        g_messages, g_users = got[hour]
        assert g_messages == messages
        assert g_users <= g_messages
        allowed = 2 if users < 40 else 0.05 * users
        assert abs(g_users - users) <= allowed
