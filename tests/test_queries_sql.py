"""Every batch query equals its plain-SQL statement, on DuckDB, over the small tables."""

from __future__ import annotations

import re

import pytest
from compare import duck, same_rows

from logweave.plans import queries as q
from logweave.plans.sql_statements import STATEMENTS

QUERIES = {
    "read_logs": q.read_logs_query,
    "extract_fields": q.extract_fields_query,
    "status_hits": q.status_hits_query,
    "ip_hits": q.ip_hits_query,
    "url_hits": q.url_hits_query,
    "url_timings": q.url_timings_query,
    "status_hour_counts": q.status_hour_counts,
    "status_counts": q.status_counts,
    "status_pivot": q.status_pivot,
    "status_totals": q.status_totals,
    "status_hourly": q.status_hourly,
    "with_totals_status_hour": q.with_totals_status_hour,
    "url_hour_avg": q.url_hour_avg,
    "url_avg": q.url_avg,
    "url_hourly_avg": q.url_hourly_avg,
    "with_totals_url_hour_avg": q.with_totals_url_hour_avg,
    "edge_status_hourly": q.edge_status_hourly,
    "edge_url_avg": q.edge_url_avg,
    "cache_outcome_hourly": q.cache_outcome_hourly,
    "url_latency_percentiles": q.url_latency_percentiles,
    "requests_in_flight": q.requests_in_flight,
    "slower_urls": q.slower_urls,
    "chronological_log_job": q.chronological_log_job,
    "rate_limit_trial": q.rate_limit_trial,
    "weekly_clients": q.weekly_clients,
    "cache_miss_origin_times": q.cache_miss_origin_times,
}


@pytest.fixture(scope="module")
def con(tiny):
    return duck(tiny)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, tiny, con, name):
    ok, why = same_rows(QUERIES[name](spark, tiny), con, STATEMENTS[name])
    assert ok, why
