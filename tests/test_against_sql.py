"""Each job against an independent DuckDB statement of the same result."""

from __future__ import annotations

import pytest

from aerolith.plans import checks_sql as q
from aerolith.plans import jobs
from tests.fixtures import assert_same_rows

CASES = [
    ("silver_flights", q.SILVER_FLIGHTS_SQL),
    ("fact_flights", q.FACT_FLIGHTS_SQL),
    ("stage_flights", q.STAGE_FLIGHTS_SQL),
    ("dim_airline", q.DIM_AIRLINE_SQL),
    ("silver_airports", q.SILVER_AIRPORTS_SQL),
    ("upsert_dim_airport", q.UPSERT_DIM_AIRPORT_SQL),
    ("flight_details", q.FLIGHT_DETAILS_SQL),
    ("reconcile_flights", q.RECONCILE_FLIGHTS_SQL),
    ("airport_metrics", q.AIRPORT_METRICS_SQL),
    ("airline_rankings", q.AIRLINE_RANKINGS_SQL),
    ("seasonal_trends", q.SEASONAL_TRENDS_SQL),
    ("flight_delays", q.FLIGHT_DELAYS_SQL),
    ("delay_analysis", q.DELAY_ANALYSIS_SQL),
    ("sector_analysis", q.SECTOR_ANALYSIS_SQL),
    ("status_mix", q.STATUS_MIX_SQL),
    ("operated_airport_metrics", q.OPERATED_AIRPORT_METRICS_SQL),
    ("operated_airline_rankings", q.OPERATED_AIRLINE_RANKINGS_SQL),
    ("scheduled_trends", q.SCHEDULED_TRENDS_SQL),
    ("emission_factors", q.EMISSION_FACTORS_SQL),
    ("emissions_analysis", q.EMISSIONS_ANALYSIS_SQL),
    ("load_airports", q.LOAD_AIRPORTS_SQL),
    ("score_airports", q.SCORE_AIRPORTS_SQL),
    ("top_scored_airports", q.TOP_SCORED_AIRPORTS_SQL),
    ("emission_totals", q.EMISSION_TOTALS_SQL),
    ("quality_trends", q.QUALITY_TRENDS_SQL),
    ("delay_histogram", q.DELAY_HISTOGRAM_SQL),
    ("sector_loading", q.SECTOR_LOADING_SQL),
    ("classify_notams", q.CLASSIFY_NOTAMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, root, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, root), sql, duck)
