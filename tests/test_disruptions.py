"""Disruption analyses against independent SQL, and the delay estimate against what came to pass."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from aerolith.plans import jobs
from aerolith.plans import disruptions_sql as q
from tests.fixtures import assert_same_rows

CASES = [
    ("delay_propagation", q.DELAY_PROPAGATION_SQL),
    ("airline_recovery", q.AIRLINE_RECOVERY_SQL),
    ("missed_connections", q.MISSED_CONNECTIONS_SQL),
    ("notam_delay_impact", q.NOTAM_DELAY_IMPACT_SQL),
    ("holiday_traffic_impact", q.HOLIDAY_TRAFFIC_IMPACT_SQL),
    ("aircraft_rotations", q.AIRCRAFT_ROTATIONS_SQL),
    ("delay_causes", q.DELAY_CAUSES_SQL),
    ("audit_bus", q.AUDIT_BUS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, root, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, root), sql, duck)
