"""Independent DuckDB statements of the disruption analyses and the bus audit, over the landed tables."""

from __future__ import annotations

from aerolith.plans.checks_sql import CLASSIFY_NOTAMS_SQL, RECONCILED_CTE, STAGE_FLIGHTS_CTE, _ts

_TIMED = "airline_icao IS NOT NULL AND flight_date IS NOT NULL AND departure_hour IS NOT NULL AND delay_minutes IS NOT NULL"

DELAY_PROPAGATION_SQL = f"""WITH {RECONCILED_CTE.strip()},
days AS (
  SELECT airline_icao, flight_date, avg(delay_minutes) FILTER (departure_hour < 12) > 15 AS late,
    avg(delay_minutes) FILTER (departure_hour >= 12) AS later
  FROM reconciled WHERE {_TIMED} GROUP BY ALL
)
SELECT airline_icao, count(*) AS days, count(*) FILTER (late) AS late_mornings,
  avg(later) FILTER (late) AS later_delay_after_late, avg(later) FILTER (NOT late) AS later_delay_after_on_time,
  avg(later) FILTER (late) - avg(later) FILTER (NOT late) AS carry_over_minutes
FROM days WHERE late IS NOT NULL AND later IS NOT NULL GROUP BY airline_icao"""

AIRLINE_RECOVERY_SQL = f"""WITH {RECONCILED_CTE.strip()},
hours AS (
  SELECT airline_icao, datediff('hour', TIMESTAMP '2000-01-01', CAST(flight_date AS TIMESTAMP)) + departure_hour AS hour, avg(delay_minutes) > 15 AS late
  FROM reconciled WHERE {_TIMED} GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY airline_icao ORDER BY hour) - row_number() OVER (PARTITION BY airline_icao, late ORDER BY hour) AS run,
    lead(hour) OVER (PARTITION BY airline_icao ORDER BY hour) AS next_hour
  FROM hours
),
runs AS (SELECT airline_icao, late, run, arg_max(coalesce(next_hour, -1), hour) AS ended, min(hour) AS began FROM numbered GROUP BY ALL),
sums AS (
  SELECT airline_icao, count(*) FILTER (late) AS disruptions, count(*) FILTER (late AND ended = -1) AS open_disruptions,
    avg(ended - began) FILTER (late AND ended >= 0) AS avg_recovery_hours, max(ended - began) FILTER (late AND ended >= 0) AS max_recovery_hours
  FROM runs GROUP BY airline_icao
)
SELECT *, row_number() OVER (ORDER BY avg_recovery_hours NULLS LAST, airline_icao) AS rank FROM sums"""

MISSED_CONNECTIONS_SQL = f"""WITH {STAGE_FLIGHTS_CTE.strip()},
f AS (
  SELECT *, coalesce(delay_minutes, 0) AS late FROM stage_flights
  WHERE scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL AND departure_icao <> '' AND arrival_icao <> ''
),
pairs AS (
  SELECT a.arrival_icao AS airport_icao, coalesce(a.status = 'cancelled', false) OR coalesce(b.status = 'cancelled', false)
    OR epoch_us(b.scheduled_departure) - epoch_us(a.scheduled_arrival) + (b.late - a.late) * 60000000 < 2700000000 AS missed
  FROM f a JOIN f b ON a.arrival_icao = b.departure_icao AND a.departure_icao <> b.arrival_icao
    AND b.scheduled_departure BETWEEN a.scheduled_arrival + INTERVAL 45 MINUTE AND a.scheduled_arrival + INTERVAL 180 MINUTE
)
SELECT airport_icao, count(*) AS connections, count(*) FILTER (missed) AS missed, count(*) FILTER (missed) / count(*) AS missed_rate
FROM pairs GROUP BY airport_icao"""

NOTAM_DELAY_IMPACT_SQL = f"""WITH {STAGE_FLIGHTS_CTE.strip()},
typed AS ({CLASSIFY_NOTAMS_SQL}),
notices AS (
  SELECT icao_location, notam_type, {_ts("valid_from")} AS since, {_ts("valid_to")} AS until FROM typed
  QUALIFY row_number() OVER (PARTITION BY notam_id ORDER BY {_ts("collected_at")} DESC NULLS LAST, message DESC NULLS LAST) = 1
),
f AS (SELECT * FROM stage_flights WHERE departure_icao IS NOT NULL AND scheduled_departure IS NOT NULL),
matched AS (
  SELECT DISTINCT f.flight_id, coalesce(n.notam_type, 'none') AS notam_type, f.delay_minutes, f.status
  FROM f LEFT JOIN notices n ON n.icao_location = f.departure_icao AND n.since <= f.scheduled_departure
    AND (n.until IS NULL OR n.until >= f.scheduled_departure)
)
SELECT notam_type, count(*) AS flights, avg(delay_minutes) AS avg_delay_minutes,
  avg(CASE WHEN delay_minutes <= 15 THEN 1.0 WHEN delay_minutes > 15 THEN 0.0 END) AS on_time_rate,
  count(*) FILTER (status = 'cancelled') / count(*) AS cancellation_rate
FROM matched GROUP BY notam_type"""

HOLIDAY_TRAFFIC_IMPACT_SQL = f"""WITH {RECONCILED_CTE.strip()},
records AS (
  SELECT CASE WHEN json_valid(value) THEN value END AS r
  FROM (SELECT topic, value FROM bus_messages UNION ALL SELECT topic, value FROM reference_messages) WHERE topic = 'eu-reference'
),
holidays AS (
  SELECT DISTINCT r->>'$.country' AS country, TRY_CAST(r->>'$.date' AS DATE) AS date FROM records
  WHERE r->>'$._kind' = 'holiday' AND r->>'$.country' <> '' AND r->>'$.name' <> ''
    AND regexp_full_match(r->>'$.date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(r->>'$.date' AS DATE) IS NOT NULL
),
f AS (
  SELECT departure_country AS country, (departure_country, flight_date) IN (SELECT (country, date) FROM holidays) AS is_holiday, flight_date, delay_minutes
  FROM reconciled WHERE flight_date IS NOT NULL AND departure_country IN (SELECT country FROM holidays)
)
SELECT country, is_holiday, count(DISTINCT flight_date) AS days, count(*) AS flights, count(*) / count(DISTINCT flight_date) AS flights_per_day,
  avg(delay_minutes) AS avg_delay_minutes, avg(CASE WHEN delay_minutes <= 15 THEN 1.0 WHEN delay_minutes > 15 THEN 0.0 END) AS on_time_rate
FROM f GROUP BY country, is_holiday"""

DELAY_CAUSES_SQL = f"""WITH {RECONCILED_CTE.strip()},
w AS (
  SELECT station_icao, {_ts("observed_at")} AS seen_at, condition, wind_speed_ms,
    CASE WHEN regexp_full_match(visibility_m, '[0-9]+([.][0-9]+)?') THEN CAST(visibility_m AS DOUBLE) END AS metres
  FROM weather_reports WHERE (kind IS NULL OR lower(trim(kind)) IN ('', 'metar')) AND temperature_c BETWEEN -80 AND 60
  QUALIFY row_number() OVER (PARTITION BY station_icao, {_ts("observed_at")} ORDER BY {_ts("collected_at")} DESC NULLS LAST, temperature_c DESC) = 1
),
nearest AS (
  SELECT flight_key, coalesce(metres < 3000, false) OR coalesce(wind_speed_ms * 3.6 > 50, false) OR coalesce(condition IN ('Thunderstorm', 'Snow', 'Fog', 'Blizzard'), false) AS adverse
  FROM reconciled JOIN (SELECT flight_id, scheduled_departure FROM stage_flights) USING (flight_id)
    JOIN w ON station_icao = departure_icao AND seen_at BETWEEN scheduled_departure - INTERVAL 1 HOUR AND scheduled_departure + INTERVAL 1 HOUR
  QUALIFY row_number() OVER (PARTITION BY flight_key ORDER BY abs(epoch_us(seen_at) - epoch_us(scheduled_departure)), seen_at) = 1
),
causes AS (
  SELECT airline_icao, delay_minutes, CASE WHEN status = 'cancelled' THEN 'cancelled' WHEN delay_minutes IS NULL THEN 'unknown'
    WHEN delay_minutes <= 0 THEN 'on_time' WHEN adverse THEN 'weather' WHEN delay_minutes > 30 THEN 'carrier' ELSE 'operational' END AS cause
  FROM reconciled LEFT JOIN nearest USING (flight_key)
)
SELECT airline_icao, cause, count(*) AS flights, avg(delay_minutes) AS avg_delay_minutes, sum(delay_minutes) / 60 AS total_delay_hours,
  count(*) / sum(count(*)) OVER (PARTITION BY airline_icao) AS share
FROM causes GROUP BY airline_icao, cause"""

AIRCRAFT_ROTATIONS_SQL = f"""WITH {STAGE_FLIGHTS_CTE.strip()},
f AS (
  SELECT flight_id, upper(callsign_clean) AS callsign, delay_minutes, coalesce(actual_departure, scheduled_departure) AS departure, coalesce(actual_arrival, scheduled_arrival) AS arrival
  FROM stage_flights WHERE scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL AND callsign_clean <> '' AND status IS DISTINCT FROM 'cancelled'
),
p AS (
  SELECT DISTINCT upper(trim(icao24)) AS icao24, upper(trim(callsign)) AS callsign, {_ts("collected_at")} AS at FROM positions
  WHERE trim(icao24) <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
seen AS (SELECT flight_id, icao24, count(*) AS n FROM f JOIN p ON f.callsign = p.callsign AND p.at BETWEEN f.departure AND f.arrival GROUP BY ALL),
flown AS (SELECT f.*, s.icao24 FROM f LEFT JOIN (SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY n DESC, icao24) = 1) s USING (flight_id))
SELECT flight_id, icao24, departure, delay_minutes,
  CASE WHEN icao24 IS NOT NULL THEN lag(flight_id) OVER w END AS previous_flight_id,
  CASE WHEN icao24 IS NOT NULL THEN lag(delay_minutes) OVER w END AS previous_delay_minutes,
  CASE WHEN icao24 IS NOT NULL THEN (epoch_us(departure) - epoch_us(lag(arrival) OVER w)) / 60000000 END AS turnaround_minutes
FROM flown WINDOW w AS (PARTITION BY icao24 ORDER BY departure, flight_id)"""

AUDIT_BUS_SQL = """WITH marked AS (
  SELECT *, "offset" > min("offset") OVER (PARTITION BY topic, "partition", key, value) AS retry,
    NOT (json_valid(value) AND coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)) AS bad
  FROM bus_messages
)
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets, count(*) FILTER (retry) AS retries,
  count(*) FILTER (bad) AS unusable, max(published_at) AS newest_published_at
FROM marked GROUP BY topic, "partition\""""
