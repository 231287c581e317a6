"""Independent DuckDB statements of what the flight jobs compute.

Each constant is one self-contained query over the landed tables registered
as views under their own names. Tests run the Spark job and the statement
side by side and compare the rows; the SQL is written from the job's
definition, not generated from the Spark plan.
"""

from __future__ import annotations

from aerolith.functions.columns import ISO_TIME_PATTERN


def _ts(c: str) -> str:
    """ISO text to a UTC timestamp, NULL for any other text."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '{ISO_TIME_PATTERN}') THEN "
        f"CASE WHEN regexp_matches({c}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
        f"THEN timezone('UTC', TRY_CAST({c} AS TIMESTAMPTZ)) ELSE TRY_CAST({c} AS TIMESTAMP) END END)"
    )


def _r(x: str, d: int) -> str:
    """Half-away-from-zero rounding by scaling to a whole number first."""
    if d == 0:
        return f"round(CAST({x} AS DOUBLE))"
    s = float(10**d)
    return f"(round(CAST({x} AS DOUBLE) * {s}) / {s})"


def _status(c: str) -> str:
    return f"(CASE WHEN lower(trim({c})) IN ('en_route', 'enroute', 'en route') THEN 'en-route' ELSE lower(trim({c})) END)"


_TIMES = ("scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival")

SILVER_FLIGHTS_CTE = f"""
typed_flights AS (
  SELECT flight_id, callsign, airline_icao, airline_name, departure_icao, arrival_icao,
    {", ".join(f"{_ts(c)} AS {c}" for c in _TIMES)},
    {_status("status")} AS status,
    CAST(greatest(coalesce(delay_minutes, 0), 0) AS DOUBLE) AS delay_minutes,
    coalesce(cancelled, false) AS cancelled, source,
    {_ts("collected_at")} AS collected_at, ingestion_date, collected_at AS collected_text
  FROM flight_reports
),
valid_flights AS (
  SELECT * FROM typed_flights
  WHERE coalesce(flight_id <> '', false)
    AND (coalesce(departure_icao <> '', false) OR coalesce(arrival_icao <> '', false))
    AND NOT (departure_icao IS NOT NULL AND arrival_icao IS NOT NULL AND departure_icao = arrival_icao)
),
silver_flights AS (
  SELECT * EXCLUDE (rn, collected_text) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY flight_id
      ORDER BY CAST(departure_icao IS NULL AS INT) + CAST(arrival_icao IS NULL AS INT),
        collected_at DESC NULLS LAST, collected_text DESC NULLS LAST, source DESC NULLS LAST,
        callsign DESC NULLS LAST, airline_icao DESC NULLS LAST, airline_name DESC NULLS LAST,
        departure_icao DESC NULLS LAST, arrival_icao DESC NULLS LAST,
        scheduled_departure DESC NULLS LAST, scheduled_arrival DESC NULLS LAST,
        actual_departure DESC NULLS LAST, actual_arrival DESC NULLS LAST, status DESC NULLS LAST,
        delay_minutes DESC NULLS LAST, cancelled DESC NULLS LAST, ingestion_date DESC NULLS LAST
    ) AS rn FROM valid_flights
  ) WHERE rn = 1
)"""

FACT_FLIGHTS_CTE = f"""{SILVER_FLIGHTS_CTE},
fact_flights AS (
  SELECT flight_id, callsign, airline_icao, airline_name, departure_icao, arrival_icao,
    scheduled_departure, scheduled_arrival, actual_departure, actual_arrival,
    {_status("status")} AS status,
    CASE WHEN source = 'opensky' THEN NULL ELSE CAST(delay_minutes AS DOUBLE) END AS delay_minutes,
    coalesce(cancelled, false) AS cancelled, source,
    coalesce(ingestion_date, strftime(collected_at, '%Y-%m-%d')) AS ingestion_date, collected_at
  FROM silver_flights
)"""

STAGE_FLIGHTS_CTE = f"""{FACT_FLIGHTS_CTE},
stage_flights AS (
  SELECT flight_id, callsign, trim(callsign) AS callsign_clean,
    coalesce(airline_icao, nullif(substr(upper(trim(callsign)), 1, 3), '')) AS airline_icao,
    departure_icao, arrival_icao, scheduled_departure, scheduled_arrival, actual_departure, actual_arrival,
    CASE WHEN {_status("status")} IN ('landed', 'scheduled', 'cancelled', 'diverted', 'active', 'en-route')
      THEN {_status("status")} END AS status,
    CAST(delay_minutes AS DOUBLE) AS delay_minutes, coalesce(cancelled, false) AS cancelled,
    source AS data_source, coalesce(ingestion_date, strftime(collected_at, '%Y-%m-%d')) AS ingestion_date,
    collected_at
  FROM fact_flights WHERE flight_id IS NOT NULL
)"""


def _nn(c: str) -> str:
    return f"(CASE WHEN {c} = '\\N' THEN NULL ELSE {c} END)"


DIM_AIRPORT_CTE = f"""
silver_airports AS (
  SELECT * FROM (
    SELECT icao AS ident, {_nn("name")} AS name, coalesce({_nn("size")}, {_nn("type")}) AS type,
      latitude AS latitude_deg, longitude AS longitude_deg, altitude_ft AS elevation_ft,
      {_nn("country")} AS iso_country, {_nn("city")} AS municipality, {_nn("iata")} AS iata_code,
      {_nn("scheduled_service")} AS scheduled_service,
      row_number() OVER (PARTITION BY icao ORDER BY airport_id DESC) AS rn
    FROM airports WHERE {_nn("icao")} IS NOT NULL
  ) WHERE rn = 1
),
dim_airport AS (
  SELECT ident AS airport_icao, name, type, latitude_deg, longitude_deg, elevation_ft, iso_country,
    municipality, iata_code FROM silver_airports
)"""

DETAILS_CTE = f"""{STAGE_FLIGHTS_CTE},
{DIM_AIRPORT_CTE.strip()},
dim_airline AS (
  SELECT airline_icao, max(airline_name) AS airline_name FROM silver_flights
  WHERE airline_icao IS NOT NULL GROUP BY airline_icao
),
flight_details AS (
  SELECT s.flight_id, s.callsign, s.airline_icao, al.airline_name,
    s.departure_icao, dep.name AS departure_airport_name, dep.iso_country AS departure_country,
    s.arrival_icao, arr.name AS arrival_airport_name, arr.iso_country AS arrival_country,
    s.status, s.delay_minutes,
    CASE WHEN s.actual_arrival IS NOT NULL AND s.scheduled_arrival IS NOT NULL
      THEN greatest(0.0, (epoch_us(s.actual_arrival) - epoch_us(s.scheduled_arrival)) / 60000000.0)
      ELSE s.delay_minutes END AS effective_delay_minutes,
    s.delay_minutes > 15 AS is_delayed, s.delay_minutes <= 15 AS is_on_time,
    (epoch_us(s.actual_arrival) - epoch_us(s.actual_departure)) / 60000000.0 AS flight_duration_minutes,
    s.actual_arrival, s.data_source,
    CAST(coalesce(s.scheduled_departure, s.actual_departure) AS DATE) AS flight_date,
    CAST(hour(coalesce(s.scheduled_departure, s.actual_departure)) AS INT) AS departure_hour,
    CAST(dayofweek(coalesce(s.scheduled_departure, s.actual_departure)) AS INT) AS departure_day_of_week
  FROM stage_flights s
  LEFT JOIN dim_airport dep ON s.departure_icao = dep.airport_icao
  LEFT JOIN dim_airport arr ON s.arrival_icao = arr.airport_icao
  LEFT JOIN dim_airline al ON s.airline_icao = al.airline_icao
)"""

RECONCILED_CTE = f"""{DETAILS_CTE},
keyed_flights AS (
  SELECT *,
    (CASE WHEN coalesce(upper(trim(callsign)), '') <> '' THEN upper(trim(callsign)) ELSE flight_id END)
      || '|' || coalesce(strftime(flight_date, '%Y-%m-%d'), flight_id)
      || '|' || coalesce(departure_icao, arrival_icao, '') AS flight_key
  FROM flight_details
),
reconciled AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY flight_key
      ORDER BY (data_source = 'airlabs') DESC NULLS LAST, (delay_minutes IS NULL) ASC,
        actual_arrival DESC NULLS LAST, flight_id ASC
    ) AS rn FROM keyed_flights
  ) WHERE rn = 1
)"""

_ON_TIME_RATE = "avg(CASE WHEN is_on_time THEN 1.0 WHEN NOT is_on_time THEN 0.0 END)"

SILVER_FLIGHTS_SQL = f"WITH {SILVER_FLIGHTS_CTE.strip()}\nSELECT * FROM silver_flights"
FACT_FLIGHTS_SQL = f"WITH {FACT_FLIGHTS_CTE.strip()}\nSELECT * FROM fact_flights"
STAGE_FLIGHTS_SQL = f"WITH {STAGE_FLIGHTS_CTE.strip()}\nSELECT * FROM stage_flights"
DIM_AIRLINE_SQL = (
    f"WITH {SILVER_FLIGHTS_CTE.strip()}\nSELECT airline_icao, max(airline_name) AS airline_name "
    "FROM silver_flights WHERE airline_icao IS NOT NULL GROUP BY airline_icao"
)
SILVER_AIRPORTS_SQL = f"WITH {DIM_AIRPORT_CTE.strip()}\nSELECT * EXCLUDE (rn) FROM silver_airports"
UPSERT_DIM_AIRPORT_SQL = f"WITH {DIM_AIRPORT_CTE.strip()}\nSELECT * FROM dim_airport"
FLIGHT_DETAILS_SQL = f"WITH {DETAILS_CTE.strip()}\nSELECT * FROM flight_details"
RECONCILE_FLIGHTS_SQL = f"WITH {RECONCILED_CTE.strip()}\nSELECT * FROM reconciled"

AIRPORT_METRICS_SQL = f"""WITH {RECONCILED_CTE.strip()}
SELECT departure_icao AS airport_icao, departure_airport_name AS airport_name, departure_country AS country,
  count(*) AS total_flights, {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes,
  CAST(max(delay_minutes) AS DOUBLE) AS max_delay_minutes, {_r(_ON_TIME_RATE, 4)} AS on_time_rate,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled_flights,
  {_r("avg(flight_duration_minutes)", 1)} AS avg_flight_duration_min
FROM reconciled WHERE departure_icao IS NOT NULL
GROUP BY departure_icao, departure_airport_name, departure_country"""

AIRLINE_RANKINGS_SQL = f"""WITH {RECONCILED_CTE.strip()},
per_airline AS (
  SELECT airline_icao, airline_name, count(*) AS total_flights,
    {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes, {_r(_ON_TIME_RATE, 4)} AS on_time_rate,
    count(*) FILTER (WHERE status = 'cancelled') AS cancelled_flights,
    count(DISTINCT departure_icao) AS unique_departure_airports,
    count(DISTINCT arrival_icao) AS unique_arrival_airports
  FROM reconciled WHERE airline_icao IS NOT NULL GROUP BY airline_icao, airline_name
)
SELECT *,
  CAST(row_number() OVER w AS INT) AS rank,
  {_r("avg_delay_minutes - lag(avg_delay_minutes) OVER w", 2)} AS delay_gap_from_previous
FROM per_airline
WINDOW w AS (ORDER BY avg_delay_minutes ASC NULLS LAST, airline_icao ASC NULLS LAST, airline_name ASC NULLS LAST)"""

SEASONAL_TRENDS_SQL = f"""WITH {RECONCILED_CTE.strip()}
SELECT flight_date, departure_hour AS hour_of_day, count(*) AS flight_count,
  {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes, {_r(_ON_TIME_RATE, 4)} AS on_time_rate,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled_flights
FROM reconciled WHERE flight_date IS NOT NULL GROUP BY flight_date, departure_hour"""

QUALITY_TRENDS_SQL = f"""WITH {RECONCILED_CTE.strip()}
SELECT flight_date, count(*) AS total_flights, {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes,
  {_r(_ON_TIME_RATE, 4)} AS on_time_rate,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled_count,
  {_r("count(*) FILTER (WHERE status = 'cancelled') / count(*)", 4)} AS cancellation_rate,
  {_r("avg(CASE WHEN delay_minutes > 15 THEN 1.0 ELSE 0.0 END)", 4)} AS delay_rate
FROM reconciled WHERE flight_date IS NOT NULL GROUP BY flight_date"""

FLIGHT_DELAYS_CTE = f"""{STAGE_FLIGHTS_CTE},
flight_delays AS (
  SELECT flight_id, departure_icao, arrival_icao, airline_icao, status, delay_minutes,
    CASE WHEN status = 'cancelled' THEN 'cancelled' WHEN delay_minutes IS NULL THEN 'unknown'
      WHEN delay_minutes <= 0 THEN 'early_or_on_time' WHEN delay_minutes <= 15 THEN 'minor_delay'
      WHEN delay_minutes <= 60 THEN 'moderate_delay' WHEN delay_minutes <= 180 THEN 'significant_delay'
      ELSE 'severe_delay' END AS delay_category,
    (epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000.0 AS departure_delay_min,
    (epoch_us(actual_arrival) - epoch_us(scheduled_arrival)) / 60000000.0 AS arrival_delay_min
  FROM stage_flights WHERE actual_departure IS NOT NULL
)"""

FLIGHT_DELAYS_SQL = f"WITH {FLIGHT_DELAYS_CTE.strip()}\nSELECT * FROM flight_delays"

DELAY_ANALYSIS_SQL = f"""WITH {FLIGHT_DELAYS_CTE.strip()}
SELECT status, count(*) AS flight_count, {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes,
  CAST(min(delay_minutes) AS DOUBLE) AS min_delay_minutes, CAST(max(delay_minutes) AS DOUBLE) AS max_delay_minutes
FROM flight_delays GROUP BY status"""

SECTOR_ANALYSIS_SQL = f"""WITH {STAGE_FLIGHTS_CTE.strip()}
SELECT departure_icao AS sector_code, CAST(scheduled_departure AS DATE) AS date, count(*) AS flight_count,
  {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes,
  {_r("avg(CASE WHEN delay_minutes <= 15 THEN 1.0 ELSE 0.0 END)", 4)} AS on_time_rate
FROM stage_flights WHERE scheduled_departure IS NOT NULL
GROUP BY departure_icao, CAST(scheduled_departure AS DATE)"""

STATUS_MIX_SQL = f"""WITH {SILVER_FLIGHTS_CTE.strip()}
SELECT status, count(*) AS flight_count, {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes,
  CAST(min(delay_minutes) AS DOUBLE) AS min_delay_minutes, CAST(max(delay_minutes) AS DOUBLE) AS max_delay_minutes
FROM silver_flights GROUP BY status"""

OPERATED_AIRPORT_METRICS_SQL = f"""WITH {SILVER_FLIGHTS_CTE.strip()}
SELECT departure_icao AS airport_icao, count(*) AS total_flights,
  {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes, CAST(max(delay_minutes) AS DOUBLE) AS max_delay_minutes,
  {_r("avg(CASE WHEN delay_minutes <= 15 THEN 1.0 ELSE 0.0 END)", 4)} AS on_time_rate
FROM silver_flights WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY departure_icao"""

OPERATED_AIRLINE_RANKINGS_SQL = f"""WITH {SILVER_FLIGHTS_CTE.strip()},
per_airline AS (
  SELECT airline_icao,
    arg_min(airline_name, (coalesce(collected_at, TIMESTAMP '9999-12-31'), flight_id)) AS airline_name,
    count(*) AS total_flights, {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes,
    {_r("avg(CASE WHEN delay_minutes <= 15 THEN 1.0 ELSE 0.0 END)", 4)} AS on_time_rate
  FROM silver_flights WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY airline_icao
)
SELECT *, CAST(row_number() OVER (ORDER BY avg_delay_minutes ASC NULLS LAST, airline_icao ASC NULLS LAST) AS INT) AS rank
FROM per_airline"""

SCHEDULED_TRENDS_SQL = f"""WITH {SILVER_FLIGHTS_CTE.strip()}
SELECT strftime(scheduled_departure, '%Y-%m-%d') AS flight_date, CAST(hour(scheduled_departure) AS INT) AS hour_of_day,
  count(*) AS flight_count, {_r("avg(delay_minutes)", 2)} AS avg_delay_minutes
FROM silver_flights GROUP BY 1, 2"""

EMISSION_FACTORS_CTE = f"""
emission_factors AS (
  SELECT aircraft_type, cruise_lph AS fuel_burn_lph, {_r("cruise_lph * 0.8", 1)} AS fuel_burn_kg_per_hour,
    {_r("cruise_lph * 0.8 * 2.52", 1)} AS co2_kg_per_hour,
    {_r(_r("cruise_lph * 0.8 * 2.52", 1) + " / 1000.0", 3)} AS co2_tonnes_per_hour,
    2.52 AS emission_factor, 0.8 AS fuel_density
  FROM fuel_burn WHERE cruise_lph IS NOT NULL
)"""

EMISSION_FACTORS_SQL = f"WITH {EMISSION_FACTORS_CTE.strip()}\nSELECT * FROM emission_factors"

EMISSIONS_ANALYSIS_SQL = f"""WITH {EMISSION_FACTORS_CTE.strip()}
SELECT aircraft_type, fuel_burn_lph AS fuel_burn_liters_per_hour, fuel_burn_kg_per_hour, co2_kg_per_hour,
  co2_tonnes_per_hour, emission_factor AS emission_factor_kg_per_kg_fuel
FROM emission_factors ORDER BY co2_kg_per_hour DESC NULLS LAST, aircraft_type"""

EMISSION_TOTALS_SQL = f"""WITH {EMISSION_FACTORS_CTE.strip()}
SELECT count(DISTINCT aircraft_type) AS aircraft_types_monitored, sum(co2_kg_per_hour) AS total_co2_per_hour,
  avg(co2_kg_per_hour) AS avg_co2_per_hour, sum(fuel_burn_lph) AS total_fuel_burn_per_hour
FROM emission_factors"""

_EU = (
    "'BI','EF','EN','ES','EK','EG','EI','EB','EH','EL','LF','LS','ED','ET','LO','LK','LZ','LH','EP','LE','GC',"
    "'LP','LI','LM','LG','LC','LA','LD','LJ','LQ','LY','LW','LB','LR','LU','EE','EV','EY','UK','UM','UU','UL',"
    "'UB','UD','UG','LT'"
)

LOAD_AIRPORTS_SQL = f"""SELECT airport_id, name, city, country, {_nn("iata")} AS iata, icao, latitude, longitude,
  altitude_ft, utc_offset AS timezone_offset, {_nn("tz")} AS timezone, {_nn("type")} AS airport_type,
  {_nn("data_source")} AS source
FROM airports WHERE icao <> '\\N' AND substr(icao, 1, 2) IN ({_EU})"""

SCORE_AIRPORTS_CTE = """
scored AS (
  SELECT airport_id, icao, size,
    CAST(coalesce(len(runways), 0) AS INT) AS runway_count,
    CAST(list_max([r.length_ft FOR r IN coalesce(runways, [])]) AS INT) AS longest_runway_ft,
    CAST(
      (CASE size WHEN 'large_airport' THEN 100 WHEN 'medium_airport' THEN 50 WHEN 'small_airport' THEN 10 ELSE 0 END)
      + (CASE WHEN scheduled_service = 'yes' THEN 50 ELSE 0 END)
      + 10 * coalesce(len(runways), 0)
      + coalesce(5 * CAST(floor(list_max([r.length_ft FOR r IN coalesce(runways, [])]) / 1000) AS INT), 0)
      + (CASE WHEN coalesce(list_bool_or([coalesce(r.ils, false) FOR r IN coalesce(runways, [])]), false) THEN 40 ELSE 0 END)
      + (CASE WHEN coalesce(list_bool_or([coalesce(starts_with(upper(r.surface), 'ASP') OR starts_with(upper(r.surface), 'CON'), false) FOR r IN coalesce(runways, [])]), false) THEN 20 ELSE 0 END)
      + (CASE WHEN coalesce(list_bool_or([coalesce(r.lighted, false) FOR r IN coalesce(runways, [])]), false) THEN 20 ELSE 0 END)
      + 2 * coalesce(len(frequencies), 0) + 5 * coalesce(len(navaids), 0)
    AS INT) AS score
  FROM airports WHERE icao <> '\\N'
)"""

SCORE_AIRPORTS_SQL = f"WITH {SCORE_AIRPORTS_CTE.strip()}\nSELECT * FROM scored"
TOP_SCORED_AIRPORTS_SQL = (
    f"WITH {SCORE_AIRPORTS_CTE.strip()}\nSELECT airport_id, icao, score FROM scored "
    "WHERE size = 'large_airport' ORDER BY score DESC, icao, airport_id LIMIT 20"
)


DELAY_HISTOGRAM_SQL = f"""WITH {FACT_FLIGHTS_CTE.strip()}
SELECT CASE WHEN delay_minutes IS NULL THEN 'Unknown' WHEN delay_minutes <= 0 THEN 'On time'
    WHEN delay_minutes <= 15 THEN 'Minor (0-15 min)' WHEN delay_minutes <= 60 THEN 'Moderate (15-60 min)'
    WHEN delay_minutes <= 180 THEN 'Severe (1-3 hours)' ELSE 'Critical (>3 hours)' END AS delay_bucket,
  count(*) AS count
FROM fact_flights WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY 1"""

SECTOR_LOADING_SQL = f"""WITH {FACT_FLIGHTS_CTE.strip()}
SELECT departure_icao AS sector_code, CAST(scheduled_departure AS DATE) AS date, count(*) AS flight_count,
  avg(delay_minutes) AS avg_delay_minutes
FROM fact_flights WHERE scheduled_departure IS NOT NULL GROUP BY 1, 2
ORDER BY date DESC, flight_count DESC, sector_code ASC NULLS LAST LIMIT 100"""

CLASSIFY_NOTAMS_SQL = """WITH n AS (
  SELECT *, coalesce(nullif(id, ''), nullif(notamId, ''), nullif(number, '')) AS nid,
    coalesce(text, message, '') AS t FROM notams
), u AS (SELECT *, upper(t) AS ut FROM n)
SELECT nid AS notam_id, location AS icao_location,
  CASE WHEN (contains(ut, 'RWY') OR contains(ut, 'RUNWAY')) AND (contains(ut, 'CLSD') OR contains(ut, 'CLOSED')) THEN 'runway_closure'
    WHEN (contains(ut, 'TWY') OR contains(ut, 'TAXIWAY')) AND (contains(ut, 'CLSD') OR contains(ut, 'CLOSED')) THEN 'taxiway_closure'
    WHEN contains(ut, 'NAV') OR contains(ut, 'VOR') OR contains(ut, 'NDB') OR contains(ut, 'ILS') THEN 'navaid'
    WHEN contains(ut, 'OBST') OR contains(ut, 'CRANE') OR contains(ut, 'TOWER') THEN 'obstacle'
    WHEN contains(ut, 'AIRSPACE') OR contains(ut, 'RESTRICTED') OR contains(ut, 'PROHIBITED') THEN 'airspace'
    WHEN contains(ut, 'BIRD') OR contains(ut, 'FLOCK') THEN 'bird_activity'
    WHEN contains(ut, 'SNOW') OR contains(ut, 'ICE') OR contains(ut, 'FROST') THEN 'weather'
    ELSE 'other' END AS notam_type,
  substring(t, 1, 500) AS message, qualification, coalesce(validFrom, startDate) AS valid_from,
  coalesce(validTo, endDate) AS valid_to, collected_at
FROM u WHERE nid IS NOT NULL"""
