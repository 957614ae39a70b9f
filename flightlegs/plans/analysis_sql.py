"""Expected-result SQL (DuckDB dialect) for the analysis jobs, at default parameters.

Statements read ``passenger_legs`` and ``airport_lines`` registered as views
and state what the matching job in ``flightlegs.plans.analysis`` returns.
"""

from __future__ import annotations

from flightlegs.plans.report_sql import _LATEST_CTE, _pairs_cte, _with, clean_airports_cte

LATEST_LEG_STATUS_SQL = _with(_LATEST_CTE) + "\nSELECT * FROM latest_legs"

DEDUPE_EXACT_DUPLICATES_SQL = """
SELECT timestamp, uci, age, passenger_type, booking_status, operating_airline, origin_airport,
       destination_airport, departure_date, arrival_date, CAST(count(*) AS BIGINT) AS copies
FROM passenger_legs GROUP BY ALL"""

ROUTE_MONTHLY_PASSENGERS_SQL = """
SELECT origin_airport, destination_airport, operating_airline,
       strftime(timezone('UTC', departure_date), '%Y-%m') AS departure_month,
       CAST(count(*) AS BIGINT) AS passengers, CAST(count(DISTINCT uci) AS BIGINT) AS distinct_passengers
FROM passenger_legs WHERE booking_status = 'CONFIRMED' AND departure_date IS NOT NULL
GROUP BY 1, 2, 3, 4"""

FLIGHT_PASSENGER_COUNTS_SQL = _with(_LATEST_CTE) + """
SELECT operating_airline, origin_airport, destination_airport, departure_date,
       CAST(count(DISTINCT uci) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE booking_status = 'CONFIRMED') AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE booking_status = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE booking_status NOT IN ('CONFIRMED', 'CANCELLED')) AS BIGINT) AS other
FROM latest_legs
WHERE operating_airline IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
  AND departure_date IS NOT NULL
GROUP BY 1, 2, 3, 4"""

CANCELLATION_RATE_BY_COUNTRY_SQL = _with(clean_airports_cte(), _LATEST_CTE) + """
SELECT d.country AS destination_country, CAST(count(*) AS BIGINT) AS legs,
       CAST(count(*) FILTER (WHERE upper(f.booking_status) = 'CANCELLED') AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE upper(f.booking_status) = 'CONFIRMED') AS BIGINT) AS confirmed,
       CAST(count(*) FILTER (WHERE upper(f.booking_status) = 'CANCELLED') AS DOUBLE) / count(*) AS cancel_rate
FROM latest_legs f
JOIN airports o ON o.iata = f.origin_airport AND o.country = 'Netherlands'
JOIN airports d ON d.iata = f.destination_airport AND d.timezone_string IS NOT NULL
WHERE f.operating_airline = 'KL'
  AND CAST(timezone('UTC', f.departure_date) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1"""

STATUS_TRANSITIONS_SQL = """
WITH h AS (SELECT DISTINCT uci, operating_airline, origin_airport, destination_airport, departure_date,
                           timestamp, booking_status FROM passenger_legs),
s AS (SELECT booking_status AS from_status,
             lead(booking_status) OVER (PARTITION BY uci, operating_airline, origin_airport, destination_airport,
                                        departure_date ORDER BY timestamp, booking_status) AS to_status,
             lead(timestamp) OVER (PARTITION BY uci, operating_airline, origin_airport, destination_airport,
                                   departure_date ORDER BY timestamp, booking_status) AS nxt
      FROM h)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM s WHERE nxt IS NOT NULL GROUP BY 1, 2"""

BOOKING_LEAD_TIME_QUANTILES_SQL = _with(clean_airports_cte()) + """
SELECT d.country AS destination_country, CAST(count(*) AS BIGINT) AS legs,
       avg(lead_days) AS mean_days,
       quantile_cont(lead_days, 0.5) AS p50_days, quantile_cont(lead_days, 0.9) AS p90_days
FROM (SELECT destination_airport,
             (epoch_us(departure_date) - epoch_us(timestamp)) / 86400000000.0 AS lead_days
      FROM passenger_legs WHERE booking_status = 'CONFIRMED' AND departure_date IS NOT NULL) f
JOIN airports d ON d.iata = f.destination_airport
GROUP BY 1"""

HUB_CONNECTIONS_SQL = _with(clean_airports_cte(), _LATEST_CTE) + """,
legs AS (SELECT * FROM latest_legs WHERE booking_status = 'CONFIRMED' AND origin_airport IS NOT NULL
         AND destination_airport IS NOT NULL AND departure_date IS NOT NULL AND arrival_date IS NOT NULL),
hubs AS (SELECT DISTINCT iata FROM airports WHERE country = 'Netherlands' AND iata IS NOT NULL)
SELECT i.origin_airport, i.destination_airport AS via_airport, o.destination_airport,
       CAST(count(*) AS BIGINT) AS connections, CAST(count(DISTINCT i.uci) AS BIGINT) AS passengers
FROM legs i JOIN legs o ON o.uci = i.uci AND o.origin_airport = i.destination_airport
WHERE i.destination_airport IN (SELECT iata FROM hubs)
  AND epoch_us(o.departure_date) - epoch_us(i.arrival_date) BETWEEN CAST(2700000000 AS BIGINT) AND CAST(86400000000 AS BIGINT)
GROUP BY 1, 2, 3"""

PASSENGER_TRIPS_SQL = _with(_LATEST_CTE) + """,
legs AS (SELECT * FROM latest_legs WHERE booking_status = 'CONFIRMED'
         AND departure_date IS NOT NULL AND arrival_date IS NOT NULL),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY uci ORDER BY departure_date, arrival_date, origin_airport NULLS FIRST,
                                 destination_airport NULLS FIRST) AS k
    FROM legs),
recursive_free AS (
    SELECT *, max(arrival_date) OVER (PARTITION BY uci ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS prev_max
    FROM ordered),
tagged AS (
    SELECT *, sum(CASE WHEN prev_max IS NULL OR epoch_us(departure_date) - epoch_us(prev_max) > 48 * 3600000000
                       THEN 1 ELSE 0 END) OVER (PARTITION BY uci ORDER BY k) AS trip
    FROM recursive_free)
SELECT uci, min(departure_date) AS trip_start, max(arrival_date) AS trip_end, CAST(count(*) AS INTEGER) AS legs,
       arg_min_null(origin_airport, k) AS first_origin, arg_max_null(destination_airport, k) AS last_destination
FROM tagged GROUP BY uci, trip"""

NEW_ROUTES_BETWEEN_PERIODS_SQL = """
WITH r AS (SELECT origin_airport, destination_airport, operating_airline,
                  CAST(timezone('UTC', departure_date) AS DATE) AS d, departure_date
           FROM passenger_legs WHERE booking_status = 'CONFIRMED' AND origin_airport IS NOT NULL
             AND destination_airport IS NOT NULL AND operating_airline IS NOT NULL)
SELECT origin_airport, destination_airport, operating_airline,
       CAST(count(*) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS BIGINT) AS passengers_b,
       min(departure_date) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS first_departure
FROM r GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE d BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') > 0
   AND count(*) FILTER (WHERE d BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') = 0"""

FREQUENT_TRAVELERS_SQL = _with(_LATEST_CTE) + """
SELECT uci, CAST(count(*) AS BIGINT) AS legs, CAST(count(DISTINCT destination_airport) AS BIGINT) AS destinations
FROM latest_legs WHERE booking_status = 'CONFIRMED' AND year(timezone('UTC', departure_date)) = 2024
GROUP BY uci HAVING count(*) >= 6"""

HUB_DEPARTURE_HOUR_PROFILE_SQL = _with(clean_airports_cte()) + """
SELECT f.origin_airport, dayname(timezone(a.timezone_string, f.departure_date)) AS weekday,
       CAST(hour(timezone(a.timezone_string, f.departure_date)) AS INTEGER) AS local_hour,
       CAST(count(*) AS BIGINT) AS passengers
FROM passenger_legs f
JOIN airports a ON a.iata = f.origin_airport AND a.country = 'Netherlands' AND a.timezone_string IS NOT NULL
WHERE f.operating_airline = 'KL' AND f.booking_status = 'CONFIRMED'
  AND CAST(timezone('UTC', f.departure_date) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2, 3"""

DAILY_COUNT_ANOMALIES_SQL = _with(clean_airports_cte(), _pairs_cte(None, None)) + """,
daily AS (SELECT destination_country, local_arrival_date AS d, count(*) AS c FROM pairs GROUP BY 1, 2),
firsts AS (SELECT destination_country, min(d) AS first_d FROM daily GROUP BY 1),
tested AS (
    SELECT t.destination_country, t.d, t.c FROM daily t JOIN firsts f USING (destination_country)
    WHERE t.d >= f.first_d + 28),
base AS (
    SELECT t.destination_country, t.d, t.c, list_sort(list(coalesce(b.c, 0))) AS vals
    FROM tested t
    CROSS JOIN (SELECT unnest(range(1, 29)) AS k) ks
    LEFT JOIN daily b ON b.destination_country = t.destination_country AND b.d = t.d - CAST(ks.k AS INTEGER)
    GROUP BY 1, 2, 3),
med AS (SELECT *, (vals[14] + vals[15]) / 2.0 AS median FROM base),
mad AS (SELECT *, (list_sort(list_transform(vals, lambda x: abs(x - median)))[14]
                   + list_sort(list_transform(vals, lambda x: abs(x - median)))[15]) / 2.0 AS mad FROM med)
SELECT destination_country, d AS local_arrival_date, CAST(c AS BIGINT) AS passengers, median, mad
FROM mad WHERE abs(c - median) > 3 * greatest(mad, 1)"""

AIRLINE_STATUS_MIX_SQL = _with(_LATEST_CTE) + """
SELECT a.operating_airline, a.booking_status, a.rows, a.passengers, CAST(coalesce(l.n, 0) AS BIGINT) AS latest_rows
FROM (SELECT operating_airline, booking_status, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(DISTINCT uci) AS BIGINT) AS passengers FROM passenger_legs GROUP BY 1, 2) a
LEFT JOIN (SELECT operating_airline, booking_status, count(*) AS n FROM latest_legs GROUP BY 1, 2) l
  USING (operating_airline, booking_status)"""

ORPHAN_AIRPORT_CODES_SQL = _with(clean_airports_cte()) + """
SELECT code, role, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT origin_airport AS code, 'origin' AS role FROM passenger_legs
    UNION ALL SELECT destination_airport, 'destination' FROM passenger_legs)
WHERE code IS NOT NULL AND code NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
GROUP BY 1, 2"""

DUPLICATE_IATA_CODES_SQL = _with(clean_airports_cte()) + """
SELECT iata, list_sort(list_distinct(list(airport_id))) AS airport_ids,
       list_sort(list_distinct(list(country))) AS countries,
       list_sort(list_distinct(list(timezone_string) FILTER (WHERE timezone_string IS NOT NULL))) AS zones
FROM airports WHERE iata IS NOT NULL GROUP BY iata HAVING count(DISTINCT airport_id) >= 2"""

LEG_TIME_ANOMALIES_SQL = """
SELECT uci, timestamp, departure_date, arrival_date, issue,
       CAST(trunc((epoch_us(arrival_date) - epoch_us(departure_date)) / 60000000.0) AS BIGINT) AS duration_minutes
FROM (
    SELECT *, 'arrives_before_departure' AS issue FROM passenger_legs WHERE arrival_date < departure_date
    UNION ALL
    SELECT *, 'over_20_hours' FROM passenger_legs
        WHERE epoch_us(arrival_date) - epoch_us(departure_date) > 20 * 3600000000
    UNION ALL
    SELECT *, 'departs_before_booking' FROM passenger_legs WHERE departure_date < timestamp)"""

PASSENGER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT uci, list_sort(list_distinct(list(age) FILTER (WHERE age IS NOT NULL))) AS ages,
       list_sort(list_distinct(list(upper(passenger_type)) FILTER (WHERE passenger_type IS NOT NULL))) AS types
FROM passenger_legs GROUP BY uci
HAVING count(DISTINCT age) > 1 OR count(DISTINCT upper(passenger_type)) > 1"""

CLUSTERED_LEGS_SQL = "SELECT * FROM passenger_legs"

LEGS_BY_ARRIVAL_MONTH_SQL = """
SELECT *, strftime(timezone('UTC', arrival_date), '%Y-%m') AS arrival_month FROM passenger_legs"""

_AIRPORT_VALUES = ("name, city, country, iata, icao, latitude, longitude, altitude, timezone_hours, dst, "
                   "timezone_string, type, source")

_RELEASES_CTE = _with(clean_airports_cte("2024-09", "old_"), clean_airports_cte("2025-03", "new_")) + f""",
old_by_id AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY line_no DESC)
              AS rn FROM old_airports) WHERE rn = 1),
new_by_id AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY line_no DESC)
              AS rn FROM new_airports) WHERE rn = 1)"""

MERGE_AIRPORT_RELEASE_SQL = _RELEASES_CTE + f"""
SELECT airport_id, {_AIRPORT_VALUES}, '2025-03' AS release FROM new_by_id
UNION ALL
SELECT airport_id, {_AIRPORT_VALUES}, '2024-09' AS release FROM old_by_id
WHERE airport_id NOT IN (SELECT airport_id FROM new_by_id)"""

AIRPORT_RELEASE_DIFF_SQL = _RELEASES_CTE + """
SELECT coalesce(o.airport_id, n.airport_id) AS airport_id,
       CASE WHEN o.airport_id IS NULL THEN 'added' WHEN n.airport_id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       CASE WHEN o.airport_id IS NULL OR n.airport_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_sort(list_filter([
           CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
           CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
           CASE WHEN o.country IS DISTINCT FROM n.country THEN 'country' END,
           CASE WHEN o.iata IS DISTINCT FROM n.iata THEN 'iata' END,
           CASE WHEN o.icao IS DISTINCT FROM n.icao THEN 'icao' END,
           CASE WHEN o.latitude IS DISTINCT FROM n.latitude THEN 'latitude' END,
           CASE WHEN o.longitude IS DISTINCT FROM n.longitude THEN 'longitude' END,
           CASE WHEN o.altitude IS DISTINCT FROM n.altitude THEN 'altitude' END,
           CASE WHEN o.timezone_hours IS DISTINCT FROM n.timezone_hours THEN 'timezone_hours' END,
           CASE WHEN o.dst IS DISTINCT FROM n.dst THEN 'dst' END,
           CASE WHEN o.timezone_string IS DISTINCT FROM n.timezone_string THEN 'timezone_string' END,
           CASE WHEN o.type IS DISTINCT FROM n.type THEN 'type' END,
           CASE WHEN o.source IS DISTINCT FROM n.source THEN 'source' END], lambda x: x IS NOT NULL)) END
           AS changed_columns
FROM old_by_id o FULL OUTER JOIN new_by_id n ON o.airport_id = n.airport_id
WHERE o.airport_id IS NULL OR n.airport_id IS NULL
   OR (o.name, o.city, o.country, o.iata, o.icao, o.latitude, o.longitude, o.altitude, o.timezone_hours, o.dst,
       o.timezone_string, o.type, o.source) IS DISTINCT FROM
      (n.name, n.city, n.country, n.iata, n.icao, n.latitude, n.longitude, n.altitude, n.timezone_hours, n.dst,
       n.timezone_string, n.type, n.source)"""
