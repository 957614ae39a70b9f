"""Expected-result SQL (DuckDB dialect) for the report jobs, at default parameters.

Each statement reads the input tables registered as views under their own
names (``passenger_legs``, ``airport_lines``) and states what the matching job
in ``flightlegs.plans.reporting`` returns, without sharing its code. Tests run
both and compare the rows.
"""

from __future__ import annotations

# Airport lines of a release split into CSV fields and cleaned.
_FIELD_RE = '(?:^|,)("(?:[^"]|"")*"|[^,"]*)'


def clean_airports_cte(release: str = "2025-03", prefix: str = "") -> str:
    """CTEs ending in ``<prefix>airports``: the cleaned rows of one release."""
    return _clean_airports_cte(release).replace("airport_fields", f"{prefix}airport_fields") \
        .replace("airport_checked", f"{prefix}airport_checked") \
        .replace("airport_classified", f"{prefix}airport_classified") \
        .replace("\nairports AS (", f"\n{prefix}airports AS (")


def _clean_airports_cte(release: str) -> str:
    return f"""
airport_fields AS (
    SELECT line_no, line,
           CASE WHEN line = '' THEN 0 ELSE len(regexp_extract_all(line, '{_FIELD_RE}', 1)) END AS n,
           list_transform(regexp_extract_all(line, '{_FIELD_RE}', 1),
                          lambda x: CASE WHEN x LIKE '"%' THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                    ELSE x END) AS v
    FROM airport_lines WHERE release = '{release}'
),
airport_checked AS (
    SELECT *,
        TRY_CAST(v[7] AS DOUBLE) AS lat, TRY_CAST(v[8] AS DOUBLE) AS lon, TRY_CAST(v[9] AS DOUBLE) AS alt,
        TRY_CAST(v[10] AS DOUBLE) AS tzh
    FROM airport_fields
),
airport_classified AS (
    SELECT *, CASE
        WHEN n = 0 OR n > 14 THEN 'Invalid csv'
        WHEN n = 1 THEN 'name is not a string'
        WHEN n = 2 THEN 'city is not a string'
        WHEN lat IS NULL OR isnan(lat) OR lat NOT BETWEEN -90 AND 90 THEN 'Invalid latitude'
        WHEN lon IS NULL OR isnan(lon) OR lon NOT BETWEEN -180 AND 180 THEN 'Invalid longitude'
        WHEN alt IS NULL OR isnan(alt) OR alt NOT BETWEEN -1641 AND 29528 THEN 'Invalid altitude'
        WHEN lower(v[13]) IS NULL OR lower(v[13]) NOT IN ('airport', 'station', 'port', 'unknown') THEN 'Invalid type'
        WHEN lower(v[14]) IS NULL OR lower(v[14]) NOT IN ('ourairports', 'legacy', 'user') THEN 'Invalid source'
        WHEN NOT regexp_matches(trim(v[1]), '^[+-]?[0-9]+$') THEN 'Invalid airport_id'
        END AS error
    FROM airport_checked
),
airports AS (
    SELECT line_no,
        CAST(trim(v[1]) AS BIGINT) AS airport_id, v[2] AS name, v[3] AS city, v[4] AS country,
        CASE WHEN length(v[5]) = 3 THEN v[5] END AS iata,
        CASE WHEN length(v[6]) = 4 THEN v[6] END AS icao,
        CAST(format('{{:.9f}}', lat) AS DECIMAL(38,9)) AS latitude,
        CAST(format('{{:.9f}}', lon) AS DECIMAL(38,9)) AS longitude,
        CAST(format('{{:.9f}}', alt) AS DECIMAL(38,9)) AS altitude,
        CASE WHEN tzh BETWEEN -26 AND 26 AND NOT isnan(tzh)
             THEN CAST(format('{{:.9f}}', tzh) AS DECIMAL(38,9)) END AS timezone_hours,
        CASE WHEN upper(v[11]) IN ('E', 'A', 'S', 'O', 'Z', 'N', 'U') THEN upper(v[11]) END AS dst,
        CASE WHEN v[12] IN (SELECT name FROM pg_timezone_names()) THEN v[12] END AS timezone_string,
        lower(v[13]) AS type, lower(v[14]) AS source
    FROM airport_classified WHERE error IS NULL
)"""


_LATEST_CTE = """
latest_legs AS (
    SELECT timestamp, uci, age, passenger_type, booking_status, operating_airline, origin_airport,
           destination_airport, departure_date, arrival_date
    FROM (SELECT *, row_number() OVER (
              PARTITION BY uci, operating_airline, origin_airport, destination_airport, departure_date
              ORDER BY timestamp DESC, (booking_status = 'CONFIRMED') ASC, booking_status ASC,
                       arrival_date ASC NULLS LAST, age ASC NULLS LAST, passenger_type ASC NULLS LAST) AS rn
          FROM passenger_legs)
    WHERE rn = 1
)"""


def _pairs_cte(start: str | None = "2024-01-01", end: str | None = "2024-12-31", facts: str = "passenger_legs",
               origin_country: str | None = "Netherlands", airline: str = "KL") -> str:
    date_filter = (f"AND CAST(timezone('UTC', f.arrival_date) AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'"
                   if start else "AND f.arrival_date IS NOT NULL")
    origin_filter = f"AND o.country = '{origin_country}'" if origin_country else ""
    return f"""
pairs_base AS (
    SELECT f.*, o.country AS origin_country, o.latitude AS origin_latitude, o.longitude AS origin_longitude,
           d.country AS destination_country, d.timezone_string,
           d.latitude AS destination_latitude, d.longitude AS destination_longitude,
           CAST(timezone(d.timezone_string, f.arrival_date) AS DATE) AS local_arrival_date
    FROM {facts} f
    JOIN airports o ON o.iata = f.origin_airport {origin_filter}
    JOIN airports d ON d.iata = f.destination_airport AND d.timezone_string IS NOT NULL
    WHERE f.operating_airline = '{airline}' AND f.booking_status = 'CONFIRMED' {date_filter}
),
pairs AS (
    SELECT *,
        CASE WHEN month(local_arrival_date) IN (12, 1, 2) THEN 'Winter'
             WHEN month(local_arrival_date) IN (3, 4, 5) THEN 'Spring'
             WHEN month(local_arrival_date) IN (6, 7, 8) THEN 'Summer'
             ELSE 'Autumn' END AS season,
        dayname(local_arrival_date) AS weekday
    FROM pairs_base
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


_REPORT_SELECT = """
SELECT season, weekday, destination_country, CAST(count(*) AS BIGINT) AS passengers_per_country
FROM pairs GROUP BY season, weekday, destination_country
ORDER BY season DESC, weekday ASC, passengers_per_country DESC, destination_country"""

CLEAN_AIRPORTS_SQL = _with(clean_airports_cte()) + """
SELECT airport_id, name, city, country, iata, icao, latitude, longitude, altitude, timezone_hours, dst,
       timezone_string, type, source FROM airports"""

REJECTED_AIRPORT_LINES_SQL = _with(clean_airports_cte()) + """
SELECT line AS csv, error FROM airport_classified WHERE error IS NOT NULL"""

DESTINATION_REPORT_SQL = _with(clean_airports_cte(), _pairs_cte()) + _REPORT_SELECT

LATEST_STATUS_REPORT_SQL = _with(clean_airports_cte(), _LATEST_CTE, _pairs_cte(facts="latest_legs")) + _REPORT_SELECT

DAILY_COUNTRY_COUNTS_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT local_arrival_date, destination_country, CAST(count(*) AS BIGINT) AS passengers
FROM pairs GROUP BY 1, 2 ORDER BY 1 DESC, 3 DESC"""

COUNTRY_DEMOGRAPHICS_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT destination_country, CAST(count(*) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE upper(passenger_type) = 'ADT') AS BIGINT) AS adults,
       CAST(count(*) FILTER (WHERE upper(passenger_type) = 'CHD') AS BIGINT) AS children,
       CAST(count(*) FILTER (WHERE passenger_type IS NULL OR upper(passenger_type) NOT IN ('ADT', 'CHD')) AS BIGINT)
           AS other_type,
       CAST(avg(age) FILTER (WHERE age BETWEEN 0 AND 150) AS DOUBLE) AS avg_age
FROM pairs GROUP BY 1"""

TOP_COUNTRIES_IN_RANGE_SQL = _with(clean_airports_cte(), _pairs_cte("2024-06-01", "2024-08-31")) + """
SELECT CAST(rank AS INTEGER) AS rank, destination_country, passengers FROM (
    SELECT destination_country, CAST(count(*) AS BIGINT) AS passengers,
           rank() OVER (ORDER BY count(*) DESC) AS rank
    FROM pairs GROUP BY 1) WHERE rank <= 10 ORDER BY rank, destination_country"""

DISTINCT_PASSENGERS_PER_COUNTRY_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT destination_country, season, CAST(count(*) AS BIGINT) AS passenger_legs,
       CAST(count(DISTINCT uci) AS BIGINT) AS passengers
FROM pairs GROUP BY 1, 2"""

PASSENGER_KM_PER_COUNTRY_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT destination_country, CAST(count(*) AS BIGINT) AS legs, sum(km) AS passenger_km, sum(km) / count(*) AS avg_km
FROM (SELECT destination_country,
             2 * 6371.0 * asin(least(1.0, sqrt(
                 pow(sin(radians(CAST(destination_latitude AS DOUBLE) - CAST(origin_latitude AS DOUBLE)) / 2), 2)
                 + cos(radians(CAST(origin_latitude AS DOUBLE))) * cos(radians(CAST(destination_latitude AS DOUBLE)))
                 * pow(sin(radians(CAST(destination_longitude AS DOUBLE) - CAST(origin_longitude AS DOUBLE)) / 2), 2)
             ))) AS km
      FROM pairs)
GROUP BY 1"""

COUNTRY_MONTH_ROLLUP_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT destination_country, CAST(year(local_arrival_date) AS INTEGER) AS year,
       CAST(month(local_arrival_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS passengers
FROM pairs GROUP BY ROLLUP (destination_country, year(local_arrival_date), month(local_arrival_date))"""

COUNTRY_WEEKDAY_PIVOT_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT destination_country,
       CAST(count(*) FILTER (WHERE weekday = 'Monday') AS BIGINT) AS monday,
       CAST(count(*) FILTER (WHERE weekday = 'Tuesday') AS BIGINT) AS tuesday,
       CAST(count(*) FILTER (WHERE weekday = 'Wednesday') AS BIGINT) AS wednesday,
       CAST(count(*) FILTER (WHERE weekday = 'Thursday') AS BIGINT) AS thursday,
       CAST(count(*) FILTER (WHERE weekday = 'Friday') AS BIGINT) AS friday,
       CAST(count(*) FILTER (WHERE weekday = 'Saturday') AS BIGINT) AS saturday,
       CAST(count(*) FILTER (WHERE weekday = 'Sunday') AS BIGINT) AS sunday,
       CAST(count(*) AS BIGINT) AS total
FROM pairs GROUP BY 1"""

AGE_BAND_DISTRIBUTION_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT destination_country,
       CASE WHEN age BETWEEN 0 AND 1 THEN '0-1' WHEN age BETWEEN 2 AND 11 THEN '2-11'
            WHEN age BETWEEN 12 AND 17 THEN '12-17' WHEN age BETWEEN 18 AND 29 THEN '18-29'
            WHEN age BETWEEN 30 AND 44 THEN '30-44' WHEN age BETWEEN 45 AND 64 THEN '45-64'
            WHEN age BETWEEN 65 AND 150 THEN '65-150' ELSE 'unknown' END AS age_band,
       CAST(count(*) AS BIGINT) AS passengers
FROM pairs GROUP BY 1, 2"""

TOP_ROUTES_PER_SEASON_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT season, origin_airport, destination_airport, CAST(rank AS INTEGER) AS rank, passengers FROM (
    SELECT season, origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS passengers,
           rank() OVER (PARTITION BY season ORDER BY count(*) DESC) AS rank
    FROM pairs GROUP BY 1, 2, 3) WHERE rank <= 5"""

SEASON_WEEKDAY_TOP_COUNTRIES_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT season, weekday, CAST(rank AS INTEGER) AS rank, destination_country, passengers_per_country FROM (
    SELECT season, weekday, destination_country, CAST(count(*) AS BIGINT) AS passengers_per_country,
           rank() OVER (PARTITION BY season, weekday ORDER BY count(*) DESC) AS rank
    FROM pairs GROUP BY 1, 2, 3) WHERE rank <= 3
ORDER BY season DESC, weekday, rank, destination_country"""

WEEKDAY_SHARE_WITHIN_SEASON_SQL = _with(clean_airports_cte(), _pairs_cte()) + """
SELECT season, weekday, destination_country, passengers_per_country,
       CAST(passengers_per_country AS DOUBLE) / sum(passengers_per_country) OVER (PARTITION BY season, weekday) AS share
FROM (SELECT season, weekday, destination_country, CAST(count(*) AS BIGINT) AS passengers_per_country
      FROM pairs GROUP BY 1, 2, 3)"""

REPORT_BY_ORIGIN_COUNTRY_SQL = _with(clean_airports_cte(), _pairs_cte(origin_country=None)) + """
SELECT origin_country, season, weekday, destination_country, CAST(count(*) AS BIGINT) AS passengers_per_country
FROM pairs GROUP BY 1, 2, 3, 4
ORDER BY origin_country, season DESC, weekday, passengers_per_country DESC, destination_country"""

COMPARE_REPORT_PERIODS_SQL = (_with(clean_airports_cte(), _pairs_cte(None, None)) + """,
counts AS (
    SELECT season, weekday, destination_country,
           count(*) FILTER (WHERE CAST(timezone('UTC', arrival_date) AS DATE)
                            BETWEEN DATE '2023-01-01' AND DATE '2023-12-31') AS a,
           count(*) FILTER (WHERE CAST(timezone('UTC', arrival_date) AS DATE)
                            BETWEEN DATE '2024-01-01' AND DATE '2024-12-31') AS b
    FROM pairs GROUP BY 1, 2, 3)
SELECT season, weekday, destination_country, CAST(a AS BIGINT) AS passengers_a, CAST(b AS BIGINT) AS passengers_b,
       CAST(b - a AS BIGINT) AS change
FROM counts WHERE a + b > 0 ORDER BY change DESC, season, weekday, destination_country""")

GROWTH_YEAR_OVER_YEAR_SQL = _with(clean_airports_cte(), _pairs_cte(None, None)) + """,
yearly AS (SELECT destination_country, CAST(year(local_arrival_date) AS INTEGER) AS year,
                  CAST(count(*) AS BIGINT) AS passengers FROM pairs GROUP BY 1, 2)
SELECT y.destination_country, y.year, y.passengers, CAST(coalesce(p.passengers, 0) AS BIGINT) AS previous,
       CASE WHEN p.passengers > 0 THEN CAST(y.passengers AS DOUBLE) / p.passengers - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON p.destination_country = y.destination_country AND p.year = y.year - 1"""

DROPOUT_REASONS_SQL = _with(clean_airports_cte()) + """,
codes AS (SELECT iata, bool_or(country = 'Netherlands') AS any_home,
                 bool_or(timezone_string IS NOT NULL) AS any_zone
          FROM airports WHERE iata IS NOT NULL GROUP BY iata)
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT CASE
        WHEN f.arrival_date IS NULL THEN 'no_arrival'
        WHEN CAST(timezone('UTC', f.arrival_date) AS DATE) NOT BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
            THEN 'out_of_range'
        WHEN o.iata IS NULL THEN 'unknown_origin'
        WHEN NOT o.any_home THEN 'origin_not_netherlands'
        WHEN d.iata IS NULL THEN 'unknown_destination'
        WHEN NOT d.any_zone THEN 'destination_without_zone'
        ELSE 'counted' END AS reason
    FROM passenger_legs f
    LEFT JOIN codes o ON o.iata = f.origin_airport
    LEFT JOIN codes d ON d.iata = f.destination_airport
    WHERE f.operating_airline = 'KL' AND f.booking_status = 'CONFIRMED')
GROUP BY reason"""

MONTHLY_REPORT_SQL = _with(clean_airports_cte(), _pairs_cte("2023-01-01", "2024-12-31")) + """
SELECT strftime(timezone('UTC', arrival_date), '%Y-%m') AS report_month, season, weekday, destination_country,
       CAST(count(*) AS BIGINT) AS passengers_per_country
FROM pairs GROUP BY 1, 2, 3, 4"""

ENRICHED_LEGS_SQL = _with(clean_airports_cte()) + """
SELECT f.*, d.country AS destination_country, d.timezone_string,
       CAST(timezone(d.timezone_string, f.arrival_date) AS DATE) AS local_arrival_date,
       CASE WHEN f.arrival_date IS NULL THEN NULL
            WHEN month(timezone(d.timezone_string, f.arrival_date)) IN (12, 1, 2) THEN 'Winter'
            WHEN month(timezone(d.timezone_string, f.arrival_date)) IN (3, 4, 5) THEN 'Spring'
            WHEN month(timezone(d.timezone_string, f.arrival_date)) IN (6, 7, 8) THEN 'Summer'
            ELSE 'Autumn' END AS season,
       dayname(timezone(d.timezone_string, f.arrival_date)) AS weekday
FROM passenger_legs f JOIN airports d ON d.iata = f.destination_airport AND d.timezone_string IS NOT NULL"""
