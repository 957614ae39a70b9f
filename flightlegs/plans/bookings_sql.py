"""What some jobs of ``bookings`` return, as SQL over the input tables."""

from __future__ import annotations

from flightlegs.plans.report_sql import _LATEST_CTE, _with, clean_airports_cte

DAILY_ROUTE_LOAD_FACTOR_SQL = _with(_LATEST_CTE) + """
, flights AS (
  SELECT operating_airline a, origin_airport o, destination_airport d, departure_date t, seats,
         row_number() OVER (PARTITION BY ALL_KEYS ORDER BY announced_at DESC, announcement_id DESC) AS n
  FROM flight_seats WHERE operating_airline IS NOT NULL AND origin_airport IS NOT NULL
   AND destination_airport IS NOT NULL AND departure_date IS NOT NULL
), counted AS (
  SELECT a, o, d, t, any_value(seats) AS seats, count(uci) AS passengers
  FROM flights LEFT JOIN latest_legs l ON a = l.operating_airline AND o = l.origin_airport
   AND d = l.destination_airport AND t = l.departure_date AND l.booking_status = 'CONFIRMED'
  WHERE n = 1 AND flights.seats >= 1 GROUP BY a, o, d, t
)
SELECT a AS operating_airline, o AS origin_airport, d AS destination_airport,
       CAST(timezone('UTC', t) AS DATE) AS flight_date, count(*) AS flights, CAST(sum(seats) AS BIGINT) AS seats,
       CAST(sum(passengers) AS BIGINT) AS passengers, sum(passengers) / sum(seats) AS load_factor
FROM counted GROUP BY 1, 2, 3, 4""".replace(
    "ALL_KEYS", "operating_airline, origin_airport, destination_airport, departure_date")

DOUBLE_BOOKED_PASSENGERS_SQL = _with(_LATEST_CTE) + """
, legs AS (
  SELECT *, row_number() OVER (PARTITION BY uci ORDER BY departure_date, operating_airline, origin_airport,
                               destination_airport) AS n
  FROM latest_legs WHERE booking_status = 'CONFIRMED' AND origin_airport IS NOT NULL
   AND destination_airport IS NOT NULL AND departure_date < arrival_date
)
SELECT x.uci, x.operating_airline AS first_airline, x.origin_airport AS first_origin,
       x.destination_airport AS first_destination, x.departure_date AS first_departure, x.arrival_date AS first_arrival,
       y.operating_airline AS second_airline, y.origin_airport AS second_origin,
       y.destination_airport AS second_destination, y.departure_date AS second_departure,
       y.arrival_date AS second_arrival
FROM legs x JOIN legs y ON x.uci = y.uci AND x.n < y.n AND y.departure_date < x.arrival_date"""

BOOKING_CURVE_BY_COUNTRY_SQL = _with(clean_airports_cte()) + """
, days AS (SELECT unnest([180, 90, 60, 30, 14, 7, 1, 0]) AS days_before
), states AS (
  SELECT days_before, booking_status, origin_airport, destination_airport,
         row_number() OVER (PARTITION BY days_before, uci, operating_airline, origin_airport, destination_airport,
                            departure_date ORDER BY timestamp DESC, booking_status = 'CONFIRMED', booking_status) AS n
  FROM passenger_legs JOIN days ON epoch_us(timestamp) <= epoch_us(departure_date) - days_before * 86400000000
  WHERE operating_airline = 'KL'
   AND CAST(timezone('UTC', departure_date) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
), pairs AS (
  SELECT d.country AS destination_country, days_before
  FROM states JOIN airports o ON o.iata = origin_airport AND o.country = 'Netherlands'
   JOIN airports d ON d.iata = destination_airport
  WHERE n = 1 AND booking_status = 'CONFIRMED'
)
SELECT destination_country, CAST(days.days_before AS INT) AS days_before, count(pairs.days_before) AS passengers
FROM (SELECT DISTINCT destination_country FROM pairs) CROSS JOIN days
 LEFT JOIN pairs USING (destination_country, days_before) GROUP BY 1, 2"""
