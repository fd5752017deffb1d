"""Ad hoc SQL over the flight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayline.sources.loading import FLIGHTS_VIEW

# State-to-state traffic for the airlines in the carriers table. Flights are pre-aggregated by
# carrier and route before the joins, and each lookup matches at most one row per join key.
TRAFFIC_BETWEEN_STATES = """
    WITH services AS (
        SELECT unique_carrier, origin, dest,
               count(*) AS flights, sum(arr_delay) AS delay, count(arr_delay) AS timed
        FROM airtraffic
        GROUP BY unique_carrier, origin, dest
    ),
    states AS (
        SELECT iata, min(state_code) AS state_code FROM airports GROUP BY iata
    )
    SELECT departure.state_code AS origin_state,
           arrival.state_code AS dest_state,
           sum(flights) AS flights,
           count(DISTINCT unique_carrier) AS carriers,
           try_divide(sum(delay), sum(timed)) AS mean_arr_delay
    FROM services
    LEFT SEMI JOIN carriers ON unique_carrier = code
    LEFT JOIN states AS departure ON origin = departure.iata
    LEFT JOIN states AS arrival ON dest = arrival.iata
    GROUP BY departure.state_code, arrival.state_code
"""


def run_flight_sql(
    statement: str, flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Register the ``airtraffic``, ``carriers`` and ``airports`` temp views and run ``statement``."""
    for view_name, df in {
        FLIGHTS_VIEW: flights,
        "carriers": carriers,
        "airports": airports,
    }.items():
        df.createOrReplaceTempView(view_name)
    return flights.sparkSession.sql(statement)
