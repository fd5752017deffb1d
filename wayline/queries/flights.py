"""Air traffic queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import air_traffic, flight_sql, learning, monthly_tables
from wayline.plans import airlines, airports, flights, routes, timetable
from wayline.sources import feeds
from wayline.sources.tables import load_table, load_tables, table_path
from wayline.storage.scratch import scratch_folder

INCOMING_YEAR = 2025


def air_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eleven flight queries on the raw input files and return summary metrics."""
    lookups_path = table_path(data_dir, "lookup_lines")
    return air_traffic.air_traffic_report(
        spark,
        flights_path=table_path(data_dir, "flight_lines"),
        carriers_path=lookups_path,
        airports_path=lookups_path,
        output=scratch_folder(spark, "air-traffic"),
    )


def air_traffic_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query state-to-state traffic with Spark SQL for carriers in the lookup table."""
    tables = load_tables(spark, data_dir, "flights", "carriers", "airports")
    return flight_sql.run_flight_sql(flight_sql.TRAFFIC_BETWEEN_STATES, *tables)


def flights_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per aircraft, sorted by descending count."""
    return flights.flights_per_aircraft(load_table(spark, data_dir, "flights"))


def security_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights cancelled for security reasons."""
    return flights.security_cancellations(load_table(spark, data_dir, "flights"))


def longest_weather_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest weather delay from January to March."""
    return flights.longest_weather_delay(load_table(spark, data_dir, "flights"))


def carriers_without_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carriers in the lookup table that have no flights."""
    return flights.carriers_without_flights(
        *load_tables(spark, data_dir, "flights", "carriers")
    )


def route_carrier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights from LAS to JFK per carrier."""
    return flights.route_carrier_counts(
        *load_tables(spark, data_dir, "flights", "carriers")
    )


def airport_taxi_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean taxi time per airport, in ascending order."""
    return flights.airport_taxi_time(load_table(spark, data_dir, "flights"))


def median_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median flight distance."""
    return flights.median_distance(load_table(spark, data_dir, "flights"))


def carrier_delay_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 95th percentile of carrier delay."""
    return flights.carrier_delay_p95(load_table(spark, data_dir, "flights"))


def airport_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by departure cancellation rate."""
    return flights.airport_cancellation_rate(
        *load_tables(spark, data_dir, "flights", "airports")
    )


def weather_delay_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of mean weather delay on departure delay."""
    return flights.weather_delay_least_squares(load_table(spark, data_dir, "flights"))


def departure_delay_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a centred moving average of daily departure delay (+/- 5 days with flights)."""
    return flights.departure_delay_moving_average(
        load_table(spark, data_dir, "flights")
    )


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, fleet, cancellations, distance and delays per carrier."""
    return airlines.carrier_scorecard(
        *load_tables(spark, data_dir, "flights", "carriers")
    )


def carrier_disruption_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations and delay minutes by carrier, month and cause."""
    return airlines.carrier_disruption_causes(load_table(spark, data_dir, "flights"))


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay, taxi time and distance for each carrier."""
    return airlines.arrival_delay_regression(load_table(spark, data_dir, "flights"))


def airport_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each airport's monthly traffic, destinations and taxi time."""
    output_dir = scratch_folder(spark, "airport-summary")
    return monthly_tables.write_airport_summary(
        load_table(spark, data_dir, "flights"), output_dir
    )


def airport_delay_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 11-calendar-day moving average of daily departure delay per airport."""
    return airports.airport_delay_moving_average(load_table(spark, data_dir, "flights"))


def airport_weather_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of weather delay on departure delay per airport."""
    return airports.airport_weather_least_squares(
        load_table(spark, data_dir, "flights")
    )


def worst_weather_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's three longest weather delays from January to March."""
    return airports.worst_weather_delays(load_table(spark, data_dir, "flights"))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by PageRank in the route network."""
    return airports.airport_pagerank(load_table(spark, data_dir, "flights"))


def approx_flight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median distance and 95th-percentile carrier delay per airport and overall."""
    return airports.approx_flight_percentiles(load_table(spark, data_dir, "flights"))


def approx_aircraft_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft per origin airport using only stored monthly sketches."""
    output_dir = scratch_folder(spark, "fleet-sketches")
    sketches = monthly_tables.write_fleet_sketches(
        load_table(spark, data_dir, "flights"), output_dir
    )
    return airports.aircraft_per_airport(sketches)


def route_carrier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's flight count, market share and rank per route."""
    return routes.route_carrier_shares(
        *load_tables(spark, data_dir, "flights", "carriers")
    )


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 95th-percentile delays per route."""
    return routes.route_delay_percentiles(load_table(spark, data_dir, "flights"))


def discontinued_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier routes present in the historical data but absent from the incoming year."""
    history_df, lines = load_tables(spark, data_dir, "flights", "flight_lines")
    return routes.discontinued_routes(
        history_df, feeds.FLIGHTS.records(lines), INCOMING_YEAR
    )


def aircraft_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how arrival delay propagates to the aircraft's next departure."""
    return routes.aircraft_delay_propagation(load_table(spark, data_dir, "flights"))


def late_arrival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late arrivals in November and December from features known at take-off."""
    return _run_late_arrival_holdout(spark, data_dir).predictions


def late_arrival_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the late arrival model on the holdout months."""
    return _run_late_arrival_holdout(spark, data_dir).quality


def _run_late_arrival_holdout(
    spark: SparkSession, data_dir: str
) -> learning.HoldoutRun:
    output_dir = scratch_folder(spark, "late-arrivals")
    return learning.predict_late_arrivals(
        load_table(spark, data_dir, "flights"), output_dir
    )


def cancelled_flight_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled flight to the next operated flight on its route, with the wait time."""
    return timetable.cancelled_flight_rebooking(load_table(spark, data_dir, "flights"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections and those missed due to delays, per airport and carrier."""
    return timetable.missed_connections(load_table(spark, data_dir, "flights"))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from LAS for each start date."""
    return timetable.earliest_arrivals(load_table(spark, data_dir, "flights"))
