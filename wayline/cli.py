"""Command-line interface: run a batch job, stream or named query and show the first result rows."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wayline.functions.geo import Point
from wayline.jobs import learning, monthly_tables, upserts, validation
from wayline.jobs.air_traffic import air_traffic_report
from wayline.jobs.flight_sql import run_flight_sql
from wayline.jobs.gazetteer import deduplicate_gazetteer, gazetteer_report
from wayline.jobs.rank_store import refresh_user_ranks
from wayline.jobs.social_graph import merge_link_dump, social_graph_report
from wayline.operators.frames import literal_table
from wayline.plans.subscribers import SubscriberModel, tune_subscriber_model
from wayline.queries.catalog import QUERIES
from wayline.session import build_session
from wayline.sources.tables import load_tables, read_table
from wayline.streaming import flights, places, players, social
from wayline.streaming.inputs import read_line_stream, read_table_stream
from wayline.streaming.keyed_table import list_superseded_folders

_LINE_STREAMS = {
    "flight-ingest": flights.FlightIngest,
    "place-words": places.PlaceWordCounts,
    "out-degrees": social.OutDegrees,
    "subscriber-scores": players.SubscriberScores,
}
_FLIGHT_STREAMS = {
    "aircraft-counts": flights.AircraftFlightCounts,
    "cancellation-rates": flights.CancellationRates,
    "delay-average": flights.DelayMovingAverage,
}

Command = Callable[..., DataFrame]
_COMMANDS: dict[str, Command] = {}


def _command(function: Command) -> Command:
    """Register a function as a subcommand; its parameters after ``spark`` become CLI arguments."""
    _COMMANDS[function.__name__.strip("_").replace("_", "-")] = function
    return function


def _choose(options: dict, name: str):
    if name not in options:
        raise SystemExit(
            f"unknown name {name!r}; choose from: {', '.join(sorted(options))}"
        )
    return options[name]


def _write_and_reload(df: DataFrame, output: str | None) -> DataFrame:
    if output is None:
        return df
    df.write.parquet(output)
    return df.sparkSession.read.parquet(output)


@_command
def _query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query against a data directory."""
    return _write_and_reload(_choose(QUERIES, name)(spark, data_dir), output)


@_command
def _sql(
    spark: SparkSession, statement: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run SQL against the airtraffic, carriers and airports tables in a data directory."""
    tables = load_tables(spark, data_dir, "flights", "carriers", "airports")
    return _write_and_reload(run_flight_sql(statement, *tables), output)


@_command
def _air_traffic(
    spark: SparkSession,
    flight_files: str,
    carriers: str,
    airports: str,
    output: str,
    origin: str = "LAS",
    dest: str = "JFK",
) -> DataFrame:
    """Run the eleven air traffic report queries on CSV files."""
    return air_traffic_report(
        spark, flight_files, carriers, airports, output, origin, dest
    )


@_command
def _gazetteer(
    spark: SparkSession,
    place_files: str,
    countries: str,
    country_code: str,
    latitude: float,
    longitude: float,
    output: str,
) -> DataFrame:
    """Build the gazetteer report from place files."""
    centre = Point(latitude, longitude)
    return gazetteer_report(spark, place_files, countries, country_code, centre, output)


@_command
def _deduplicate_places(
    spark: SparkSession, stored_places: str, output: str
) -> DataFrame:
    """Deduplicate the gazetteer and write one record per place."""
    return deduplicate_gazetteer(spark, stored_places, output)


@_command
def _social_graph(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Build the social graph from a link dump and compute PageRank."""
    return social_graph_report(spark, dump, output)


@_command
def _merge_links(
    spark: SparkSession, stored_links: str, dump: str, store: str
) -> DataFrame:
    """Merge the unprocessed files of a link dump into a stored graph."""
    return merge_link_dump(read_table(spark, stored_links, "social_links"), dump, store)


@_command
def _refresh_ranks(
    spark: SparkSession, stored_links: str, dump: str, store: str
) -> DataFrame:
    """Refresh the stored user ranks with a new link dump."""
    return refresh_user_ranks(
        read_table(spark, stored_links, "social_links"), dump, store
    )


@_command
def _predict_subscribers(
    spark: SparkSession, player_files: str, output: str
) -> DataFrame:
    """Train and evaluate the subscriber model on player files."""
    return learning.predict_subscribers(spark, player_files, output).quality


@_command
def _train(spark: SparkSession, stored_players: str, model: str) -> DataFrame:
    """Fit the subscriber model and save it."""
    fitted_model = SubscriberModel.fit(read_table(spark, stored_players, "players"))
    fitted_model.save(model)
    return fitted_model.terms()


@_command
def _tune(spark: SparkSession, stored_players: str, model: str) -> DataFrame:
    """Cross-validate the subscriber model's regularisation penalty and save the best model."""
    cv_metrics, best_model = tune_subscriber_model(
        read_table(spark, stored_players, "players")
    )
    best_model.save(model)
    return cv_metrics


@_command
def _score(
    spark: SparkSession, model: str, player_files: str, output: str
) -> DataFrame:
    """Score player files with a saved subscriber model."""
    return learning.score_players(spark, model, player_files, output)


@_command
def _segment(
    spark: SparkSession, stored_players: str, output: str, segments: int = 4
) -> DataFrame:
    """Cluster players into segments with k-means."""
    return learning.segment_players(
        read_table(spark, stored_players, "players"), output, segments
    )


@_command
def _validate(spark: SparkSession, feed: str, files: str, quarantine: str) -> DataFrame:
    """Validate a feed's files and quarantine malformed lines."""
    _choose(dict.fromkeys(validation.FEEDS), feed)
    return validation.validate_feeds(spark, {feed: files}, quarantine)


@_command
def _audit_flights(spark: SparkSession, stored_flights: str, output: str) -> DataFrame:
    """Write out invalid, inconsistent and duplicate flights for review."""
    return validation.audit_flights(
        read_table(spark, stored_flights, "flights"), output
    )


@_command
def _upsert(
    spark: SparkSession, table: str, stored: str, delivery: str, output: str
) -> DataFrame:
    """Upsert incoming records into the stored flights or places."""
    upsert_fn = _choose(
        {"flights": upserts.upsert_flights, "places": upserts.upsert_places}, table
    )
    return upsert_fn(spark, stored, delivery, output)


@_command
def _airport_summary(
    spark: SparkSession, stored_flights: str, output: str, month: str | None = None
) -> DataFrame:
    """Write the monthly airport summary, optionally for a single month (yyyy-MM)."""
    year_month = tuple(map(int, month.split("-"))) if month else None
    flights_df = read_table(spark, stored_flights, "flights")
    return monthly_tables.write_airport_summary(flights_df, output, year_month)


@_command
def _stream(
    spark: SparkSession,
    name: str,
    arrivals: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int = 0,
    partitions: int = 0,
    airports: str | None = None,
) -> DataFrame:
    """Process the files available in a directory, or keep streaming at a trigger interval."""
    job_cls = _choose(_LINE_STREAMS | _FLIGHT_STREAMS, name)
    lookups = []
    if job_cls is flights.CancellationRates:
        if airports is None:
            raise SystemExit(f"{name} needs --airports")
        lookups.append(read_table(spark, airports, "airports"))
    job = job_cls(spark, folder, *lookups)
    if name in _LINE_STREAMS:
        stream = read_line_stream(spark, arrivals, files_per_batch)
    else:
        stream = read_table_stream(spark, arrivals, "flights", files_per_batch)
    job.start(stream, every, partitions).awaitTermination()
    return job.result()


@_command
def _superseded(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List superseded directories from earlier stream runs that can be expired."""
    paths = [(path,) for path in list_superseded_folders(spark, folder)]
    return _write_and_reload(literal_table(spark, {"path": "string"}, paths), output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayline", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(
            inspect.signature(function, eval_str=True).parameters.values()
        )[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=parameter.annotation)
            else:
                arg_type = str if parameter.default is None else parameter.annotation
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(option, type=arg_type, default=parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("command")
    num_rows = args.pop("rows")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wayline").setLevel(logging.INFO)
    _COMMANDS[name](build_session(f"wayline {name}"), **args).show(
        num_rows, truncate=False
    )
