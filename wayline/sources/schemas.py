"""Column names and Spark SQL types for each source table, in storage order."""

from __future__ import annotations

from collections.abc import Mapping

# One row per flight report. Times are hhmm, durations are in minutes, and "crs" means scheduled.
FLIGHTS = {
    "flight_year": "int",
    "flight_month": "int",
    "day_of_month": "int",
    "day_of_week": "int",
    "dep_time": "int",
    "crs_dep_time": "int",
    "arr_time": "int",
    "crs_arr_time": "int",
    "unique_carrier": "string",
    "flight_num": "int",
    "tail_num": "string",
    "actual_elapsed_time": "int",
    "crs_elapsed_time": "int",
    "air_time": "int",
    "arr_delay": "int",
    "dep_delay": "int",
    "origin": "string",
    "dest": "string",
    "distance": "int",
    "taxi_in": "int",
    "taxi_out": "int",
    "cancelled": "int",
    "cancellation_code": "string",
    "diverted": "int",
    "carrier_delay": "int",
    "weather_delay": "int",
    "nas_delay": "int",
    "security_delay": "int",
    "late_aircraft_delay": "int",
}

CARRIERS = {"code": "string", "description": "string"}

AIRPORTS = {
    "iata": "string",
    "airport": "string",
    "city": "string",
    "state_code": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}

COUNTRY_CODES = {"country_name": "string", "code": "string"}

# One row per gazetteer entry. "dem" is the terrain elevation in metres, or -9999 if missing.
PLACES = {
    "place_id": "bigint",
    "place_name": "string",
    "ascii_name": "string",
    "alternate_names": "string",
    "latitude": "double",
    "longitude": "double",
    "feature_class": "string",
    "feature_code": "string",
    "country_code": "string",
    "cc2": "string",
    "admin1_code": "string",
    "admin2_code": "string",
    "admin3_code": "string",
    "admin4_code": "string",
    "population": "bigint",
    "elevation": "int",
    "dem": "int",
    "zone_name": "string",
    "modified_on": "date",
}

# One row per directed link, from the first user to the second.
SOCIAL_LINKS = {"first_user_id": "bigint", "second_user_id": "bigint"}

# One row per gaming service account.
PLAYERS = {
    "player_id": "string",
    "full_name": "string",
    "email": "string",
    "gender": "string",
    "age": "int",
    "address": "string",
    "country": "string",
    "registered_at": "timestamp_ntz",
    "friend_count": "int",
    "lifetime": "int",
    "game1": "int",
    "game2": "int",
    "game3": "int",
    "game4": "int",
    "revenue": "int",
    "paid_subscriber": "string",
}

# One row per raw text line, without its line terminator. line_id increases in delivery order.
LINES = {"line_id": "bigint", "file_name": "string", "line_text": "string"}

TABLES = {
    "flights": FLIGHTS,
    "carriers": CARRIERS,
    "airports": AIRPORTS,
    "country_codes": COUNTRY_CODES,
    "places": PLACES,
    "social_links": SOCIAL_LINKS,
    "players": PLAYERS,
    "flight_lines": LINES,
    "lookup_lines": LINES,
    "place_lines": LINES,
    "social_lines": LINES,
    "player_lines": LINES,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
