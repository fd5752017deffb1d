"""File format definitions for the input feeds."""

from __future__ import annotations

from wayline.sources import schemas
from wayline.sources.line_format import Field, LineFormat

# Numeric patterns. The digit limits prevent overflow when casting to the target type.
INTEGER_PATTERN = "-?[0-9]{1,9}+"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
ID = "[0-9]{1,18}"

# A valid calendar date in yyyy-MM-dd format, from year 1 onward.
_MONTH_DAY_PATTERN = (
    "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])-(?:29|30)"
    "|(?:0[13578]|1[02])-31"
)
_LEAP_YEAR_PATTERN = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
DATE_PATTERN = (
    f"(?!0000)(?:[0-9]{{4}}-(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})-02-29)"
)

TEXT = Field()

# Flight records: unquoted CSV with NA or empty fields as null. Headers repeat in concatenated files.
FLIGHTS = LineFormat(
    name="flights",
    separator=",",
    fields={
        name: Field(data_type, f"{INTEGER_PATTERN}|NA|") if data_type == "int" else TEXT
        for name, data_type in schemas.FLIGHTS.items()
    },
    skip=r"\AYear,",
    null_tokens=("", "NA"),
)


def _build_lookup_format(table: str) -> LineFormat:
    """Build a quoted CSV format with a header. Empty fields are null, but NA is a valid code."""
    coordinate_field = Field("double", f'{DECIMAL_PATTERN}|"{DECIMAL_PATTERN}"|""|')
    schema = schemas.TABLES[table]
    fields = {
        name: coordinate_field if data_type == "double" else TEXT
        for name, data_type in schema.items()
    }
    return LineFormat(table, ",", fields, header=True, quoted=True, null_tokens=("",))


# Source file name and format for each lookup table.
LOOKUP_FILES = {
    "carriers": "carriers.csv",
    "airports": "airports.csv",
    "country_codes": "countries.csv",
}
LOOKUPS = {table: _build_lookup_format(table) for table in LOOKUP_FILES}

# Gazetteer entries: tab-separated, with quotes treated as literal characters.
PLACES = LineFormat(
    name="places",
    separator=r"\t",
    fields={
        **dict.fromkeys(schemas.PLACES, TEXT),
        "place_id": Field("bigint", ID),
        "latitude": Field("double", DECIMAL_PATTERN),
        "longitude": Field("double", DECIMAL_PATTERN),
        "population": Field("bigint"),
        "elevation": Field("int"),
        "dem": Field("int", INTEGER_PATTERN),
        "modified_on": Field("date", DATE_PATTERN),
    },
)

# Database console dumps of links. Skip divider lines and row counts (which contain no pipe)
# and headers (which contain an underscore).
SOCIAL_LINKS = LineFormat(
    name="social_links",
    separator=r"\|",
    fields=dict.fromkeys(schemas.SOCIAL_LINKS, Field("bigint", rf"[ \t]*+{ID}[ \t]*+")),
    skip=r"\A[^|]*+\z|_",
)

_PADDED_DECIMAL_FIELD = Field("double", f" *+{DECIMAL_PATTERN} *+")

# Player accounts: unquoted CSV with the registration timestamp in epoch milliseconds.
PLAYERS = LineFormat(
    name="players",
    separator=",",
    fields={
        **dict.fromkeys(schemas.PLAYERS, TEXT),
        "age": _PADDED_DECIMAL_FIELD,
        "registered_at": Field("bigint"),
        "friend_count": _PADDED_DECIMAL_FIELD,
        "lifetime": _PADDED_DECIMAL_FIELD,
        "game1": _PADDED_DECIMAL_FIELD,
        "game2": _PADDED_DECIMAL_FIELD,
        "game3": _PADDED_DECIMAL_FIELD,
        "game4": _PADDED_DECIMAL_FIELD,
        "revenue": Field("double"),
    },
)
