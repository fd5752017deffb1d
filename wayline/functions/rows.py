"""Column expressions for exploding, hashing and aggregating rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, inline, lit, struct


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Emit one row per mapping of column names to values, using a single scan instead of a union."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def row_digest(dtypes: Iterable[tuple[str, str]]) -> Column:
    """Return the SHA-256 hash of a row's numeric and string columns, given as (name, type) pairs.

    Strings are length-prefixed and nulls are encoded as empty, so distinct rows serialise differently.
    """
    encoded_fields = (
        (
            f"concat(length(`{name}`), ':', `{name}`)"
            if dtype == "string"
            else f"string(`{name}`)"
        )
        for name, dtype in dtypes
    )
    concat_args = ", ".join(f"coalesce({field}, '')" for field in encoded_fields)
    return expr(f"unhex(sha2(concat_ws(',', {concat_args}), 256))")


def sum_or_zero(column: str | Column) -> Column:
    """Sum the non-null values, returning 0 instead of null when there are none."""
    return coalesce(F.sum(column), lit(0))


def has_multiple_values(column: str | Column) -> Column:
    """Return whether a group has multiple distinct values, without the rounding error of a variance."""
    return F.min(column) < F.max(column)
