"""DataFrame helpers for preparing operator inputs and outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform

from wayline.session import scoped_settings
from wayline.storage.scratch import ScratchTable, materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class AliasedInput:
    """An input DataFrame with positional column aliases, to avoid collisions with an operator's columns."""

    def __init__(self, df: DataFrame):
        self._names = {
            f"_input_{position}": name for position, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def name_of(self, column: str) -> str:
        """Return the alias of ``column`` in ``rows``, preferring an exact match to a case-insensitive one."""
        for normalize in (str, str.lower):
            for alias, name in self._names.items():
                if normalize(name) == normalize(column):
                    return alias
        raise ValueError(
            f"the table has no column {column!r}, only {list(self._names.values())}"
        )

    def __getitem__(self, column: str) -> Column:
        return col(self.name_of(column))

    def select(self, **types: str) -> DataFrame:
        """Select the named columns, cast to the given types."""
        return self.rows.select(
            *(
                self[name].cast(data_type).alias(name)
                for name, data_type in types.items()
            )
        )

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Select the input columns under their original names, plus ``added_cols``, which replace same-named ones."""
        pending = list(added_cols)
        columns = []
        for alias, name in self._names.items():
            if name.lower() not in added_cols:
                columns.append(col(alias).alias(name))
            elif name.lower() in pending:
                pending.remove(name.lower())
                columns.append(name.lower())
        return df.select(*columns, *pending)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise recompute an array for every element processed by a lambda that indexes it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def materialize_and_free_shuffle(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Materialise the small result of a large shuffle, and clean up the shuffle files to free disk space."""
    with scoped_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, **metrics)
