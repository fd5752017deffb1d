"""Entry points that expose each query and job as a function of ``(spark, data_dir)``, with defaults.

``data_dir`` holds the tables as ``<name>.parquet``. Jobs write their output to scratch space; call
them directly from :mod:`wayline.jobs` or :mod:`wayline.streaming` to keep it.

The ``sql`` directory contains independent DuckDB reference implementations of the queries that can
be expressed in SQL. The tests compare their results with Spark's.
"""

from __future__ import annotations

import re
from importlib.resources import files

_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


def load_duckdb_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, recursively expanding ``{part}`` placeholders from ``sql/parts``."""

    def render_template(*path_parts: str) -> str:
        template = (
            files(__name__).joinpath("sql", *path_parts).read_text(encoding="utf-8")
        )
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: f"({render_template('parts', match[1] + '.sql')})", template
        )

    return render_template(f"{name}.sql")
