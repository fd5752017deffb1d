"""Delimited text parsing that classifies every line as well-formed, skipped or malformed.

Spark's CSV reader is too permissive for this: it accepts signs, non-ASCII digits and stray quotes,
and column pruning affects which errors it detects. A :class:`LineFormat` instead validates each
line against a single regex and parses it with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    transform,
    when,
    zip_with,
)

WELL_FORMED = "well_formed"
SKIPPED = "skipped"
MALFORMED = "malformed"
REJECT_COLUMNS = ("file_name", "line_id", "line_text", "reason")

# A double-quoted field, with embedded quotes escaped by doubling.
QUOTED_PATTERN = '"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class Field:
    """A field's SQL type and optional validation regex.

    Without a ``pattern``, any text is accepted and becomes null if it cannot be cast to ``kind``.
    """

    kind: str = "string"
    pattern: str | None = None

    def convert(self, expr: str) -> str:
        """Return SQL that casts the string expression ``expr`` to the field's type."""
        if self.kind == "string":
            return expr
        # Failed casts throw internally, which is slow, so nullify the common empty case first.
        cast_input = expr if self.pattern else f"nullif({expr}, '')"
        return f"try_cast({cast_input} AS {self.kind})"


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format for the table ``name``, with one record per line.

    ``separator`` is a single regex-escaped character. Empty lines and lines containing a match for
    ``skip`` are skipped, as is the first line of each file if ``header`` is set. If ``quoted`` is
    set, fields may be enclosed in double quotes, which lets them contain the separator.
    Values in ``null_tokens`` are parsed as null.
    """

    name: str
    separator: str
    fields: Mapping[str, Field]
    skip: str | None = None
    header: bool = False
    quoted: bool = False
    null_tokens: Sequence[str] = ()

    def classify(self, lines: DataFrame) -> DataFrame:
        """Add each line's ``status`` and, if it is malformed, the ``reason``."""
        status = (
            when(col("_skipped"), SKIPPED)
            .when(self._is_record(), WELL_FORMED)
            .otherwise(MALFORMED)
        )
        return (
            self._mark_skipped(lines)
            .withColumn("status", status)
            .withColumn("reason", when(col("status") == MALFORMED, self._reason()))
            .drop("_skipped")
        )

    def records(self, lines: DataFrame) -> DataFrame:
        """Return the well-formed lines with their typed fields in place of ``line_text``."""
        # explode() blocks predicate pushdown, which would split the line again for every filter.
        return (
            self._content(lines)
            .filter(self._is_record())
            .withColumn("_texts", explode(array(self._texts())))
            .selectExpr("* EXCEPT (line_text, _texts)", *self._conversions(self.fields))
        )

    def parse(
        self,
        lines: DataFrame,
        columns: Sequence[str] | None = None,
        passthrough_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Parse records and flag malformed lines in one pass, for :func:`split_valid_and_rejected`.

        Only the fields in ``columns`` (default: all) are converted. Additional columns of
        ``lines`` are retained if listed in ``passthrough_columns``.
        """
        is_valid = col("_is_record")
        return (
            self._content(lines)
            .withColumn("_is_record", self._is_record())
            .select(
                "file_name",
                "line_id",
                *passthrough_columns,
                when(~is_valid, col("line_text")).alias("line_text"),
                when(~is_valid, self._reason()).alias("reason"),
                when(is_valid, self._texts()).alias("_texts"),
            )
            .selectExpr(
                *REJECT_COLUMNS,
                *passthrough_columns,
                *self._conversions(columns or self.fields),
            )
        )

    def _mark_skipped(self, lines: DataFrame) -> DataFrame:
        is_skipped = col("line_text") == ""
        if self.skip:
            is_skipped |= col("line_text").rlike(self.skip)
        if not self.header:
            return lines.withColumn("_skipped", is_skipped)
        headers = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
        return (
            lines.join(
                headers.withColumn("_header", lit(True)),
                ["file_name", "line_id"],
                "left",
            )
            .withColumn("_skipped", is_skipped | col("_header").isNotNull())
            .drop("_header")
        )

    def _content(self, lines: DataFrame) -> DataFrame:
        return self._mark_skipped(lines).filter(~col("_skipped"))

    def _any_field(self) -> str:
        if self.quoted:
            return f'{QUOTED_PATTERN}|[^"{self.separator}]*+'
        return f"[^{self.separator}]*+"

    def _is_record(self) -> Column:
        patterns = (
            f"(?:{field.pattern or self._any_field()})"
            for field in self.fields.values()
        )
        return _full_match(col("line_text"), self.separator.join(patterns))

    def _pieces(self) -> Column:
        if not self.quoted:
            return split("line_text", self.separator)
        field_pattern = (
            rf"(?<=\A|{self.separator})({self._any_field()})(?={self.separator}|\z)"
        )
        return regexp_extract_all("line_text", lit(field_pattern), 1)

    def _texts(self) -> Column:
        """Return the unquoted field values, with ``null_tokens`` replaced by null."""
        tokens = self._pieces()
        if self.quoted:
            tokens = transform(tokens, _unquote)
        if self.null_tokens:
            tokens = transform(
                tokens, lambda token: when(~token.isin(*self.null_tokens), token)
            )
        return tokens

    def _conversions(self, columns: Sequence[str]) -> list[str]:
        field_indices = {name: index for index, name in enumerate(self.fields)}
        return [
            self.fields[name].convert(f"get(_texts, {field_indices[name]})")
            + f" AS {name}"
            for name in columns
        ]

    def _reason(self) -> Column:
        tokens = self._pieces()
        expected_count = len(self.fields)
        reasons = []
        if self.quoted:
            line_pattern = (
                f"(?:{self._any_field()})(?:{self.separator}(?:{self._any_field()}))*+"
            )
            reasons.append(
                when(~_full_match(col("line_text"), line_pattern), "misplaced quote")
            )
        count_error = format_string(
            f"expected {expected_count} fields, found %d", size(tokens)
        )
        reasons.append(when(size(tokens) != expected_count, count_error))

        patterns = [
            _anchor_pattern(field.pattern or "(?s).*") for field in self.fields.values()
        ]
        matches = zip_with(
            tokens,
            _string_array_literal(patterns),
            lambda token, regex: rlike(token, regex),
        )
        invalid_index = array_position(matches, False).cast("int") - 1
        reasons.append(
            concat(
                lit("bad "),
                get(_string_array_literal(list(self.fields)), invalid_index),
            )
        )
        return coalesce(*reasons)


def split_valid_and_rejected(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the materialized output of :meth:`LineFormat.parse` into valid and rejected rows.

    Both retain ``file_name`` and ``line_id``; rejected rows also have ``line_text`` and ``reason``.
    """
    is_valid = col("reason").isNull()
    valid_df = parsed_df.filter(is_valid).drop("line_text", "reason")
    return valid_df, parsed_df.filter(~is_valid).select(*REJECT_COLUMNS)


def _unquote(piece: Column) -> Column:
    return replace(regexp_replace(piece, r'\A"|"\z', ""), lit('""'), lit('"'))


def _anchor_pattern(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(_anchor_pattern(pattern))


def _string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant array of single-line strings without a JVM call per element."""
    return split(lit("\n".join(values)), "\n")
