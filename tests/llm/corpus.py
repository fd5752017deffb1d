"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayline.llm.tables import SCHEMAS

FUNCTION_WORDS = {
    "en": "the the the of of and and to in a is it".split(),
    "de": "der der der die die und und zu für im ein ist".split(),
}
SYLLABLES = "ka lo mi ne pu ra si to ve zu bre sto".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "no break and\x85other\x1cspaces are no separators",
    "ÄÖÜ İstanbul straße 漢字 🙂🙂 é " * 6,
    "nul \x00\x00\x00 bytes " * 8,
    "it's <|endoftext|>  a.b,c ...\n\n\n x \n y\t\tz  ",
    "a" * 700,
    "ho " * 300,
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from any DDL schema, padding short rows with trailing nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, lang, source)`` rows; trailing fields are optional."""
    return table(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal ``"mine"`` column for each of ``names``, plus internal-looking, dotted and duplicate names."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*names, "_input_0", "a.b", "a.b"))
    )


def make_skewed_rows(seed: int = 0) -> list[tuple]:
    """Build skewed document rows: a third are duplicates of one row, and many others have a shared or null id."""
    rng = random.Random(seed)
    passage = generate_text(rng, 90)
    rows = [
        (n, f"{generate_text(rng, 24)}\n{passage if n % 3 else ''}", "en", f"s{n % 2}")
        for n in range(60)
    ]
    rows += [(100, f"{generate_text(rng, 24)}\n{passage}", "en", "s0")] * 60
    rows += [(101, generate_text(rng, 40), "en", "s1") for _ in range(30)]
    return rows + [(None, passage, "en", "s1")] * 30


def spy_on_results(monkeypatch, module, name: str) -> list:
    """Patch the function ``name`` in ``module`` and return a list that records its return values."""
    original, results = getattr(module, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def generate_text(
    rng: random.Random, n_words: int, lang: str = "en", line_words: int = 12
) -> str:
    """Generate synthetic text that mimics the word frequencies of ``lang``."""

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    lines = (
        " ".join(generate_word() for _ in range(min(line_words, remaining)))
        for remaining in range(n_words, 0, -line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_edge_case_rows(seed: int = 0) -> list[tuple]:
    """Build document rows with nulls in every field, unusual and very long texts, and duplicate texts, rows and ids."""
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(20, 220)) for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        texts[0],
        texts[0],
        texts[1] + "\nOne more line.",
        *EDGE_CASE_TEXTS,
    ]
    rows = [(3 * n - 20, text, "en", f"s{n % 3}") for n, text in enumerate(texts)]
    rows += [
        rows[2],
        rows[2],
        (rows[3][0], texts[4], "en", "s0"),
        (2**62, texts[5], None, None),
    ]
    return [
        *rows,
        (None, texts[6], "en", "s1"),
        (None, generate_text(rng, 50), "xx", ""),
        (None, None, None, None),
    ]
