"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wayline.llm.queries import default_tokenizer_file
from wayline.sources.tables import table_path
from wayline.storage.scratch import materialize

JUNK = 1001
COPY = 1002
QUOTING = 1003
NEAR_COPY = 1004


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(5)
    clean_texts = {500 + n: generate_text(rng, 300) for n in range(30)}
    injected_texts = {
        # Synthetic text, deliberately corrupted for this test.
        JUNK: generate_text(rng, 300).upper().replace(" ", "!! "),
        COPY: clean_texts[500],
        QUOTING: f"{generate_text(rng, 200)}\n{clean_texts[501]}",
        NEAR_COPY: clean_texts[502].replace("\n", " ").lower(),
    }
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text))
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    docs = make_documents(spark, rows + make_edge_case_rows())
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_documents(spark, []).dtypes
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(docs, "kept", "copies", "length"),
                "unused",
            )
        ).frame
        outputs.append(docs.collect())
    filtered, cleaned, deduplicated = (
        {row.doc_id: row for row in output} for output in outputs[:3]
    )
    mixed, pieces = outputs[3:]

    assert injected_texts.keys() & filtered == {COPY, QUOTING, NEAR_COPY}
    assert injected_texts.keys() & cleaned == {QUOTING, NEAR_COPY}
    assert (
        cleaned[QUOTING].n_chars
        == len(cleaned[QUOTING].text)
        < 0.6 * len(injected_texts[QUOTING])
    )
    assert injected_texts.keys() & deduplicated == {QUOTING}
    assert {doc_id: deduplicated[doc_id].text for doc_id in clean_texts} == clean_texts
    assert set(mixed) <= set(outputs[2]) and 1 < max(Counter(mixed).values()) <= 3

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    token_counts = Counter(
        token for row in mixed for token in [*tokenizer.encode(row.text).ids, 2]
    )
    assert (
        Counter(
            np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()
        )
        == token_counts
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.keep_good_documents, [3, 3, None]),
        (corpus_pipeline.remove_repeated_lines, [1, 2, 3, 3, None]),
        (corpus_pipeline.keep_one_of_each_group, [1, 3]),
        (corpus_pipeline.mix_to_weights, [3, 3, None]),
        (corpus_pipeline.pack_into_sequences, [1, 2, 3, 3, None, None]),
    ],
)
def test_each_stage_handles_nulls_and_duplicate_rows(spark, stage, expected):
    text = generate_text(random.Random(0), 60)
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, text), (None, None)]
    result_df = stage(
        spark,
        with_conflicting_columns(make_documents(spark, rows), "TEXT", "size"),
        "unused",
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(expected)


def test_pipeline_handles_empty_table(spark, tmp_path):
    make_documents(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
