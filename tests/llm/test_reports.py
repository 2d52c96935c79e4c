"""End-to-end tests for every report and the corpus pipeline on a full sample dataset."""

import os
import zlib
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from foliomill.llm import queries
from foliomill.steps import materialize_step
from tests.helpers import assert_rows_equal, load_dataset, make_df, collect_rows
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def pairs(data_dir, name, *columns):
    return [
        tuple(row[column] for column in columns) for row in load_dataset(data_dir, name)
    ]


@pytest.fixture(scope="module")
def texts(data_dir):
    return pairs(data_dir, "documents", "doc_id", "text")


def get_token_ids(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts
    }


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicate_components", "benchmark_contamination"]
)
def test_report_matches_duckdb_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.load_equivalent_sql(name))
        result = getattr(queries, name)(spark, data_dir)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def test_secret_scan(spark, data_dir, texts):
    expected = []
    for doc_id, text in texts:
        spans = plain.find_strong_secrets(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(
        queries.secret_scan(spark, data_dir).drop("spans", "n_linked"), expected
    )


def test_texts_without_repeated_lines(spark, data_dir, texts):
    assert_rows_equal(
        queries.texts_without_repeated_lines(spark, data_dir),
        plain.remove_repeated_lines(texts, 3, 200),
    )


def test_repeated_passages(spark, data_dir, texts):
    expected = [
        (
            doc_id,
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in plain.without_repeated_passages(texts, 100)
        for num_removed in [sum(end - start for start, end in spans)]
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


def test_token_counts(spark, data_dir, texts):
    counts = {doc_id: len(ids) for doc_id, ids in get_token_ids(texts).items()}
    expected = [
        (doc_id, len((text or "").encode()), counts[doc_id], counts[doc_id] > 2048)
        for doc_id, text in texts
    ]
    assert_rows_equal(queries.token_counts(spark, data_dir), expected)


def test_packed_pieces(spark, data_dir, texts):
    chunks = collect_rows(queries.packed_pieces(spark, data_dir))
    sequences = defaultdict(list)
    expected = []
    for doc_id, ids in get_token_ids(texts).items():
        doc_tokens = np.array([*ids, 1], "<u4")
        for start in range(0, len(doc_tokens), 2048):
            chunk = doc_tokens[start : start + 2048]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(doc_tokens))
            )
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    for _, _, length, _, _, sequence_id, offset in chunks:
        sequences[sequence_id].append((offset, length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert len(sequences) <= 1.01 * sum(chunk[2] for chunk in chunks) / 2048 + 1


@pytest.mark.parametrize(
    ("report", "label", "folds", "fold", "accuracy"),
    [
        (queries.quality_scores, "quality", 3, 1, 0.99),
        (queries.toxicity_scores, "toxic", 4, 2, 0.97),
    ],
)
def test_classifier_accuracy_on_held_out_rows(
    spark, report, label, folds, fold, accuracy
):
    # The smaller datasets have too few held-out toxic rows to measure accuracy.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    predictions = {row[0]: row for row in collect_rows(report(spark, data_dir))}
    assert {doc_id: row[1] for doc_id, row in predictions.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % folds == fold
        for (doc_id,) in pairs(data_dir, "documents", "doc_id")
    }
    ground_truth = pairs(data_dir, "labels", "doc_id", label)
    is_correct = [
        predictions[doc_id][3] == y_true
        for doc_id, y_true in ground_truth
        if y_true is not None and predictions[doc_id][1]
    ]
    assert np.mean(is_correct) >= accuracy


def test_each_pipeline_stage_processes_previous_stage_output(spark, data_dir, texts):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_step(stage(spark, docs, data_dir)).rows
        assert docs.dtypes == input_dtypes
        stage_outputs.append(dict(collect_rows(docs.select("doc_id", "text"))))
    non_toxic, line_deduped, near_deduped, decontaminated = stage_outputs

    assert non_toxic.items() <= dict(texts).items()
    ground_truth = pairs(data_dir, "labels", "doc_id", "toxic")
    assert (
        np.mean([doc_id in non_toxic for doc_id, toxic in ground_truth if toxic == 0])
        > 0.98
    )
    assert (
        np.mean([doc_id in non_toxic for doc_id, toxic in ground_truth if toxic == 1])
        < 0.1
    )
    reference_rows = plain.remove_repeated_lines(non_toxic.items(), 3, 200)
    assert line_deduped == {
        doc_id: text
        for doc_id, text, num_removed in reference_rows
        if not num_removed or text.strip()
    }
    canonical_ids = {
        component_id
        for *_, component_id in plain.jaccard_components(line_deduped.items(), 5, 0.8)
    }
    assert near_deduped == {doc_id: line_deduped[doc_id] for doc_id in canonical_ids}
    hits = plain.find_benchmark_hits(
        near_deduped.items(), pairs(data_dir, "benchmark", "item_id", "text"), 10
    )
    assert decontaminated == {
        doc_id: near_deduped[doc_id]
        for doc_id, _, hit_positions, _ in hits
        if not hit_positions
    }

    packed_tokens = defaultdict(list)
    for doc_id, _, ids in sorted(
        collect_rows(
            corpus_pipeline.run(spark, data_dir).select("doc_id", "start", "ids")
        )
    ):
        packed_tokens[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert packed_tokens == {
        doc_id: [*ids, 1]
        for doc_id, ids in get_token_ids(decontaminated.items()).items()
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_pipeline_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, rows):
    docs = with_conflicting_columns(
        make_df(spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_step(stage(spark, docs, data_dir)).rows
    assert_rows_equal(docs.select("doc_id"), [(doc_id,) for doc_id, _ in set(rows)])
