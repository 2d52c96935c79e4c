"""Accuracy tests for reports with approximate results: sketches and ML models."""

import hashlib
from collections import defaultdict
from math import ceil, floor

import numpy as np
import pytest

from foliomill.functions.prompts import CONTEXT_MARKER, PRIMARY_CHARACTER_PROMPT
from foliomill.queries import extraction, learned, pages
from tests.helpers import load_dataset, collect_rows
from tests.plain.names import get_extracted_name


@pytest.fixture(scope="module")
def held_out(data_dir):
    return {
        (row["path"], row["page_number"]): row
        for row in load_dataset(data_dir, "page_extracts")
        if row["content"] is not None
        and hashlib.sha256(row["path"].encode()).hexdigest()[0] in "012"
    }


def group_by_folder(rows):
    rows_by_folder = defaultdict(list)
    for row in rows:
        rows_by_folder[row["path"].rpartition("/")[0]].append(row)
    return rows_by_folder


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    extracts = load_dataset(data_dir, "page_extracts")
    rows_by_folder = group_by_folder(extracts) | {"(all)": extracts}
    result = collect_rows(pages.distinct_names_approx(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (folder, len(rows)) for folder, rows in rows_by_folder.items()
    )
    for folder, _, file_count, name_count in result:
        assert file_count == pytest.approx(
            len({row["path"] for row in rows_by_folder[folder]}), rel=0.05, abs=2
        )
        assert name_count == pytest.approx(
            len(set(map(get_extracted_name, rows_by_folder[folder])) - {None}),
            rel=0.05,
            abs=2,
        )


def test_prompt_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    rows_by_folder = group_by_folder(
        row
        for row in load_dataset(data_dir, "page_texts")
        if row["content"] is not None
    )
    result = collect_rows(extraction.prompt_size_quantiles(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(rows_by_folder)
    for folder, count, total_size, max_size, *quantiles in result:
        sizes = sorted(
            len(PRIMARY_CHARACTER_PROMPT + CONTEXT_MARKER + row["content"])
            for row in rows_by_folder[folder]
        )
        assert (count, total_size, max_size) == (len(sizes), sum(sizes), sizes[-1])
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                size
                in sizes[
                    max(floor((probability - 0.01) * count), 1)
                    - 1 : ceil((probability + 0.01) * count)
                ]
            )


def test_name_matcher_f1_on_held_out_pairs(spark, data_dir):
    labels = {
        row["pair_id"]: row["same_person"]
        for row in load_dataset(data_dir, "name_pair_labels")
    }
    result = collect_rows(learned.learned_name_matcher(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (pair_id, pair_id % 5 == 0) for pair_id in labels
    )
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for *_, probability, predicted in result
    )
    eval_pairs = [
        (labels[row[0]], row[3])
        for row in result
        if row[1] and labels[row[0]] is not None
    ]
    f1_score = (
        2
        * eval_pairs.count((True, True))
        / sum(label + predicted for label, predicted in eval_pairs)
    )
    print(f"F1 {f1_score:.3f}")
    assert f1_score >= 0.86


def test_primary_character_accuracy_on_held_out_files(spark, data_dir, held_out):
    result = collect_rows(learned.learned_primary_character(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(held_out)
    is_correct = []
    for page, name in ((held_out[row[:2]], row[2:]) for row in result):
        assert all(
            part is None or part in " ".join(page["content"].split()) for part in name
        )
        if None not in (get_extracted_name(page) or [None]):
            is_correct.append(name == get_extracted_name(page))
    print(f"accuracy {np.mean(is_correct):.3f}")
    assert np.mean(is_correct) >= 0.75


def test_nameless_page_classifier_auc_on_held_out_files(spark, data_dir, held_out):
    result = collect_rows(learned.learned_nameless_pages(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(held_out)
    labelled_scores = [
        (get_extracted_name(held_out[row[:2]]) is None, row[2])
        for row in result
        if held_out[row[:2]]["extract"]
    ]
    nameless_scores, named_scores = (
        [score for label, score in labelled_scores if label is target_label]
        for target_label in (True, False)
    )
    roc_auc = (np.sign(np.subtract.outer(nameless_scores, named_scores)).mean() + 1) / 2
    print(f"area under the ROC curve {roc_auc:.3f}")
    assert roc_auc >= 0.72
