from collections import Counter, defaultdict
from math import ceil

import pytest

from foliomill.queries import names as reports
from foliomill.queries import streams
from tests.helpers import as_tuples, assert_rows_equal, load_dataset, collect_rows
from tests.plain import names as plain

NULL_NAME = (None, None)
STREAM_ORDER_COLUMNS = ("modification_time", "path", "page_number")


@pytest.fixture(scope="module")
def pages(data_dir):
    rows_by_key = {
        (row["path"], row["page_number"]): row
        for row in load_dataset(data_dir, "page_extracts")
    }
    return [rows_by_key[key] for key in sorted(rows_by_key)]


@pytest.fixture(scope="module")
def names(pages):
    return plain.distinct_names_in_order(pages)


@pytest.fixture(scope="module")
def mapped(names):
    return plain.name_map(names)


@pytest.fixture(scope="module")
def targets(mapped):
    return {None: NULL_NAME} | {name: target for name, (target, _) in mapped.items()}


@pytest.fixture(scope="module")
def register(data_dir):
    return as_tuples(load_dataset(data_dir, "known_people"))


@pytest.fixture(scope="module")
def pair_scores(data_dir):
    return [
        (
            pair_id,
            plain.weighted_score(plain.label(left), plain.label(right)),
            same_person,
        )
        for pair_id, left, right, same_person in as_tuples(
            load_dataset(data_dir, "name_pair_labels")
        )
    ]


def flatten_name_map(mapped):
    return [(*name, *target, score) for name, (target, score) in mapped.items()]


def test_name_pair_scores(spark, data_dir, pair_scores):
    expected = [(pair_id, float(score)) for pair_id, score, _ in pair_scores]
    assert_rows_equal(reports.name_pair_scores(spark, data_dir), expected)


def test_match_threshold_sweep(spark, data_dir, pair_scores):
    expected = []
    for threshold in range(101):
        confusion_matrix = Counter(
            (score >= threshold, same_person) for _, score, same_person in pair_scores
        )
        tp, fp, fn = (
            confusion_matrix[True, True],
            confusion_matrix[True, False],
            confusion_matrix[False, True],
        )
        precision_recall = [
            tp / total if total else None for total in (tp + fp, tp + fn)
        ]
        expected.append((threshold, tp, fp, fn, *precision_recall))
    assert_rows_equal(reports.match_threshold_sweep(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("report", "threshold"),
    [(reports.similar_name_pairs, 85), (reports.similar_name_pairs_approx, 90)],
)
def test_similar_name_pairs(spark, data_dir, names, report, threshold):
    expected = [
        (*later, *earlier, score)
        for later, earlier, score in plain.find_similar_pairs(names, threshold)
    ]
    assert_rows_equal(report(spark, data_dir), expected)


def test_name_map(spark, data_dir, mapped):
    assert_rows_equal(reports.name_map(spark, data_dir), flatten_name_map(mapped))


def test_name_map_approx_returns_valid_matches_with_high_recall(
    spark, data_dir, names, mapped
):
    rows = collect_rows(reports.name_map_approx(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(names)
    labels = [plain.label(name) for name in names]
    last_by_label = dict(zip(labels, names, strict=True))
    for name, target, score in ((row[:2], row[2:4], row[4]) for row in rows):
        if score is None:
            assert target == name
        else:
            assert (
                85
                <= score
                == float(plain.weighted_score(plain.label(name), plain.label(target)))
            )
            assert (
                labels.index(plain.label(target)) < names.index(name)
                and last_by_label[plain.label(target)] == target
            )
    assert sum(row[4] != mapped[row[:2]][1] for row in rows) <= ceil(0.05 * len(names))


def test_name_map_edit_distance(spark, data_dir, names):
    assert_rows_equal(
        reports.name_map_edit_distance(spark, data_dir),
        flatten_name_map(plain.name_map(names, score=plain.edit_score)),
    )


def test_name_map_normalized(spark, data_dir, names):
    expected = plain.name_map(names, last_namesake=False, labelled=plain.clean_label)
    assert_rows_equal(
        reports.name_map_normalized(spark, data_dir), flatten_name_map(expected)
    )


def test_name_map_by_frequency(spark, data_dir, pages):
    names_by_frequency = [
        name
        for name, _ in Counter(map(plain.get_extracted_name, pages)).most_common()
        if name
    ]
    assert_rows_equal(
        reports.name_map_by_frequency(spark, data_dir),
        flatten_name_map(plain.name_map(names_by_frequency, last_namesake=False)),
    )


def test_name_map_conflicts(spark, data_dir, names):
    assert_rows_equal(
        reports.name_map_conflicts(spark, data_dir), plain.find_conflicts(names)
    )


def test_name_map_update(spark, data_dir, names, mapped):
    streamed_names = plain.distinct_names_in_order(
        load_dataset(data_dir, "streamed_pages"), STREAM_ORDER_COLUMNS
    )
    updated_map = (
        plain.name_map(
            names + [name for name in streamed_names if name not in mapped],
            last_namesake=False,
        )
        | mapped
    )
    assert_rows_equal(
        reports.name_map_update(spark, data_dir),
        [(*row, row[:2] not in mapped) for row in flatten_name_map(updated_map)],
    )


def test_name_chain_roots(spark, data_dir, names, targets):
    def find_root(name, hops=0):
        return (
            (*name, hops)
            if targets[name] == name
            else find_root(targets[name], hops + 1)
        )

    assert_rows_equal(
        reports.name_chain_roots(spark, data_dir),
        [(*name, *find_root(name)) for name in names],
    )


def test_name_clusters(spark, data_dir, names):
    clusters = plain.clusters(
        names, [pair[:2] for pair in plain.find_similar_pairs(names, 90)]
    )
    expected = [
        (*name, *members[0], len(members)) for name, members in clusters.items()
    ]
    assert_rows_equal(reports.name_clusters(spark, data_dir), expected)


def test_name_reconciliation(spark, data_dir, targets):
    expected = [
        (
            path,
            page_number,
            content,
            name is not None,
            *(name or NULL_NAME),
            *targets.get(name, NULL_NAME),
        )
        for path, page_number, content, name in as_tuples(
            load_dataset(data_dir, "page_extracts")
        )
    ]
    assert_rows_equal(reports.name_reconciliation(spark, data_dir), expected)


def test_reconciled_sections(spark, data_dir, pages, targets):
    sections = defaultdict(list)
    for page in pages:
        sections[page["path"], *targets[plain.get_extracted_name(page)]].append(page)
    expected = [
        (
            *key,
            [page["page_number"] for page in section],
            "".join(page["content"] or "" for page in section),
            len(set(map(plain.get_extracted_name, section)) - {None}),
        )
        for key, section in sections.items()
    ]
    assert_rows_equal(reports.reconciled_sections(spark, data_dir), expected)


def test_person_index(spark, data_dir, pages, targets):
    path_counts = defaultdict(Counter)
    labels = defaultdict(set)
    for page in pages:
        if name := plain.get_extracted_name(page):
            path_counts[targets[name]][page["path"]] += 1
            labels[targets[name]].add(plain.label(name))
    expected = [
        (
            *target,
            sorted(labels[target]),
            len(counts),
            counts.total(),
            counts.most_common(1)[0][0],
        )
        for target, counts in path_counts.items()
    ]
    assert_rows_equal(reports.person_index(spark, data_dir), expected)


def test_match_known_people(spark, data_dir, names, register):
    expected = [(*name, *plain.identify(name, register)) for name in names]
    assert_rows_equal(reports.match_known_people(spark, data_dir), expected)


def test_register_new_people(spark, data_dir, pages, names, register):
    complete_names = [
        name for name in names if all((part or "").strip(" \t\r\n\f") for part in name)
    ]
    unmatched_names = [
        name for name in complete_names if plain.identify(name, register)[0] is None
    ]
    first_seen = {
        plain.get_extracted_name(page): (page["path"], page["page_number"])
        for page in reversed(pages)
    }
    expected = [
        (*name, *first_seen[name])
        for name, (_, score) in plain.name_map(unmatched_names).items()
        if score is None
    ]
    result_df = reports.register_new_people(spark, data_dir)
    assert_rows_equal(result_df.drop("person_id"), expected)
    new_ids = (
        {row[2] for row in collect_rows(result_df)}
        - {None}
        - {person[0] for person in register}
    )
    assert len(new_ids) == len(expected)


def test_stream_mini_batch_matching(spark, data_dir):
    rows_by_day = defaultdict(list)
    for row in load_dataset(data_dir, "streamed_pages"):
        rows_by_day[row["modification_time"].date()].append(row)
    daily_maps = {
        day: plain.name_map(plain.distinct_names_in_order(rows, STREAM_ORDER_COLUMNS))
        for day, rows in rows_by_day.items()
    }
    expected = [
        (day, *row)
        for day, mapped in daily_maps.items()
        for row in flatten_name_map(mapped)
    ]
    assert_rows_equal(streams.stream_mini_batch_matching(spark, data_dir), expected)


def test_stream_known_people(spark, data_dir, register):
    rows = load_dataset(data_dir, "streamed_pages")
    names_by_page = {
        (
            row["path"],
            row["modification_time"],
            row["page_number"],
        ): plain.get_extracted_name(row)
        for row in rows
    }
    matches = {
        name: (*name, *plain.identify(name, register)[:2])
        for name in set(names_by_page.values())
        if name
    }
    expected = [
        (*key, *matches.get(name, [None] * 4)) for key, name in names_by_page.items()
    ]
    assert_rows_equal(streams.stream_known_people(spark, data_dir), expected)
