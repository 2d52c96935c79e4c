"""Expected results of the folder-based jobs on the sample files, computed sequentially."""

from collections import Counter, defaultdict

from foliomill.functions.prompts import CONTEXT_MARKER, PRIMARY_CHARACTER_PROMPT
from tests.helpers import load_dataset
from tests.plain import names, pdfs
from tests.plain.replies import extract_introduced_name

NULL_NAME = (None, None)


def index_by_path(rows):
    """Return the last row for each path, keyed by the path without its URI scheme."""
    return {row["path"].removeprefix("vol:"): row for row in rows}


def load_initial_files(data_dir):
    return index_by_path(load_dataset(data_dir, "pdf_files"))


def load_arrived_files(data_dir):
    return index_by_path(
        sorted(
            load_dataset(data_dir, "pdf_arrivals"), key=lambda row: row["arrival_id"]
        )
    )


def is_hidden(path):
    return path.split("/")[-1].startswith(("_", "."))


def expected_listing(data_dir):
    return [
        (path, row["length"], row["modification_time"])
        for path, row in load_initial_files(data_dir).items()
    ]


def expected_requested_pages(data_dir):
    files, expected = load_initial_files(data_dir), []
    for path in index_by_path(
        row for row in load_dataset(data_dir, "path_list") if row["path"] is not None
    ):
        status, pages = (
            pdfs.read(files[path]["content"]) if path in files else ("missing", [])
        )
        expected += [
            (path, page_number, status, *page.size)
            for page_number, page in enumerate(pages, 1)
        ]
        if status != "ok":
            expected.append((path, None, status, None, None))
    return expected


def expected_batch_pages(data_dir):
    return [
        (path, page_number, page.text, *extract_introduced_name(page.text))
        for path, row in load_initial_files(data_dir).items()
        for page_number, page in enumerate(pdfs.read(row["content"])[1], 1)
    ]


def sections(data_dir):
    grouped = defaultdict(list)
    for path, page_number, text, *name in expected_batch_pages(data_dir):
        grouped[path, *name].append((text, page_number))
    return [(*key, *zip(*section, strict=True)) for key, section in grouped.items()]


def streamed_pages(data_dir):
    return [
        (
            row["path"],
            row["modification_time"],
            row["length"],
            page.text,
            page_number,
            *extract_introduced_name(page.text),
        )
        for path, row in (
            load_arrived_files(data_dir) | load_initial_files(data_dir)
        ).items()
        if not is_hidden(path)
        for page_number, page in enumerate(pdfs.read(row["content"])[1], 1)
    ]


def expected_accounts(data_dir, max_prompt_chars):
    def count_pages(content):
        texts = [page.text for page in pdfs.read(content)[1]]
        within_limit = [
            text
            for text in texts
            if len(PRIMARY_CHARACTER_PROMPT + CONTEXT_MARKER + text) <= max_prompt_chars
        ]
        return (
            len(texts),
            sum(extract_introduced_name(text) != NULL_NAME for text in within_limit),
            len(texts) - len(within_limit),
        )

    initial_files = load_initial_files(data_dir)
    arrived_files = load_arrived_files(data_dir)
    expected = []
    for path, row in (initial_files | arrived_files).items():
        latest_content = row["content"]
        streamed_content = (
            b"" if is_hidden(path) else initial_files.get(path, row)["content"]
        )
        status = pdfs.read(latest_content)[0]
        states = {
            "skipped": is_hidden(path),
            "stale": streamed_content != latest_content,
            "unreadable": status != "ok",
            "current": True,
        }
        expected.append(
            (
                path,
                status,
                next(filter(states.get, states)),
                *count_pages(latest_content),
                *count_pages(streamed_content),
            )
        )
    return expected


def expected_dossier_pages(data_dir):
    known_people = [
        tuple(row.values()) for row in load_dataset(data_dir, "known_people")
    ]
    pages = sorted(expected_batch_pages(data_dir))
    person_ids = {
        name: names.identify(name, known_people, 85)[0]
        for name in {page[3:] for page in pages} - {NULL_NAME}
    }
    page_counts, expected = Counter(), []
    for path, page_number, text, *name in pages:
        person_id = person_ids.get(tuple(name))
        page_counts[person_id] += 1
        expected.append(
            (
                path,
                page_number,
                *(
                    [None] * 3
                    if person_id is None
                    else (person_id, page_counts[person_id], text)
                ),
            )
        )
    return expected
