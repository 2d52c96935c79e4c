"""Remove runs of lines that occur earlier in the corpus, detected by winnowing (Schleimer et al., 2003).

The minimum line hash of every sufficiently long run is selected as a fingerprint. Identical runs select the same
line, so no duplicate is missed. Positions with a duplicate fingerprint are extended in both directions, and each
extension is compared only with its earliest occurrence, so the cost is linear in the number of copies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.llm.corpus import (
    DOC_KEY_COLUMNS,
    attach_results,
    evaluate_once,
    skew_join_groups,
    select_key_and_text,
)
from foliomill.steps import MaterializedStep, materialize_step

_LINE_WHITESPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove from ``text`` every line in a long run that has an earlier occurrence, and add ``n_lines_removed``.

    A run is long if it has at least ``min_lines`` lines or ``min_chars`` characters, so a copied paragraph is
    removed but a common short line is kept. An occurrence is earlier if it starts in an earlier document, or higher
    up in the same one, before any removal. Lines are split on line feeds, trimmed and compared by 64-bit hash.
    Blank lines neither count towards nor interrupt a run, and are never removed.

    Every row is returned. Null and empty texts are unchanged, and duplicate rows do not match each other.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    hashed_lines = materialize_step(
        select_key_and_text(docs).select(
            *DOC_KEY_COLUMNS, _hash_lines(F.col("text")).alias("lines")
        )
    )
    fingerprints = hashed_lines.rows.select(
        *DOC_KEY_COLUMNS,
        F.inline(_select_fingerprints(F.col("lines"), min_lines, min_chars))
    )
    duplicate_fingerprints = _find_duplicate_keys(fingerprints, "fingerprint")
    seeds = _join_duplicate_keys(fingerprints, duplicate_fingerprints, "fingerprint")

    runs = materialize_step(
        seeds.select(
            *DOC_KEY_COLUMNS, F.inline(_extend_fingerprints(min_lines, min_chars))
        )
    )
    position = F.struct(*DOC_KEY_COLUMNS, F.col("numbers")[0].alias("number"))
    first_occurrences = _find_duplicate_keys(
        runs.rows, "run", F.min(position).alias("earliest")
    )
    duplicate_runs = _join_duplicate_keys(runs.rows, first_occurrences, "run").filter(
        position > F.col("earliest")
    )
    line_numbers = duplicate_runs.select(
        *DOC_KEY_COLUMNS, F.explode("numbers").alias("number")
    )
    lines_to_remove = materialize_step(
        line_numbers.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_set("number").alias("numbers")
        )
    )
    for step in (hashed_lines, duplicate_fingerprints, runs, first_occurrences):
        step.discard()

    return attach_results(
        docs,
        lines_to_remove.rows,
        lambda result: {
            "text": F.when(result.isNull(), F.col("text")).otherwise(
                _remove_lines(F.col("text"), result["numbers"])
            ),
            "n_lines_removed": F.coalesce(
                F.array_size(result["numbers"]), F.lit(0)
            ).cast("long"),
        },
    )


def _hash_lines(text: Column) -> Column:
    """Return the ``number``, ``hash`` and ``chars`` of each non-blank line."""
    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_LINE_WHITESPACE))
    )
    line_structs = F.transform(
        trimmed,
        lambda line, line_number: F.struct(
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        ),
    )
    return F.filter(line_structs, lambda line: line["chars"] > 0)


def _is_long_run(run: Column, min_lines: int, min_chars: int) -> Column:
    total_chars = F.aggregate(run, F.lit(0), lambda acc, line: acc + line["chars"])
    return (F.size(run) >= min_lines) | (total_chars >= min_chars)


def _select_fingerprints(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Select the minimum-hash line of each window, with its surrounding lines and its index (``place``) in them.

    The windows are the long runs of up to ``min_lines`` lines; any longer run is covered by such runs.
    """

    def find_window_minima(_: Column, start: Column) -> Column:
        windows = F.array(
            *(F.slice(lines, start + 1, size) for size in range(1, min_lines + 1))
        )
        return F.transform(
            F.filter(windows, lambda run: _is_long_run(run, min_lines, min_chars)),
            lambda run: start
            + F.array_position(run["hash"], F.array_min(run["hash"])).cast("int")
            - 1,
        )

    def with_context(index: Column) -> Column:
        offset = F.least(index, F.lit(min_lines - 1))
        context = F.slice(lines, index - offset + 1, offset + min_lines)
        return F.struct(
            lines[index]["hash"].alias("fingerprint"),
            context.alias("around"),
            offset.alias("place"),
        )

    return F.transform(
        F.array_distinct(F.flatten(F.transform(lines, find_window_minima))),
        with_context,
    )


def _extend_fingerprints(min_lines: int, min_chars: int) -> Column:
    """Extend a fingerprint's line in both directions, and return the hash and line ``numbers`` of each long run."""
    context, offset = F.col("around"), F.col("place")
    extents = [
        (before, after)
        for before in range(min_lines)
        for after in range(min_lines - before)
    ]
    runs = [
        F.when(
            (offset >= before) & (offset + after < F.size(context)),
            F.slice(context, offset - before + 1, before + after + 1),
        )
        for before, after in extents
    ]
    return F.transform(
        F.filter(
            F.array(*runs),
            lambda run: run.isNotNull() & _is_long_run(run, min_lines, min_chars),
        ),
        lambda run: F.struct(
            F.xxhash64(run["hash"]).alias("run"), run["number"].alias("numbers")
        ),
    )


def _find_duplicate_keys(
    df: DataFrame, key: str, *aggregates: Column
) -> MaterializedStep:
    key_counts = df.groupBy(key).agg(F.count("*").alias("copies"), *aggregates)
    return materialize_step(key_counts.filter("copies > 1"), largest=F.max("copies"))


def _join_duplicate_keys(
    df: DataFrame, duplicate_keys: MaterializedStep, key: str
) -> DataFrame:
    return skew_join_groups(
        df, duplicate_keys.rows.hint("merge"), [key], duplicate_keys.summary["largest"]
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return evaluate_once(F.split(text, "\n"), join_remaining_lines)
