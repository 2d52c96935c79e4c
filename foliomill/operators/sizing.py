"""Per-folder estimates for budgeting a run. Mergeable sketches need one pass and avoid skew from large folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.names import has_name_part
from foliomill.functions.paths import path_dirname
from foliomill.functions.prompts import PRIMARY_CHARACTER_PROMPT, prompt

ALL_FOLDERS = "(all)"

# Theta sketches of 2^14 hashes are exact up to that count, and beyond it have a standard error of 0.8%.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 1000


def estimate_distinct_counts(pages: DataFrame) -> DataFrame:
    """Count rows and estimate distinct files and names, per folder and overall."""
    name_json = F.when(has_name_part(F.col("extract")), F.to_json("extract"))
    per_folder = pages.groupBy(path_dirname(F.col("path")).alias("folder")).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg(F.xxhash64("path"), _SKETCH_BITS).alias("files"),
        F.theta_sketch_agg(name_json, _SKETCH_BITS).alias("names"),
    )
    overall = per_folder.agg(
        F.lit(ALL_FOLDERS),
        F.coalesce(F.sum("row_count"), F.lit(0)),
        F.theta_union_agg("files", _SKETCH_BITS),
        F.theta_union_agg("names", _SKETCH_BITS),
    )
    return per_folder.union(overall).select(
        "folder",
        "row_count",
        F.theta_sketch_estimate("files").alias("approx_files"),
        F.theta_sketch_estimate("names").alias("approx_names"),
    )


def summarize_prompt_sizes(
    pages: DataFrame, instruction: str = PRIMARY_CHARACTER_PROMPT
) -> DataFrame:
    """Return each folder's prompt count, total and maximum length, and length percentiles (0.1% rank error)."""
    prompt_length = F.length(prompt(F.col("content"), instruction)).cast("long")
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        prompt_length,
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        pages.filter(F.col("content").isNotNull())
        .groupBy(path_dirname(F.col("path")).alias("folder"))
        .agg(
            F.count("*").alias("prompts"),
            F.sum(prompt_length).alias("total_chars"),
            F.max(prompt_length).alias("max_chars"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
