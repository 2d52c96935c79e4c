"""Reports that train a model, save it, and apply it to held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.names import name_part_columns
from foliomill.learning.name_matcher import predict_matches, train_matcher
from foliomill.learning.nameless_pages import (
    predict_nameless_pages,
    train_nameless_classifier,
)
from foliomill.learning.primary_character import predict_names, train_extractor
from foliomill.learning.training import is_held_out_file
from foliomill.operators.pages import PAGE_KEY, deduplicate_pages
from foliomill.session import new_folder_path
from foliomill.sources.datasets import read_dataset, repartition_small_scan

_HOLDOUT_MODULUS = 5


def learned_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each name pair is the same person. Held-out labels are excluded from training."""
    is_held_out = F.col("pair_id") % _HOLDOUT_MODULUS == 0
    pairs = repartition_small_scan(read_dataset(spark, data_dir, "name_pair_labels"))
    matcher = train_matcher(
        pairs.filter(~is_held_out), new_folder_path(spark, "name-matcher")
    )
    return predict_matches(pairs, matcher).select(
        "pair_id", is_held_out.alias("held_out"), "probability", "predicted"
    )


def learned_primary_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary character of each page in the held-out files."""
    train_df, test_df = _train_test_split_pages(spark, data_dir)
    extractor = train_extractor(train_df, new_folder_path(spark, "name-extractor"))
    return predict_names(test_df, extractor).select(*PAGE_KEY, *name_part_columns())


def learned_nameless_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each page in the held-out files yields no name."""
    train_df, test_df = _train_test_split_pages(spark, data_dir)
    classifier = train_nameless_classifier(
        train_df, new_folder_path(spark, "page-screen")
    )
    return predict_nameless_pages(test_df, classifier).select(*PAGE_KEY, "probability")


def _train_test_split_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the pages with non-null content by file into a training set and a test set without labels."""
    pages = deduplicate_pages(
        read_dataset(spark, data_dir, "page_extracts").filter(
            F.col("content").isNotNull()
        )
    )
    pages = pages.repartition(
        spark.sparkContext.defaultParallelism, F.xxhash64(*PAGE_KEY)
    )
    is_held_out = is_held_out_file(F.col("path"))
    return pages.filter(~is_held_out), pages.filter(is_held_out).drop("extract")
