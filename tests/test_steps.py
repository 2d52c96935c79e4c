from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

from foliomill.operators.joins import checkpoint_and_measure
from foliomill.sources import datasets
from foliomill.steps import materialize_step
from tests.helpers import assert_rows_equal, get_executed_plan


def test_materialize_step_truncates_lineage_and_collects_metrics_in_one_pass(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    step = materialize_step(
        spark.range(5).mapInArrow(count_rows, "id long"), largest=F.max("id")
    )
    assert_rows_equal(step.rows, [(number,) for number in range(5)])
    assert (step.count, step.summary, rows_computed.value) == (5, {"largest": 4}, 5)

    step_dir = Path(unquote(urlparse(step.rows.inputFiles()[0]).path)).parent
    step.discard()
    assert not step_dir.exists() and step_dir.parent.exists()


def test_materialize_step_handles_empty_input(spark):
    step = materialize_step(spark.range(5).filter("false"), largest=F.max("id"))
    assert (step.count, step.summary, step.rows.count()) == (0, {"largest": None}, 0)


def test_size_estimate_includes_nested_values(spark):
    df = spark.range(10).selectExpr(
        "id",
        "struct(array(repeat('é', 500), NULL)) AS nested",
        "map(1, repeat('x', 100)) AS other",
        "NULL AS nothing",
    )
    measured = checkpoint_and_measure(df)
    assert measured.count == 10 and 11_000 < measured.bytes < 25_000


def test_only_small_scans_are_repartitioned(spark, monkeypatch):
    scan_df = materialize_step(spark.range(100).coalesce(1)).rows
    assert "Exchange" in get_executed_plan(datasets.repartition_small_scan(scan_df))
    monkeypatch.setattr(datasets, "_SPLIT_BYTES", 10)
    assert datasets.repartition_small_scan(scan_df) is scan_df
