"""Tests that ``OrderedGroups`` matches window functions when groups span multiple partitions."""

import random
from math import nan

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.made_up import create_df
from tests.shuffles import measured_shuffles
from tillroll.operators.frequencies import compute_mode, compute_percentiles
from tillroll.operators.ordering import OrderedGroups


@pytest.fixture
def rows(spark, many_slices):
    """Return data skewed toward one group, with enough tied values to span several partitions."""
    rng = random.Random(0)
    values = [5.0] * 12 + [1.0, 2.0, 9.0, -3.0, nan, None]
    groups = ["hot"] * 8 + ["small", None]
    records = [
        (n, rng.choice(groups), rng.choice(values), rng.randint(0, 9))
        for n in range(300)
    ]
    return create_df(spark, "id int, name string, value double, weight int", records)


def test_skewed_group_is_spread_across_partitions(rows):
    partitioned_df = OrderedGroups.of(rows, ["name"], ["value", "id"]).sliced
    max_partition_rows = (
        partitioned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < rows.count() / 4


@pytest.mark.parametrize("by", [["name"], []], ids=["in groups", "overall"])
@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_ranks_match_window_rank(rows, by, direction):
    ranked = OrderedGroups.of(rows, by, [direction("value"), "id"]).with_rank(
        "value", "rank"
    )
    window = Window.partitionBy(F.lit(0), *by).orderBy(direction("value"))
    assert_rows_equal(
        ranked.rows.select("id", "rank"), rows.select("id", F.rank().over(window))
    )


def test_running_totals_match_window_sum(rows):
    ordered = OrderedGroups.of(rows, ["name"], [F.desc("value"), "id"])
    totals_df = ordered.with_running_totals(mass=F.col("weight")).rows
    window = Window.partitionBy("name")
    running_total = F.sum("weight").over(window.orderBy(F.desc("value"), "id"))
    assert_rows_equal(
        totals_df.select("id", "mass_before", "mass_total"),
        rows.select(
            "id", running_total - F.col("weight"), F.sum("weight").over(window)
        ),
    )


def test_lag_and_lead_skip_partitions_emptied_by_filter(rows):
    predicate = ~F.col("id").between(60, 220)
    ordered = OrderedGroups.of(rows, ["name"], ["id"]).where(predicate)
    with_lag_lead = ordered.with_previous(F.col("id"), "before").with_next(
        F.col("id"), "after"
    )
    window = Window.partitionBy("name").orderBy("id")
    assert_rows_equal(
        with_lag_lead.rows.select("id", "before", "after"),
        rows.where(predicate).select(
            "id", F.lag("id").over(window), F.lead("id").over(window)
        ),
    )


def test_single_partition_groups_do_not_shuffle_summaries(spark, many_slices):
    df = spark.range(6_000).withColumn("name", F.expr("id DIV 3"))
    ordered = OrderedGroups.of(df, ["name"], ["id"])
    windowed = ordered.with_running_totals(n=F.lit(1)).with_previous(
        F.col("id"), "previous"
    )
    with measured_shuffles(spark) as shuffle_metrics:
        actual = windowed.rows.select("id", "n_before", "n_total", "previous").collect()
    assert_rows_equal(
        actual, [(n, n % 3, 3, n - 1 if n % 3 else None) for n in range(6_000)]
    )
    assert sum(shuffle_metrics.written) < 6_200
    assert_rows_equal(
        ordered.with_rank("id", "rank").rows,
        [(n, n // 3, n % 3 + 1) for n in range(6_000)],
    )


def test_percentiles_use_nearest_rank(rows):
    result_df = compute_percentiles(
        rows.groupBy("name", "weight").count(), "name", "weight", half=50, most=90
    )
    expected = []
    for name, weights in (
        rows.groupBy("name").agg(F.sort_array(F.collect_list("weight"))).collect()
    ):
        expected.append(
            (name, *(weights[-(-len(weights) * p // 100) - 1] for p in (50, 90)))
        )
    assert_rows_equal(result_df, expected)


def test_mode_ignores_nulls_and_breaks_ties_by_code_point(spark):
    rows = [
        ("g", "b"),
        ("g", "B"),
        ("g", None),
        ("g", None),
        ("h", "z"),
        ("h", "z"),
        ("h", "a"),
    ]
    modes_df = compute_mode(
        create_df(spark, "name string, value string", rows), "name", "value"
    )
    assert_rows_equal(modes_df, [("g", "B", 1), ("h", "z", 2)])
