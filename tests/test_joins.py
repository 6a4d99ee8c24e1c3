"""Tests that ``lookup_join`` matches a regular join and lets Spark split skewed partitions."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.made_up import create_df
from tillroll.operators.joins import (
    with_match_flag,
    lookup_join,
    split_by_keys,
    semi_join,
    anti_join,
)

JOIN_TYPES = ["inner", "left", "semi", "anti"]


@pytest.fixture
def sides(spark):
    left_rows = [(1, "a"), (2, "a"), (3, ""), (4, None), (5, "lonely")]
    right_rows = [
        ("a", "x"),
        ("a", "y"),
        ("", "blank"),
        (None, "null"),
        ("unused", "z"),
    ]
    return create_df(spark, "n int, key string", left_rows), create_df(
        spark, "key string, value string", right_rows
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join_matches_regular_join(sides, how):
    left_df, right_df = sides
    expected_df = left_df.join(right_df, "key", how)
    result_df = lookup_join(left_df, right_df, "key", how)
    assert result_df.columns == expected_df.columns
    assert_rows_equal(result_df, expected_df)


def test_null_safe_join_distinguishes_null_from_empty_string(sides):
    joined_df = lookup_join(*sides, "key", null_matches=True).select("n", "value")
    assert_rows_equal(
        joined_df, [(1, "x"), (1, "y"), (2, "x"), (2, "y"), (3, "blank"), (4, "null")]
    )


def test_existence_joins_do_not_duplicate_rows(sides):
    assert_rows_equal(semi_join(*sides, "key"), [(1, "a"), (2, "a"), (3, "")])
    assert_rows_equal(anti_join(*sides, "key"), [(4, None), (5, "lonely")])
    flagged_df = with_match_flag(*sides, "key", "found").select("n", "found")
    assert_rows_equal(
        flagged_df, [(1, True), (2, True), (3, True), (4, False), (5, False)]
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, splitting_hot_keys, how
):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    left_df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    right_df = spark.range(900).groupBy((F.col("id") % 500).alias("key")).count()
    result_df = lookup_join(left_df, right_df, "key", how).groupBy("key").max()
    assert_rows_equal(
        result_df, left_df.join(right_df, "key", how).groupBy("key").max()
    )
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "expected_keys, most", [(None, 2_500), (1, 50_000)], ids=["sized", "full"]
)
def test_bloom_filter_has_no_false_negatives(spark, expected_keys, most):
    keys_df = spark.range(0, 50_000, 50)
    candidates_df, unmatched_df = split_by_keys(
        spark.range(50_000), keys_df, "id", expected_keys
    )
    assert_rows_equal(candidates_df.union(unmatched_df), spark.range(50_000))
    assert keys_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() <= most
