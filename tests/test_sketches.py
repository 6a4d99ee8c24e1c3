"""Tests for sketch estimates against exact results, on enough rows to force approximation."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, run_sql
from tillroll.operators import sketches
from tillroll.plans import estimates, preparation_sql

NUM_ROWS = 300_000


@pytest.fixture(scope="module")
def orders(spark):
    """Return orders with a hot customer key, null grouping keys, null dates and NaN amounts."""
    return spark.range(NUM_ROWS, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 'reseller', concat('c', pmod(xxhash64(id), 120000))) AS customer_id",
        "CASE WHEN id % 1000 = 1 THEN 'tiny' WHEN id % 5 > 0 THEN 'large' END AS country",
        "if(id % 7 = 0, NULL, 'plus') AS customer_tier",
        "if(id % 50 = 0, NULL, date_add(DATE '2024-11-01', int(id % 91))) AS order_date",
        "if(id % 97 = 0, double('NaN'), exp(pmod(hash(id), 9000) / 1e3) - 5) AS net_amount",
        "element_at(array('tea', 'Tea', 'toys', NULL), int(pmod(hash(-id), 4)) + 1) AS category",
    )


def test_distinct_buyers_by_month_year_and_overall(orders):
    dated_pdf = orders.dropna(subset="order_date").toPandas().fillna("null")
    month = dated_pdf.order_date.astype(str).str[:7]
    exact = {
        group: (len(customer_ids), customer_ids.nunique())
        for period in (month, month.str[:4], month.map(lambda _: "all"))
        for group, customer_ids in dated_pdf.groupby(["country", period]).customer_id
    }
    estimated = sketches.buyers_by_period(
        sketches.monthly_buyer_sketches(orders)
    ).collect()
    assert len(estimated) == len(exact)
    for country, period, row_count, buyer_count in estimated:
        exact_row_count, exact_buyer_count = exact[country or "null", period]
        assert row_count == exact_row_count
        assert buyer_count == pytest.approx(exact_buyer_count, rel=0.05, abs=2)


def test_stored_sketches_reproduce_estimates_on_dirty_data(spark, tmp_path, odd_dir):
    estimated_df = estimates.approx_distinct_buyers(spark, odd_dir, str(tmp_path))
    exact = run_sql(
        f"""SELECT country, 'all', count(*), count(DISTINCT customer_id)
            FROM ({preparation_sql.ORDERS_ENRICHED}) WHERE order_date IS NOT NULL GROUP BY ALL""",
        odd_dir,
    )
    assert_rows_equal(estimated_df.where("period = 'all'"), exact)
    sketches_df = spark.read.parquet(f"{tmp_path}/buyer_sketches")
    assert_rows_equal(sketches.buyers_by_period(sketches_df), estimated_df)


def test_quantiles_are_within_rank_error_bound(orders):
    amounts_pdf = orders.toPandas().dropna(subset="net_amount").fillna("null")
    groups = amounts_pdf.groupby(["country", "customer_tier"]).net_amount
    estimated = sketches.order_value_quantiles(orders).collect()
    assert len(estimated) == len(groups)
    for country, tier, row_count, *quantiles in estimated:
        values = np.sort(groups.get_group((country or "null", tier or "null")))
        assert row_count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank, upper_rank = (
                np.searchsorted(values, value, side) for side in ("left", "right")
            )
            tolerance = row_count / 1000 + 1
            assert (
                lower_rank < upper_rank
                and lower_rank + 1 - tolerance
                <= probability * row_count
                <= upper_rank + tolerance
            )


def test_heavy_hitters_include_keys_at_threshold_and_exclude_keys_well_below(spark):
    keys_df = spark.range(NUM_ROWS, numPartitions=6).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'on the line'
                WHEN id % 600 IN (5, 7) THEN 'below' ELSE string(id) END AS key""",
        "if(id % 2 = 0, NULL, '') AS blank",
    )
    estimated = {
        row[:2]: row[2:]
        for row in sketches.find_heavy_hitters(keys_df, keys_df.columns).collect()
    }
    exact = {
        ("key", "hot"): (NUM_ROWS / 3, NUM_ROWS),
        ("key", "on the line"): (NUM_ROWS / 200, NUM_ROWS),
        ("blank", ""): (NUM_ROWS / 2, NUM_ROWS / 2),
    }
    assert estimated.keys() == exact.keys()
    for key, (row_count, total) in exact.items():
        assert estimated[key] == (pytest.approx(row_count, abs=total / 1000), total)


def test_buyer_overlap_is_estimated_for_every_category_pair(orders):
    items_df = orders.withColumn(
        "category",
        F.when(F.col("customer_id") == "reseller", "bulk").otherwise(F.col("category")),
    )
    buyers = items_df.toPandas().groupby("category").customer_id.agg(set)
    estimated = sorted(sketches.category_buyer_overlap(items_df).collect())
    assert [row[:2] for row in estimated] == list(combinations(sorted(buyers.index), 2))
    for category_a, category_b, union_size, intersection_size in estimated:
        exact_union_size = len(buyers[category_a] | buyers[category_b])
        assert union_size == pytest.approx(exact_union_size, rel=0.05)
        assert intersection_size == pytest.approx(
            len(buyers[category_a] & buyers[category_b]), abs=0.05 * exact_union_size
        )
        assert 0 <= intersection_size <= union_size
