"""Revenue by month, category, country and tier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_month_label, month_label, month_start
from tillroll.functions.money import (
    Money,
    exact_sum,
    finite_or_null,
    line_revenue,
    net_amount,
)
from tillroll.operators.joins import lookup_join
from tillroll.sizing import compute_with_sized_tasks, estimate_task_count
from tillroll.workspace import materialize

# The bit set in ``rollup_level`` when each dimension of the revenue cube is rolled up.
CUBE_DIMENSIONS = {"order_month": 4, "country": 2, "customer_tier": 1}


def category_totals(lines: DataFrame) -> DataFrame:
    """Sum line revenue by month and category, as packed ``Money`` for further aggregation.

    Lines with no date are grouped under a null month, and those with no category under a null
    category.
    """
    totals = lines.groupBy(month_start("order_date").alias("month"), "category").agg(
        Money.of(line_revenue()).sum().pack().alias("revenue")
    )
    return totals.select(
        month_label("month").alias("order_month"), "category", "revenue"
    )


def with_shares(totals: DataFrame) -> DataFrame:
    """Add each total as a double and its monthly share, which is null if the month sums to zero."""
    revenue = Money.unpack("revenue")
    monthly_total = revenue.sum(Window.partitionBy("order_month"))
    return totals.withColumn("category_revenue", revenue.double()).withColumn(
        "monthly_revenue_share",
        F.try_divide("category_revenue", monthly_total.double()),
    )


def category_shares(lines: DataFrame) -> DataFrame:
    """Return each category's revenue before discounts and its share of the monthly total."""
    return with_shares(category_totals(lines)).drop("revenue")


def category_growth(shares: DataFrame) -> DataFrame:
    """Return revenue, growth and year-to-date totals for every category and month in the range.

    Missing months are filled with zero revenue, and growth from zero is null.
    """
    monthly_revenue = materialize(
        shares.where(F.col("order_month").isNotNull())
    ).select(
        "category", parse_month_label("order_month").alias("month"), "category_revenue"
    )
    months = monthly_revenue.select(
        F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    )
    date_spine = (
        monthly_revenue.select("category")
        .distinct()
        .withColumn("months", months.scalar())
    )
    gap_filled = (
        date_spine.select("category", F.explode("months").alias("month"))
        .unionByName(monthly_revenue, allowMissingColumns=True)
        .groupBy("category", "month")
        .agg(F.coalesce(F.max("category_revenue"), F.lit(0.0)).alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy("month")

    def compute_growth(lag_months: int):
        prior_revenue = F.lag("revenue", lag_months).over(category_window)
        return F.try_divide(F.col("revenue") - prior_revenue, prior_revenue)

    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month")
    return gap_filled.select(
        month_label("month").alias("order_month"),
        "category",
        "revenue",
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        exact_sum("revenue", ytd_window).alias("year_to_date"),
    )


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each category's monthly revenue.

    For products sold in both months, ``volume_effect`` is the change in units at the prior average
    price, and ``price_effect`` is the remainder. Products sold in only one of the months make up
    ``range_effect``. Only lines with a date, a positive quantity and finite revenue are included.
    """
    is_eligible = F.col("order_date").isNotNull() & (F.col("quantity") > 0)
    sales = (
        lines.where(is_eligible & finite_or_null(line_revenue()).isNotNull())
        .groupBy(month_start("order_date").alias("month"), "category", "product_id")
        .agg(
            F.sum("quantity").alias("units"), exact_sum(line_revenue()).alias("revenue")
        )
    )
    yoy_sales = (
        sales.withColumn("months_back", F.explode(F.lit([0, 12])))
        .withColumn("month", F.add_months("month", F.col("months_back")))
        .groupBy("month", "category", "product_id")
        .agg(
            *(
                F.max(F.when(F.col("months_back") == lag_months, F.col(metric))).alias(
                    f"{metric}_{period}"
                )
                for lag_months, period in ((0, "now"), (12, "then"))
                for metric in ("units", "revenue")
            )
        )
    )
    current_revenue = F.col("revenue_now")
    prior_revenue = F.col("revenue_then")
    revenue_at_prior_price = prior_revenue / F.col("units_then") * F.col("units_now")
    effects = {
        "volume_effect": revenue_at_prior_price - prior_revenue,
        "price_effect": current_revenue - revenue_at_prior_price,
        "range_effect": F.when(
            revenue_at_prior_price.isNull(), F.coalesce(current_revenue, -prior_revenue)
        ),
    }
    return (
        yoy_sales.groupBy(month_label("month").alias("order_month"), "category")
        .agg(
            exact_sum(prior_revenue).alias("earlier_revenue"),
            *(
                exact_sum(F.zeroifnull(effect)).alias(name)
                for name, effect in effects.items()
            ),
            exact_sum(current_revenue).alias("revenue"),
        )
        .where(F.col("earlier_revenue").isNotNull() & F.col("revenue").isNotNull())
    )


def revenue_cube(enriched_orders: DataFrame) -> DataFrame:
    """Aggregate orders, distinct buyers and revenue by month, country and tier, with all subtotals.

    ``cube`` with a distinct count would shuffle every order eight times. Instead, the monthly
    aggregates are repartitioned by customer once, and each customer's subtotals are computed
    within that partition.
    """
    agg_exprs = [
        F.sum("order_rows").alias("order_rows"),
        Money.unpack("gross").sum().pack().alias("gross"),
        Money.unpack("net").sum().pack().alias("net"),
    ]
    orders = enriched_orders.withColumns(
        {
            "order_month": month_start("order_date"),
            "order_rows": F.lit(1),
            "gross": Money.of("total_amount").pack(),
            "net": Money.of("net_amount").pack(),
        }
    )
    masked_dimensions = {
        name: F.when(F.col("rollup_level").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_DIMENSIONS.items()
    }
    group_cols = ["rollup_level", *CUBE_DIMENSIONS]
    num_levels = 2 ** len(CUBE_DIMENSIONS)
    # Without an explicit task count, Spark would size partitions from the rows before the explode.
    shuffle_partitions = int(
        orders.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    parallelism = orders.sparkSession.sparkContext.defaultParallelism
    num_tasks = (
        max(estimate_task_count(orders, num_levels), parallelism)
        if orders.inputFiles()
        else shuffle_partitions
    )
    cube = (
        orders.groupBy("customer_id", *CUBE_DIMENSIONS)
        .agg(*agg_exprs)
        .repartition(num_tasks, "customer_id")
        .withColumn("rollup_level", F.explode(F.lit(list(range(num_levels)))))
        .withColumns(masked_dimensions)
        .groupBy("customer_id", *group_cols)
        .agg(*agg_exprs)
        .groupBy(*group_cols)
        .agg(*agg_exprs, F.count("*").alias("buyers"))
        .withColumn("order_month", month_label("order_month"))
        .select(
            *group_cols,
            "order_rows",
            "buyers",
            Money.unpack("gross").double().alias("gross_revenue"),
            Money.unpack("net").double().alias("net_revenue"),
        )
    )
    return compute_with_sized_tasks(cube)


def net_after_refunds(
    orders: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Return net revenue per category after allocating discounts and refunds to order lines.

    Both are recorded only at order level, so they are prorated by positive line revenue. Orders
    with no finite net amount or no lines with positive revenue are excluded.
    """
    net_amounts = orders.groupBy("order_id").agg(
        F.max(finite_or_null(net_amount())).alias("net")
    )
    refunds = (
        returns.distinct()
        .groupBy("order_id")
        .agg(F.sum(finite_or_null("refund_amount")).alias("refund"))
    )
    order_category_revenue = (
        items.select(
            "order_id", "category", finite_or_null(line_revenue()).alias("revenue")
        )
        .where(F.col("order_id").isNotNull() & (F.col("revenue") > 0))
        .groupBy("order_id", "category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    order_totals = (
        order_category_revenue.groupBy("order_id")
        .agg(F.sum("revenue").alias("order_revenue"))
        .join(net_amounts.where(F.col("net").isNotNull()), "order_id")
        .join(refunds, "order_id", "left")
    )
    weight = F.col("revenue") / F.col("order_revenue")
    return (
        lookup_join(order_category_revenue, order_totals, "order_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("order_count"),
            F.sum(F.col("net") * weight).alias("allocated_net"),
            F.sum(F.coalesce("refund", F.lit(0.0)) * weight).alias("allocated_refund"),
        )
        .withColumn(
            "net_after_refunds", F.col("allocated_net") - F.col("allocated_refund")
        )
    )
