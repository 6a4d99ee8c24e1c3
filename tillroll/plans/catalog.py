"""Registry of the jobs available from the CLI, keyed by function name."""

from tillroll.plans import (
    audits,
    batch,
    customers,
    estimates,
    incremental,
    predictions,
    preparation,
    products,
    returns,
    revenue,
    streams,
)

JOBS = {
    job.__name__: job
    for job in (
        batch.quality_gate,
        preparation.typed_customers,
        preparation.typed_orders,
        preparation.typed_order_items,
        preparation.typed_returns,
        preparation.rejected_rows,
        preparation.clean_customers,
        preparation.clean_orders,
        preparation.clean_order_items,
        preparation.clean_returns,
        preparation.clean_all_sources,
        preparation.orders_enriched,
        preparation.orders_enriched_parquet,
        preparation.items_with_orders,
        preparation.orphan_items,
        preparation.returns_enriched,
        preparation.export_returns,
        preparation.customer_sample_extract,
        revenue.category_revenue_share,
        revenue.category_revenue_growth,
        revenue.category_revenue_bridge,
        revenue.net_revenue_cube,
        revenue.category_net_after_refunds,
        customers.customer_country_rank,
        customers.rolling_7d_orders,
        customers.rolling_7d_active_customers,
        customers.customer_lifetime_summary,
        customers.customer_rfm_scores,
        customers.signup_cohort_retention,
        customers.monthly_buyer_flows,
        customers.customer_identity_groups,
        returns.return_rate_by_category,
        returns.return_rate_by_tier,
        returns.top_refund_customers,
        returns.return_rate_by_tier_at_order,
        returns.return_rate_by_discount,
        returns.product_return_rates,
        returns.return_lag_by_reason,
        returns.over_refunded_orders,
        products.top_products_per_category,
        products.product_abc_classes,
        products.unit_price_outliers,
        products.product_pair_affinity,
        products.frequent_product_sets,
        products.product_copurchase_rank,
        audits.source_column_profile,
        audits.date_format_audit,
        audits.repeated_key_audit,
        audits.repeated_key_inflation,
        audits.daily_volume_audit,
        audits.orphan_item_causes,
        audits.orphan_returns,
        audits.unknown_customer_references,
        audits.order_total_reconciliation,
        audits.missing_category_backfill,
        audits.rejected_orders_replay,
        incremental.orders_upsert,
        incremental.customers_upsert,
        incremental.customer_history,
        incremental.order_status_transitions,
        incremental.enriched_month_refresh,
        incremental.category_share_refresh,
        estimates.approx_distinct_buyers,
        estimates.approx_order_value_quantiles,
        estimates.approx_heavy_keys,
        estimates.approx_category_buyer_overlap,
        predictions.return_risk_model,
        predictions.customer_churn_model,
        predictions.customer_segments,
        predictions.product_recommendations,
        predictions.category_revenue_forecast,
        predictions.refund_abuse_scores,
    )
}

STREAMS = {
    job.__name__: job
    for job in (
        streams.order_file_ingest,
        streams.orders_enriched,
        streams.rolling_7d_orders,
        streams.category_revenue_share,
        streams.orphan_items,
        streams.refund_alerts,
        streams.order_state,
        streams.hourly_order_activity,
    )
}

MERGED_TABLES = {
    "orders": incremental.OrderTable,
    "customers": incremental.CustomerTable,
}
