"""Lazily evaluated tables shared by all jobs, from raw sources to joined fact tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, enrichment, ingest, revenue
from tillroll.operators.joins import prefilter_by_keys, union_all
from tillroll.sizing import aggregate_by_key, tasks_sized_for
from tillroll.sources.csv_files import read_export
from tillroll.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    RETURNS,
    SOURCES,
    Source,
)
from tillroll.sources.tables import read_table
from tillroll.workspace import run_concurrently, scratch_space


class ShopDataset:
    """One batch of the four source exports. Each source is loaded on first access."""

    def __init__(self, read_raw: Callable[[Source], DataFrame]):
        self.raw = cache(read_raw)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> ShopDataset:
        """Load the exports from all-string Parquet tables, such as ``raw_orders.parquet``."""
        return cls(lambda source: read_table(spark, data_dir, source.table))

    @classmethod
    def from_exports(cls, spark: SparkSession, input_dir: str) -> ShopDataset:
        """Load the exports from CSV files or directories, such as ``orders.csv``."""
        return cls(
            lambda source: read_export(spark, f"{input_dir}/{source.file_name}", source)
        )

    def typed(self, source: Source) -> DataFrame:
        return ingest.cast_valid_rows(self.raw(source), source)

    def rejected(self, source: Source) -> DataFrame:
        return ingest.rejected_rows(self.raw(source), source)

    def cleaned(self, source: Source) -> DataFrame:
        keys_df = self.raw(source).drop(*source.numbers)
        return aggregate_by_key(
            self.typed(source), keys_df, partial(cleaning.clean, source=source)
        )

    def with_repeats(self, source: Source) -> DataFrame:
        """Clean rows without deduplicating, saving a shuffle where duplicates are harmless."""
        return cleaning.normalise(self.typed(source), source)

    @cached_property
    def all_rejected(self) -> DataFrame:
        return union_all(self.rejected(source) for source in SOURCES if source.numbers)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return enrichment.enrich_orders(self.cleaned(ORDERS), self.cleaned(CUSTOMERS))

    @cached_property
    def items_with_orders(self) -> DataFrame:
        return enrichment.join_lines_with_orders(
            self.cleaned(ORDER_ITEMS), self.orders_enriched
        )

    @cached_property
    def orphan_items(self) -> DataFrame:
        return enrichment.find_orphan_lines(
            self.with_repeats(ORDER_ITEMS), self.with_repeats(ORDERS)
        )

    @cached_property
    def returns_enriched(self) -> DataFrame:
        return enrichment.join_returns_with_orders(
            self.cleaned(RETURNS), self.orders_enriched
        )

    @cached_property
    def category_shares(self) -> DataFrame:
        return revenue.category_shares(self.items_with_orders)

    @contextmanager
    def held(self) -> Iterator[MaterializedShopDataset]:
        """Materialize the sources so that a job with several outputs reads each only once.

        All four are read on entry, so an unreadable source fails the job before any output is
        written. The scratch tables are cleaned up on exit, even after a failure.
        """
        validated_dfs = [
            ingest.validate_and_deduplicate(self.raw(source), source)
            for source in SOURCES
        ]
        spark = validated_dfs[0].sparkSession
        with tasks_sized_for(*validated_dfs), scratch_space(spark) as write_scratch:
            materialized_dfs = run_concurrently(
                spark, [partial(write_scratch, df) for df in validated_dfs]
            )
            yield MaterializedShopDataset(
                self.raw, dict(zip(SOURCES, materialized_dfs)), write_scratch
            )


class MaterializedShopDataset(ShopDataset):
    """A dataset backed by scratch tables of the typed and deduplicated sources."""

    def __init__(
        self,
        read_raw: Callable[[Source], DataFrame],
        validated_dfs: Mapping[Source, DataFrame],
        write_scratch: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(read_raw)
        self.tallies = validated_dfs
        self._keep = write_scratch

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return self._keep(super().orders_enriched)

    @cached_property
    def orphan_items(self) -> DataFrame:
        """Find orphan lines, anti-joining IDs first to shuffle full rows only for unmatched IDs."""
        lines = self.cleaned(ORDER_ITEMS)
        orders = self.cleaned(ORDERS)
        referenced_ids, existing_ids = (
            df.select("order_id").distinct() for df in (lines, orders)
        )
        unmatched_ids = self._keep(
            referenced_ids.join(existing_ids, "order_id", "anti")
        )
        filtered_dfs = (
            prefilter_by_keys(df, unmatched_ids, "order_id") for df in (lines, orders)
        )
        return enrichment.find_orphan_lines(*filtered_dfs)

    def rejected(self, source: Source) -> DataFrame:
        return ingest.all_rejected(self.tallies[source], source)

    def cleaned(self, source: Source) -> DataFrame:
        return cleaning.normalise(
            ingest.select_accepted(self.tallies[source], source), source
        )

    def with_repeats(self, source: Source) -> DataFrame:
        return self.cleaned(source)
