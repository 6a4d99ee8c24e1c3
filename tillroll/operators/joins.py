"""Join helpers for data with skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys per 64-bit Bloom filter word, giving a false positive rate of about 1%.
KEYS_PER_FILTER_WORD = 5
MAX_FILTER_WORDS = 1 << 24


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_matches: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup``, which has few rows per key.

    Equivalent to ``df.join(lookup, on, how)`` for an inner, left, semi or anti join. With
    ``null_matches``, null keys match each other.

    Spark broadcasts ``lookup`` if it is small enough; otherwise AQE splits skewed partitions across
    tasks. Skew join optimisation only applies when both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning, so an aggregation on the same key just
    before or after silently disables it. Null-safe equality avoids this because it partitions by
    expressions that no aggregation shares. Two consecutive lookups on the same key do share them,
    so neither is optimised: join the two lookup tables first, or materialize in between.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not null_matches:
        for key in keys:
            lookup = lookup.where(F.col(key).isNotNull())
            if how in ("inner", "semi"):
                df = df.where(F.col(key).isNotNull())
    aliases = {key: f"_matched_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = df.join(lookup.withColumnsRenamed(aliases), join_conditions, how)
    non_key_cols = [
        name for name in joined.columns if name not in (*keys, *aliases.values())
    ]
    return joined.select(*keys, *non_key_cols)


def semi_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs at least once in ``lookup``."""
    return lookup_join(df, lookup.select(key).distinct(), key, "semi").select(
        *df.columns
    )


def anti_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or does not occur in ``lookup``."""
    return lookup_join(df, lookup.select(key).distinct(), key, "anti").select(
        *df.columns
    )


def with_match_flag(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's ``key`` occurs in ``lookup``."""
    lookup_keys = lookup.select(key).distinct().withColumn(flag_col, F.lit(True))
    flagged = lookup_join(df, lookup_keys, key, "left")
    return flagged.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, key: str, expected_keys: int | None = None
) -> DataFrame:
    """Keep rows whose ``key`` is in ``lookup``, plus false positives, without shuffling ``df``.

    Use this before an exact join to avoid shuffling unmatched rows. The keys, which must have the
    same type on both sides, are aggregated into a broadcast Bloom filter. The filter is sized for
    ``expected_keys``, or else the row count of ``lookup``, and capped at ``MAX_FILTER_WORDS``
    rows. Exceeding its capacity only raises the false positive rate.
    """
    return split_by_keys(df, lookup, key, expected_keys)[0]


def split_by_keys(
    df: DataFrame, lookup: DataFrame, key: str, expected_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see ``prefilter_by_keys``) and definite non-matches."""
    num_keys = lookup.count() if expected_keys is None else expected_keys
    hash_sql = f"xxhash64(`{key}`)"
    word_idx = F.expr(
        f"pmod({hash_sql}, {min(num_keys // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)})"
    )
    mask = F.expr(
        " | ".join(
            f"(1L << int(({hash_sql} >> {shift}) & 63))" for shift in (40, 46, 52, 58)
        )
    )
    bloom = lookup.groupBy(word_idx.alias("_filter_word")).agg(
        F.bit_or(mask).alias("_filter_bits")
    )
    might_contain = (word_idx == F.col("_filter_word")) & (
        F.col("_filter_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(F.broadcast(bloom), might_contain, how) for how in ("semi", "anti")
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
