"""Generic row-level operators: unions, deduplication by key, and filtering for new rows."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of incoming rows whose numeric keys are broadcast to prefilter an existing table.
SMALL_LOAD_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, F.min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, F.max_by, order_by)


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing_df``. Keys are expected to be unique on both sides."""
    return incoming_df.join(existing_df.select(keys), keys, "left_anti")


def prefilter_by_keys(
    df: DataFrame, incoming_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter ``df`` to the numeric keys in ``incoming_df`` if the load is small; otherwise return it unchanged.

    The broadcast semi join only scans the large table, whereas a plain join would shuffle all of it. Large loads
    gain nothing from this. ``incoming_df`` must be cheap to count.
    """
    keys_df = incoming_df.select(keys)
    return (
        df.join(F.broadcast(keys_df), keys, "left_semi")
        if keys_df.count() <= SMALL_LOAD_ROWS
        else df
    )


def with_pushdown_barrier(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Block predicate pushdown for later filters on ``columns`` (all by default), without changing the rows.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would re-evaluate an
    expensive expression for every reference to its result. It does not push these filters through a generator.
    """
    barrier_cols = columns or df.columns
    return df.select(
        *(name for name in df.columns if name not in barrier_cols),
        F.inline(F.array(F.struct(*barrier_cols))),
    )


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order_by: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("picked"))
        .select(*keys, "picked.*")
    )
