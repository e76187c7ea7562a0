"""Skew-aware window functions that stay parallel when one key accounts for much of the table.

Without hot keys, each function uses a plain window. The rows of a hot key are range-partitioned into blocks, the window
runs within each block, and a one-row aggregate per block propagates the result across block boundaries.

An ``order`` is a list of ascending sort expressions that together uniquely identify a row within its group. To sort in
descending order, negate a number or use :func:`descending_date_key`.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lotledger.functions.columns import ColumnOrName, as_column
from lotledger.operators.rows import with_pushdown_barrier
from lotledger.operators.skew import Groups, rows_per_task
from lotledger.storage import cached, materialise

Order = Sequence[ColumnOrName]

BLOCK_COLUMN = "_block"

# Range boundaries are estimated from a sample, so target half a task's capacity per block.
BLOCKS_PER_TASK = 2
MIN_ROWS_PER_BLOCK = 32

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
POSITION_BITS = 33


def descending_date_key(date_column: ColumnOrName) -> Column:
    """Return an ascending sort key that orders dates from latest to earliest."""
    return -F.unix_date(date_column)


def sort_key(order: Order) -> Column:
    """Combine the ``order`` expressions into a single column with the same ordering."""
    if len(order) == 1:
        return as_column(order[0])
    return F.struct(
        *(as_column(expr).alias(f"part{index}") for index, expr in enumerate(order))
    )


def with_row_number(
    rows: DataFrame,
    groups: Groups,
    order: Order,
    name: str,
    *,
    start: int = 1,
    data_type: str = "bigint",
) -> DataFrame:
    """Add a row number within each group, beginning at ``start``."""
    numbered = with_running_sums(rows, groups, order, **{name: F.lit(1)})
    return numbered.withColumn(name, (F.col(name) + (start - 1)).cast(data_type))


def with_running_sums(
    rows: DataFrame, groups: Groups, order: Order, **amounts: ColumnOrName
) -> DataFrame:
    """Add a running sum of each amount within its group, up to and including the current row."""
    return _apply_with_skew_handling(
        rows,
        groups,
        order,
        lambda rows: compute_running_sums(rows, groups.keys, order, **amounts),
    )


def with_lag_and_lead(
    rows: DataFrame, groups: Groups, order: Order, name: str
) -> DataFrame:
    """Add a column's lag and lead as ``previous_<name>`` and ``next_<name>``. The column must not contain nulls."""
    return _apply_with_skew_handling(
        rows,
        groups,
        order,
        lambda rows: _add_lag_and_lead(rows, groups.keys, order, name),
    )


def partition_into_blocks(rows: DataFrame, keys: list[str], order: Order) -> DataFrame:
    """Range-partition rows into blocks that each fit in a task, and add the block ID as ``BLOCK_COLUMN``.

    The input should be cheap to scan. Block IDs increase with ``keys`` and ``order``. The result is materialised so
    that every read sees the same blocks.
    """
    block_size = max(
        MIN_ROWS_PER_BLOCK, rows_per_task(rows.sparkSession) // BLOCKS_PER_TASK
    )
    partitioned = rows.repartitionByRange(
        max(1, math.ceil(rows.count() / block_size)), *keys, *order
    )
    return materialise(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def compute_running_sums(
    rows: DataFrame, keys: list[str], order: Order, **amounts: ColumnOrName
) -> DataFrame:
    """Like :func:`with_running_sums`, for input that has no hot keys or comes from :func:`partition_into_blocks`."""
    running_window = _block_window(rows, keys, order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sums = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    if BLOCK_COLUMN not in rows.columns:
        return rows.withColumns(sums)
    block_totals = rows.groupBy(*keys, BLOCK_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(_preceding_blocks_window(keys))).alias(name)
            for name in amounts
        )
    )
    joined = rows.join(
        block_totals.select(*keys, BLOCK_COLUMN, offsets.alias("_before")),
        [*keys, BLOCK_COLUMN],
    )
    return joined.withColumns(
        {name: F.col("_before")[name] + total for name, total in sums.items()}
    ).drop("_before")


def forward_fill(
    blocks: DataFrame, keys: list[str], order: Order, *columns: str
) -> DataFrame:
    """Fill nulls in ``columns`` with the last non-null value. Input must come from :func:`partition_into_blocks`."""
    last_values = (
        F.max_by(name, F.when(F.isnotnull(name), sort_key(order))).alias(name)
        for name in columns
    )
    prior_values = F.struct(
        *(
            F.last(name, ignorenulls=True)
            .over(_preceding_blocks_window(keys))
            .alias(name)
            for name in columns
        )
    )
    summaries = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .agg(*last_values)
        .select(*keys, BLOCK_COLUMN, prior_values.alias("_before"))
    )
    running_window = _block_window(blocks, keys, order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = {
        name: F.coalesce(
            F.last(name, ignorenulls=True).over(running_window), F.col("_before")[name]
        )
        for name in columns
    }
    return (
        blocks.join(summaries, [*keys, BLOCK_COLUMN])
        .withColumns(filled)
        .drop("_before")
    )


def with_surrogate_ids(
    rows: DataFrame, order: Order, name: str, stored: DataFrame | None = None
) -> DataFrame:
    """Assign consecutive surrogate IDs in ``order``, starting at 1 or after the maximum ``name`` in ``stored``.

    Rows are range-sorted and numbered within each partition. Only the partition sizes are collected to the driver.
    """
    return _make_ids_consecutive(
        materialise(_with_monotonic_ids(rows, order, name)), name, stored
    )


@contextmanager
def surrogate_ids(
    rows: DataFrame, order: Order, name: str, stored: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Like :func:`with_surrogate_ids`, but avoids an intermediate write when the ``with`` block writes the rows.

    The sorted rows are cached on the executors. A lost partition is recomputed with the same range boundaries, so its
    IDs do not change.
    """
    with cached(_with_monotonic_ids(rows, order, name)) as indexed:
        yield _make_ids_consecutive(indexed, name, stored)


def with_bisect_index(
    rows: DataFrame, name: str, value: Column, sorted_array: str, max_size: int
) -> DataFrame:
    """Add the number of elements in a sorted array column that are at most ``value``, or null if the array is null.

    The binary search is unrolled so that it runs as generated code and never copies the array.
    """
    rows = rows.withColumns(
        {"_value": value, name: F.when(F.isnotnull(sorted_array), 0)}
    )
    for step in (1 << power for power in reversed(range(max_size.bit_length()))):
        can_advance = F.get(sorted_array, F.col(name) + (step - 1)) <= F.col("_value")
        rows = rows.withColumn(
            name, F.col(name) + F.when(can_advance, step).otherwise(0)
        )
    return with_pushdown_barrier(rows.drop("_value"), [name])


def _apply_with_skew_handling(
    rows: DataFrame,
    groups: Groups,
    order: Order,
    add_columns: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if groups.hot is None:
        return add_columns(rows)
    skewed, non_skewed = groups.split(rows)
    return add_columns(non_skewed).unionByName(
        add_columns(partition_into_blocks(skewed, groups.keys, order)).drop(
            BLOCK_COLUMN
        )
    )


def _add_lag_and_lead(
    rows: DataFrame, keys: list[str], order: Order, name: str
) -> DataFrame:
    lag_value, lead_value = (
        window_fn(name).over(_block_window(rows, keys, order))
        for window_fn in (F.lag, F.lead)
    )
    if BLOCK_COLUMN in rows.columns:
        cross_block_window = Window.partitionBy(keys).orderBy(BLOCK_COLUMN)
        boundary_values = (
            rows.groupBy(*keys, BLOCK_COLUMN)
            .agg(
                F.min_by(name, sort_key(order)).alias("first"),
                F.max_by(name, sort_key(order)).alias("last"),
            )
            .withColumns(
                {
                    "_before": F.lag("last").over(cross_block_window),
                    "_after": F.lead("first").over(cross_block_window),
                }
            )
        )
        rows = rows.join(boundary_values.drop("first", "last"), [*keys, BLOCK_COLUMN])
        lag_value = F.coalesce(lag_value, "_before")
        lead_value = F.coalesce(lead_value, "_after")
    return rows.withColumns(
        {f"previous_{name}": lag_value, f"next_{name}": lead_value}
    ).drop("_before", "_after")


def _block_window(rows: DataFrame, keys: list[str], order: Order) -> WindowSpec:
    return Window.partitionBy(
        [*keys, BLOCK_COLUMN] if BLOCK_COLUMN in rows.columns else keys
    ).orderBy(*order)


def _preceding_blocks_window(keys: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_monotonic_ids(rows: DataFrame, order: Order, name: str) -> DataFrame:
    return rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())


def _make_ids_consecutive(
    indexed: DataFrame, name: str, stored: DataFrame | None
) -> DataFrame:
    partition_id = F.shiftright(name, POSITION_BITS).cast("int")
    position = F.col(name).bitwiseAND((1 << POSITION_BITS) - 1) + 1
    positions = indexed.select(
        partition_id.alias("partition"), position.alias("position")
    )
    if stored is not None:
        # Treat existing rows as partition -1, so new IDs start after their maximum.
        positions = positions.union(stored.select(F.lit(-1), name))
    partition_sizes = dict(positions.groupBy("partition").max("position").collect())
    offsets = accumulate(
        partition_sizes.get(index) or 0
        for index in range(-1, max(partition_sizes, default=0))
    )
    return indexed.withColumn(
        name,
        F.get(
            F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
        )
        + position,
    )
