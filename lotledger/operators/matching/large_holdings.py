"""Exact matching for holdings that are too large for one task.

A holding's sales are sorted in matching order and mapped to consecutive *share intervals*: each has length ``shares``
and ends at its running total, ``end``. Lots are allocated to ranges of these cumulative offsets rather than to
individual sales. Finally, a sorted merge splits each allocation at the sale boundaries.

The allocations are computed in one of two ways.

* If all sales rank the lots the same way, the ranking is partitioned into *bands* with equal lot counts. A band
  receives only the daily demand that all higher-ranked bands together could not meet, which can be derived from daily
  totals alone. Each band is therefore matched in its own task, against one row per day.
* Otherwise each match depends on all previous ones. Trades with the same side, day and price are interchangeable, so
  they are aggregated into price *levels*. One task per holding then matches a bounded summary of the levels, which
  Spark rebuilds in each round (see :mod:`lotledger.operators.matching.bundles`).
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.matching.bundles import match_outline
from lotledger.operators.matching.methods import Method, lots_by_cost
from lotledger.operators.matching.sweep import make_book_factory, sweep
from lotledger.operators.ordered import (
    BLOCK_COLUMN,
    Order,
    forward_fill,
    partition_into_blocks,
    compute_running_sums,
)
from lotledger.operators.rows import union_all
from lotledger.operators.skew import rows_per_task
from lotledger.rules import TaxRules
from lotledger.schemas import HOLDING
from lotledger.storage import materialise, stores_result

ROUND_COLUMNS = (
    "quantity bigint, sale_end bigint, lot_end bigint, place bigint, used bigint"
)


@stores_result
def allocate_large_holdings(
    moves: DataFrame, methods: Sequence[Method], rules: TaxRules, *, remainders: bool
) -> DataFrame:
    """Match the materialised movements of hot holdings, producing the same result as :func:`sweep`."""
    sales = moves.filter("is_sale")
    lots = moves.filter("NOT is_sale")
    intervals = {
        order: _to_share_intervals(sales, order(), "sell")
        for order in {method.sale_order for method in methods}
    }
    columns = [
        *HOLDING,
        *(f"buy_{name}" for name in _detail_columns(moves)),
        "quantity",
        "end",
    ]

    def compute_matches(method: Method) -> DataFrame:
        allocator = _allocate_by_bands if method.lot_order else _allocate_by_levels
        allocations = allocator(sales, lots, method, rules).select(columns)
        sale_intervals = intervals[method.sale_order]
        if not remainders:
            return _intersect_intervals(
                sale_intervals,
                allocations.filter("end IS NOT NULL AND buy_note IS NOT NULL"),
            )
        allocations = materialise(allocations)
        return union_all(
            [
                _intersect_intervals(
                    sale_intervals, allocations.filter("end IS NOT NULL")
                ),
                allocations.filter("end IS NULL"),
            ]
        )

    return union_all(
        compute_matches(method).drop("end").withColumn("method", F.lit(method.name))
        for method in methods
    )


def _allocate_by_bands(
    sales: DataFrame, lots: DataFrame, method: Method, rules: TaxRules
) -> DataFrame:
    """Return allocations with their ``end`` sale offset. Shortfalls have no lot; unsold remainders have no ``end``."""
    lots = partition_into_blocks(lots, HOLDING, method.lot_order()).withColumnRenamed(
        BLOCK_COLUMN, "band"
    )
    sale_defaults = {
        "is_sale": F.lit(True),
        "price": F.lit(0).cast(lots.schema["price"].dataType),
        "note": F.lit(0),
    }
    demand = _daily_unmet_demand(sales, lots, rules).withColumns(sale_defaults)
    return (
        sweep(
            union_all([lots, demand]),
            [*HOLDING, "band"],
            [method],
            rules,
            remainders=True,
            balances=True,
        )
        .filter("buy_note IS NOT NULL OR sell_is_shortfall")
        .withColumn("end", F.col("sell_end") - F.col("sell_left"))
    )


def _daily_unmet_demand(
    sales: DataFrame, lots: DataFrame, rules: TaxRules
) -> DataFrame:
    """Compute the ``shares`` left unmet by higher-ranked bands and their ``end`` sale offset, per band and day.

    Take the running total of shares sold minus shares bought in the higher-ranked bands. Its running maximum is the
    cumulative demand those bands could not cover, so a day's demand is the increase in that maximum. Demand remaining
    after the last band is a shortfall.
    """
    eligible_from = F.date_add("date", 0 if rules.same_day else 1)
    daily_totals = (
        sales.select(
            *HOLDING, "date", F.lit(-1).alias("band"), F.col("shares").alias("excess")
        )
        .unionByName(
            lots.select(
                *HOLDING,
                eligible_from.alias("date"),
                "band",
                (-F.col("shares")).alias("excess"),
            )
        )
        .groupBy(*HOLDING, "date", "band")
        .agg(F.sum("excess").alias("excess"))
    )
    band_bounds = lots.groupBy(HOLDING).agg(
        F.min("band").alias("first_band"), (F.max("band") + 1).alias("past_bands")
    )

    # Sales count as band -1. A day's running total is forward-filled up to the next band with purchases that day.
    day_window = Window.partitionBy(*HOLDING, "date").orderBy("band")
    prior_totals = (
        daily_totals.join(band_bounds, HOLDING, "left")
        .fillna(0, ["first_band", "past_bands"])
        .withColumns(
            {
                "sold": F.greatest(F.first("excess").over(day_window), F.lit(0)),
                "excess": F.sum("excess").over(day_window),
                "next_band": F.coalesce(F.lead("band").over(day_window), "past_bands"),
            }
        )
        .withColumn(
            "band",
            F.explode(
                F.sequence(F.greatest(F.col("band") + 1, "first_band"), "next_band")
            ),
        )
    )
    band_window = Window.partitionBy(*HOLDING, "band").orderBy("date")
    return (
        prior_totals.withColumns(
            {
                "end": F.sum("sold").over(band_window),
                "excess": F.sum("excess").over(band_window),
            }
        )
        .withColumn("unmet", F.greatest(F.max("excess").over(band_window), F.lit(0)))
        .withColumn(
            "shares", F.col("unmet") - F.lag("unmet", default=0).over(band_window)
        )
        .filter("shares > 0")
        .selectExpr(
            *HOLDING,
            "band",
            "date",
            "shares",
            "end",
            "band = past_bands AS is_shortfall",
        )
    )


def _allocate_by_levels(
    sales: DataFrame, lots: DataFrame, method: Method, rules: TaxRules
) -> DataFrame:
    """Return allocations like :func:`_allocate_by_bands`, mapping matched levels back to lots by share interval."""
    lot_order = [F.col("date"), *lots_by_cost()]
    # Offset the lot positions so that they sort before all sale positions.
    lot_levels = _aggregate_levels(lots, lot_order).withColumn(
        "place", F.col("place") - (1 << 61)
    )
    matches = _match_levels(
        lot_levels.unionByName(_aggregate_levels(sales, method.sale_order())),
        method,
        rules,
    )
    lot_matches = matches.filter("lot_end IS NOT NULL").withColumn(
        "end", F.col("lot_end")
    )
    allocations = _intersect_intervals(
        _to_share_intervals(lots, lot_order, "buy"), lot_matches
    )
    allocations = allocations.withColumn(
        "end", F.col("sale_end") - (F.col("lot_end") - F.col("end"))
    )
    return union_all(
        [
            allocations,
            matches.filter("lot_end IS NULL").withColumn("end", F.col("sale_end")),
        ]
    )


def _aggregate_levels(moves: DataFrame, order: Order) -> DataFrame:
    """Aggregate one side by day and price, adding each level's position (``place``) and share interval."""
    level_keys = [*HOLDING, "is_sale", "date", "price"]
    totals = materialise(
        moves.groupBy(level_keys).agg(
            F.min("note").alias("note"), F.sum("shares").alias("shares")
        )
    )
    cumulative = compute_running_sums(
        partition_into_blocks(totals, HOLDING, order),
        HOLDING,
        order,
        place=F.lit(1),
        end="shares",
    )
    return cumulative.selectExpr(
        *level_keys, "note", "place", "end - shares AS start", "end"
    )


@stores_result
def _match_levels(levels: DataFrame, method: Method, rules: TaxRules) -> DataFrame:
    """Match levels in rounds until every holding converges, returning matches with ``sale_end`` and ``lot_end``."""
    levels = materialise(levels)
    queue_keys = [*HOLDING, "is_sale", "date"]
    budget = max(1, rows_per_task(levels.sparkSession) // 2)
    aggs = (
        F.min("place").alias("pile_first"),
        (F.max("place") + 1).alias("pile_stop"),
        F.max("end").alias("pile_end"),
    )
    queues = materialise(levels.groupBy(queue_keys).agg(*aggs))
    run_round = partial(
        match_outline,
        keys=HOLDING,
        open_book=make_book_factory(rules),
        choose=method.choose,
        choose_roughly=method.choose_roughly,
        same_day=rules.same_day,
        room=budget,
    )
    schema = f"{levels.select(HOLDING).schema.toDDL()}, {ROUND_COLUMNS}"

    spacing = F.ceil(
        F.sum(F.col("pile_stop") - F.col("pile_first")).over(
            Window.partitionBy(HOLDING)
        )
        / budget
    )
    positions = F.explode(
        F.sequence("pile_first", F.col("pile_stop") - 1, "spacing")
    ).alias("place")
    bounds = queues.withColumn("spacing", spacing).select(
        *HOLDING, positions, F.expr("0L AS used")
    )
    round_results = []
    while True:
        summaries = (
            levels.drop("end")
            .join(bounds, [*HOLDING, "place"])
            .join(queues, queue_keys)
        )
        result = materialise(
            summaries.groupBy(HOLDING).applyInArrow(
                lambda summary: run_round(summary), schema
            )
        )
        bounds = result.filter("place IS NOT NULL").select(bounds.columns)
        round_results.append(result)
        if bounds.isEmpty():
            return (
                union_all(round_results).filter("place IS NULL").drop("place", "used")
            )


def _detail_columns(moves: DataFrame) -> list[str]:
    return [name for name in moves.columns if name not in (*HOLDING, "is_sale")]


def _to_share_intervals(moves: DataFrame, order: Order, side: str) -> DataFrame:
    """Convert movements to cumulative share intervals, prefixing their non-key columns with ``side``."""
    detail_columns = (
        F.col(name).alias(f"{side}_{name}") for name in _detail_columns(moves)
    )
    cumulative = compute_running_sums(
        partition_into_blocks(moves, HOLDING, order), HOLDING, order, end="shares"
    )
    return cumulative.select(
        *HOLDING, *detail_columns, F.col("shares").alias("quantity"), "end"
    )


def _intersect_intervals(first: DataFrame, second: DataFrame) -> DataFrame:
    """Intersect two sets of share intervals, keeping the other columns of both.

    An interval covers the ``quantity`` shares before its ``end``. Each overlap starts where an interval of either set
    starts and pairs it with the most recently started interval of the other set, which avoids a pairwise comparison.
    """

    def pack_as_struct(intervals: DataFrame, name: str) -> DataFrame:
        payload = F.struct(
            *(
                column
                for column in intervals.columns
                if column not in (*HOLDING, "quantity")
            )
        )
        return intervals.select(
            *HOLDING,
            (F.col("end") - F.col("quantity")).alias("start"),
            payload.alias(name),
        )

    inputs = {"first": first, "second": second}
    merged = materialise(
        union_all(pack_as_struct(intervals, name) for name, intervals in inputs.items())
    )
    fields = [
        f"{name}.{column}"
        for name in inputs
        for column in merged.schema[name].dataType.names
        if column != "end"
    ]
    order = ["start", F.isnull("first")]
    end = F.least("first.end", "second.end")
    return (
        forward_fill(
            partition_into_blocks(merged, HOLDING, order), HOLDING, order, *inputs
        )
        .filter("first.end > start AND second.end > start")
        .select(
            *HOLDING,
            *fields,
            (end - F.col("start")).alias("quantity"),
            end.alias("end"),
        )
    )
