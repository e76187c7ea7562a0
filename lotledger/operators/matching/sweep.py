"""Matching groups that each fit in a task: one shuffle, one sort, and one pass over Arrow batches."""

import sys
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.matching import book, bundles, flow, greedy, optimal
from lotledger.operators.matching.book import LotBook
from lotledger.operators.matching.methods import Method
from lotledger.rules import TaxRules

# The code that runs inside tasks travels with them, so executors do not need this package installed.
for module in (book, bundles, flow, greedy, optimal, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(module)


def sweep(
    moves: DataFrame,
    keys: list[str],
    methods: Sequence[Method],
    rules: TaxRules,
    *,
    remainders: bool,
    balances: bool = False,
    only_groups_with: Column | None = None,
) -> DataFrame:
    """Match the movements of each value of ``keys`` under each method, and return the pieces.

    With ``remainders``, what is left of a sale or a lot becomes a piece whose other side is null. With ``balances``,
    ``sell_left`` and ``buy_left`` give the shares that the two trades had left after each piece. A group in which no
    row meets the condition ``only_groups_with`` is left out before it reaches Python.
    """
    types = dict(moves.dtypes)
    carried = [name for name in types if name not in (*keys, "is_sale")]
    numbers = ["quantity", "sell_left", "buy_left"] if balances else ["quantity"]
    schema = [
        *(f"{name} {types[name]}" for name in keys),
        *(
            f"{side}_{name} {types[name]}"
            for side in ("sell", "buy")
            for name in carried
        ),
        *(f"{name} bigint" for name in numbers),
        "method tinyint",
    ]
    match_partition = partial(
        _match_partition,
        keys=keys,
        carried=carried,
        numbers=numbers,
        choices=[method.choose for method in methods],
        open_book=make_book_factory(rules),
        remainders=remainders,
    )
    in_time = [
        "date",
        F.asc("is_sale") if rules.same_day else F.desc("is_sale"),
        "price",
        "note",
    ]
    moves = moves.repartition(*keys)
    if only_groups_with is not None:
        # Ordered as the sweep is, so that the two share one sort.
        group = Window.partitionBy(keys).orderBy(in_time)
        whole_group = group.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        moves = (
            moves.withColumn("_wanted", F.max(only_groups_with).over(whole_group))
            .filter("_wanted")
            .drop("_wanted")
        )
    return (
        moves.sortWithinPartitions(*keys, *in_time)
        .mapInArrow(match_partition, ", ".join(schema))
        .withColumn(
            "method", F.get(F.lit([method.name for method in methods]), "method")
        )
    )


def make_book_factory(
    rules: TaxRules,
) -> Callable[[pa.RecordBatch, list[range]], LotBook]:
    """Opens books with these rules, in a form that can travel to a task."""
    return partial(
        LotBook,
        discount_after_days=rules.discount_after_days,
        taxed_part=Fraction(rules.taxed_part),
    )


def _match_partition(
    batches: Iterator[pa.RecordBatch],
    keys: list[str],
    carried: list[str],
    numbers: list[str],
    choices: list[Callable[[LotBook], None]],
    open_book: Callable[[pa.RecordBatch, list[range]], LotBook],
    remainders: bool,
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_group(batches, keys):
        groups = [
            range(start, stop)
            for start, stop in pairwise(
                [0, *_find_group_boundaries(rows, keys), len(rows)]
            )
        ]
        for index, choose in enumerate(choices):
            holdings = open_book(rows, groups)
            choose(holdings)
            sale, lot, *amounts = np.ascontiguousarray(holdings.pieces(remainders).T)
            columns = {name: rows[name].take(np.maximum(sale, lot)) for name in keys}
            for side, source in (("sell", sale), ("buy", lot)):
                picked = pa.array(source, mask=source < 0)
                columns |= {
                    f"{side}_{name}": rows[name].take(picked) for name in carried
                }
            columns |= dict(
                zip(numbers, amounts), method=np.full(len(sale), index, dtype=np.int8)
            )
            yield pa.record_batch(columns)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches so that no group is divided between two of them."""
    pending = []
    for batch in filter(len, batches):
        changes = _find_group_boundaries(batch, keys)
        if changes:
            yield pa.concat_batches([*pending, batch[: changes[-1]]])
            pending, batch = [], batch[changes[-1] :]
        elif pending and _find_group_boundaries(
            pa.concat_batches([pending[-1][:1], batch[:1]]), keys
        ):
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _find_group_boundaries(rows: pa.RecordBatch, keys: list[str]) -> list[int]:
    """The rows whose key differs from that of the row before."""
    differs = [
        pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(zero_copy_only=False)
        for name in keys
    ]
    return (np.flatnonzero(np.any(differs, axis=0)) + 1).tolist()
