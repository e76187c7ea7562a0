"""Match a holding exactly by iteratively refining a coarse summary of its price levels.

A holding's levels are indexed by ``place``, lots first. Levels with the same side and day form a queue (the ``pile_``
columns), which every method consumes in order. A task receives only selected *boundary* levels. Each represents the
*bundle* of levels up to the next boundary, with their total shares and its own price. Each round matches the bundles,
keeps the matches that are final, and selects the boundaries for the next round.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotledger.operators.matching.book import LotBook

# Minimum number of parts to split a bundle into, and minimum number of levels per queue to expand in a round.
MIN_PARTS = 8


@dataclass(frozen=True)
class BundleLayout:
    """The bundle boundaries of one holding, in the row order of its book.

    Attributes:
        first: Position of each bundle's first level.
        stop: Exclusive end position of each bundle.
        pile_stop: Exclusive end position of each bundle's queue.
    """

    first: np.ndarray
    stop: np.ndarray
    pile_stop: np.ndarray


# Takes a book of matched bundles, their layout and a budget of additional boundaries. Returns the number of leading
# matches that are final and the next round's boundary positions. If there are no positions, all matches are final.
MatchRound = Callable[[LotBook, BundleLayout, int], tuple[int, np.ndarray]]


def settle_first_choices(
    book: LotBook, outline: BundleLayout, room: int
) -> tuple[int, np.ndarray]:
    """Run one refinement round for a greedy method. Matches are final until one involves a multi-level bundle.

    The remaining matches predict which bundles are needed next. Those are expanded, and the rest of each queue is
    bundled in doubling sizes. The number of rounds is a small multiple of the level count divided by ``room``.
    """
    pairs = book.pieces(remainders=False)[:, :2]
    sizes = outline.stop - outline.first
    is_approximate = (sizes[pairs] > 1).any(axis=1)
    if not is_approximate.any():
        return len(pairs), np.zeros(0, np.int64)
    num_final = int(is_approximate.argmax())
    predicted = pairs[num_final:].ravel()
    predicted = predicted[np.sort(np.unique(predicted, return_index=True)[1])]
    room = max(room, MIN_PARTS * len(np.unique(outline.pile_stop)))
    expanded = np.zeros(len(sizes), np.int64)
    expanded[predicted] = np.diff(
        np.minimum(sizes[predicted].cumsum(), room), prepend=0
    )

    pending = np.union1d(predicted, np.flatnonzero(book.left))
    queue_stops, queue_ids = np.unique(outline.pile_stop[pending], return_inverse=True)
    starts = queue_stops.copy()
    expanded_per_queue = np.bincount(queue_ids, expanded[pending]).astype(np.int64)
    np.minimum.at(starts, queue_ids, outline.first[pending])
    doubling_bounds = (starts + expanded_per_queue)[:, None] + (1 << np.arange(62)) - 1
    single_levels = map(np.arange, starts, starts + expanded_per_queue)
    return num_final, np.concatenate(
        [*single_levels, doubling_bounds[doubling_bounds < queue_stops[:, None]]]
    )


def close_in_on_margins(
    book: LotBook, outline: BundleLayout, room: int
) -> tuple[int, np.ndarray]:
    """Run one refinement round for min-cost flow, which splits each queue into up to three grades at marginal prices.

    If a bundle's first share has the same grade as the next bundle's, the bundle lies between two prices that the flow
    treats alike, so its own prices cannot affect the result. All other bundles are split. The number of rounds is
    logarithmic in the number of levels.
    """
    matches = book.pieces(remainders=False)
    grade = np.zeros(len(outline.first), np.int8)
    grade[matches[:, :2].ravel()] = 1
    grade[list(book.top_grade)] = 2
    # When lots do not fully cover a sale, its highest-priced shares are the ones left unmatched.
    grade[np.array(book.is_sale) & (np.array(book.left) > 0)] = 0

    order = np.argsort(outline.first)
    first = outline.first[order]
    stop = outline.stop[order]
    grade = grade[order]
    is_marginal = (stop - first > 1) & (
        (grade != np.roll(grade, -1)) | (stop == outline.pile_stop[order])
    )
    if not is_marginal.any():
        return len(matches), np.zeros(0, np.int64)
    n_parts = max(MIN_PARTS, room // (MIN_PARTS * int(is_marginal.sum())))
    splits = (
        first[is_marginal, None]
        + (stop - 1 - first)[is_marginal, None] * np.arange(1, n_parts + 1) // n_parts
    )
    return 0, np.union1d(first, splits)


def match_outline(
    marks: pa.Table,
    keys: list[str],
    open_book: Callable[[pa.RecordBatch, list[range]], LotBook],
    choose: Callable[[LotBook], None],
    choose_roughly: MatchRound,
    same_day: bool,
    room: int,
) -> pa.Table:
    """Run one round for one holding, returning its final matches and the next round's boundaries.

    Each boundary row in ``marks`` has its level's ``place``, cumulative share offset ``start``, ``pile_stop`` and
    ``pile_end``, and the offset up to which earlier rounds have ``used`` its queue. Each match row has a ``quantity``,
    a ``sale_end`` and a ``lot_end``.
    """
    marks = marks.sort_by("place")
    first, queue_stop, queue_end, start, used = (
        marks[name].to_numpy()
        for name in ("place", "pile_stop", "pile_end", "start", "used")
    )
    is_last = np.append(queue_stop[1:] != queue_stop[:-1], True)
    stop = np.where(is_last, queue_stop, np.roll(first, -1))
    end = np.where(is_last, queue_end, np.roll(start, -1))

    side_order = ("is_sale", "ascending" if same_day else "descending")
    time_order = pc.sort_indices(
        marks, [("date", "ascending"), side_order, ("price", "ascending")]
    ).to_numpy()
    rows = marks.append_column("shares", pa.array(end - np.maximum(start, used))).take(
        time_order
    )
    book = open_book(rows.combine_chunks().to_batches()[0], [range(len(rows))])
    choose(book)
    num_final, bounds = choose_roughly(
        book,
        BundleLayout(first[time_order], stop[time_order], queue_stop[time_order]),
        room,
    )

    matches = book.pieces(remainders=True)
    sale, lot, quantity, sale_left, lot_left = np.ascontiguousarray(
        (matches[:num_final] if len(bounds) else matches).T
    )
    sale_end = end[time_order][sale] - sale_left
    lot_end = end[time_order][lot] - lot_left
    ends = {
        "sale_end": pa.array(sale_end, mask=sale < 0),
        "lot_end": pa.array(lot_end, mask=lot < 0),
    }

    queue_stops = queue_stop[is_last]
    queue_used = used[is_last]
    for bundle, end_offset in ((sale, sale_end), (lot, lot_end)):
        np.maximum.at(
            queue_used,
            np.searchsorted(queue_stops, queue_stop[time_order][bundle]),
            end_offset,
        )
    next_bounds = pa.table(
        {
            "place": bounds,
            "used": queue_used[np.searchsorted(queue_stops, bounds, "right")],
        }
    )
    result = pa.concat_tables(
        [pa.table({"quantity": quantity, **ends}), next_bounds],
        promote_options="default",
    )
    holding_keys = marks.select(keys).take(np.zeros(len(result), np.int64))
    return pa.table(holding_keys.columns + result.columns, keys + result.column_names)
