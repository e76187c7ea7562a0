"""In-memory matching state for the holdings processed by one task."""

from fractions import Fraction

import numpy as np
import pyarrow as pa


class LotBook:
    """The movements of a batch of complete holdings, with the remaining shares of each movement.

    ``holdings`` lists the row range of each holding. Rows are in chronological order within a holding, so a sale's
    eligible lots are exactly those that precede it. Methods that group shares into price grades use ``top_grade`` to
    record the rows with shares in the highest-priced grade.
    """

    def __init__(
        self,
        rows: pa.RecordBatch,
        holdings: list[range],
        discount_after_days: int,
        taxed_part: Fraction,
    ):
        self.holdings = holdings
        self.discount_after_days = discount_after_days
        self.taxed_part = taxed_part
        self.is_sale = rows["is_sale"].to_numpy(zero_copy_only=False).tolist()
        self.day = rows["date"].cast(pa.int32()).to_numpy()
        self.price = _to_unscaled_ints(rows["price"])
        self.note = rows["note"].to_numpy()
        self.left = rows["shares"].to_numpy().tolist()
        self.top_grade: set[int] = set()
        self._taken: list[int] = []

    def take(self, sale: int, lot: int, quantity: int | None = None) -> None:
        """Allocate ``quantity`` shares from a lot to a sale, defaulting to as many as possible."""
        remaining = self.left
        if quantity is None:
            quantity = min(remaining[sale], remaining[lot])
        remaining[sale] -= quantity
        remaining[lot] -= quantity
        self._taken += (sale, lot, quantity, remaining[sale], remaining[lot])

    def pieces(self, remainders: bool) -> np.ndarray:
        """Return matches as (sale, lot, quantity, sale remaining, lot remaining) rows. -1 means no sale or no lot."""
        matches = np.array(self._taken, dtype=np.int64).reshape(-1, 5)
        if not remainders:
            return matches
        remaining = np.array(self.left, dtype=np.int64)
        rows = np.flatnonzero(remaining)
        is_sale = np.array(self.is_sale)[rows]
        zeros = np.zeros_like(rows)
        unmatched = np.column_stack(
            [
                np.where(is_sale, rows, -1),
                np.where(is_sale, -1, rows),
                remaining[rows],
                zeros,
                zeros,
            ]
        )
        return np.concatenate([matches, unmatched])


def _to_unscaled_ints(decimals: pa.Array) -> np.ndarray:
    """Convert decimals to unscaled integers for exact comparison and subtraction."""
    return (
        decimals.view(pa.decimal128(decimals.type.precision, 0))
        .cast(pa.int64())
        .to_numpy()
    )
