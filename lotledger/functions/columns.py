"""Small helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def first_matching_label(conditions: Mapping[str, Column | str]) -> Column:
    """Return the label of the first true condition, or null if none match. Conditions may be SQL strings."""
    return F.coalesce(*_condition_labels(conditions))


def all_matching_labels(conditions: Mapping[str, Column | str]) -> Column:
    """Return an array of the labels of all true conditions. Conditions may be SQL strings."""
    return F.array_remove(
        F.array(*(label.otherwise("") for label in _condition_labels(conditions))), ""
    )


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(amount))


def _condition_labels(conditions: Mapping[str, Column | str]) -> list[Column]:
    return [
        F.when(F.expr(cond) if isinstance(cond, str) else cond, label)
        for label, cond in conditions.items()
    ]
