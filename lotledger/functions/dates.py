"""Date arithmetic. A financial year runs from July to June and is identified by the year it ends in."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400


def financial_year(date_col: ColumnOrName) -> Column:
    """Return the financial year that contains a date."""
    return F.year(F.add_months(date_col, 6))


def year_end(fy: ColumnOrName) -> Column:
    """Return the last day of a financial year."""
    return F.make_date(fy, F.lit(6), F.lit(30))


def lodgement_deadline(fy: ColumnOrName) -> Column:
    """Return the tax return due date for a financial year."""
    return F.make_date(fy, F.lit(10), F.lit(31))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_or_null(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integers or digit strings, returning null if the date is invalid."""
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), month, F.lit("-"), day).try_cast(
        "date"
    )


def swap_day_and_month(date_col: ColumnOrName) -> Column:
    """Swap the day and month of a date, returning null if the result is invalid."""
    return date_or_null(F.year(date_col), F.dayofmonth(date_col), F.month(date_col))
