"""The tax rules that every calculation takes as a parameter."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TaxYear:
    """The inclusive range of sale dates covered by an annual report."""

    year: int
    first_day: date
    last_day: date

    @classmethod
    def july_to_june(cls, year: int, pad_days: int = 0) -> "TaxYear":
        """Build the financial year ending in June of ``year``, extended by ``pad_days`` at both ends."""
        padding = timedelta(days=pad_days)
        return cls(year, date(year - 1, 7, 1) - padding, date(year, 6, 30) + padding)

    def covers(self, date_column: str) -> Column:
        """Return a predicate that is true when ``date_column`` falls within this tax year."""
        return F.col(date_column).between(self.first_day, self.last_day)


@dataclass(frozen=True)
class TaxRules:
    """Configuration for matching sales to lots and taxing the gains.

    The discount is applied per lot, before losses are netted. Expenses are reported separately and never
    deducted from a gain.

    Attributes:
        discount_after_days: A gain is discounted when its lot was held for more than this many days.
        discount_rate: The fraction of a discounted gain that is not taxed.
        same_day: Whether a sale may be matched to a purchase made on the same day.
        add_gst: Whether reported expenses add GST to the brokerage, as the established report layout does. The
            brokerage already includes GST, so disable this to report the fee that was actually paid.
        pad_days: Days added to both ends of a reporting year. With 1, year 2022 runs from 30 June 2021 to
            1 July 2022 and overlaps each adjacent year by two days; with 0 it is exactly July to June.
    """

    discount_after_days: int = 364
    discount_rate: Decimal = Decimal("0.5")
    same_day: bool = True
    add_gst: bool = True
    pad_days: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.discount_rate <= 1:
            raise ValueError(
                f"discount_rate must lie between 0 and 1, not {self.discount_rate}"
            )
        if self.discount_after_days < 0 or self.pad_days < 0:
            raise ValueError("discount_after_days and pad_days must not be negative")

    @property
    def taxed_part(self) -> Decimal:
        """The taxable fraction of a discounted gain."""
        return 1 - Decimal(str(self.discount_rate))

    def tax_year(self, year: int) -> TaxYear:
        """Return the reporting period for the financial year ending in June of ``year``."""
        return TaxYear.july_to_june(year, self.pad_days)


STANDARD_RULES = TaxRules()
