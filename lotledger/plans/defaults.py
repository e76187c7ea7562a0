"""Default date parameters for jobs. No job reads the system clock, so every run is reproducible."""

from datetime import date

TAX_YEAR = 2022
LAST_LODGED_YEAR = 2021
FIRST_YEAR_END = 2019
LAST_YEAR_END = 2023
LOAD_DATE = date(2023, 12, 1)
VALUATION_DATE = date(2023, 6, 30)
HARVEST_DATE = date(2023, 5, 31)
