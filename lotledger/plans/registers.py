"""Jobs that maintain the company and taxpayer account tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import accounts, companies, positions
from lotledger.operators.ordered import surrogate_ids
from lotledger.operators.rows import filter_new_rows
from lotledger.plans.defaults import LOAD_DATE
from lotledger.schemas import (
    ACCOUNT_SIGNUPS,
    ACCOUNTS,
    COMPANIES,
    LISTING_REJECTS,
    LISTING_ROWS,
)
from lotledger.sources.files import ListingFile, ingest_listing_files
from lotledger.sources.warehouse import Warehouse
from lotledger.storage import materialise, releases_scratch


@releases_scratch
def load_company_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    listings: Sequence[ListingFile] | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Overwrite the company table with the latest exchange listing, quarantining invalid and duplicate rows."""
    store = Warehouse(spark, data_dir, warehouse)
    listing_rows = ingest_listing_files(store, listings)
    latest_listing = listing_rows.filter(
        F.col("published_on") == listing_rows.agg(F.max("published_on")).first()[0]
    )
    cleaned = _clean_and_quarantine(store, latest_listing)
    return store.table(COMPANIES).replace(
        cleaned.withColumn("load_date", F.lit(load_date))
    )


def merge_company_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    listings: Sequence[ListingFile] | None = None,
) -> DataFrame:
    """Upsert all exchange listings into the company table, replacing placeholders and keeping delisted codes."""
    store = Warehouse(spark, data_dir, warehouse)
    cleaned = _clean_and_quarantine(store, ingest_listing_files(store, listings))
    merged = companies.upsert_listings(store.read(COMPANIES), cleaned)
    store.table(COMPANIES).replace(merged)
    return merged


@releases_scratch
def register_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    load_date: date = LOAD_DATE,
) -> DataFrame:
    """Insert a placeholder for every traded code missing from the company table, and return the table."""
    store = Warehouse(spark, data_dir, warehouse)
    table = store.table(COMPANIES)
    table.append(
        companies.build_placeholder_companies(
            store.trades(), table.read(), load_date, ["trade_id"]
        )
    )
    return table.read()


def listing_changes(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Compare successive exchange listings, and count the taxpayers who hold each security that changed."""
    store = Warehouse(spark, data_dir, warehouse)
    changes = companies.diff_listings(store.read(LISTING_ROWS))
    return positions.with_holder_counts(changes, store.trades(), F.col("published_on"))


def company_name_history(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of the names under which each security was traded."""
    return companies.build_name_history(Warehouse(spark, data_dir, warehouse).trades())


def register_accounts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Insert pending signups with sequential account ids in submission order, and return the account table."""
    store = Warehouse(spark, data_dir, warehouse)
    table = store.table(ACCOUNTS)
    pending_signups = filter_new_rows(
        store.read(ACCOUNT_SIGNUPS).distinct(), table.read(), ["signup_id"]
    )
    with surrogate_ids(
        pending_signups, ["submitted_at", "signup_id"], "account_id", table.read()
    ) as new_accounts:
        table.append(new_accounts)
    return table.read()


def linked_accounts(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email, or a shared name and date of birth."""
    return accounts.group_linked_accounts(
        Warehouse(spark, data_dir, warehouse).read(ACCOUNTS)
    )


def _clean_and_quarantine(store: Warehouse, listing_rows: DataFrame) -> DataFrame:
    cleaned = materialise(companies.clean_listings(listing_rows))
    store.table(LISTING_REJECTS).append_unseen(
        companies.rejected_listing_rows(listing_rows, cleaned)
    )
    return cleaned
