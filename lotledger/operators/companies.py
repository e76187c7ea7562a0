"""Company reference data: exchange listings, placeholders for unknown codes, and name history."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions import parsing
from lotledger.functions.columns import all_matching_labels, first_matching_label
from lotledger.functions.parsing import blank_to_null
from lotledger.operators.rows import first_per_key, last_per_key
from lotledger.operators.skew import join_lookup
from lotledger.schemas import (
    COMPANIES,
    LISTING_FIELDS,
    LISTING_ROWS,
    MAX_LENGTHS,
    UNKNOWN_INDUSTRY,
)

# Default company attributes for securities that have not appeared in any listing.
PLACEHOLDER_DEFAULTS = {
    "listing_date": date(1980, 1, 1),
    "industry_group": UNKNOWN_INDUSTRY,
    "market_cap": 0,
    "source_file": "ByUser",
}


def clean_listings(raw_rows: DataFrame) -> DataFrame:
    """Parse and deduplicate listings, keeping the first valid row per publication date and code.

    Unparseable dates and market caps become null.
    """
    valid_rows = (
        _with_rejection_reason(raw_rows).filter("reason IS NULL").drop("reason")
    )
    trimmed = valid_rows.withColumns(
        {name: blank_to_null(name) for name in LISTING_FIELDS}
    )
    return (
        first_per_key(trimmed, ["published_on", "code"], ["line_no"])
        .withColumn(
            "listing_date",
            parsing.date_parts("listing_date", parsing.DAY_FIRST_SLASHES),
        )
        .withColumn("listing_date", parsing.date_from_parts("listing_date"))
        .withColumn("market_cap", parsing.parse_digits("market_cap"))
        .withColumnRenamed("listing_file", "source_file")
    )


def rejected_listing_rows(raw_rows: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the non-header rows dropped by :func:`clean_listings`, each with its rejection reason."""
    rejected_rows = _with_rejection_reason(raw_rows).join(
        cleaned.select(LISTING_ROWS.key), LISTING_ROWS.key, "left_anti"
    )
    return rejected_rows.fillna({"reason": "repeated_code"})


def upsert_listings(companies: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert each code's latest listing into ``companies``, recording the ``action``. Nulls never overwrite values."""
    latest = last_per_key(listings, ["code"], ["published_on"]).withColumnRenamed(
        "published_on", "load_date"
    )
    value_cols = [name for name in COMPANIES.columns if name != "code"]
    joined = companies.select("code", F.struct(value_cols).alias("stored")).join(
        latest.select("code", F.struct(value_cols).alias("listed")), "code", "full"
    )
    return joined.select(
        "code",
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("listed"), "kept")
        .otherwise("updated")
        .alias("action"),
        *(
            F.coalesce(f"listed.{name}", f"stored.{name}").alias(name)
            for name in value_cols
        ),
    )


def build_placeholder_companies(
    trades: DataFrame, companies: DataFrame, load_date: date, order_by: Sequence[str]
) -> DataFrame:
    """Build a placeholder row for each unknown traded code, using its first non-null company name by ``order_by``."""
    unmatched = join_lookup(
        trades.select("code", "company", *order_by),
        companies.select("code"),
        ["code"],
        "left_anti",
    )
    first_name = F.min_by(
        "company", F.when(F.isnotnull("company"), F.struct(*order_by))
    )
    return (
        unmatched.groupBy("code")
        .agg(F.coalesce(first_name, F.lit("")).alias("company"))
        .withColumns(
            {
                name: F.lit(value)
                for name, value in {
                    **PLACEHOLDER_DEFAULTS,
                    "load_date": load_date,
                }.items()
            }
        )
    )


def diff_listings(raw_rows: DataFrame) -> DataFrame:
    """Compare consecutive listing snapshots to find newly listed, delisted, renamed and reclassified codes."""
    dates = sorted(
        row.published_on for row in raw_rows.select("published_on").distinct().collect()
    )
    date_pairs_arrow = pa.Table.from_pylist(
        [
            {"previous": previous, "published_on": current}
            for previous, current in pairwise(dates)
        ],
        pa.schema({"previous": pa.date32(), "published_on": pa.date32()}),
    )
    # There is at most one listing per day, so this table stays small enough to broadcast.
    date_pairs = F.broadcast(raw_rows.sparkSession.createDataFrame(date_pairs_arrow))

    listings = clean_listings(raw_rows).withColumn(
        "entry", F.struct("company", "industry_group")
    )
    old = listings.selectExpr("published_on AS previous", "code", "entry AS old").join(
        date_pairs, "previous"
    )
    new = listings.selectExpr("published_on", "code", "entry AS new").join(
        date_pairs, "published_on", "left_semi"
    )
    change_conditions = {
        "listed": "old IS NULL",
        "delisted": "new IS NULL",
        "renamed": "old.company <> new.company",
        "reclassified": "old.industry_group <> new.industry_group",
    }
    return (
        old.join(new, ["published_on", "code"], "full")
        .withColumn("change", F.explode(all_matching_labels(change_conditions)))
        .selectExpr(
            "published_on",
            "code",
            "change",
            *(
                f"if(change = 'reclassified', {s}.industry_group, {s}.company) AS {s}_value"
                for s in ("old", "new")
            ),
        )
    )


def build_name_history(trades: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each security's name, using the most frequent name per trade date."""
    date_window = Window.partitionBy("code").orderBy("trade_date")
    version_window = Window.partitionBy("code").orderBy("version")
    name_changed = ~F.col("company").eqNullSafe(F.lag("company").over(date_window))
    return (
        trades.filter("company IS NOT NULL")
        .groupBy("code", "trade_date", "company")
        .count()
        .groupBy("code", "trade_date")
        .agg(F.min_by("company", F.struct(-F.col("count"), "company")).alias("company"))
        .withColumn("renamed", name_changed)
        .withColumn("version", F.count_if("renamed").over(date_window).cast("int"))
        .groupBy("code", "version", "company")
        .agg(F.min("trade_date").alias("valid_from"), F.count("*").alias("traded_days"))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select("code", "version", "company", "valid_from", "valid_to", "traded_days")
    )


def _with_rejection_reason(raw_rows: DataFrame) -> DataFrame:
    missing = {
        f"missing_{name}": F.isnull(blank_to_null(name)) for name in ("code", "company")
    }
    too_long = {
        f"long_{name}": F.length(F.trim(name)) > limit
        for name, limit in MAX_LENGTHS["listing_rows"].items()
    }
    return raw_rows.filter("line_no > 1").withColumn(
        "reason", first_matching_label(missing | too_long)
    )
