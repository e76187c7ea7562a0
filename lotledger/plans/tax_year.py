"""Jobs that build a tax year's allocations and reports from broker exports and stored allocations."""

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import gains, lots, reports
from lotledger.operators.exports import (
    filter_accepted,
    first_versions,
    parse_exports,
    rejected,
)
from lotledger.operators.matching import DEAREST_SALE_FIRST, match_sales, movements
from lotledger.operators.ordered import descending_date_key
from lotledger.operators.skew import join_lookup, detect_hot_keys
from lotledger.plans import steps
from lotledger.plans.defaults import LOAD_DATE, TAX_YEAR
from lotledger.rules import STANDARD_RULES, TaxRules, TaxYear
from lotledger.schemas import (
    ALLOCATIONS,
    HOLDING,
    LODGED_ALLOCATIONS,
    ONE_OFF_ALLOCATIONS,
    ONE_OFF_REJECTS,
    ONE_OFF_TRADES,
    RESTATEMENTS,
    TRADES,
)
from lotledger.sources.files import ExportFile, read_exports, ingest_export_files
from lotledger.sources.report_files import Report
from lotledger.sources.warehouse import Warehouse
from lotledger.storage import cached, materialise, releases_scratch, scratch_scope


@releases_scratch
def tax_year_run(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    exports: Sequence[ExportFile] | None = None,
    load_date: date = LOAD_DATE,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Load broker exports, match a tax year's sales against open lots, and write both profit-and-loss reports.

    New contract notes are appended to the ledger and unparseable lines are quarantined. The year's allocations
    overwrite those from any earlier run of that year. Returns the total rows of the written grand-total report.
    """
    store = Warehouse(spark, data_dir, warehouse)
    tax_year = rules.tax_year(year)
    parsed = steps.parse_and_quarantine(store, ingest_export_files(store, exports))
    steps.append_trades(store, steps.new_trades(store, parsed), load_date)

    movements_df = reports.build_report_movements(
        store.trades(until=tax_year.last_day), rules
    )
    matches = materialise(
        steps.match_against_lodged(store, movements_df, tax_year, rules)
    )
    store.table(LODGED_ALLOCATIONS).replace_partition(year, matches)

    # Cache to preserve row order for the second report. Lost partitions are recomputed from the stored lines.
    with cached(
        reports.report_rows(
            reports.build_detail_lines(movements_df, matches, tax_year, rules)
        )
    ) as report_df:
        Report(store, year, "ProfitLoss").write(reports.drop_grand_totals(report_df))
        return reports.select_total_rows(
            Report(store, year, "GrandTotalProfitLoss").write(report_df)
        )


@releases_scratch
def tax_year_run_stateless(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    exports: Sequence[ExportFile] | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Match a year's sales from broker exports only, highest sale price first, and write detail and summary reports.

    The given exports are processed in list order and are not persisted. The job overwrites its own quarantine, ledger
    and allocation tables, so it is independent of earlier runs. Returns the written summary of totals by side.
    """
    store = Warehouse(spark, data_dir, warehouse)
    tax_year = rules.tax_year(year)
    parsed = materialise(
        parse_exports(
            read_exports(store, exports)
            if exports
            else ingest_export_files(store, None)
        )
    )
    store.table(ONE_OFF_REJECTS).replace(rejected(parsed))
    trades = store.table(ONE_OFF_TRADES).replace(
        first_versions(filter_accepted(parsed))
    )

    movements_df = lots.filter_movements_for_year(
        reports.build_report_movements(trades, rules), tax_year
    )
    matches = materialise(
        match_sales(movements_df, DEAREST_SALE_FIRST, rules, sold_on=tax_year.covers)
    )
    store.table(ONE_OFF_ALLOCATIONS).replace(matches)

    lines = reports.build_detail_lines(movements_df, matches, tax_year, rules)
    detail_order = [
        "code",
        descending_date_key("line_date"),
        "contract_note",
        "sell_note",
    ]
    written_df = steps.write_report(
        Report(store, year, "ProfitLoss"), lines, detail_order
    )
    summary = reports.totals_by_side(written_df)
    return steps.write_report(
        Report(store, year, "GroupProfitLoss"), summary, ["code", "line_type"]
    )


@releases_scratch
def match_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Match a tax year's sales to the lots still open after lodged allocations, and overwrite that year's partition."""
    store = Warehouse(spark, data_dir, warehouse)
    tax_year = rules.tax_year(year)
    matches = steps.match_against_lodged(
        store, movements(store.trades(until=tax_year.last_day)), tax_year, rules
    )
    return lots.to_allocations(
        store.table(LODGED_ALLOCATIONS).replace_partition(year, matches)
    )


def tax_years_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    last_year: int | None = None,
    redo: Sequence[int] = (),
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Match each financial year in order against the lots left open by earlier years, and return the allocation table.

    Each year's partition is tagged with a digest of the rules and the trades up to year end, and is skipped while the
    digest is unchanged. An interrupted backfill therefore resumes where it left off, and a ledger change triggers
    reprocessing from the earliest affected year. A year in ``redo`` is rematched and overwrites only its own partition.
    """
    store = Warehouse(spark, data_dir, warehouse)
    allocations = store.table(ALLOCATIONS)
    all_movements = movements(store.trades())
    stored_digests = {batch.partition: batch.tag for batch in allocations.batches()}
    checksums = sorted(lots.compute_yearly_checksums(all_movements).collect())
    with scratch_scope(spark):
        hot_keys = detect_hot_keys(all_movements, HOLDING)
        for fy in sorted(
            {row.fy for row in checksums if row.sales}
            | allocations.partitions()
            | set(redo)
        ):
            digest = hashlib.sha256(
                repr((rules, [row for row in checksums if row.fy <= fy])).encode()
            ).hexdigest()[:16]
            if (last_year is None or fy <= last_year) and (
                stored_digests.get(fy) != digest or fy in redo
            ):
                tax_year = TaxYear.july_to_june(fy)
                movements_df = lots.filter_movements_for_year(
                    movements(store.trades(until=tax_year.last_day)), tax_year
                )
                open_movements = lots.deduct_allocations(
                    movements_df, allocations.read().filter(F.col("fy") < fy)
                )
                with scratch_scope(spark):
                    matches = match_sales(
                        open_movements,
                        rules=rules,
                        holdings=hot_keys,
                        sold_on=tax_year.covers,
                    )
                    allocations.replace_partition(fy, matches, digest)
    return allocations.read()


@releases_scratch
def late_trade_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    exports: Sequence[ExportFile] | None = None,
    load_date: date = LOAD_DATE,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Load uploads, rematch only the affected holdings, and return the changes to previously reported figures.

    Use this instead of ``append_ledger`` to keep the stored allocations up to date. The ledger is written last, so a
    retry after a failure detects the same new trades and produces the same restatement.
    """
    store = Warehouse(spark, data_dir, warehouse)
    if not store.table(ALLOCATIONS).exists():
        steps.store_all_allocations(store, rules)
    parsed = steps.parse_and_quarantine(store, ingest_export_files(store, exports))
    new_trades = materialise(steps.new_trades(store, parsed))

    affected_movements = materialise(
        join_lookup(
            movements(store.trades()),
            new_trades.select(HOLDING).distinct(),
            HOLDING,
            "left_semi",
        )
    )
    combined_movements = affected_movements.unionByName(movements(new_trades))
    hot_keys = detect_hot_keys(combined_movements, HOLDING)
    updated_gains = materialise(
        gains.matched_gains(combined_movements, rules, hot_keys)
    )
    changes = gains.find_restated_gains(
        gains.holding_year_gains(affected_movements, rules, hot_keys), updated_gains
    )

    written_df = store.table(RESTATEMENTS).replace_partition(
        store.table(TRADES).version(), changes
    )
    store.table(ALLOCATIONS).upsert(updated_gains)
    store.table(ALLOCATIONS).compact_if_due()
    steps.append_trades(store, new_trades, load_date)
    return written_df.drop(RESTATEMENTS.partition)
