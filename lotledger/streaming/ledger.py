"""Streaming aggregations over the ledger.

Each job reads the warehouse's tables unless it is given an inbox: a landing folder for Parquet files with the same
schema. Appended rows are streamed. Streaming aggregations cannot retract rows, so groups affected by an amendment are
recomputed from the ledger at the end of a run. Overwriting the ledger restarts the stream from scratch.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import storage
from lotledger.functions.dates import financial_year, lodgement_deadline, utc_day
from lotledger.operators.gains import holding_year_gains
from lotledger.operators.matching import movements
from lotledger.operators.positions import current_positions
from lotledger.operators.rows import union_all, filter_new_rows
from lotledger.operators.skew import join_lookup
from lotledger.operators.statements import extract_contract_note
from lotledger.rules import STANDARD_RULES, TaxRules
from lotledger.schemas import (
    CASH_ENTRIES,
    CONFIRMATIONS,
    DAILY_LOADS,
    HOLDING,
    HOLDING_GAINS,
    LEDGER_KEY,
    POSITIONS,
    STREAMED_MOVEMENTS,
    TRADES,
    TableSpec,
)
from lotledger.sources.tables import Table
from lotledger.sources.warehouse import Warehouse
from lotledger.streaming.inbox import (
    DEFAULT_BATCH_BYTES,
    Feed,
    StreamJob,
    deduplicate_stream,
)


class StreamingAggregate:
    """An aggregate table updated incrementally from a ``trades`` feed and any additional feeds."""

    def __init__(
        self, store: Warehouse, spec: TableSpec, trades: Feed, *other_feeds: Feed
    ) -> None:
        self.table = store.table(spec)
        self.trades = trades
        self.job = StreamJob(store, spec.name, trades, *other_feeds)

    def follow(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame] = lambda df, _: df,
    ) -> None:
        """Apply ``transform`` to each micro-batch and upsert the result into the table."""
        if self.table.exists() and not self.job.has_begun():
            self.table.replace(self.table.read().limit(0))

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.upsert(transform(batch_df, batch_id))
            self.table.compact_if_due()

        self.job.catch_up(stream_df, upsert_batch)

    def with_amendments(
        self, aggregate: Callable[[DataFrame], DataFrame], *cols: str, **exprs: Column
    ) -> DataFrame:
        """Recompute the aggregates of each group that has, or had, an amended trade, and return the table."""
        ledger, keys = self.trades.table, [*cols, *exprs]
        amended_df = None if self.trades.inbox else ledger.amended()
        tag = f"ledger{ledger.version()}"
        if amended_df is not None and tag not in [
            batch.tag for batch in self.table.batches()[-1:]
        ]:
            with storage.scratch_scope(ledger.spark):
                groups_df = storage.materialise(
                    amended_df.withColumns(exprs).select(keys).distinct()
                )
                trades = join_lookup(
                    self.trades.rows().withColumns(exprs), groups_df, keys, "left_semi"
                )
                recomputed_df = aggregate(storage.materialise(trades))
                self.table.replace(
                    filter_new_rows(self.table.read(), groups_df, keys).unionByName(
                        recomputed_df
                    ),
                    tag,
                )
        return self.table.read()


def stream_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each holding's share balance."""
    store = Warehouse(spark, data_dir, warehouse)
    trades = Feed(
        store.table(TRADES),
        [*HOLDING, "trade_date", "side", "quantity", "brokerage_gst"],
        inbox,
    )
    aggregate = StreamingAggregate(store, POSITIONS, trades)
    aggregate.follow(current_positions(trades.stream(batch_bytes)))
    return aggregate.with_amendments(current_positions, *HOLDING)


def stream_realised_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Incrementally update each holding's yearly gains, revising them when a back-dated trade changes the lots.

    A late trade can change any later lot match, so every holding in a batch is rematched from its history. The history
    is stored in a table rather than streaming state, where a large holding would be one huge value in one task. It is
    partitioned into hash buckets by account, and each batch reads only the affected buckets.
    """
    store = Warehouse(spark, data_dir, warehouse)
    trades = Feed(
        store.table(TRADES),
        [*LEDGER_KEY, "code", "trade_date", "side", "quantity", "unit_price"],
        inbox,
    )
    aggregate = StreamingAggregate(store, HOLDING_GAINS, trades)
    history_paths = storage.glob_paths(spark, f"{aggregate.job.folder}/buckets=*")
    num_buckets = (
        storage.folder_number(history_paths[0])
        if history_paths
        else aggregate.job.partitions()
    )
    history = Table(
        spark, STREAMED_MOVEMENTS, f"{aggregate.job.folder}/buckets={num_buckets}"
    )

    def recompute_gains(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_df = batch_df.withColumn(
            "bucket", F.pmod(F.xxhash64("account_id"), F.lit(num_buckets))
        )
        if str(batch_id) not in [batch.tag for batch in history.batches()]:
            history.compact_if_due()
            history.append(batch_df.hint("rebalance", "bucket"), str(batch_id))
        new_df = spark.read.schema(STREAMED_MOVEMENTS.ddl).parquet(
            history.batches()[-1].folder
        )
        affected_buckets = [
            row.bucket for row in new_df.select("bucket").distinct().collect()
        ]
        pruned_df = (
            history.read().filter(F.col("bucket").isin(affected_buckets)).drop("bucket")
        )
        return holding_year_gains(
            join_lookup(
                pruned_df, new_df.select(HOLDING).distinct(), HOLDING, "left_semi"
            ),
            rules,
        )

    aggregate.follow(movements(trades.stream(batch_bytes)), recompute_gains)
    return aggregate.with_amendments(
        lambda amended_df: holding_year_gains(movements(amended_df), rules), *HOLDING
    )


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update daily ledger load metrics, counting trades loaded after their lodgement deadline."""
    store = Warehouse(spark, data_dir, warehouse)
    trades = Feed(
        store.table(TRADES),
        ["account_id", "source_file", "trade_date", "loaded_at"],
        inbox,
    )
    aggregate = StreamingAggregate(store, DAILY_LOADS, trades)
    aggregate.follow(daily_loads(trades.stream(batch_bytes)))
    return aggregate.with_amendments(daily_loads, load_date=utc_day("loaded_at"))


def stream_statement_confirmations(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    inbox: str | None = None,
    entry_inbox: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Confirm ledger trades against cash-statement entries, regardless of arrival order or delay."""
    store = Warehouse(spark, data_dir, warehouse)
    trades = Feed(store.table(TRADES), ["trade_id", *LEDGER_KEY, "loaded_at"], inbox)
    entries = Feed(
        store.table(CASH_ENTRIES),
        ["entry_id", "account_id", "received_at", "reference"],
        entry_inbox,
    )
    aggregate = StreamingAggregate(store, CONFIRMATIONS, trades, entries)
    aggregate.follow(
        confirmations(trades.stream(batch_bytes), entries.stream(batch_bytes))
    )
    return aggregate.with_amendments(
        lambda amended_df: confirmations(amended_df, entries.rows()), *LEDGER_KEY
    )


def daily_loads(trades: DataFrame) -> DataFrame:
    """Count trades, distinct files and late trades per UTC load date, for streaming or batch input."""
    loaded_df = trades.withColumn("load_date", utc_day("loaded_at"))
    files_df = deduplicate_stream(
        loaded_df.select("load_date", "account_id", "source_file")
    )
    is_late = F.col("load_date") > lodgement_deadline(financial_year("trade_date"))
    return (
        union_all([loaded_df.select("load_date", "trade_date"), files_df])
        .groupBy("load_date")
        .agg(
            F.count("trade_date").alias("trades"),
            F.count("source_file").alias("files"),
            F.count_if(is_late).alias("late_trades"),
            F.min("trade_date").alias("oldest_trade_date"),
        )
    )


def confirmations(trades: DataFrame, entries: DataFrame) -> DataFrame:
    """Return trades whose contract note is referenced by a statement entry, with the first matching entry.

    Both streams are unioned and aggregated by contract note. Unlike a stream-stream join, this keeps one small state
    row per note and can update its result when another entry arrives.
    """
    notes_df = entries.select(
        "account_id",
        extract_contract_note().alias("contract_note"),
        "entry_id",
        "received_at",
    )
    return (
        union_all(
            [trades, deduplicate_stream(notes_df.filter("contract_note IS NOT NULL"))]
        )
        .groupBy(LEDGER_KEY)
        .agg(
            F.min("trade_id").alias("trade_id"),
            F.min_by("loaded_at", "trade_id").alias("loaded_at"),
            F.min("entry_id").alias("entry_id"),
            F.min_by("received_at", "entry_id").alias("received_at"),
            F.count("entry_id").alias("entries"),
        )
        .filter("trade_id IS NOT NULL AND entries > 0")
        .withColumn("confirmed_at", F.greatest("loaded_at", "received_at"))
        .withColumn("statement_first", F.col("received_at") < F.col("loaded_at"))
        .select(*CONFIRMATIONS.columns)
    )
