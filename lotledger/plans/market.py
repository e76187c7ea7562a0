"""Jobs that derive and analyse market prices from trades across all accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators import positions, prices
from lotledger.sources.warehouse import Warehouse


def daily_security_prices(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Derive a daily price and volume series for each security."""
    return prices.compute_daily_prices(Warehouse(spark, data_dir, warehouse).trades())


def suspected_consolidations(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None, factor: int = 4
) -> DataFrame:
    """Detect sustained price jumps that suggest an unrecorded consolidation, and count holders on the previous day."""
    trades = Warehouse(spark, data_dir, warehouse).trades()
    price_jumps = prices.find_sustained_price_jumps(
        prices.compute_daily_prices(trades), factor
    )
    return positions.with_holder_counts(price_jumps, trades, F.date_sub("jump_date", 1))


def price_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    factor: int = 5,
    min_peers: int = 3
) -> DataFrame:
    """Find trades priced far from the security's monthly median, such as cents entered as dollars."""
    return prices.find_price_outliers(
        Warehouse(spark, data_dir, warehouse).trades(), factor, min_peers
    )
