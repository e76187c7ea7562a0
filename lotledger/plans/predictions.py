"""Jobs that fit models on the ledger for prediction, clustering and imputation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import financial_year
from lotledger.functions.trades import is_purchase_or_sale
from lotledger.models import industry, missing_cost, propensity, reorganisations
from lotledger.models.brokerage import FeeModel
from lotledger.models.segments import build_trading_profiles, with_segments
from lotledger.operators.ledger import sales_in
from lotledger.plans.defaults import TAX_YEAR
from lotledger.rules import STANDARD_RULES, TaxRules, TaxYear
from lotledger.schemas import COMPANIES, HOLDING, LISTING_ROWS
from lotledger.sources.warehouse import Warehouse


def learn_brokerage(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    train_until: date = TaxYear.july_to_june(TAX_YEAR).last_day,
) -> DataFrame:
    """Fit broker fee schedules on trades through ``train_until``, and predict the fee for each later trade."""
    store = Warehouse(spark, data_dir, warehouse)
    model = FeeModel.fit(store.trades(until=train_until).filter(is_purchase_or_sale()))
    holdout_trades = store.trades(since=train_until + timedelta(days=1)).filter(
        is_purchase_or_sale()
    )
    return model.predict(
        holdout_trades.select("trade_id", "account_id", "brokerage_gst", "trade_value")
    ).drop("trade_value")


def investor_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    segments: int = 4,
) -> DataFrame:
    """Cluster taxpayers by trading behaviour to distinguish long-term investors from active traders."""
    return with_segments(
        build_trading_profiles(Warehouse(spark, data_dir, warehouse).trades()), segments
    )


def sale_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    year: int = TAX_YEAR,
) -> DataFrame:
    """Predict each year-end holding's probability of a sale in the next financial year, and join the actual outcome."""
    trades = Warehouse(spark, data_dir, warehouse).trades()
    sold_holdings = (
        sales_in(trades, TaxYear.july_to_june(year + 1))
        .select(*HOLDING, F.lit(True).alias("sold"))
        .distinct()
    )
    predictions = propensity.predict_sale_probabilities(trades, year).join(
        sold_holdings, HOLDING, "left"
    )
    return predictions.fillna({"sold": False}).select(
        *HOLDING, "position", "sold", "probability"
    )


def infer_industry_group(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Predict an industry group for each unclassified security, and join its latest listed group for comparison."""
    store = Warehouse(spark, data_dir, warehouse)
    predictions = industry.predict_industry_groups(
        store.read(COMPANIES), store.trades()
    )
    return predictions.join(
        industry.latest_listed_groups(store.read(LISTING_ROWS)), "code", "left"
    )


def estimate_missing_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Estimate a purchase date, cost and gain for sold shares that match no recorded lot."""
    return missing_cost.estimate_missing_lots(
        Warehouse(spark, data_dir, warehouse).trades(), rules
    )


def share_reorganisations(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Infer the date and ratio of unrecorded share consolidations and splits from trade prices."""
    return reorganisations.infer_reorganisations(
        Warehouse(spark, data_dir, warehouse).trades()
    )


def consolidation_adjusted_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    last_year: int | None = None,
    rules: TaxRules = STANDARD_RULES,
) -> DataFrame:
    """Restate each holding's yearly gains and closing lots, adjusting for inferred consolidations and splits.

    Results run through ``last_year``, which defaults to the latest financial year in the ledger.
    """
    trades = Warehouse(spark, data_dir, warehouse).trades()
    if last_year is None:
        last_year = trades.agg(
            F.zeroifnull(financial_year(F.max("trade_date")))
        ).first()[0]
    return reorganisations.restate_gains(
        trades, reorganisations.infer_reorganisations(trades), last_year, rules
    )
