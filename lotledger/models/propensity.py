"""Predict which holdings will have a sale in the next financial year, using logistic regression."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import year_end
from lotledger.functions.trades import is_purchase_or_sale, is_sale, signed_shares
from lotledger.models.training import repartition_deterministically
from lotledger.operators.ledger import with_financial_year
from lotledger.operators.skew import join_salted, detect_hot_keys
from lotledger.rules import TaxYear
from lotledger.schemas import HOLDING
from lotledger.storage import cached, materialise

DECIMAL_PLACES = 6


def predict_sale_probabilities(trades: DataFrame, fy: int) -> DataFrame:
    """Predict the ``probability`` that each holding open at the end of ``fy`` has a sale in the following year.

    The model is trained on holdings open at earlier year ends. Trades after ``fy`` are excluded to prevent leakage.
    """
    history = trades.filter(
        is_purchase_or_sale()
        & (F.col("trade_date") <= TaxYear.july_to_june(fy).last_day)
    )
    snapshots = _with_account_features(materialise(_year_end_snapshots(history, fy)))
    open_holdings = materialise(
        snapshots.filter("position > 0").select(
            *HOLDING, "fy", "position", "label", _features()
        )
    )
    open_holdings = open_holdings.withColumn("features", array_to_vector("features"))
    examples = open_holdings.filter(F.col("fy") < fy)
    current_holdings = open_holdings.filter(F.col("fy") == fy)

    total, positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return current_holdings.select(
            *HOLDING,
            "position",
            F.lit((positives + 1) / (total + 2)).alias("probability"),
        )
    with cached(
        repartition_deterministically(examples, total, [*HOLDING, "fy"])
    ) as train_df:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(train_df)
    probability = F.round(vector_to_array("probability")[1], DECIMAL_PLACES)
    return model.transform(current_holdings).select(
        *HOLDING, "position", probability.alias("probability")
    )


def _year_end_snapshots(trades: DataFrame, last_fy: int) -> DataFrame:
    """Snapshot each holding at every year end since its first trade. ``label`` marks a sale in the next year."""
    window = Window.partitionBy(HOLDING).orderBy("fy")
    has_trades = F.col("gap") == 0
    return (
        with_financial_year(trades)
        .groupBy(*HOLDING, "fy")
        .agg(
            F.count("*").alias("trades"),
            F.count_if(is_sale()).alias("sales"),
            F.sum(signed_shares()).alias("change"),
            F.min("trade_date").alias("first_trade"),
            F.max("trade_date").alias("last_trade"),
        )
        .withColumns(
            {
                "position": F.sum("change").over(window),
                "all_trades": F.sum("trades").over(window),
                "all_sales": F.sum("sales").over(window),
                "first_trade": F.min("first_trade").over(window),
                "until": F.lead("fy", default=last_fy + 1).over(window) - 1,
                "next_sales": F.lead("sales", default=0).over(window),
            }
        )
        .select("*", F.posexplode(F.sequence("fy", "until")).alias("gap", "year"))
        .withColumns(
            {
                "fy": F.col("year"),
                "trades": F.when(has_trades, F.col("trades")).otherwise(0),
                "sales": F.when(has_trades, F.col("sales")).otherwise(0),
                "label": F.expr("double(year = until AND next_sales > 0)"),
            }
        )
    )


def _with_account_features(snapshots: DataFrame) -> DataFrame:
    join_keys = ["account_id", "fy"]
    account_features = snapshots.groupBy(join_keys).agg(
        F.count("*").alias("account_holdings"),
        *(
            F.sum(name).alias(f"account_{name}")
            for name in ("trades", "sales", "all_trades", "all_sales")
        ),
        F.max("last_trade").alias("account_last_trade"),
    )
    return join_salted(
        snapshots, account_features, detect_hot_keys(snapshots, join_keys)
    )


def _features() -> Column:
    count_cols = ["trades", "sales", "all_trades", "all_sales"]
    ages = [
        F.datediff(year_end("fy"), date_col)
        for date_col in ("first_trade", "last_trade", "account_last_trade")
    ]
    counts_per_holding = [
        F.col(f"account_{name}") / F.col("account_holdings") for name in count_cols
    ]
    sale_ratios = [
        F.col(f"{prefix}all_sales") / F.col(f"{prefix}all_trades")
        for prefix in ("", "account_")
    ]
    log_features = [
        F.log1p(feature)
        for feature in (*count_cols, "account_holdings", *counts_per_holding, *ages)
    ]
    return F.array(*log_features, *(age / 365 for age in ages), *sale_ratios).alias(
        "features"
    )
