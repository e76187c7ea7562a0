"""Handle data skew with hot key detection and salted joins.

One account, security or file may hold a large share of all rows. Aggregations tolerate this because they partially
aggregate before the shuffle. Joins, windows and lot matching do not, so they first call :func:`detect_hot_keys`
and distribute the hot keys across several tasks. Which keys count as hot affects only performance, never results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.storage import materialise

ROWS_PER_TASK_SETTING = "spark.lotledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Salt buckets (parts) are hash-partitioned across tasks, so keep them well below the task size to balance the load.
PARTS_PER_TASK = 8
MIN_ROWS_PER_PART = 4

# A row count estimated from this many sampled rows has a relative error of about 1/8.
SAMPLED_ROWS = 64
SAMPLE_SEED = 7

MAX_BROADCAST_KEYS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

PARTS = "_parts"
SALT = "_salt"


@dataclass(frozen=True)
class Groups:
    """Skew statistics for a table grouped by ``keys``.

    Attributes:
        keys: The grouping columns.
        hot: Every key value that needs several tasks, with its salt bucket count; None if there are none.
        hottest: The largest hot keys, set if there are too many to broadcast. Used to salt the join with ``hot``.
        measured: The table that was sampled, which is therefore assumed cheap to scan.
    """

    keys: list[str]
    hot: DataFrame | None = None
    hottest: "Groups | None" = None
    measured: DataFrame | None = None

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket count as ``PARTS``, which is null unless the row's key is hot."""
        if self.hottest is None:
            return df.join(F.broadcast(self.hot), self.keys, "left")
        joined_df = join_salted(
            df, self.hot.withColumnRenamed(PARTS, "_found"), self.hottest, "left"
        )
        return joined_df.withColumnRenamed("_found", PARTS)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into hot-key rows, materialised for reuse, and the rest. Derived input is computed only once."""
        tagged_df = self.with_parts(df)
        if df is not self.measured or self.hottest:
            tagged_df = materialise(tagged_df)
        return materialise(
            tagged_df.filter(F.isnotnull(PARTS)).drop(PARTS)
        ), tagged_df.filter(F.isnull(PARTS)).drop(PARTS)


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count threshold above which a key is distributed across several tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Groups:
    """Detect the hot keys in ``df`` by sampling its key columns.

    This triggers a Spark job, so pass a table that is cheap to scan. The result can be reused for derived tables
    with similar group sizes.
    """
    spark, keys = df.sparkSession, list(keys)
    threshold = rows_per_task(spark)
    fraction = min(1.0, SAMPLED_ROWS / threshold)
    bucket_size = max(MIN_ROWS_PER_PART, threshold // PARTS_PER_TASK)
    key_counts = (
        df.select(keys)
        .sample(fraction, SAMPLE_SEED)
        .groupBy(keys)
        .agg((F.count("*") / fraction).alias("_rows"))
    )
    hot_keys = key_counts.filter(F.col("_rows") > threshold).select(
        *keys, F.ceil(F.col("_rows") / bucket_size).alias(PARTS)
    )
    top_keys = hot_keys.orderBy(F.desc(PARTS)).limit(MAX_BROADCAST_KEYS).toArrow()
    if not top_keys.num_rows:
        return Groups(keys)
    top_groups = Groups(keys, spark.createDataFrame(top_keys), measured=df)
    return (
        top_groups
        if top_keys.num_rows < MAX_BROADCAST_KEYS
        else Groups(keys, materialise(hot_keys), top_groups, df)
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    groups: Groups,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per value of ``groups.keys``, using an inner join or any left join.

    Hot-key rows are salted with a hash of their content, so the salt is deterministic across task retries. The
    matching lookup rows are replicated for each salt bucket.
    """
    join_keys = [*groups.keys, *also_on]
    if groups.hot is None:
        return df.join(lookup_df, join_keys, how)
    num_buckets = F.coalesce(PARTS, F.lit(1))
    hash_cols = [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
    salted_df = groups.with_parts(df).withColumn(
        SALT, F.pmod(F.xxhash64(*hash_cols), num_buckets)
    )
    replicated_df = groups.with_parts(lookup_df).withColumn(
        SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop(PARTS)
        .join(replicated_df.drop(PARTS), [*join_keys, SALT], how)
        .drop(SALT)
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that is usually small, such as one with a row per security.

    The lookup is materialised and its size estimated first. Uses a broadcast join if it fits, or a salted join if not.
    """
    lookup_df = materialise(lookup_df)
    if _estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_salted(df, lookup_df, detect_hot_keys(df, keys), how)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size as a fixed width per value plus the length of string, binary and nested values."""
    row_size = F.lit(24 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            row_size += F.zeroifnull(
                F.octet_length(F.to_json(name) if "<" in dtype else name)
            )
    return df.agg(F.sum(row_size)).first()[0] or 0
