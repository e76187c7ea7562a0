"""Prepare training data for MLlib."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

EXAMPLES_PER_PARTITION = 25_000
MAX_PARTITIONS = 8_192


def repartition_deterministically(
    examples: DataFrame, num_rows: int, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition and sort examples so their layout depends only on their keys and ``num_rows``.

    MLlib's random seeding and summation order depend on partitioning, so the fitted model would otherwise vary with
    the input file splits.
    """
    num_partitions = min(math.ceil(num_rows / EXAMPLES_PER_PARTITION), MAX_PARTITIONS)
    return examples.repartition(num_partitions, *key_cols).sortWithinPartitions(
        *key_cols
    )
