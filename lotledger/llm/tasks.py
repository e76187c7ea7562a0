"""What the operators share in handing work to executors: text columns, blocks, row keys and task counts."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.llm.kernels.arrays import lengths_to_offsets, run_offsets, whole
from lotledger.operators.skew import join_lookup

# Tasks work through texts in blocks of about this size. Their memory is a multiple of one block or one longer text.
BLOCK_BYTES = 1 << 20

# Work is spread over idle cores down to this fraction of a full task.
SMALLEST_TASK = 1 / 16


def text_bytes(text_col: str) -> Column:
    """A text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def row_key(id_col: str, text_col: str) -> Column:
    """128 bits that tell documents apart by id and text together, so that ids may be null or repeated."""
    prefix = F.concat_ws("", F.col(id_col).cast("string"), F.lit("\0")).cast("binary")
    return F.unhex(
        F.substring(F.sha2(F.concat(prefix, text_bytes(text_col)), 256), 1, 32)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that ``rows`` does not have."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    holder = unique_column_name(rows, "_fields")
    rows = rows.withColumn(holder, struct)
    return rows.withColumns(
        {name: F.col(holder)[name] for name in rows.schema[holder].dataType.names}
    ).drop(holder)


def join_results(
    rows: DataFrame, key: Column, results: DataFrame, *, hot_keys: bool = False
) -> DataFrame:
    """Add to each row the other columns of the one row of ``results`` that has its ``key``; nulls if none has.

    ``hot_keys`` says that many rows may share a key. The results are then broadcast if small, and salted if not.
    """
    key_name = unique_column_name(rows, "_key")
    holder = unique_column_name(rows, "_results")
    packed = results.select(
        F.col("key").alias(key_name),
        F.struct(*results.drop("key").columns).alias(holder),
    )
    keyed = rows.withColumn(key_name, key)
    joined = (
        join_lookup(keyed, packed, [key_name], "left")
        if hot_keys
        else keyed.join(packed, key_name, "left")
    )
    return with_fields(joined, F.col(holder)).drop(key_name, holder)


def release_memory() -> None:
    """Give freed memory back. A worker outlives its tasks, and neither Arrow nor numpy reuses what the other freed."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Cut a binary column into blocks of whole texts, and make room for working on them."""
    release_memory()
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = run_offsets(starts // block_bytes).tolist()
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a task's batches into blocks by the size of their ``text`` column."""
    for batch in batches:
        for rows in block_slices(batch["text"], block_bytes):
            yield batch[rows]


def blockwise_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """An Arrow UDF whose first argument is :func:`text_bytes`, and that sees one block at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        columns = [whole(column) for column in columns]
        return pa.concat_arrays(
            [
                function(*(column[rows] for column in columns))
                for rows in block_slices(columns[0])
            ]
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type)


def struct_array(**fields) -> pa.StructArray:
    """An Arrow struct column with the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def iter_row_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[list[dict]]:
    """The groups of a task's rows, which are sorted by ``keys``. Cheaper than ``applyInArrow`` if groups are tiny."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(group) for _, group in groupby(rows, itemgetter(*keys)))


def shuffle_partitions(spark: SparkSession) -> int:
    """The parallelism that the session asks of a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, amount: float, per_task: float) -> int:
    """Enough tasks to give none more than ``per_task`` of an amount, and more while cores would stay idle."""
    needed = amount / per_task
    return max(
        1,
        math.ceil(needed),
        min(shuffle_partitions(spark), math.ceil(needed / SMALLEST_TASK)),
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code. A Python worker loads it once and keeps it between tasks."""

    class WithCode:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(WithCode())
