"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "_results",
    "_fields",
    "_number",
    "id",
    "row",
    "node",
    "label",
    "rank",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 34 !!",
    "été naïve 漢字 🙂",
    "nul\0inside \0\0",
]


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return spark.createDataFrame(
        spark.createDataFrame(list(rows), schema).toArrow()
    ).repartition(3)


def with_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with temporary columns and the given output columns."""
    return df.withColumns(
        dict.fromkeys((*COLLIDING_COLUMNS, *output_cols), F.lit("extra"))
    )


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"extra"}


def generate_text(
    seed: int,
    num_words: int,
    alphabet: str = "abcdefghilmnoprstu",
    vocabulary: int = 5000,
) -> str:
    """Generate random text from a vocabulary determined by ``alphabet``, independent of ``seed``."""
    rng = random.Random(seed)
    word_rngs = (
        random.Random(f"{alphabet}{rng.randrange(vocabulary)}")
        for _ in range(num_words)
    )
    return " ".join(
        "".join(word_rng.choices(alphabet, k=word_rng.randint(2, 11)))
        for word_rng in word_rngs
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def min_reachable_ids(ids: Sequence, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
