"""Tests that skew handling repartitions hot keys without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lotledger.operators import ordered, skew
from lotledger.operators.accounts import connected_components
from tests.support.tables import to_multiset, rows, settings


@pytest.fixture
def lopsided(spark):
    """Provide 40,000 skewed rows: half with key 0, a sixth with key 1, and the rest spread over many keys."""
    with settings(spark, {skew.ROWS_PER_TASK_SETTING: "1000"}):
        yield spark.range(40_000, numPartitions=5).selectExpr(
            "id",
            "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN 1 ELSE 2 + id % 997 END AS key",
            "string(id % 3) AS label",
            "id % 13 - 6 AS amount",
            "if(id % 3001 = 0, id, NULL) AS rare",
        )


def order():
    return ["label", -F.col("id")]


def reference_window():
    return Window.partitionBy("key").orderBy(*order())


def test_detects_only_large_groups_as_hot_keys(lopsided):
    assert rows(skew.detect_hot_keys(lopsided, ["key"]).hot, "key") == [(0,), (1,)]
    assert skew.detect_hot_keys(lopsided, ["id"]).hot is None


def test_detects_hot_keys_in_highly_compressed_input(spark, tmp_path):
    spark.range(5_000_000).selectExpr("1 AS key").write.parquet(str(tmp_path / "alike"))
    assert rows(
        skew.detect_hot_keys(spark.read.parquet(str(tmp_path / "alike")), ["key"]).hot,
        "key",
    ) == [(1,)]


def test_splits_all_hot_keys_when_broadcast_limit_is_exceeded(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    hot_keys = skew.detect_hot_keys(lopsided, ["key"])
    assert (rows(hot_keys.hot, "key"), rows(hot_keys.hottest.hot, "key")) == (
        [(0,), (1,)],
        [(0,)],
    )
    hot_df, cold_df = hot_keys.split(lopsided)
    assert (hot_df.count(), cold_df.filter("key < 2").count()) == (
        lopsided.filter("key < 2").count(),
        0,
    )
    lookup_df = spark.range(600).selectExpr("id % 300 AS key", "id AS found")
    assert to_multiset(
        skew.join_salted(lopsided, lookup_df, hot_keys, "left")
    ) == to_multiset(lopsided.join(lookup_df, "key", "left"))


def test_blocks_are_bounded_and_contiguous(lopsided):
    blocks_df = ordered.partition_into_blocks(lopsided, ["key"], order())
    assert (
        blocks_df.groupBy(ordered.BLOCK_COLUMN).count().agg(F.max("count")).first()[0]
        <= 1000
    )
    is_out_of_order = F.col(ordered.BLOCK_COLUMN) < F.lag(ordered.BLOCK_COLUMN).over(
        reference_window()
    )
    assert (
        blocks_df.select(is_out_of_order.alias("steps_back"))
        .filter("steps_back")
        .isEmpty()
    )


def test_forward_fill_crosses_all_null_blocks(lopsided):
    filled_df = ordered.forward_fill(
        ordered.partition_into_blocks(lopsided, ["key"], order()),
        ["key"],
        order(),
        "rare",
    )
    assert to_multiset(filled_df, "id", "rare") == to_multiset(
        lopsided.select("id", F.last("rare", True).over(reference_window()))
    )


def test_running_sums_cross_block_boundaries(lopsided):
    hot_keys = skew.detect_hot_keys(lopsided, ["key"])
    actual_df = ordered.with_running_sums(
        lopsided, hot_keys, order(), place=F.lit(1), total="amount"
    )
    expected_df = lopsided.select(
        "*",
        F.row_number().over(reference_window()),
        F.sum("amount").over(reference_window()),
    )
    assert to_multiset(actual_df, *lopsided.columns, "place", "total") == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("size", [0, 1, 7, 8, 1000])
def test_bisect_index_counts_elements_at_or_below_value(spark, size):
    values_df = spark.range(-1, 2 * size + 1).withColumn(
        "evens", F.expr(f"slice(sequence(0L, 5000, 2), 1, {size})")
    )
    indexed_df = ordered.with_bisect_index(
        values_df, "place", F.col("id"), "evens", size
    )
    assert rows(indexed_df, "id", "place") == [
        (value, min(value // 2 + 1, size)) for value in range(-1, 2 * size + 1)
    ]


def test_lag_and_lead_cross_block_boundaries(lopsided):
    actual_df = ordered.with_lag_and_lead(
        lopsided, skew.detect_hot_keys(lopsided, ["key"]), order(), "id"
    )
    expected_df = lopsided.select(
        "id",
        F.lag("id").over(reference_window()),
        F.lead("id").over(reference_window()),
    )
    assert to_multiset(actual_df, "id", "previous_id", "next_id") == to_multiset(
        expected_df
    )


def test_surrogate_ids_are_consecutive_across_partitions(spark):
    existing_df = spark.range(41, 43).toDF("number")
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
    ):
        numbered_df = ordered.with_surrogate_ids(
            spark.range(500).repartition(3), [-F.col("id")], "number", existing_df
        )
        assert len(numbered_df.inputFiles()) == 7
        assert rows(numbered_df) == [(value, 542 - value) for value in range(500)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, lopsided, how):
    lookup_df = spark.range(600).selectExpr("id % 300 * 2 AS key", "id AS found")
    salted_df = skew.join_salted(
        lopsided, lookup_df, skew.detect_hot_keys(lopsided, ["key"]), how
    )
    assert to_multiset(salted_df) == to_multiset(lopsided.join(lookup_df, "key", how))


def test_lookup_join_balances_partitions_when_too_large_to_broadcast(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(
        spark, no_broadcast_or_aqe_conf | {"spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = skew.join_lookup(lopsided, spark.range(1000).toDF("key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        len(partition_sizes) == 16
        and sum(partition_sizes) == 40_000
        and max(partition_sizes) < 8_000
    )


def test_connected_components_handles_long_chain_and_large_star(spark, lopsided):
    chain_edges_df = spark.range(1008).selectExpr(
        "id * 501 % 1009 AS node", "(id + 1) * 501 % 1009 AS other"
    )
    star_edges_df = spark.range(2000, 7000).selectExpr("id AS node", "7000 AS other")
    expected = [(node, 0) for node in range(1, 1009)] + [
        (node, 2000) for node in range(2001, 7001)
    ]
    assert rows(connected_components(chain_edges_df.union(star_edges_df))) == expected
