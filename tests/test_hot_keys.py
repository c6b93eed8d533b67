"""Tests that skew-aware operators match their standard equivalents and balance partitions."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from duebook.operators import reports, skew, star
from duebook.operators.components import connected_components
from duebook.operators.ordered import OrderedGroups, first_per_key
from tests.helpers import frame, rows, session_settings, sort_rows, staged


@pytest.fixture
def fixed_partitions(spark):
    """Use 16 shuffle partitions and 500-row slices, with AQE and auto-broadcast disabled."""
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        skew.SLICE_ROWS_SETTING: 500,
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark, hot_key, num_partitions=40):
    key = F.when(F.rand(1) < 0.5, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(40_000, numPartitions=num_partitions).withColumn("key", key)


def largest_task_share(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join(spark, any_size, how):
    keys = ["hot"] * 30 + [None] * 10 + ["hot but unknown"] * 10 + ["cold", "unknown"]
    fact_df = frame(spark, "key string, amount long", [(key, 5) for key in keys])
    labels = zip(["hot", "hot", "cold", None, "idle"], "abcde")
    lookup_df = frame(spark, "key string, label string", labels)
    assert rows(skew.join_lookup(fact_df, lookup_df, "key", how)) == rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_join_lookup_on_composite_key_matches_standard_join(spark, any_size):
    keys = [("hot", 1)] * 30 + [("hot", None)] * 10 + [("hot", 2), ("cold", 1)]
    fact_df = frame(spark, "key string, day long", keys)
    labels = [("hot", 1, "a"), ("hot", None, "b"), ("cold", 1, "c")]
    lookup_df = frame(spark, "key string, day long, label string", labels)
    join_keys = ["key", "day"]
    assert rows(skew.join_lookup(fact_df, lookup_df, join_keys)) == rows(
        fact_df.join(lookup_df, join_keys, "left")
    )


def test_join_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        skew.join_lookup(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize(
    "hot_key, partitions, columns",
    [(7, 40, "*"), (None, 40, "*"), (7, 1, "*"), (7, 40, "key")],
    ids=["hot key", "null key", "in one partition", "identical rows"],
)
def test_join_lookup_distributes_hot_key(
    spark, fixed_partitions, hot_key, partitions, columns
):
    fact_df = make_skewed_df(spark, hot_key, partitions).select(columns)
    lookup_df = spark.range(40_000).toDF("key")
    assert largest_task_share(fact_df.join(lookup_df, "key", "left")) > 0.5
    assert largest_task_share(skew.join_lookup(fact_df, lookup_df, "key")) < 0.15


@pytest.mark.parametrize("keys", [["key"], []], ids=["hot group", "one group"])
def test_ordered_groups_distribute_large_group_across_partitions(
    spark, fixed_partitions, keys
):
    groups = OrderedGroups.of(make_skewed_df(spark, 7), keys, ["id"])
    numbered_groups = groups.with_next("id").with_running_totals(place=F.lit(1))
    assert largest_task_share(numbered_groups.rows()) < 0.15


def test_high_priority_sort_distributes_duplicate_rows_across_partitions(
    spark, fixed_partitions
):
    high_priority_df = staged(
        spark, {"payment_status": "Overdue", "policy_status": "Lapsed"}
    )
    row = star.payment_mart(star.StarSchema.from_staging(high_priority_df)).first()
    literal_cols = (F.lit(value).alias(name) for name, value in row.asDict().items())
    duplicates_df = spark.range(40_000, numPartitions=40).select(*literal_cols)
    assert largest_task_share(reports.high_priority_transactions(duplicates_df)) < 0.15


def test_slice_sample_size_is_bounded_for_large_tables(spark, as_if_large):
    sample_df, _ = skew.bounded_slice_sample(spark.range(20_000_000))
    assert sample_df.count() < 1.1 * skew.MAX_SLICES * skew.SAMPLE_ROWS_PER_SLICE


def test_find_hot_keys_limits_result_to_most_frequent_keys(spark, as_if_large):
    key = F.least(F.floor(F.col("id") / 3), F.lit(2 * skew.MAX_SLICES)).alias("key")
    hot_keys = rows(
        skew.find_hot_keys(spark.range(9 * skew.MAX_SLICES).select(key), ["key"])
    )
    assert len(hot_keys) == skew.MAX_SLICES
    assert hot_keys[-1] == ((2 * skew.MAX_SLICES,), skew.MAX_SLICES)


@pytest.mark.parametrize("slice_rows", [1, 3, 50, 1000])
def test_ordered_groups_match_sequential_reference(spark, as_if_large, slice_rows):
    rng = random.Random(slice_rows)
    random_runs = (
        [rng.choice(["a", "b", None])] * rng.randint(1, 12) for _ in range(60)
    )
    values = [value for run in random_runs for value in run]
    records = [
        (
            rng.choice(["hot", "hot", "hot", None, "warm", f"cold{position}"]),
            position,
            value,
        )
        for position, value in enumerate(values)
    ]

    expected = []
    for _, group_rows in groupby(sort_rows(records), key=lambda record: record[0]):
        group = list(group_rows)
        runs = groupby(value for *_, value in group)
        run_ids = [run_id for run_id, (_, run) in enumerate(runs, start=1) for _ in run]
        next_positions = [position for _, position, _ in group[1:]] + [None]
        totals = accumulate(position for _, position, _ in group)
        expected += [
            (*record, *derived)
            for record, *derived in zip(group, next_positions, totals, run_ids)
        ]

    rng.shuffle(records)
    df = frame(spark, "key string, place long, value string", records)
    with session_settings(spark, {skew.SLICE_ROWS_SETTING: slice_rows}):
        groups = OrderedGroups.of(df, ["key"], ["place"])
    result = (
        groups.with_next("place")
        .with_running_totals(total=F.col("place"))
        .with_runs("value")
    )
    assert rows(result.rows(), *df.columns, "next_place", "total", "run") == expected


def test_first_per_key_treats_null_as_a_key(spark):
    df = frame(
        spark, "key string, place long", [("a", 2), (None, 4), ("a", 1), (None, 3)]
    )
    assert rows(first_per_key(df, ["key"], ["place"])) == [("a", 1), (None, 3)]


def test_connected_components_handles_path_star_and_cycle_graphs(spark, any_size):
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((200, leaf) for leaf in range(201, 260)),
        *[(300, 301), (301, 302), (302, 300), (301, 300)],
        (400, 400),
    ]
    result = rows(
        connected_components(frame(spark, "a long, b long", edges)), "component", "node"
    )
    by_component = groupby(result, key=lambda row: row[0])
    components = [[node for _, node in group_rows] for _, group_rows in by_component]
    assert components == [
        list(range(100)),
        list(range(200, 260)),
        [300, 301, 302],
        [400],
    ]
