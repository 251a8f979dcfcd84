"""Tests that compare the skew-resistant operators with naive reference implementations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lag,
    last,
    lead,
    lit,
    sort_array,
    spark_partition_id,
)

from recoup.operators.components import connected_components
from recoup.operators.joins import fits_broadcast, lookup_join, null_safe_join
from recoup.operators.latest import latest_per_key
from recoup.operators.order_statistics import exact_medians, values_at_ranks
from recoup.operators.ordered import (
    Lead,
    GroupSum,
    ForwardFill,
    OrderedGroups,
    Lag,
    RunningSum,
    cumulative_sums,
)
from recoup.operators.sampling import with_stratified_sample_flag
from recoup.operators.skew import HotKeys, apply_per_key
from tests.support import (
    assert_tables_equal,
    create_df_from_tuples,
    create_df_from_records,
    rows,
    settings,
)

NUM_ROWS = 3_000


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: key 0 and the null key each hold a third of the rows. Timestamps span a DST gap."""
    rng = random.Random(3)
    records = [
        {
            "key": rng.choice([0, None, rng.randrange(1, 400)]),
            "at": rng.choice(
                [
                    None,
                    *[
                        datetime(2025, 3, 9, 1, 30)
                        + timedelta(minutes=rng.randrange(150))
                    ]
                    * 30,
                ]
            ),
            "id": row_id,
            "value": (
                rng.choice([None, None, None, -1, 2, 7]) if row_id % 500 < 20 else None
            ),
        }
        for row_id in range(NUM_ROWS)
    ]
    return create_df_from_records(
        spark,
        {"key": "bigint", "at": "timestamp_ntz", "id": "bigint", "value": "bigint"},
        records,
    )


@pytest.fixture(scope="module")
def dimension(spark):
    return create_df_from_tuples(
        spark,
        {"key": "bigint", "name": "string"},
        [(key, str(key)) for key in [None, *range(99)]],
    )


def get_max_partition_size(df):
    return max(
        Counter(
            rows(df.select(spark_partition_id(), *df.columns).toArrow().select([0]))
        ).values()
    )


@pytest.mark.parametrize("bins_per_pass", [8, 16_384])
def test_values_at_ranks_are_exact(spark, bins_per_pass):
    rng = np.random.default_rng(0)
    columns = {
        "spread": rng.normal(size=2_001) * 10.0 ** rng.integers(-30, 30, 2_001),
        "crowded": 0.5 + rng.integers(0, 900, 2_001) * 2.0**-53,
        "extreme": rng.choice(
            [-math.inf, -0.0, 0.0, 5e-324, 1.7e308, math.inf, math.nan], 2_001
        ),
    }
    df = create_df_from_tuples(
        spark,
        dict.fromkeys(columns, "double"),
        list(zip(*columns.values(), strict=True)),
    )

    def get_ranks(count):
        return [1, count // 7, count // 2, count - 1, count]

    actual = values_at_ranks(df, list(columns), get_ranks, bins_per_pass)
    for name, values in columns.items():
        sorted_values = np.sort(values[~np.isnan(values)])
        assert actual[name] == [
            sorted_values[rank - 1] for rank in get_ranks(len(sorted_values))
        ]


def test_medians_interpolate_and_ignore_null_and_nan(spark):
    values = [
        (1.0, 9, None),
        (4.0, 1, None),
        (2.0, 5, None),
        (3.0, None, None),
        (math.nan, None, math.nan),
    ]
    df = create_df_from_tuples(
        spark, {"even": "double", "odd": "int", "no": "double"}, values
    )
    assert exact_medians(df, df.columns) == {"even": 2.5, "odd": 5.0, "no": None}


def test_hot_keys_are_detected(events):
    hot_df = events.filter(HotKeys.sampled_from(events, ["key"]).is_hot)
    assert rows(hot_df.select("key").distinct()) == [(None,), (0,)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_scans_match_window_functions(events, keys):
    scans = {
        "so_far": RunningSum("value"),
        "total": GroupSum("value"),
        "known": ForwardFill("value"),
        "before": Lag("id"),
        "after": Lead("id"),
    }
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected_columns = {
        "so_far": coalesce(F.sum("value").over(window), lit(0)),
        "total": F.sum("value").over(Window.partitionBy(*keys)),
        "known": last("value", ignorenulls=True).over(window),
        "before": lag("id").over(window),
        "after": lead("id").over(window),
    }
    groups = OrderedGroups.sampled_from(events, keys, ["at", "id"])
    assert groups.cut_count > 10
    assert_tables_equal(
        groups.scan(events, scans), events.withColumns(expected_columns)
    )


def test_hot_key_is_spread_across_partitions(spark, events):
    single_key_df = events.withColumn("key", lit(1))
    groups = OrderedGroups.sampled_from(single_key_df, ["key"], ["id"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = groups.per_group(
            single_key_df,
            lambda df, subgroups: subgroups.scan(df, {"number": RunningSum(lit(1))}),
        )
        assert get_max_partition_size(numbered_df) < NUM_ROWS / 3
        assert (
            get_max_partition_size(
                apply_per_key(single_key_df, ["key"], lambda df: df.distinct())
            )
            < NUM_ROWS / 3
        )


def test_cumulative_sums_merge_ties(events):
    aggregated_df = events.groupBy("key", "at").agg(F.sum("id").alias("id"))
    window = Window.partitionBy("key")
    expected_columns = {
        "id_so_far": F.sum("id").over(window.orderBy("at")),
        "id_total": F.sum("id").over(window),
    }
    assert_tables_equal(
        cumulative_sums(events, ["key"], ["at"], ["id"]),
        aggregated_df.withColumns(expected_columns),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_without_full_broadcast_matches_plain_join(
    no_broadcasts, events, dimension, how, null_safe
):
    assert not fits_broadcast(dimension)
    expected_df = (
        null_safe_join(events, dimension, ["key"], how)
        if null_safe
        else events.join(dimension, "key", how)
    )
    assert_tables_equal(
        lookup_join(events, dimension, ["key"], how, null_safe), expected_df
    )


def test_lookup_join_matches_hot_keys_when_dimension_key_type_is_narrower(
    no_broadcasts, events, dimension
):
    int_key_df = dimension.withColumn("key", col("key").cast("int"))
    assert_tables_equal(
        lookup_join(events, int_key_df, ["key"]), events.join(int_key_df, "key")
    )


def test_per_key_transform_matches_direct_transform(no_broadcasts, events, dimension):
    def transform(joined_df):
        return (
            joined_df.select("key", "name", "at")
            .distinct()
            .groupBy("key", "name")
            .count()
        )

    expected_df = transform(events.join(dimension, "key"))
    assert_tables_equal(
        apply_per_key(events, ["key"], transform, dimension), expected_df
    )
    assert_tables_equal(
        lookup_join(events, dimension, ["key"], then=transform), expected_df
    )


def test_latest_per_key_returns_entire_latest_row(spark):
    schema = {"key": "int", "at": "int", "value": "string"}
    records = [
        (1, None, "first"),
        (1, 2, None),
        (1, 1, "older"),
        (2, None, "only"),
        (None, 5, "no key"),
    ]
    df = create_df_from_records(
        spark, schema, [dict(zip(schema, record, strict=True)) for record in records]
    )
    assert rows(latest_per_key(df, ["key"], ["at"])) == [
        (None, 5, "no key"),
        (1, 2, None),
        (2, None, "only"),
    ]


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.5, 0.9, 1.0])
def test_sample_size_is_exact_per_stratum(events, fraction):
    flagged_rows = rows(
        with_stratified_sample_flag(events, "id", ["key"], fraction, "test", 1).select(
            "key", "picked"
        )
    )
    stratum_sizes = Counter(key for key, _ in flagged_rows)
    sample_sizes = Counter(key for key, is_sampled in flagged_rows if is_sampled)
    assert stratum_sizes.total() == NUM_ROWS
    assert all(
        sample_sizes[key] == math.floor(size * fraction)
        for key, size in stratum_sizes.items()
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, events):
    def sample_ids(df, seed):
        return rows(
            with_stratified_sample_flag(df, "id", ["key"], 0.5, "test", seed)
            .filter("picked")
            .select("id")
        )

    baseline_ids = sample_ids(events, 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            sample_ids(events.repartition(5).sortWithinPartitions(desc("id")), 1)
            == baseline_ids
        )
    assert len(set(sample_ids(events, 2)) & set(baseline_ids)) == pytest.approx(
        len(baseline_ids) / 2, rel=0.15
    )


@pytest.mark.parametrize("fraction", [-0.1, 1.1, math.nan])
def test_invalid_sample_fraction_raises(events, fraction):
    with pytest.raises(ValueError, match="from 0 to 1"):
        with_stratified_sample_flag(events, "id", ["key"], fraction, "test", 1)


@pytest.mark.parametrize("merge_small_partitions", ["true", "false"])
def test_connected_components_of_chains_stars_and_pairs(spark, merge_small_partitions):
    chain = random.Random(5).sample(range(-200, 200), 400)
    star = range(1_000, 1_200)
    pairs = [(n, n + 1) for n in range(2_000, 2_040, 2)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1_100, n) for n in star),
        *pairs,
        *pairs,
    ]
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": merge_small_partitions}
    ):
        labels_df = connected_components(
            create_df_from_tuples(spark, {"a": "bigint", "b": "bigint"}, edges)
        )
    members_df = labels_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(nodes for _, nodes in rows(members_df)) == sorted(
        map(sorted, [chain, star, *pairs])
    )
