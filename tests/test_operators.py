"""Tests that skew-safe operators match their naive equivalents and balance hot keys across tasks."""

from collections import defaultdict
from itertools import combinations
from random import Random
from statistics import median
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, last, least, lit

from ledgermill.operators import joins, similarity
from ledgermill.operators.gaps import find_gaps
from ledgermill.operators.joins import as_of_join, fan_out_join, lookup
from ledgermill.operators.ranking import exact_median, top_per_group
from ledgermill.operators.running import Rows, greatest, nearest, running, total
from ledgermill.operators.similarity import find_similar_sets
from ledgermill.session import ROWS_PER_TASK
from tests.support import assert_rows, final_plan, make_dataframe, session_settings

pytestmark = pytest.mark.usefixtures("tiny_tasks")

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def largest_task_share(df):
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], ["key", "half"], []])
def test_running_aggregates_match_native_window_functions(spark, keys):
    rng = Random(1)
    df = make_dataframe(
        spark,
        "key string, half boolean, step double, n int, value long",
        [
            (
                rng.choice(["hot"] * 6 + [None, None, "", "a", f"cold{n}"]),
                n % 2 == 0,
                rng.choice([None, -0.1, 0.3, 1e300]),
                n,
                rng.choice([None] * 12 + [rng.randrange(-50, 50)]),
            )
            for n in range(600)
        ],
    )
    value_col = col("value")
    order_cols = ["step", "n"]
    base_window = Window.partitionBy(*keys).orderBy(*order_cols)
    windows = {
        Rows.SO_FAR: base_window.rowsBetween(Window.unboundedPreceding, 0),
        Rows.BEFORE: base_window.rowsBetween(Window.unboundedPreceding, -1),
        Rows.AFTER: base_window.rowsBetween(1, Window.unboundedFollowing),
    }
    measures, expected_cols = {}, {}
    for frame, window in windows.items():
        nearest_non_null = (first if frame is Rows.AFTER else last)(
            value_col, ignorenulls=True
        )
        equivalents = {
            total: F.sum(value_col),
            greatest: F.max(value_col),
            nearest: nearest_non_null,
        }
        for measure, aggregate in equivalents.items():
            name = f"{measure.__name__}_{frame.name}"
            measures[name], expected_cols[name] = measure(
                value_col, frame
            ), aggregate.over(window)
    assert_rows(
        running(df, keys, order_cols, **measures), df.withColumns(expected_cols)
    )


def test_running_total_distributes_hot_key_across_tasks(spark):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    with session_settings(spark, NO_COALESCING):
        numbered_df = running(df, ["key"], ["id"], number=total(lit(1)))
        assert largest_task_share(numbered_df) < 0.3
    assert numbered_df.filter(col("number") != col("id") + 1).isEmpty()


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join(spark, forward, strict):
    rng = Random(2)
    left_rows = [(rng.choice("aaabc"), rng.randrange(30)) for _ in range(150)]
    right_rows = {(rng.choice("abd"), rng.randrange(30)) for _ in range(25)}

    def get_min_distance(key, time):
        distances = [
            t - time if forward else time - t for k, t in right_rows if k == key
        ]
        return min((d for d in distances if d >= strict), default=None)

    joined_df = as_of_join(
        *(
            make_dataframe(spark, "key string, t int", rows)
            for rows in (left_rows, right_rows)
        ),
        ["key"],
        "t",
        forward=forward,
        strict=strict,
    )
    distances_df = joined_df.select("key", "t", F.abs(col("match.t") - col("t")))
    assert_rows(distances_df, [(*row, get_min_distance(*row)) for row in left_rows])


def test_find_gaps_with_adjacent_nested_and_duplicate_intervals(spark):
    intervals = [(0, 10), (2, 3), (2, 3), (10, 12), (15, 16), (10**12, 10**12 + 1)]
    points = [-1, 5, 10, 12, 12, 14, 15, 10**12 + 1]
    gaps_df = find_gaps(
        make_dataframe(spark, "start long, stop long", intervals),
        make_dataframe(spark, "at long", zip(points)),
    )
    assert_rows(gaps_df, [(12, 15, 3), (16, 10**12, 0)])


def test_exact_median(spark):
    rng = Random(3)
    groups = {
        size: [float(rng.randrange(6)) for _ in range(size)] for size in range(1, 25)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        make_dataframe(spark, "key int, x double", [*rows, (0, None)]), ["key"], "x"
    )
    assert_rows(medians_df, [(key, median(values)) for key, values in groups.items()])


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 2)
    top_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    assert "row_number(), 2, Partial" in final_plan(top_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_native_joins(spark, how):
    counts_by_key = {
        1: (40, 3, 2),
        2: (2, 30, 0),
        3: (1, 2, 50),
        4: (5, 0, 5),
        5: (1, 1, 1),
    }
    counts_by_key[None] = (9, 9, 9)
    first_df, second_df, third_df = (
        make_dataframe(
            spark,
            f"key int, {name} int",
            [
                (key, n // 2)
                for key, counts in counts_by_key.items()
                for n in range(counts[side])
            ],
        )
        for side, name in enumerate("abc")
    )
    expected_df = first_df.join(second_df, "key").join(third_df, "key", how)
    assert_rows(
        fan_out_join(first_df, "key", (second_df, "inner"), (third_df, how)),
        expected_df,
    )


def test_fan_out_join_distributes_identical_rows_across_tasks(spark):
    left_df = spark.range(0, 600, 1, 1).select(lit(7).alias("key"))
    right_df = spark.range(20).withColumn("key", lit(7))
    left_df, right_df = (
        make_dataframe(spark, df.schema, df.collect()) for df in (left_df, right_df)
    )
    assert largest_task_share(fan_out_join(left_df, "key", (right_df, "inner"))) < 0.3


def test_fan_out_join_salts_only_hot_keys(spark):
    key_counts = {"heavy": 40, "light": 1}
    df = make_dataframe(
        spark,
        "key string",
        [(key,) for key, count in key_counts.items() for _ in range(count)],
    )
    with patch.object(joins, "_in_lanes", side_effect=joins._in_lanes) as salt_spy:
        assert fan_out_join(df, "key", (df, "inner")).count() == 40 * 40 + 1
    for call in salt_spy.call_args_list:
        assert_rows(call.args[0].distinct(), [("heavy",)])


def test_joins_match_int_and_long_keys(spark):
    long_key_df = spark.range(30).withColumn("key", col("id") % 2)
    int_key_df = make_dataframe(
        spark, "key int, name string", [(0, "even"), (1, "odd")]
    )
    assert_rows(
        lookup(long_key_df, int_key_df, "key"), long_key_df.join(int_key_df, "key")
    )
    assert_rows(
        fan_out_join(long_key_df, "key", (int_key_df, "inner")),
        long_key_df.join(int_key_df, "key"),
    )


def test_lookup_allows_aqe_skew_join_optimization(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn("key", least("id", lit(30_000)))
    summary_df = spark.range(40_000).groupBy((col("id") + 1).alias("key")).count()
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    with session_settings(spark, skew_settings):
        for join_fn, expect_skew_join in (
            (type(skewed_df).join, False),
            (lookup, True),
        ):
            totals_df = (
                join_fn(skewed_df, summary_df, "key", "left")
                .groupBy("key")
                .sum("id", "count")
            )
            assert ("skew=true" in final_plan(totals_df)) == expect_skew_join


@pytest.mark.parametrize("threshold", [0.2, 0.3, 0.5, 1.0])
def test_find_similar_sets_matches_brute_force(spark, threshold):
    rng, sets = Random(4), defaultdict(set)
    for set_id in range(70):
        start = rng.randrange(0, 60, 10)
        sets[set_id] = {-1, *rng.sample(range(start, start + 30), rng.randint(1, 28))}
    sets[70] = sets[3]
    rows = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ] * 2
    expected = [
        (a, b, jaccard, len(sets[a]), len(sets[b]))
        for a, b in combinations(
            [set_id for set_id in sets if len(sets[set_id]) >= 4], 2
        )
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert expected
    assert_rows(
        find_similar_sets(
            make_dataframe(spark, "set int, member int", rows), threshold, 4
        ),
        expected,
    )


def find_pairs_with_join_count(spark, sets, **options):
    """Return the pairs of similar sets and the number of rows produced by the candidate joins."""
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    joined_dfs = []

    def record_join(*args):
        joined_dfs.append(fan_out_join(*args))
        return joined_dfs[-1]

    with session_settings(spark, {ROWS_PER_TASK: 50_000}):
        with patch.object(similarity, "fan_out_join", record_join):
            pairs_df = find_similar_sets(
                make_dataframe(spark, "set int, member int", rows), 0.3, **options
            )
        return {row[:2] for row in pairs_df.collect()}, sum(
            df.count() for df in joined_dfs
        )


def test_members_common_to_all_sets_generate_no_candidate_pairs(spark):
    sets = [
        [*range(-10, 0), *range(15 * set_id, 15 * set_id + 15)]
        for set_id in range(4_000)
    ]
    pairs, joined_row_count = find_pairs_with_join_count(spark, [*sets, sets[0]])
    assert pairs == {(0, 4_000)} and joined_row_count < len(sets)


def test_sets_with_frequent_prefix_members_are_matched_by_lsh_banding(spark):
    rng = Random(6)
    sets = [rng.sample(range(400), 20) for _ in range(1_500)]
    sets += [[*members[:10], *rng.sample(range(400), 10)] for members in sets[:100]]
    pairs, joined_row_count = find_pairs_with_join_count(spark, sets, crowd=10)
    assert len(pairs & {(set_id, 1_500 + set_id) for set_id in range(100)}) >= 97
    assert joined_row_count < len(sets) ** 2 / 5
