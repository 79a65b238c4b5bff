"""Tests comparing the generic operators with brute-force results on skewed keys, long graph chains and ties."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tallylake.operators.clustering import cluster_item_sets
from tallylake.operators.components import connected_components
from tallylake.operators.cover import greedy_cover
from tallylake.operators.frequencies import count_by, with_group_total
from tallylake.operators.itemsets import frequent_itemsets
from tallylake.operators.joins import salted_join
from tallylake.operators.recode import recode
from tallylake.operators.sampling import stratified_sample
from tallylake.operators.sessions import sessionize
from tallylake.operators.sketches import distinct_cube, heavy_hitters
from tests.support import (
    get_executed_plan,
    make_df,
    compute_greedy_cover,
    rows_of,
    settings,
)

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SETS_SCHEMA = "items array<string>, total bigint"


def random_sets(seed, count, items, max_size):
    rng = random.Random(seed)
    return {
        tuple(sorted(rng.sample(items, rng.randint(1, max_size)))): rng.randint(1, 4)
        for _ in range(count)
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(0, 600, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id % 2 AS n"
    )
    labels = [(7, "hot"), (7, "twice"), (4, "cold"), (-1, "no"), (None, "null")]
    lookup_df = make_df(spark, "key bigint, label string", labels)
    joined_df = salted_join(
        df, lookup_df, ["key"], how, key_sizes=count_by(df, "key"), hot_rows=50
    )
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))


def test_salted_join_matches_hot_keys_across_int_and_bigint(spark):
    df = spark.range(0, 600, 1, 6).selectExpr("7L AS key")
    lookup_df = make_df(spark, "key int", [(7,)])
    assert (
        salted_join(
            df, lookup_df, ["key"], "semi", key_sizes=count_by(df, "key"), hot_rows=50
        ).count()
        == 600
    )


def test_salted_join_detects_skew_and_spreads_duplicates_across_partitions(spark):
    df = spark.range(0, 240_000, 1, 16).selectExpr("if(id % 3 = 0, -1, id) AS key")
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = salted_join(df, spark.range(-1, 0).toDF("key"), ["key"], "semi")
        partition_sizes = [
            total
            for _, total in count_by(
                joined_df.withColumn("task", F.spark_partition_id()), "task"
            ).collect()
        ]
    assert sum(partition_sizes) == 80_000
    assert max(partition_sizes) <= 40_000


def test_with_group_total_uses_aqe_skew_join_for_skewed_group(spark):
    counts_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 10 < 9, -1, id) AS g", "xxhash64(id) AS v", "1 AS total"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **skew_conf}):
        assert "skew=true" in get_executed_plan(
            with_group_total(counts_df, ["g"], "base")
        )


@pytest.mark.parametrize("batch_edges", [3, 100, 10_000])
def test_connected_components_handles_chains_hubs_self_loops_and_nulls(
    spark, batch_edges
):
    groups = [
        [f"chain{n:04d}" for n in range(400)],
        ["hub", *(f"spoke{n}" for n in range(500))],
        ["", "x", "y"],
    ]
    edges = [
        *pairwise(groups[0]),
        *((spoke, "hub") for spoke in groups[1]),
        *combinations(groups[2], 2),
    ]
    edges += [("y", "x"), ("alone", "alone"), ("x", None), (None, "chain0001")]
    labels_df = connected_components(
        make_df(spark, "a string, b string", edges), batch_edges
    )
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, groups)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_recode_replaces_only_mapped_values_per_column(spark, broadcast_bytes):
    rows = [
        ("1", "a", "a", "a"),
        ("1", "a", "a", "a"),
        ("2", "a", "b", None),
        ("1", None, "b", "b"),
    ]
    replacements = [("1", "x", "a", "A"), ("1", "y", "a", "b"), ("1", "y", "b", "B")]
    recoded_df = recode(
        make_df(spark, "g string, x string, y string, z string", rows),
        make_df(spark, "g string, name string, old string, new string", replacements),
        "g",
        ["x", "y", "z"],
        broadcast_bytes,
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert ("BroadcastHashJoin" in get_executed_plan(recoded_df)) == (
            broadcast_bytes > 0
        )
    assert rows_of(recoded_df) == [
        *[("1", "A", "b", "a")] * 2,
        ("1", None, "B", "b"),
        ("2", "a", "b", None),
    ]


@pytest.mark.parametrize("budget", [1, 40, 4_096])
def test_frequent_itemsets_are_independent_of_per_pass_budget(spark, budget):
    rare_items = tuple(sorted(f"rare{n}" for n in range(300)))
    baskets = {**random_sets(1, 60, "abcdefgh", 5), tuple("abcde"): 12, rare_items: 1}
    num_baskets = sum(baskets.values())
    support_counts = Counter()
    for items, total in list(baskets.items())[:-1]:
        support_counts.update(
            {
                subset: total
                for size in range(1, 6)
                for subset in combinations(items, size)
            }
        )
    itemsets = frequent_itemsets(
        make_df(spark, SETS_SCHEMA, baskets.items()), 3, Fraction(1, 20), budget
    ).collect()
    assert sorted((tuple(row["items"]), row["total"]) for row in itemsets) == sorted(
        (items, total)
        for items, total in support_counts.items()
        if total * 20 >= num_baskets
    )
    assert max(len(row["items"]) for row in itemsets) == 5


def test_greedy_cover_matches_reference_implementation(spark):
    groups = {
        "many": random_sets(2, 60, "abcdefghijklmno", 3),
        "soon done": {("a", "b"): 5, ("b", "c"): 5, ("c",): 5},
    }
    rows = [
        (name, items, total)
        for name, sets in groups.items()
        for items, total in sets.items()
    ]
    cover_df = greedy_cover(
        make_df(spark, f"name string, {SETS_SCHEMA}", rows), "name", 6
    )
    assert sorted(rows_of(cover_df)) == [
        (name, *step)
        for name, sets in groups.items()
        for step in compute_greedy_cover(sets, 6)
    ]


@pytest.mark.parametrize("count", [2, 6, 7])
def test_clustering_avoids_empty_clusters_for_similar_itemsets(spark, count):
    itemsets_df = make_df(
        spark,
        SETS_SCHEMA,
        [(["common", f"rare{n}"], 10**9 if n == 0 else 1) for n in range(count)],
    )
    assert {row.segment for row in cluster_item_sets(itemsets_df, 6).collect()} == set(
        range(min(count, 6))
    )


def test_session_continues_when_gap_equals_timeout(spark):
    times = [
        datetime(2025, 1, 1, 0, 29) + timedelta(minutes=30 * n, microseconds=n // 3)
        for n in range(4)
    ]
    rows = zip("kkkkk", [*times, times[0]], [1, 1, None, None, 2])
    events_df = make_df(spark, "key string, at timestamp_ntz, device int", rows)
    assert rows_of(sessionize(events_df, ["key"], "at", "30 minutes", "device")) == [
        ("k", times[0], times[2], 4, 2),
        ("k", times[3], times[3], 1, 0),
    ]


def test_stratified_sample_selects_lowest_hashes_with_large_buckets(spark):
    df = spark.range(100_003).selectExpr(
        "id", "CASE WHEN id > 11 THEN 'hot' WHEN id > 0 THEN 'few' END AS stratum"
    )
    hashed_rows = sorted(
        df.select(F.xxhash64(F.lit(5), "stratum", "id"), "stratum", "id").collect()
    )
    expected = []
    for stratum in ("hot", "few", None):
        stratum_ids = [row.id for row in hashed_rows if row.stratum == stratum]
        sample_size = math.ceil(len(stratum_ids) / 10)
        expected += [
            (row_id, stratum, len(stratum_ids) / sample_size)
            for row_id in stratum_ids[:sample_size]
        ]
    sample_df = stratified_sample(df, ["stratum"], Fraction(1, 10), F.col("id"), seed=5)
    assert sorted(rows_of(sample_df)) == sorted(expected)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    df = spark.range(150_000).selectExpr("id % 2 AS half", "string(id div 3) AS value")
    estimates, estimates_with_duplicates = (
        {
            row.half: row.distinct
            for row in distinct_cube(input_df, ["half"], "value").collect()
        }
        for input_df in (df, df.union(df).repartition(7))
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx({0: 50_000, 1: 50_000, None: 50_000}, rel=0.03)
    )


def test_heavy_hitters_handles_mostly_null_column(spark):
    value_expr = "CASE WHEN id % 1000 = 0 THEN '' WHEN id % 1110 = 0 THEN 'nearly' ELSE string(id) END"
    df = spark.range(0, 200_000, 1, 5).selectExpr(
        f"if(id % 10 = 0, {value_expr}, NULL) AS sparse", "string(NULL) AS void"
    )
    assert rows_of(heavy_hitters(df, ["sparse", "void"], 1)) == [
        ("sparse", "", 200, 20_000)
    ]
