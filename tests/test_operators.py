"""Test the generic operators against naive implementations, mostly with one hot key holding a third of the rows."""

import itertools
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead, lit, row_number, struct

from starhouse.operators import ordering
from starhouse.operators.dedup import first_per_key
from starhouse.operators.graph import connected_components, page_rank
from starhouse.operators.intervals import as_of_join, build_version_timeline
from starhouse.operators.merge import update_where
from starhouse.operators.near_matches import find_pairs_one_edit_apart
from starhouse.operators.pairs import (
    BLOCK_SIZE,
    find_large_groups,
    generate_group_pairs,
)
from starhouse.operators.skew import Probe, expand, lookup
from tests.support import (
    assert_same_rows,
    create_df,
    largest_partition_share,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Return 30,000 rows: a third with key 7, a tenth with a null key, and the rest evenly distributed."""
    key = expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 > 0 THEN id % 2000 END")
    value = expr("CASE WHEN id % 11 > 0 THEN pmod(hash(id), 1000) END")
    return spark.range(30_000).select("id", key.alias("key"), value.alias("value"))


@pytest.mark.parametrize("row_id", [None, "id"])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how, row_id):
    lookup_df = spark.range(1600).select(
        (col("id") % 1500).alias("key"), col("id").alias("found")
    )
    assert_same_rows(
        lookup(skewed, lookup_df, "key", how, Probe(skewed, row_id)),
        skewed.join(lookup_df, "key", how),
    )


def test_lookup_distributes_hot_key_even_with_identical_rows(spark, skewed):
    lookup_df = spark.range(2000).select(
        col("id").alias("key"), lit("x").alias("found")
    )
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup(skewed, lookup_df, "key")) < 0.25
    assert largest_partition_share(lookup(skewed.select("key"), lookup_df, "key")) < 0.3


@pytest.mark.parametrize("block_rows", [1, 10])
def test_expand_distributes_many_to_many_key_across_partitions(spark, block_rows):
    left_df = spark.range(0, 300, 1, 1).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 0 THEN id END AS key"
    )
    right_df = spark.range(0, 200, 1, 1).selectExpr(
        "id AS found", "IF(id % 3 = 0, 7, id) AS key"
    )
    expanded_df = expand(left_df, right_df, "key", block_rows=block_rows)
    assert_same_rows(expanded_df, left_df.join(right_df, "key", "left"))
    assert largest_partition_share(expanded_df) < 0.25


def test_lookup_broadcasts_only_small_tables(spark):
    df = spark.range(100)
    assert "BroadcastHashJoin" in physical_plan(lookup(df, spark.range(1000), "id"))
    assert "BroadcastHashJoin" not in physical_plan(
        lookup(df, spark.range(10**10), "id")
    )


def test_first_per_key_drops_duplicates_before_shuffle(skewed):
    plan = physical_plan(first_per_key(skewed, ["key"], ["id"]))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(skewed, partitions):
    order_by = [desc("key"), col("id").cast("string")]
    numbered_df = ordering.add_row_number(
        skewed.repartition(partitions), order_by, "number", after=2**40
    )
    assert_same_rows(
        numbered_df,
        skewed.withColumn(
            "number", row_number().over(Window.orderBy(*order_by)) + 2**40
        ),
    )
    assert largest_partition_share(numbered_df) < 0.3


def test_running_total_accumulates_across_slices(skewed):
    df = skewed.select("id", (col("id") / 100).cast("decimal(12,2)").alias("cents"))
    window = Window.orderBy(desc("id"))
    expected_df = df.select(
        "*",
        row_number().over(window),
        F.sum("cents").over(window),
        F.sum("cents").over(Window.partitionBy()),
    )
    assert_same_rows(ordering.running_total(df, [desc("id")], "cents"), expected_df)


def test_running_aggregates_on_hot_key_match_window_functions(skewed):
    df = skewed.dropna(subset="key")
    value = col("value")
    neighbour = struct("id", "value")
    result_df = ordering.add_running_aggregates(
        df,
        "key",
        ["id"],
        previous=ordering.max_before(neighbour),
        next=ordering.min_after(neighbour),
        record=ordering.max_before(value),
        record_to_come=ordering.max_after(value),
    )
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order_by) for order_by in ("id", desc("id"))
    )
    expected_df = df.select(
        "*",
        lag(neighbour).over(asc_window),
        lead(neighbour).over(asc_window),
        *[
            F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for window in (asc_window, desc_window)
        ],
    )
    assert_same_rows(result_df, expected_df)
    assert "hashpartitioning(_slice" in physical_plan(result_df)
    numbered_df = ordering.add_group_row_number(df, "key", ["id"], "number")
    assert_same_rows(
        numbered_df, df.withColumn("number", row_number().over(asc_window))
    )


def test_update_where_evaluates_assignments_against_original_row(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (3, 4), (None, 5)])
    swapped_df = update_where(df, col("a") == 1, {"a": col("b"), "b": col("a")})
    assert collect_rows(swapped_df) == [(2, 1), (3, 4), (None, 5)]


def test_as_of_join_selects_highest_ranked_overlapping_version(spark, like_a_cluster):
    rng = random.Random(3)
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(300)] + [
        date.min,
        date.max,
    ]
    keys = [0] * 20 + list(range(40))
    versions = []
    for rank in rng.sample(range(-300, 300), 600):
        start = rng.randrange(len(days))
        end = rng.choice(
            [min(start + rng.randint(0, 9), len(days) - 1)] * 9
            + [rng.randrange(len(days))]
        )
        versions.append(
            (rng.choice(keys), rng.choice([days[start]] * 50 + [None]), days[end], rank)
        )
    probe_rows = [
        (row_id, rng.choice([*keys, 99]), rng.choice([*days, None]))
        for row_id in range(12_000)
    ]

    def get_effective_rank(key, day):
        ranks = [
            rank
            for version_key, start, end, rank in versions
            if version_key == key and day and (start or day) <= day < end
        ]
        return max(ranks, default=None)

    versions_df = create_df(spark, "key int, start date, end date, rank long", versions)
    timeline_df = build_version_timeline(versions_df, "key", "start", "end", "rank")
    probe_df = create_df(spark, "id int, key int, on date", probe_rows)
    assert Probe(probe_df).hot_keys(["key"])
    joined_df = as_of_join(probe_df, timeline_df, "key", "on").select(
        "id", "version.rank"
    )
    assert_same_rows(
        joined_df,
        [(row_id, get_effective_rank(key, day)) for row_id, key, day in probe_rows],
    )


def test_large_group_pairs_are_unique_and_distributed_across_partitions(
    spark, like_a_cluster
):
    size = 5 * BLOCK_SIZE + 1
    items_df = spark.range(size + 3).select((col("id") >= size).alias("group"), "id")
    pairs_df = generate_group_pairs(
        items_df, ["group"], "id", find_large_groups(items_df, ["group"])
    )
    assert (
        pairs_df.count()
        == pairs_df.filter("a < b").distinct().count()
        == size * (size - 1) // 2 + 3
    )
    assert largest_partition_share(pairs_df) < 1 / 3


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_pairs_one_edit_apart_match_brute_force(spark):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in itertools.product("a\u00e9\U0001f600", repeat=length)
    ]
    rows = [
        (block, text, 1000 * block + i)
        for block in (0, 1)
        for i, text in enumerate(texts[block::2])
    ]
    expected = [
        (left[2], right[2])
        for left, right in itertools.combinations(rows, 2)
        if left[0] == right[0] and edit_distance(left[1], right[1]) == 1
    ]
    pairs_df = find_pairs_one_edit_apart(
        create_df(spark, "block int, text string, key int", rows),
        ["block"],
        "text",
        "key",
    )
    assert_same_rows(pairs_df, expected)


def test_single_edit_is_detected_anywhere_in_long_string(spark):
    text = "".join(random.Random(1).choices("abc", k=3000))
    variants = [text, text[:-1] + "x", text[:1500] + "y" + text[1500:], "zz" + text[2:]]
    df = create_df(
        spark,
        "block int, text string, key int",
        [(0, variant, key) for key, variant in enumerate(variants)],
    )
    assert_same_rows(
        find_pairs_one_edit_apart(df, ["block"], "text", "key"), [(0, 1), (0, 2)]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(400)]
    edges += [(1500, node) for node in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(300)
    ] + [(9000, 9000)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_page_rank_with_salted_hub_matches_power_iteration(spark, like_a_cluster):
    edges = [(0, node, 1 + node % 3) for node in range(1, 4000)] + [
        (node, node + 1, 2) for node in range(1, 4000, 2)
    ]
    graph = defaultdict(dict)
    for a, b, weight in edges:
        graph[a][b] = graph[b][a] = weight
    out_weights = {node: sum(weights.values()) for node, weights in graph.items()}
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(6):
        contribs = {
            node: sum(
                scores[n] * weight / out_weights[n] for n, weight in graph[node].items()
            )
            for node in graph
        }
        scores = {node: 0.15 / len(graph) + 0.85 * contribs[node] for node in graph}
    ranks_df = page_rank(
        create_df(spark, "a int, b int, weight int", edges), iterations=6
    )
    assert_same_rows(
        ranks_df, [(node, len(graph[node]), scores[node]) for node in graph]
    )
