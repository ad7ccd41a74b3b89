"""Validate the generic operators against plain Python, with groups spanning many partitions."""

import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from recenso.catalog import MUNICIPALITY, NEIGHBOURHOOD, REGIONAL, SECTOR
from recenso.operators import joins, neighbours
from recenso.operators.clipping import sigma_clip
from recenso.operators.components import connected_components
from recenso.operators.constraints import audit_tables, find_rule_violations
from recenso.operators.grouping import (
    aggregate,
    deduplicate_and_flag_conflicts,
    latest_per_key,
    count_table_rows,
    min_per_key,
)
from recenso.operators.joins import KeyBloomFilter, join_lookup, tiled_left_join
from recenso.operators.kdtree import KdTree
from recenso.operators.kmeans import k_means
from recenso.operators.ordered import exact_median, running_sums, top_per_group
from recenso.operators.scores import composite_score, standardise
from recenso.session import summary_frame
from tests.support import assert_same_rows, final_plan

pytestmark = pytest.mark.usefixtures("cluster_plans")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.fixture
def skewed_pairs():
    """Return (key, value) pairs with distinct values, some null keys and a hot key on about half the rows."""
    rng = random.Random(2)
    keys = [
        rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]) for _ in range(600)
    ]
    return list(zip(keys, rng.sample(range(10_000), len(keys))))


def test_running_sums_accumulate_across_partitions(spark, skewed_pairs):
    df = summary_frame(spark, skewed_pairs, "key string, value bigint")
    expected = []
    for key, values in group_by_key(skewed_pairs).items():
        values.sort()
        next_values = [*values[1:], None]
        for index, value in enumerate(values):
            expected.append(
                (key, value, sum(values[:index]), sum(values), next_values[index])
            )
    assert_same_rows(
        running_sums(df, ["key"], ["value"], ["value"], look_ahead=True), expected
    )


def test_running_sums_without_keys_sort_nulls_last(spark):
    df = summary_frame(spark, [(None, 1), (5, 2), (9, 4)], "place int, weight bigint")
    assert_same_rows(
        running_sums(df, [], ["place DESC"], ["weight"]),
        [(9, 4, 0, 7), (5, 2, 4, 7), (None, 1, 6, 7)],
    )


def test_exact_median(spark, skewed_pairs):
    pairs = [(key, float(value % 97)) for key, value in skewed_pairs]
    df = summary_frame(
        spark, [*pairs, ("hot", None), ("void", None)], "key string, value double"
    )
    expected = [
        (key, statistics.median(values), sum(values))
        for key, values in group_by_key(pairs).items()
    ]
    assert_same_rows(
        exact_median(df, ["key"], "value", "median", {"total": "value"}), expected
    )


def test_exact_median_handles_groups_too_large_for_one_task(
    spark, monkeypatch, skewed_pairs
):
    monkeypatch.setattr("recenso.operators.ordered.SMALL_GROUP_ROWS", 50)
    pairs = [(key, float(value % 97)) for key, value in skewed_pairs]
    df = summary_frame(
        spark, [*pairs, ("hot", None), ("void", None)], "key string, value double"
    ).repartition(5)
    expected = [
        (key, statistics.median(values), sum(values))
        for key, values in group_by_key(pairs).items()
    ]
    assert_same_rows(
        exact_median(df, ["key"], "value", "median", {"total": "value"}), expected
    )
    assert_same_rows(
        exact_median(df, [], "value", "median"),
        [(statistics.median(value for _, value in pairs),)],
    )


@pytest.mark.parametrize(
    "threshold", ["1000", "2"], ids=["limited in map tasks", "numbered through slices"]
)
def test_top_per_group(spark, configure, skewed_pairs, threshold):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    df = summary_frame(spark, skewed_pairs, "key string, value bigint")
    expected = [
        (key, value, rank)
        for key, values in group_by_key(skewed_pairs).items()
        for rank, value in enumerate(sorted(values, reverse=True)[:3], 1)
    ]
    assert_same_rows(top_per_group(df, ["key"], ["value DESC"], 3), expected)


def test_join_lookup_is_null_safe_per_key_column(spark):
    df = summary_frame(
        spark, [("a", None), (None, "a"), ("a", "b")], "first string, second string"
    )
    lookup_df = summary_frame(
        spark, [("a", None, 1)], "first string, second string, value int"
    )
    expected = [("a", None, 1), (None, "a", None), ("a", "b", None)]
    assert_same_rows(join_lookup(df, lookup_df, ["first", "second"], "left"), expected)
    assert_same_rows(
        join_lookup(df, lookup_df, ["first", "second"], "left_anti"),
        [(None, "a"), ("a", "b")],
    )


def test_join_lookup_triggers_skew_join_when_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    ids_df = spark.range(90_000, numPartitions=8)
    df = ids_df.selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "xxhash64(id) AS value"
    )
    counts_df = aggregate(df, ["key"], size="count(*)")

    def get_plan(joined_df):
        return final_plan(aggregate(joined_df, ["key"], result="max(value / size)"))

    assert "skew=true" not in get_plan(df.join(counts_df, "key"))
    assert "skew=true" in get_plan(join_lookup(df, counts_df, ["key"]))


def test_broadcast_if_small_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    plans = [
        final_plan(
            join_lookup(
                spark.range(99), joins.broadcast_if_small(spark.range(n)), ["id"]
            )
        )
        for n in (5, 500)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_min_per_key_aggregates_columns_independently(spark):
    rows = [("k", "b", "x"), ("k", "a", None), ("k", "Á", "y")]
    df = summary_frame(spark, rows, "key string, one string, two string")
    assert_same_rows(min_per_key(df, ["key"], ["one", "two"]), [("k", "a", "x")])


def test_deduplicate_flags_null_mismatches_as_conflicts(spark):
    rows = [
        ("same", 1, None),
        ("same", 1, None),
        ("gap", 1, None),
        ("gap", 1, 2),
        ("swap", 1, None),
        ("swap", None, 1),
    ]
    result = deduplicate_and_flag_conflicts(
        summary_frame(spark, rows, "key string, one bigint, two bigint"),
        "key",
        "agreed",
    )
    assert_same_rows(
        result,
        [
            ("same", True, 1, None),
            ("gap", False, None, None),
            ("swap", False, None, None),
        ],
    )


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    versions = [("k", 1, 9, "old"), ("k", 2, 1, "tied"), ("k", 2, 2, None)]
    df = summary_frame(spark, versions, "key string, at int, id int, v string")
    assert_same_rows(latest_per_key(df, ["key"], ["at", "id"]), [("k", 2, 2, None)])


def test_count_table_rows_includes_empty_tables(spark):
    assert_same_rows(
        count_table_rows({"some": spark.range(3), "none": spark.range(0)}),
        [("some", 3), ("none", 0)],
    )


def test_composite_score_standardises_within_each_group(spark):
    rows = [
        ("a", 1.0, 10.0),
        ("a", 2.0, 30.0),
        ("a", 3.0, 20.0),
        ("a", None, None),
        ("lone", 1.0, 1.0),
    ]
    rows += [("flat", 0.1, 1.0), ("flat", 0.1, 2.0), ("flat", 0.1, 3.0)]
    df = summary_frame(spark, rows, "key string, x double, y double")
    scored_df = composite_score(df, {"x": 1, "y": -1}, "z", ["key"])
    assert_same_rows(
        scored_df,
        [(*row, score) for row, score in zip(rows, [0.0, -1.0, 1.0, *[None] * 5])],
    )


def test_audit_counts_each_invalid_row_once(spark):
    rows = {
        MUNICIPALITY: [("M", None, None, "Estado")],
        REGIONAL: [("R", "Norte", "M"), (None, "Sul", "M")],
        NEIGHBOURHOOD: [
            ("B|R", None, "Alfa", "R"),
            ("B|Q", "B", "Alfa", "Q"),
            ("C|R", "C", "Beta", None),
        ],
        SECTOR: [
            ("1", "B|R", None, None),
            ("2", "B|R", "", 0.0),
            ("3", "B|R", "", -1.0),
            *[("4", "?", "", -1.0)] * 2,
        ],
    }
    audits = audit_tables(
        list(rows), lambda table: summary_frame(spark, rows[table], table.schema)
    )
    assert audits == {
        "municipio": (1, 1),
        "regional": (2, 1),
        "bairro": (3, 2),
        "setor_censitario": (5, 3),
    }


def test_rule_evaluating_to_null_is_not_a_violation(spark):
    df = summary_frame(spark, [(1,), (-1,), (None,), (-20,)], "x int")
    violations_df = find_rule_violations(
        df, ["x"], {"positive": "x > 0", "small": "abs(x) < 10"}
    )
    assert_same_rows(
        violations_df, [(-1, "positive"), (-20, "positive"), (-20, "small")]
    )


def test_connected_components_of_long_chains_hubs_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [("chain", *pair) for pair in zip(chain, chain[1:])] + [
        ("hub", 50, node) for node in range(100)
    ]
    edges += [("random", rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    components = {}
    for graph, node, other in edges:
        merged = components.get((graph, node), {node}) | components.get(
            (graph, other), {other}
        )
        components.update({(graph, member): merged for member in merged})
    expected = [
        (graph, node, min(members))
        for (graph, node), members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(
            summary_frame(spark, edges, "graph string, node int, other int")
        ),
        expected,
    )


@pytest.mark.parametrize(
    "broadcast_limit", [2**25, 0], ids=["few groups", "many groups"]
)
def test_sigma_clipping(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        "recenso.operators.joins.BROADCAST_LIMIT_BYTES", broadcast_limit
    )
    rng = random.Random(4)
    groups = {
        "skewed": [rng.lognormvariate(7, 0.7) for _ in range(400)] + [1e22],
        None: [0.1] * 30 + [5.0],
        "equal": [0.1] * 7,
        "lone": [3.0],
        "overflowing": [1e308, 1e308, 5.0],
        "one overflowing": [1e300, *map(float, range(20))],
        "underflowing": [1e-200, 2e-200] * 10 + [1e-190],
    }
    expected = []
    for key, values in groups.items():
        inliers, iterations = values, 0
        while len(set(inliers)) > 1:
            mean, threshold = statistics.mean(inliers), 3 * statistics.stdev(inliers)
            if max(abs(value - mean) for value in inliers) <= threshold:
                break
            inliers, iterations = [
                value for value in inliers if abs(value - mean) <= threshold
            ], iterations + 1
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        expected.append(
            (
                key,
                len(values),
                len(inliers),
                iterations,
                statistics.mean(inliers),
                stddev,
            )
        )
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = summary_frame(spark, pairs, "key string, x double")
    assert_same_rows(sigma_clip(df, "key", "x", 3.0), expected)


def random_points(random):
    return random.normal(size=(900, 3)), random.integers(12, size=900)


def degenerate_points(random):
    """Generate points where a third are identical, a third are coplanar and one group has many copies of another point."""
    points, groups = random_points(random)
    points[:300], points[300:600, 1] = points[0], 0.0
    points[600:650], groups[600:650] = points[600], 3
    return points, groups


def isolated_group_points(random):
    """Generate points where half belong to one group located far from all others."""
    points, groups = random_points(random)
    points[:450], groups[:450] = points[:450] / 10 + 20, 99
    return points, groups


def dominant_group_points(random):
    return random.normal(size=(400, 3)), np.arange(400) < 3


@pytest.mark.parametrize(
    "layout",
    [random_points, degenerate_points, isolated_group_points, dominant_group_points],
)
def test_nearest_neighbours_are_exact(spark, monkeypatch, layout):
    monkeypatch.setattr(neighbours, "TASK_VISITORS", 100)
    points, groups = layout(np.random.default_rng(5))
    rows = [
        (point_id, int(group), *point)
        for point_id, (group, point) in enumerate(zip(groups, points.tolist()))
    ]
    df = summary_frame(spark, rows, "id int, owner int, x double, y double, z double")
    result = neighbours.nearest_outside_group(
        df, ["id", "owner"], "owner", ["x", "y", "z"], 5, cell_points=40
    )

    distances = np.linalg.norm(points[:, None] - points, axis=2)
    neighbours_by_id = group_by_key((row.id, row) for row in sorted(result.collect()))
    for point_id, group in enumerate(groups):
        peer_ids = [row.peer.id for row in neighbours_by_id[point_id]]
        expected_distances = np.sort(distances[point_id, groups != group])[:5]
        assert [row.ranking for row in neighbours_by_id[point_id]] == list(
            range(1, len(expected_distances) + 1)
        )
        assert len(set(peer_ids)) == len(peer_ids) and group not in groups[peer_ids]
        assert np.allclose(
            [row.distance for row in neighbours_by_id[point_id]], expected_distances
        )
        assert np.allclose(distances[point_id, peer_ids], expected_distances)


def test_kd_tree_prunes_most_leaves_when_one_group_dominates():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(2**15, 3))
    groups = np.where(rng.random(2**15) < 0.97, 0, np.arange(2**15))
    tree = KdTree(points, groups, depth=10)
    queries = rng.normal(size=(2000, 3))
    radius = tree.reach(queries, np.zeros(2000, int), 5)
    cross_group_distances = np.linalg.norm(
        queries[:, None] - points[groups != 0], axis=2
    )
    assert (
        np.isfinite(radius).all()
        and ((cross_group_distances <= radius[:, None] + 1e-12).sum(axis=1) >= 5).all()
    )
    assert len(tree.leaves_within(queries, radius)[0]) < 0.08 * 2**10 * len(queries)


def test_tiled_left_join_distributes_many_to_many_hot_key_across_partitions(spark):
    left = (
        [("hot", n % 7) for n in range(200)]
        + [("lonely", n) for n in range(50)]
        + [("few", 1), (None, 1)]
    )
    right = (
        [("hot", n % 5) for n in range(150)]
        + [("few", n) for n in range(7)]
        + [("unasked", 1), (None, 1)]
    )
    input_dfs = summary_frame(spark, left, "key string, a int"), summary_frame(
        spark, right, "key string, b int"
    )
    rows = (
        tiled_left_join(*input_dfs, "key", tile_rows=2)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    right_by_key = group_by_key(pair for pair in right if pair[0])
    expected = [(key, a, b) for key, a in left for b in right_by_key.get(key, [None])]
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5


def run_k_means(spark, points, k):
    df = summary_frame(
        spark,
        [(index, *point) for index, point in enumerate(points)],
        "id int, x double, y double",
    )
    scaled_df = standardise(df, ["x", "y"]).selectExpr(
        "id", "coalesce(z_x, 0D) AS x", "coalesce(z_y, 0D) AS y"
    )
    return sorted(k_means(scaled_df, "id", ["x", "y"], k).collect())


def test_k_means_recovers_clusters_of_duplicates_and_outliers(spark):
    rng = np.random.default_rng(6)
    blobs = [
        np.zeros((6000, 2)),
        *(rng.normal((x, 0), 0.1, (6000, 2)) for x in (10, 20)),
        [(30, 9000)] * 2,
    ]
    rows = run_k_means(spark, np.concatenate(blobs).tolist(), 4)
    assert [row.cluster_id for row in rows] == [
        cluster_id for cluster_id, blob in enumerate(blobs, 1) for _ in blob
    ]


def test_k_means_creates_one_cluster_per_distinct_point_when_k_is_larger(spark):
    rows = run_k_means(spark, [(0.0, 1.0), (2.0, 1.0)] * 15_000 + [(1.0, 1.0)], 5)
    assert [row.cluster_id for row in rows] == [1, 3] * 15_000 + [2]
    assert max(row.distance for row in rows) < 1e-9


@pytest.mark.parametrize(
    ("max_words", "most_candidates"),
    [(2**21, 1400), (1, 20_000)],
    ids=["roomy", "full"],
)
def test_bloom_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, max_words, most_candidates
):
    monkeypatch.setattr(joins, "FILTER_MAX_WORDS", max_words)
    df = spark.range(20_000).selectExpr("id", "string(nullif(id, 0)) AS code")
    keys_df = df.filter("id % 20 = 0")
    bloom_filter = KeyBloomFilter(keys_df, "code")
    candidates = bloom_filter.candidates(df, "code").collect()
    excluded = bloom_filter.others(df, "code").collect()
    assert (
        set(keys_df.collect()) <= set(candidates) and len(candidates) <= most_candidates
    )
    assert sorted(candidates + excluded) == df.collect()
