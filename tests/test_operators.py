"""Tests for the generic operators, including code paths only reached by large or skewed inputs."""

import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from citylens import schemas
from citylens.analytics.geography import GREAT_CIRCLE_KM
from citylens.functions.geo import unit_vector
from citylens.operators import clustering, neighbours, skew
from citylens.operators.components import connected_components
from citylens.operators.inverted_lists import IVFIndex
from citylens.operators.medians import with_group_median
from citylens.operators.numbering import with_row_number, rank_cities
from citylens.operators.reconcile import (
    deduplicate_by_key,
    conform_to_schema,
    descending,
    upsert,
    upsert_with_changes,
)
from citylens.operators.regression import fit_least_squares
from citylens.operators.standardise import with_zscores
from citylens.operators.versions import collapse_versions
from tests.support import settings, values


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_points_df(spark, vectors):
    return spark.createDataFrame(
        [(f"p{index:05d}", vector) for index, vector in enumerate(vectors.tolist())],
        "ville string, vector array<double>",
    )


def test_deduplicate_keeps_entire_top_ranked_row(spark):
    df = spark.createDataFrame(
        [("a", 1, 5.0), ("a", 2, None), ("b", 3, 1.0)], "k string, seq int, v double"
    )
    assert values(deduplicate_by_key(df, ["k"], descending("seq"))) == [
        ("a", 2, None),
        ("b", 3, 1.0),
    ]


def test_upsert_overwrites_with_null_and_is_idempotent(spark):
    target_df = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k int, v double")
    updates_df = spark.createDataFrame([(2, None), (3, 3.0)], target_df.schema)
    merged_df = upsert(target_df, updates_df, ["k"])
    assert (
        values(merged_df)
        == values(upsert(merged_df, updates_df, ["k"]))
        == [(1, 1.0), (2, None), (3, 3.0)]
    )
    changes_df = upsert_with_changes(target_df, updates_df, ["k"])
    assert values(changes_df) == [
        (1, 1.0, "kept"),
        (2, None, "replaced"),
        (3, 3.0, "inserted"),
    ]


def test_conform_adds_missing_columns_and_coerces_numbers(spark):
    df = spark.createDataFrame(
        [("12.5",), ("n/a",), ("NaN",), ("1e999",), ("3d",)], "a string"
    )
    assert values(conform_to_schema(df, schemas.doubles("a", "b"))) == [
        (None, None)
    ] * 4 + [(12.5, None)]


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = with_row_number(spark.range(1000).repartition(7), [F.desc("id")], "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert values(numbered_df) == [(index, 1000 - index) for index in range(1000)]


def test_large_group_is_numbered_across_multiple_partitions(spark):
    df = spark.range(1000).withColumn("large", F.col("id") >= 10)
    numbered_df = with_row_number(df, ["id"], "n", within=["large"])
    assert values(numbered_df, "id", "n") == [
        (index, index + 1 - 10 * (index >= 10)) for index in range(1000)
    ]
    assert (
        numbered_df.where("large").select(F.spark_partition_id()).distinct().count() > 1
    )


def test_ranks_ignore_floating_point_noise_and_sort_nulls_last(spark):
    cities = [("São Paulo", 1.0000001), ("Sydney", 1.0), ("Aa", None), ("Oslo", 2.0)]
    ranked_df = rank_cities(
        spark.createDataFrame(cities, "ville string, v double"), "v", highest_first=True
    )
    assert values(ranked_df, "rank", "ville") == [
        (1, "Oslo"),
        (2, "Sydney"),
        (3, "São Paulo"),
        (4, "Aa"),
    ]


def test_zscores_skip_nulls_and_handle_constant_columns(spark):
    df = spark.createDataFrame(
        [(10.0, 0.1 + 0.2), (20.0, 0.3), (30.0, 0.3), (None, None)],
        "a double, b double",
    )
    assert values(with_zscores(df, {"a": "a", "b": "b"})) == [
        (None, None),
        (-1, None),
        (0, None),
        (1, None),
    ]
    assert values(with_zscores(df, {"b": "z"}, if_constant=0.0), "z") == [
        (None,),
        (0,),
        (0,),
        (0,),
    ]


@pytest.mark.parametrize("listed_keys", [1, 1000])
def test_large_groups_are_reduced(spark, monkeypatch, listed_keys):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)
    df = spark.range(9000).select(
        F.when(F.col("id") < 6000, F.col("id") % 2).otherwise(F.col("id")).alias("g")
    )
    assert (
        skew.reduce_large_groups(
            df, "g", lambda subset_df: subset_df.distinct(), min_rows=500
        ).count()
        == 3002
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_is_salted(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 200)
    skewed_df = spark.range(0, 6000, 1, 8).withColumn(
        "k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS k", "-id AS v")
    joined_df = skew.join_lookup(skewed_df, lookup_df, ["k"], how)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "k", how))
    assert (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("k = 0")
        .select("task")
        .distinct()
        .count()
        > 1
    )


def test_medians_are_exact_for_hot_and_regular_keys(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.gauss(0, 5) for _ in range(size)]
        for size in (1, 2, 9, 10, 11, 30_000, 30_001)
    }
    groups |= {-1: [1.0] * 500 + [3.0] * 500, -2: [2.5] * 100}
    rows = [
        (group, value)
        for group, group_values in groups.items()
        for value in group_values
    ]
    medians_df = with_group_median(
        spark.createDataFrame(rows, "g int, v double"), ["g"], "v", hot_key_rows=10
    )
    counts_df = medians_df.groupBy("g", "median", "n_values").count()
    assert values(counts_df) == [
        (g, statistics.median(vs), len(vs), len(vs)) for g, vs in sorted(groups.items())
    ]


def test_collapse_versions_hot_key_path_matches_window_path(spark):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, rng.randrange(200)]),
            rng.randrange(20),
            seq,
            rng.choice([None, 1.0, 1.0, 2.0]),
        )
        for seq in range(900)
    ]
    df = spark.createDataFrame(rows, "k int, at int, seq int, v double")
    window_result = values(collapse_versions(df, ["k"], ["v"], "at", "seq"))
    assert (
        values(collapse_versions(df, ["k"], ["v"], "at", "seq", hot_key_rows=5))
        == window_result
    )
    assert sum(version[-1] for version in window_result) == len(rows)


def test_connected_components_handle_long_chains(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chains = nodes[:300], nodes[300:]
    edges = [(a, b) for chain in chains for a, b in zip(chain, chain[1:])] + [
        (500, 500)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert values(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


@pytest.mark.parametrize("tile_rows", [100, 2000])
def test_neighbours_are_exact_with_ties_duplicates_and_outliers(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(0)
    grid = np.indices((20, 20)).reshape(2, -1).T
    vectors = np.vstack(
        [rng.normal(0, 1, (1500, 2)), grid, np.full((900, 2), 0.5), [[1e4, -1e4]]]
    )
    vectors = rng.permutation(vectors)
    points_df = make_points_df(spark, vectors)
    neighbours_df = neighbours.nearest_neighbours(
        points_df, points_df.where("ville >= 'p00200'"), 3
    )

    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    distances[:, :200] = np.inf
    expected = distances.argsort(axis=1, kind="stable")[:, :3].ravel()
    assert [
        int(name[1:])
        for *_, name in values(neighbours_df, "ville", "rank", "neighbour")
    ] == list(expected)


def test_exact_index_prunes_most_pairs_for_distant_query_points(spark):
    rng = np.random.default_rng(0)
    candidates_df = make_points_df(spark, rng.normal(0, 1, (20_000, 3)) * [1, 1, 0])
    queries_df = make_points_df(spark, rng.normal(0, 1, (100, 3)) + [30, 0, 30])
    assert (
        fraction_of_pairs_compared(
            neighbours._build_exact_index, candidates_df, queries_df, 4
        )
        < 1 / 4
    )


def fraction_of_pairs_compared(build_index, candidates_df, queries_df, k):
    indexed_df, probes_df = build_index(
        candidates_df.toDF("neighbour", "vector"), queries_df.toDF("site", "vector"), k
    )
    n_comparisons = (
        probes_df.join(indexed_df.groupBy("cell").count(), "cell")
        .agg(F.sum("count"))
        .first()[0]
    )
    return n_comparisons / (candidates_df.count() * queries_df.count())


def test_ivf_index_compares_smaller_fraction_of_pairs_as_input_grows(spark):
    vectors = np.random.default_rng(0).normal(0, 1, (16_000, 24)) * 0.8 ** np.arange(24)
    point_dfs = [make_points_df(spark, vectors[:size]) for size in (250, 2_000, 16_000)]
    small, medium, large = (
        fraction_of_pairs_compared(IVFIndex(0.97), df, df, 6) for df in point_dfs
    )
    assert large < 0.7 * medium < 0.7**2 * small


def test_approximate_neighbours_meet_recall_threshold(spark):
    vectors = (
        np.random.default_rng(0).normal(0, 1, (5000, 24)) * np.linspace(2, 0.1, 24) ** 2
    )
    points_df = make_points_df(spark, vectors)
    result = (
        neighbours.nearest_neighbours(points_df, points_df, 5, index=IVFIndex(0.97))
        .toArrow()
        .to_pandas()
    )

    squared_norms = (vectors**2).sum(axis=1)
    kth_distance = np.sqrt(
        np.partition(
            squared_norms[:, None] + squared_norms - 2 * vectors @ vectors.T, 5, axis=1
        )[:, 5]
    )
    assert len(result) == 5 * len(vectors)
    assert (
        0.95
        <= (
            result.distance <= kth_distance[result.ville.str[1:].astype(int)] + 1e-9
        ).mean()
        < 1
    )


def test_distances_are_correct_across_date_line_and_pole(spark):
    locations = [
        ("east", 0.0, 179.5),
        ("west", 0.0, -179.5),
        ("near", 89.0, 0.0),
        ("far", 89.0, 180.0),
    ]
    points_df = spark.createDataFrame(locations, "ville string, lat double, lon double")
    points_df = points_df.withColumn("vector", unit_vector("lat", "lon"))
    neighbours_df = neighbours.nearest_neighbours(
        points_df, points_df, 1, GREAT_CIRCLE_KM
    )
    degrees = {
        (row.ville, row.neighbour): math.degrees(row.distance / 6371)
        for row in neighbours_df.collect()
    }
    expected = {
        ("east", "west"): 1,
        ("west", "east"): 1,
        ("near", "far"): 2,
        ("far", "near"): 2,
    }
    assert degrees == pytest.approx(expected)


def test_least_squares_recovers_weights(spark):
    df = spark.range(10_000).selectExpr(
        "1.0D AS one", "sin(id) AS x", "2 - 3 * sin(id) AS y"
    )
    assert fit_least_squares(df, ["one", "x"], "y", ridge=0).weights == {
        "one": 2,
        "x": -3,
    }


def test_k_means_converges_to_same_clusters_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "ROWS_PER_TASK", 10)
    points = pd.DataFrame(
        np.random.default_rng(0).exponential(1, (300, 2)), columns=["x", "y"]
    ).reset_index()
    assignments = []
    for df in (
        spark.createDataFrame(points),
        spark.createDataFrame(points).repartition(3, "y"),
    ):
        cluster_col, centroids = clustering.k_means(df, "index", ["x", "y"], 3)
        assignments.append(
            [
                cluster
                for _, cluster in values(
                    df.withColumn("group", cluster_col), "index", "group"
                )
            ]
        )
    nearest_centroid = np.linalg.norm(
        points[["x", "y"]].values[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert assignments[0] == assignments[1] == list(nearest_centroid)


def test_k_means_has_no_more_clusters_than_distinct_points(spark):
    df = spark.range(10).withColumn("x", (F.col("id") % 2).cast("double"))
    assert sorted(clustering.k_means(df, "id", ["x"], 5)[1].ravel()) == [0, 1]
