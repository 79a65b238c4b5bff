from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm import embedding_duplicates as duplicates
from tallylake.llm import neighbour_graph, queries, regions, vector_search
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    collect_dicts,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import make_df, load_rows, rows_of, sample_dir


def make_embeddings_df(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    vectors = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return make_df(
        spark, EMBEDDINGS_SCHEMA, zip(range(len(vectors)), vectors, labels)
    ).repartition(3)


def compute_recall(results: list[dict], vectors: np.ndarray, k: int) -> float:
    """Return recall@k against brute-force search, also asserting that ranks and scores are correct."""
    hits = []
    for query_id in range(0, len(vectors), 20):
        # Avoid matrix multiplication, which would round identical vectors differently and break their ties.
        dot_products = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        dot_products[query_id] = -np.inf
        matches = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: (-row["score"], row["vec_id"]),
        )
        assert [row["rank"] for row in matches] == list(range(1, k + 1))
        assert [row["score"] for row in matches] == pytest.approx(
            [dot_products[row["vec_id"]] for row in matches], 1e-12
        )
        hits.append(
            np.isin(
                [row["vec_id"] for row in matches],
                np.argsort(-dot_products, kind="stable")[:k],
            )
        )
    return np.mean(hits)


def cluster_brute_force(
    vectors: np.ndarray, labels: list[int], min_cosine: float
) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    components = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in components.items()
    ]


def test_nn_descent_improves_recall_over_random_projection_leaves(spark):
    vectors = np.random.default_rng(0).standard_normal((3_000, 8)).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_neighbours = np.argsort(-unit_vectors @ unit_vectors.T)[:, 1:11]
    nodes_df = make_embeddings_df(spark, vectors).toDF("node", "vector", "label")
    graph = neighbour_graph.init_graph(
        nodes_df.selectExpr("*", "0L AS part", "3000L AS part_size")
    )
    config = neighbour_graph.NNDescentConfig(10, 10, cosine=True)
    recalls = []
    neighbourhoods = neighbour_graph.random_projection_leaves(graph, trees=2, seed=0)
    for _ in range(6):
        graph = neighbour_graph.refine_graph(graph, neighbourhoods, config)
        recalls.append(
            np.mean(
                [
                    np.isin(true_neighbours[row["node"]], row["neighbours"])
                    for row in collect_dicts(graph)
                ]
            )
        )
        neighbourhoods = neighbour_graph.build_neighbourhoods(graph, config)
    assert recalls[0] < 0.8 and recalls[-1] > 0.97


def test_search_has_high_recall_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    rows = sorted(load_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            collect_dicts(queries.nearest_neighbours(spark, data_dir)), vectors, 20
        )
        >= 0.93
    )


def test_search_spans_shards_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((4_500, 24)) * rng.lognormal(0, 0.5, (4_500, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, vectors)
    index = vector_search.build_index(df, 10, shard_vectors=1_100)
    queries_df = df.filter("vec_id % 20 = 0")
    recall = compute_recall(
        collect_dicts(vector_search.search(index, queries_df, 10)), vectors, 10
    )
    shard_sizes = [
        row["count"] for row in collect_dicts(index.nodes.groupBy("part").count())
    ]
    assert (
        index.shards.count() == 3
        and len(shard_sizes) == index.shards.agg(F.sum("shards")).first()[0]
    )
    assert sum(shard_sizes) == 3_001 and max(shard_sizes) <= 1_100
    assert recall >= 0.93 and vector_search.measure_recall(
        index, queries_df, 10
    ) == pytest.approx(recall, abs=0.01)


def test_search_probes_few_regions_for_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(regions, "SAMPLE_VECTORS", 2_000)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 32))[rng.integers(0, 60, 6_000)]
    vectors = (centres + rng.normal(0, 0.4, centres.shape)).astype(np.float32)
    df = make_embeddings_df(spark, vectors)
    index = vector_search.build_index(df, 10, shard_vectors=250)
    queries_df = df.filter("vec_id % 20 = 0")
    assert index.nodes.count() == 6_000 and index.shards.count() >= 20
    assert vector_search.estimate_regions_to_probe(index, queries_df, 10) <= 3
    assert (
        compute_recall(
            collect_dicts(vector_search.search(index, queries_df, 10)), vectors, 10
        )
        >= 0.93
    )


def test_regions_are_split_by_dimension_and_meet_minimum_size(spark):
    rng = np.random.default_rng(5)
    collinear_vectors = [[float(step), 0.0] for step in range(1, 301)]
    vectors = [
        *rng.standard_normal((900, 3)).tolist(),
        *collinear_vectors,
        [0.0, 1.0],
        [1.0] * 4,
    ]
    nodes_df = make_embeddings_df(spark, vectors).toDF("node", "vector", "label")
    centroids = regions.fit_centroids(nodes_df, region_vectors=100, min_vectors=90)
    assigned_df = regions.with_regions(nodes_df, centroids, 2).withColumn(
        "length", F.size("vector")
    )
    sizes_df = assigned_df.groupBy("length", F.get("regions", 0)).agg(
        F.count("*").alias("size"), F.min(F.size("regions"))
    )
    actual = sorted(rows_of(sizes_df))
    assert list(centroids) == [3] and (actual[0], actual[-1]) == (
        (2, 0, 301, 1),
        (4, 0, 1, 1),
    )
    assert len(actual) > 4 and all(
        size >= 90 and n_regions == 2 for *_, size, n_regions in actual[1:-1]
    )


def test_search_handles_edge_case_vectors_and_ties(spark):
    df = make_embeddings_df(
        spark,
        [
            [1.0, 0.0],
            [1.0, 5.0],
            [1.0, 0.0],
            [2.0, 0.0],
            [1.0, 1.0, 1.0],
            *EDGE_CASE_VECTORS,
        ],
    )
    df = with_conflicting_columns(
        df.union(df).union(
            make_df(spark, EMBEDDINGS_SCHEMA, [(None, [9.0, 9.0], None)])
        )
    )
    result = vector_search.search(
        vector_search.build_index(df, 5), df.filter("vec_id = 0 OR vec_id > 3"), 5
    )
    assert rows_of(result) == [(0, 1, 3, 2.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0)]


def test_duplicates_match_brute_force_for_pairs_chains_and_dense_clusters(spark):
    rng = np.random.default_rng(2)

    def sample_cluster(centre, count, spread):
        return (
            centre / np.linalg.norm(centre)
            + spread * rng.standard_normal((count, 32)) / 32**0.5
        )

    random_vectors = rng.standard_normal((1_500, 32))
    pairs = [sample_cluster(vector, 1, 0.37) for vector in random_vectors[:150]]
    angles = np.linspace(0, 3, 30)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    adjacent_clusters = [
        sample_cluster(np.eye(32)[2] + shift * np.eye(32)[3], 150, 0.02)
        for shift in (0, 0.35)
    ]
    dense_clusters = [
        sample_cluster(random_vectors[200], 400, 0.26),
        sample_cluster(random_vectors[201], 30, 0.1),
        sample_cluster(random_vectors[202], 200, 0),
    ]
    vectors = np.vstack(
        [random_vectors, *pairs, chain, *adjacent_clusters, *dense_clusters]
    )
    vectors = (
        rng.permutation(vectors) * 2.0 ** rng.integers(-1, 2, (len(vectors), 1))
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int).tolist()
    result = duplicates.find_embedding_duplicates(
        make_embeddings_df(spark, vectors, labels), 0.93, F.col("label"), max_degree=48
    )
    assert sorted(rows_of(result.drop("audited_recall"))) == cluster_brute_force(
        vectors, labels, 0.93
    )


def test_dense_cluster_skips_pairwise_comparison_when_first_row_is_on_boundary(
    spark, monkeypatch
):
    cluster = np.eye(32)[0] + np.random.default_rng(6).normal(0, 0.02, (600, 32))
    vectors = np.vstack([np.eye(32)[0] + 0.3 * np.eye(32)[1], cluster]).astype(
        np.float32
    )
    monkeypatch.setattr(
        duplicates, "into_tiles", into_tiles_spy := Mock(wraps=duplicates.into_tiles)
    )
    result = duplicates.find_embedding_duplicates(
        make_embeddings_df(spark, vectors), 0.93
    )
    assert sorted(rows_of(result.drop("audited_recall"))) == cluster_brute_force(
        vectors, [0] * len(vectors), 0.93
    )
    assert rows_of(
        into_tiles_spy.call_args.args[0].filter("NOT settled").select("node")
    ) == [(0,)]


def test_merges_large_clusters_connected_by_single_links(spark):
    def make_unit_vector(angle, elevation=0.0):
        return (
            np.cos(elevation) * (np.cos(angle) * axes[0] + np.sin(angle) * axes[1])
            + np.sin(elevation) * axes[2]
        )

    rng, axes, vectors, expected_degrees = np.random.default_rng(7), np.eye(16), [], []
    for cluster_id in range(4):
        # The threshold angle is 0.376. Two members each link to one member of an adjacent cluster, a third to an outlier.
        centre_angle = 0.57 * cluster_id
        vectors += [
            make_unit_vector(centre_angle - 0.1),
            make_unit_vector(centre_angle + 0.1),
            make_unit_vector(centre_angle, 0.1),
            make_unit_vector(centre_angle, 0.47),
        ]
        vectors += list(
            make_unit_vector(centre_angle) + rng.normal(0, 0.003, (1_997, 16))
        )
        expected_degrees += [
            1_999 + (cluster_id > 0),
            1_999 + (cluster_id < 3),
            2_000,
            1,
            *[1_999] * 1_997,
        ]
    result = duplicates.find_embedding_duplicates(
        make_embeddings_df(spark, np.array(vectors, np.float32)), 0.93
    )
    result = sorted(rows_of(result.drop("audited_recall")))
    assert len({row[2] for row in result}) == 1
    assert result == [
        (node, degree, 0, node == 0) for node, degree in enumerate(expected_degrees)
    ]


def test_recall_audit_retries_nn_descent_when_links_are_missed(spark, monkeypatch):
    for name, value in {"TREES": 1, "DEGREE": 2}.items():
        monkeypatch.setattr(duplicates, name, value)
    rng = np.random.default_rng(3)
    vectors = (
        np.tile(rng.standard_normal((400, 64)), (2, 1)) + rng.normal(0, 0.2, (800, 64))
    ).astype(np.float32)
    expected_links = sum(
        row[1] for row in cluster_brute_force(vectors, [0] * 800, 0.93)
    )

    def measure_recalls():
        result = duplicates.find_embedding_duplicates(
            make_embeddings_df(spark, vectors), 0.93
        )
        return result.agg(
            F.sum("n_links") / expected_links, F.min("audited_recall")
        ).first()

    assert min(measure_recalls()) >= duplicates.TARGET_RECALL
    monkeypatch.setattr(duplicates, "MAX_ATTEMPTS", 1)
    true_recall, audited_recall = measure_recalls()
    assert (
        audited_recall == pytest.approx(true_recall, abs=0.01)
        and audited_recall < duplicates.TARGET_RECALL
    )


def test_recall_audit_detects_missed_pairs_despite_large_clusters(spark, monkeypatch):
    for name, value in {"TREES": 1, "DEGREE": 2, "AUDITED_NODES": 100}.items():
        monkeypatch.setattr(duplicates, name, value)
    rng = np.random.default_rng(8)
    pairs = np.tile(rng.standard_normal((200, 64)), (2, 1)) + rng.normal(
        0, 0.2, (400, 64)
    )
    clusters = [
        rng.standard_normal(64) + rng.normal(0, 0.01, (size, 64))
        for size in (300, 80, 80, 80)
    ]
    vectors = np.vstack([pairs, *clusters]).astype(np.float32)
    expected_links = sum(
        row[1] for row in cluster_brute_force(vectors[:400], [0] * 400, 0.93)
    )
    result = duplicates.find_embedding_duplicates(
        make_embeddings_df(spark, vectors), 0.93
    ).filter("vec_id < 400")
    assert (
        result.agg(F.sum("n_links")).first()[0] / expected_links
        >= duplicates.TARGET_RECALL
    )


def test_duplicate_detection_handles_edge_case_rows(spark):
    vectors = [
        [1.0, 0.0],
        [3.0, 0.1],
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
        *EDGE_CASE_VECTORS,
        *EDGE_CASE_VECTORS,
    ]
    df = make_embeddings_df(
        spark, vectors, [0, 0, 1, None, None] + [0] * (len(vectors) - 5)
    )
    df = with_conflicting_columns(
        df.union(df).union(make_df(spark, EMBEDDINGS_SCHEMA, [(None, [1.0, 0.0], 0)]))
    )
    result = duplicates.find_embedding_duplicates(df, 0.93, F.col("label")).drop(
        "audited_recall"
    )
    singletons = [(node, 0, node, True) for node in range(2, len(vectors))]
    assert sorted(rows_of(result)) == [(0, 1, 0, True), (1, 1, 0, False), *singletons]


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    assert not collect_dicts(
        vector_search.search(vector_search.build_index(empty_df, 3), empty_df, 3)
    )
    assert not collect_dicts(duplicates.find_embedding_duplicates(empty_df, 0.9))
