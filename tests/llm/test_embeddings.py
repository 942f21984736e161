import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from corretaje.llm import embeddings
from corretaje.llm.embeddings import find_near_duplicate_vectors
from corretaje.llm.nn_descent import NNDescentConfig
from corretaje.llm.queries import near_duplicate_embeddings
from tests.building import values
from tests.llm.graphs import components_and_degrees
from tests.llm.texts import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def brute_force_near_duplicates(vectors: np.ndarray) -> list[tuple[int, int]]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return components_and_degrees(
        range(len(normalized)),
        zip(*np.nonzero(np.triu(normalized @ normalized.T >= 0.9, 1))),
    )


def collect_near_duplicates(spark, vectors: np.ndarray, **options) -> list:
    return sorted(
        find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist())), **options
        ).collect()
    )


def test_pairs_chains_and_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(11)
    groups = [rng.normal(size=(900, 48))]
    for size, noise in [(2, 0.2), (7, 0.1), (30, 0.1), (260, 0.05), (150, 0.3)]:
        groups.append(rng.normal(size=48) + noise * rng.normal(size=(size, 48)))
    for cosine, size in [(0.9002, 2), (0.8998, 2), (0.95, 9)]:
        angles = np.arccos(cosine) * np.arange(size)
        plane = np.linalg.qr(rng.normal(size=(48, 2)))[0]
        groups.append(np.column_stack([np.cos(angles), np.sin(angles)]) @ plane.T)
    vectors = rng.permutation(
        np.concatenate([*groups, groups[4][:5], 3 * groups[2], [groups[0][0]] * 400])
    )

    actual = collect_near_duplicates(spark, vectors, tile_points=100)
    assert [
        (row.component_id, row.n_links) for row in actual
    ] == brute_force_near_duplicates(vectors)
    assert all(
        row.kept == (row.vec_id == row.component_id) and row.audited_recall > 0.99
        for row in actual
    )


def test_tight_cluster_is_only_counted_and_attached_chain_is_not_tiled(
    spark, monkeypatch
):
    rng = np.random.default_rng(15)
    tiled_inputs = []
    original_tiled_findings = embeddings._tiled_findings
    chain = [np.eye(48)[0]]
    for step in rng.normal(size=(300, 48)):
        step -= step @ chain[-1] * chain[-1]
        chain.append(
            0.93 * chain[-1] + np.sqrt(1 - 0.93**2) * step / np.linalg.norm(step)
        )
    vectors = np.concatenate([chain, chain[0] + 0.002 * rng.normal(size=(500, 48))])

    monkeypatch.setattr(
        embeddings,
        "_tiled_findings",
        lambda *args: tiled_inputs.append(args[0]) or original_tiled_findings(*args),
    )
    assert [
        (row.component_id, row.n_links)
        for row in collect_near_duplicates(spark, vectors)
    ] == brute_force_near_duplicates(vectors)
    assert Counter(values(tiled_inputs[-1], "shell")) == {0: 501, 1: 1}


def test_nn_descent_recovers_from_poor_seeding_and_audit_estimates_recall(spark):
    rng = np.random.default_rng(12)
    vectors = np.repeat(rng.normal(size=(40, 32)), 25, axis=0) + 0.15 * rng.normal(
        size=(1000, 32)
    )
    expected_degree_sum = sum(
        degree for _, degree in brute_force_near_duplicates(vectors)
    )

    seed_only = collect_near_duplicates(
        spark,
        vectors,
        descent=NNDescentConfig(tables=3, bucket_size=2, max_passes=0, recall=0),
    )
    seed_recall = sum(row.n_links for row in seed_only) / expected_degree_sum
    assert seed_recall < 0.5 and seed_only[0].audited_recall == pytest.approx(
        seed_recall, abs=0.05
    )
    refined = collect_near_duplicates(
        spark,
        vectors,
        descent=NNDescentConfig(tables=3, bucket_size=2, recall=0, tolerance=0.05),
    )
    assert sum(row.n_links for row in refined) / expected_degree_sum > 0.9


def test_edges_between_dense_clusters_are_audited_and_found(spark):
    rng = np.random.default_rng(13)
    angle = np.arccos(0.91)
    planes = [np.linalg.qr(rng.normal(size=(32, 2)))[0] for _ in range(8)]
    centroids = np.concatenate(
        [
            np.array([[1, 0], [np.cos(angle), np.sin(angle)]]) @ plane.T
            for plane in planes
        ]
    )
    vectors = np.repeat(centroids, 70, axis=0) + 1e-5 * rng.normal(size=(16 * 70, 32))

    seed_only = collect_near_duplicates(
        spark, vectors, descent=NNDescentConfig(tables=1, max_passes=0, recall=0)
    )
    assert seed_only[0].audited_recall == pytest.approx(
        np.mean([row.n_links / 139 for row in seed_only])
    )
    actual = collect_near_duplicates(spark, vectors, descent=NNDescentConfig(tables=1))
    assert [
        (row.component_id, row.n_links) for row in actual
    ] == brute_force_near_duplicates(vectors)


def test_probes_scale_with_table_size_and_low_recall_falls_back_to_exact_search(
    spark, monkeypatch
):
    monkeypatch.setattr("corretaje.llm.nn_descent._PROBES_AT_ONCE", 150)
    monkeypatch.setattr("corretaje.llm.nn_descent._POINTS_AT_ONCE", 110)
    rng = np.random.default_rng(14)
    unique_vectors = rng.normal(size=(360, 32))
    vectors = np.concatenate(
        [unique_vectors, unique_vectors[:40] + 0.2 * rng.normal(size=(40, 32))]
    )
    config = NNDescentConfig(
        tables=1, bucket_size=2, probes=1, probe_every=1, max_passes=0
    )
    approximate = collect_near_duplicates(
        spark, vectors, descent=replace(config, recall=0)
    )
    assert approximate[0].audited_recall == pytest.approx(
        sum(row.n_links for row in approximate) / 80
    )

    with pytest.warns(
        UserWarning,
        match=re.escape(f"recall of only {approximate[0].audited_recall:.6f}"),
    ):
        exact = collect_near_duplicates(spark, vectors, descent=config, tile_points=150)
    assert [
        (row.component_id, row.n_links) for row in exact
    ] == brute_force_near_duplicates(vectors)
    assert (
        collect_near_duplicates(
            spark, unique_vectors, descent=NNDescentConfig(probes=1, max_passes=0)
        )[0].audited_recall
        is None
    )


def test_invalid_vectors_have_no_edges(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows += [(23, [1.0, 1.0, 0.0])] * 2
    expected = [(n, 0, n, True) for n in [*range(12), 20]] + [(23, 1, 23, True)] * 2
    expected += [(21, 2, 21, True), (22, 2, 21, False), (None, 2, 21, False)]
    assert Counter(
        row[:4] for row in find_near_duplicate_vectors(table(spark, rows)).collect()
    ) == Counter(expected)


def test_query_returns_no_rows_for_empty_input(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert values(near_duplicate_embeddings(spark, str(tmp_path))) == []
