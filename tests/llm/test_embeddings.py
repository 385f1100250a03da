import numpy as np
import pytest

from tests.llm.support import connected_component_labels, with_conflicting_columns
from tests.support import assert_plan_is_distributed, assert_rows, collect_sorted_rows
from tillhouse.llm import embeddings, queries
from tillhouse.session import create_literal_df


def table(spark, rows, element_type="float"):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, f"vec_id bigint, embedding array<{element_type}>"
        )
    )


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


def brute_force_dedup(ids, vectors):
    adjacency = cosine_similarity_matrix(vectors) >= 0.9
    labels = connected_component_labels(adjacency)
    return [
        (ids[n], int(adjacency[n].sum()) - 1, ids[labels[n]], bool(labels[n] == n))
        for n in range(len(ids))
    ]


@pytest.mark.parametrize("dims", [3, 64, 1500])
def test_quantized_similarity_bounds_hold_for_all_pairs(dims):
    rng = np.random.default_rng(dims)
    vectors = rng.normal(size=dims) + rng.standard_t(2, (700, dims)) * 0.15
    exact_similarity = cosine_similarity_matrix(vectors)
    tile = embeddings.quantise(vectors)
    threshold = float(np.median(exact_similarity))
    row_indices, col_indices, is_definite_match = np.hstack(
        list(embeddings.find_candidate_pairs(tile, tile, threshold))
    )
    assert set(zip(*np.nonzero(np.triu(exact_similarity >= threshold, 1)))) <= set(
        zip(row_indices, col_indices)
    )
    assert (
        exact_similarity[row_indices, col_indices][is_definite_match == 1] >= threshold
    ).all() and len(row_indices) < 700 * 699 / 2


def test_components_match_brute_force_near_threshold_and_in_dense_clusters(
    spark, no_broadcast
):
    rng = np.random.default_rng(1)
    angles = np.cumsum(np.arccos(0.9) + rng.choice([-1e-6, 1e-6], 13))
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((13, 6))])
    cluster = rng.normal(size=8) + rng.normal(0, 0.25, (300, 8))
    vectors = np.vstack(
        [
            chain,
            cluster,
            rng.normal(size=(600, 8)),
            np.tile(cluster[0], (200, 1)),
            4 * cluster[:3],
        ]
    )
    vectors, ids = rng.permutation(vectors).astype(np.float32), [
        2**40 * n - 7 for n in range(len(vectors))
    ]
    result_df = embeddings.embedding_components(
        table(spark, zip(ids, vectors.tolist())), tile_components=800
    )
    assert_rows(result_df, brute_force_dedup(ids, vectors))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-320, 0.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    result_df = embeddings.embedding_components(
        table(spark, [*enumerate(invalid_vectors), *rows, (None, [1.0, 0.0])], "double")
    )
    expected_component = [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (22, 3, 20, False),
    ]
    assert_rows(
        result_df,
        [
            *[(n, 0, n, True) for n in [*range(12), 23]],
            *expected_component,
            (None, 0, None, False),
        ],
    )
    assert embeddings.embedding_components(table(spark, [])).count() == 0


def test_embedding_duplicates_match_brute_force_on_sample_data(spark, data_dir):
    ids, vectors = zip(
        *sorted(
            collect_sorted_rows(
                spark.read.parquet(f"{data_dir}/embeddings.parquet"),
                "vec_id",
                "embedding",
            )
        )
    )
    result_df = queries.embedding_duplicates(spark, data_dir)
    assert_plan_is_distributed(result_df)
    assert_rows(result_df, brute_force_dedup(ids, np.array(vectors)))
