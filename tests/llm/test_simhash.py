import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import documents, connected_component_labels, generate_text
from tests.support import assert_plan_is_distributed, assert_rows, collect_sorted_rows
from tillhouse.llm import queries, simhash
from tillhouse.llm.vantage import VantagePointIndex, VantageTree, hamming_distance
from tillhouse.session import create_literal_df


def plain_fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return isolated points, chains with steps at or just above the Hamming threshold, and a dense cluster."""
    rng = np.random.default_rng(5)

    def random_bitmask(num_bits):
        return np.bitwise_or.reduce(
            np.int64(1) << rng.choice(64, num_bits, replace=False)
        )

    isolated = rng.integers(-(2**63), 2**63, 700)
    chains = [
        np.bitwise_xor.accumulate(
            [start, *map(random_bitmask, rng.choice([4, 4, 5], 8))]
        )
        for start in isolated[:90]
    ]
    return np.unique(
        np.concatenate(
            [
                isolated,
                *chains,
                [random_bitmask(n) for n in rng.integers(1, 5, 500)],
                [0, -1],
            ]
        )
    )


def test_index_matches_brute_force_pairs_and_prunes_search(points):
    actual = np.hstack(list(VantagePointIndex(points).pairs(points, 4)))
    expected = points[np.argwhere(hamming_distance(points[:, None], points) <= 4)]
    assert sorted(actual.T.tolist()) == sorted(expected.tolist())
    visits = sum(
        len(indexes) for _, indexes in VantageTree.fit(points, 7).visits(points, 4)
    )
    assert visits < 0.4 * 2**7 * len(points)


@pytest.mark.parametrize(
    ("shard_size", "tree_size"), [(100, 10**6), (60, 130)], ids=["one tree", "forest"]
)
def test_grouping_preserves_cross_shard_edges(spark, points, shard_size, tree_size):
    fingerprints_df = create_literal_df(
        spark, [(point,) for point in points.tolist()], "fingerprint bigint"
    )
    roots = dict(
        collect_sorted_rows(
            simhash.fingerprint_groups(fingerprints_df, 4, shard_size, tree_size)
        )
    )
    expected = points[
        connected_component_labels(hamming_distance(points[:, None], points) <= 4)
    ]
    assert [roots.get(point, point) for point in points.tolist()] == expected.tolist()


def test_fingerprint_matches_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÉA b\x0b\x0cc",
        "a\xa0b\x1fc d e f",
        "x " * 9,
        "a b c d e",
        generate_text(1, 40_000),
    ]
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text")
    )
    assert [value % 2**64 for _, value in collect_sorted_rows(result_df)] == list(
        map(plain_fingerprint, texts)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, no_broadcast):
    text = generate_text(1, 3000)
    unique_rows = [
        (1, text),
        (5, None),
        (7, generate_text(2, 50)),
        (7, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]
    duplicates = [
        (1, text),
        (2, text.replace("ba", "BA")),
        (3, f"{text} more"),
        (None, text),
        (6, ""),
        unique_rows[-1],
    ]
    assert_rows(
        simhash.drop_near_duplicates(documents(spark, duplicates + unique_rows)),
        collect_sorted_rows(documents(spark, unique_rows)),
    )
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


def test_component_labels_ignore_null_ids(spark):
    rows = [(None, "a"), (4, "a"), (4, "a"), (None, "b")]
    result_df = simhash.simhash_components(documents(spark, rows)).drop("fingerprint")
    assert_rows(result_df, [(None, 4), (4, 4), (4, 4), (None, None)])


def test_simhash_groups_match_brute_force_on_sample_documents(spark, data_dir):
    ids, texts = zip(
        *sorted(
            collect_sorted_rows(
                spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
            )
        )
    )
    fingerprints = np.array([plain_fingerprint(text) for text in texts], np.uint64)
    labels = connected_component_labels(
        hamming_distance(fingerprints[:, None], fingerprints) <= 4
    )
    result_df = queries.simhash_groups(spark, data_dir)
    assert_plan_is_distributed(result_df)
    assert_rows(
        result_df,
        [(ids[n], f"{fingerprints[n]:016x}", ids[labels[n]]) for n in range(len(ids))],
    )
