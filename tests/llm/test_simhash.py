from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from hazecast.llm.components import connected_components
from hazecast.llm.queries import near_duplicate_groups
from hazecast.llm.simhash import (
    build_anchor_flip_masks,
    find_near_duplicate_pairs,
    drop_near_copies,
    find_near_duplicates,
    compute_syndromes,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_repetitive_text,
    count_rows_by,
    make_documents_df,
    lower_ascii,
    make_unique_text,
    words_of,
)


def fingerprint(text: str | None) -> int:
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the first node of its connected component, in ``nodes`` order."""
    labels = {node: i for i, node in enumerate(nodes)}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return {node: nodes[i] for node, i in labels.items()}


def expected_components(rows) -> list[tuple]:
    """Return each row's ID, fingerprint and component ID, and whether it is the component's first row."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    fingerprints = [fingerprint(text) for _, text in rows]
    indices = list(range(len(rows)))
    roots = find_component_roots(
        indices,
        [
            (a, b)
            for a, b in combinations(indices, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    return [
        (rows[i][0], fingerprints[i], rows[roots[i]][0], roots[i] == i) for i in indices
    ]


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows and a chain of near-duplicates, each differing from the previous one by a single word."""
    words = make_unique_text(900, "original").split()
    edit_chain = []
    for step in range(40):
        words[step * 20] = make_unique_text(1, step)
        edit_chain.append((100 - step, " ".join(words)))
    case_variants = [
        (200, "Two\tWORDS"),
        (201, " two words "),
        (202, "TWÖ words"),
        (203, "twö words"),
    ]
    return [
        *EDGE_CASE_ROWS,
        *edit_chain,
        *case_variants,
        *[(300 + seed, make_repetitive_text(seed, seed)) for seed in range(12)],
    ]


def test_every_value_is_within_one_bit_of_a_codeword():
    values = np.random.default_rng(0).integers(0, 2**64, 500, np.uint64)
    radius_1_masks = build_anchor_flip_masks(1)
    radius_3_masks = build_anchor_flip_masks(3)
    assert all(len(masks) for masks in radius_1_masks)
    assert not any(
        compute_syndromes(value ^ radius_3_masks[syndrome]).any()
        for value, syndrome in zip(values, compute_syndromes(values))
    )
    assert sum(map(len, radius_3_masks)) == 1 + 64 + 2016 + 41664


@pytest.mark.parametrize(
    ("distance", "filter_bytes"), [(0, 2**20), (2, 2**20), (2, 0), (3, 0)]
)
def test_anchors_find_exactly_the_pairs_within_hamming_distance(
    spark, distance, filter_bytes
):
    rng, values = Random(distance), set()
    for centre in (0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(40)]):
        bits = [0, 63, *rng.sample(range(1, 63), 5)]
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3)))
            for _ in range(12)
        }
    signed_values = sorted(np.array(list(values), np.uint64).view(np.int64).tolist())
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    expected = {
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(
            count_rows_by(
                find_near_duplicate_pairs(fingerprints_df, distance, filter_bytes),
                "host",
                "visitor",
            )
        )
        == expected
    )


def test_connected_components_converge_over_multiple_iterations_with_small_tasks(spark):
    rng = Random(1)
    nodes = rng.sample(range(-500, 500), 300)
    chain_edges = list(zip(nodes[:60], nodes[1:61]))
    star_edges = [(nodes[61], node) for node in nodes[62:200]]
    edges = [
        *chain_edges,
        *star_edges,
        *[tuple(rng.choices(nodes[200:], k=2)) for _ in range(60)],
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=100
    )
    expected = {
        node: root
        for node, root in find_component_roots(sorted(nodes), edges).items()
        if node != root
    }
    assert count_rows_by(components_df, "node", "root") == Counter(expected.items())


def test_duplicate_groups_match_all_pairs_baseline(spark, rows):
    actual = find_near_duplicates(make_documents_df(spark, rows)).collect()
    expected = expected_components(rows)
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id, r.kept) for r in actual
    ) == Counter(expected)
    assert any(
        a[2] == b[2] < 200 and (a[1] ^ b[1]).bit_count() > 2
        for a, b in combinations(expected[3:], 2)
    )


def test_keeps_one_row_per_duplicate_group(spark, rows):
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert count_rows_by(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _, is_root in expected_components(rows) if is_root
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_all_pairs_baseline(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    groups = expected_components(zip(table["doc_id"], table["text"]))
    expected = [
        (doc_id, f"{simhash:016x}", root) for doc_id, simhash, root, _ in groups
    ]
    assert count_rows_by(near_duplicate_groups(spark, tiny_dir), "*") == Counter(
        expected
    )
