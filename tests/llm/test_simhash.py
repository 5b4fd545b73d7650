import itertools
import random

import numpy as np
import pytest
import xxhash

from taplake.llm import queries
from taplake.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from taplake.session import session_settings
from taplake.sources.tables import read_table
from tests.llm.corpora import (
    SAMPLE_DIR,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, table


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        component_by_node.update(
            dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
        )
    return component_by_node


def find_near_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in itertools.combinations(set(fingerprints), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]


def brute_force_clusters(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    clusters = components(
        [fp for _, fp in fingerprints],
        find_near_pairs([fp for _, fp in fingerprints], 2),
    )
    for doc_id, fp in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in clusters[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


def make_near_duplicates():
    words = generate_prose(7, 900).split()
    return [(100 + i, " ".join(words[i * 3 :]).upper()) for i in range(40)]


def test_groups_match_brute_force(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    groups = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    expected = list(brute_force_clusters(rows))
    assert_same_rows(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in groups], expected
    )
    assert len({(fp, group_id) for _, fp, group_id in expected}) > len(
        {group_id for *_, group_id in expected}
    )


@pytest.mark.parametrize(
    "distance, tile_rows", [(0, 2048), (2, 2048), (2, 20), (3, 50)]
)
def test_edges_preserve_connected_components_with_skewed_buckets(
    spark, distance, tile_rows
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(60)] + [0, 2**63, 2**64 - 1] * 15
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for centre in centres * 8
    }
    signed_fingerprints = table(
        spark, "fingerprint long", [(fp - (fp >> 63 << 64),) for fp in fingerprints]
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        signed_edges = build_fingerprint_edges(
            signed_fingerprints, distance, tile_rows
        ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    assert components(fingerprints, edges) == components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_lowest_id_per_group(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    expected = {
        (doc_id, fp)
        for doc_id, fp, group_id in brute_force_clusters(rows)
        if doc_id == group_id
    }
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        [(row.doc_id, simhash(row.text)) for row in deduplicated.collect()], expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = read_table(spark, SAMPLE_DIR, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in brute_force_clusters(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, SAMPLE_DIR), expected)
