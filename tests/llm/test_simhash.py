"""Tests for SimHash against a reference implementation, and for the trie join against brute-force comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from recenso.llm.jobs import simhash_near_duplicates
from recenso.llm.simhash import drop_near_duplicates, cluster_by_simhash
from recenso.llm.trie_join import find_close_pairs, find_spanning_links
from recenso.session import summary_frame
from tests.llm.corpora import (
    connected_components,
    make_documents_df,
    edge_case_rows,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def make_fingerprint_clusters(seed, count, bits=64):
    """Generate fingerprint clusters, deriving each new member by flipping one to five bits of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**bits - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(bits), rng.randint(1, 5)))
        fingerprints.append(
            rng.getrandbits(bits)
            if rng.random() < 0.2
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_close_pairs_match_brute_force_without_duplicates(monkeypatch, distance):
    monkeypatch.setattr("recenso.llm.trie_join.PAIRS_PER_STEP", 500)
    fingerprints = make_fingerprint_clusters(distance, 1200, bits=32)
    actual = [
        [left, right]
        for pairs in find_close_pairs(fingerprints, 4, distance)
        for left, right in zip(*pairs)
    ]
    assert sorted(actual) == brute_force_close_pairs(fingerprints, distance)


@pytest.mark.parametrize(("distance", "node_size"), [(3, 10**6), (3, 150), (4, 400)])
def test_spanning_links_preserve_connected_components(spark, distance, node_size):
    fingerprints = make_fingerprint_clusters(node_size, 2000)
    node_index = {
        node: i for i, node in enumerate(fingerprints.view(np.int64).tolist())
    }
    edges = find_spanning_links(
        summary_frame(spark, list(zip(node_index)), "node long"), distance, node_size
    ).collect()
    actual = connected_components(
        len(node_index), [(node_index[src], node_index[dst]) for src, dst in edges]
    )
    assert actual == connected_components(
        len(node_index), brute_force_close_pairs(fingerprints, distance)
    )


def test_sample_clusters_match_reference(spark, sample):
    rows = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = connected_components(len(rows), brute_force_close_pairs(fingerprints, 3))
    expected = [
        (row[0], f"{simhash:016x}", rows[root][0])
        for row, simhash, root in zip(rows, fingerprints, roots)
    ]
    assert_same_rows(simhash_near_duplicates(spark, sample), expected)


@pytest.mark.usefixtures("cluster_plans")
def test_clusters_edge_case_rows(spark):
    rows = edge_case_rows() + [(None, "ONE"), (7, "two Words")]
    result = (
        cluster_by_simhash(make_documents_df(spark, rows))
        .select("document.doc_id", "fingerprint", "component_id")
        .collect()
    )
    roots = {reference_fingerprint(""): 900, reference_fingerprint("one"): -7}
    expected = [
        (doc_id, simhash := reference_fingerprint(text), roots.get(simhash, doc_id))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [
            (doc_id, simhash % 2**64, component_id)
            for doc_id, simhash, component_id in result
        ],
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    long_text = generate_prose(random.Random(2), 4000)
    near_duplicates = [
        (doc_id, f"{long_text} {doc_id % 7}") for doc_id in range(10, 60)
    ]
    docs_df = make_documents_df(spark, edge_case_rows() + near_duplicates)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {row for row in edge_case_rows() if row[0] not in (901, 902)} | {
        near_duplicates[0]
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(expected))


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
