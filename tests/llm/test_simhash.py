"""Tests for SimHash fingerprints and near-duplicate clusters against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    id_order,
    random_text,
)
from trisketch.llm.hamming import hamming_links
from trisketch.llm.simhash import drop_near_duplicates, cluster_near_duplicates, simhash
from trisketch.plans.joins import Sized


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text, shingle_size=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def connected_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def near_duplicate_groups(fingerprints, max_distance):
    values = np.array(sorted(set(fingerprints)), np.int64)
    pair_indices = np.argwhere(
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return connected_components(values.tolist(), values[pair_indices].tolist())


def expected_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = near_duplicate_groups([fp for _, fp in fingerprints], 3)
    return Counter(
        (
            doc_id,
            fp,
            min(
                (i for i, other_fp in fingerprints if other_fp in components[fp]),
                key=id_order,
            ),
        )
        for doc_id, fp in fingerprints
    )


@pytest.mark.parametrize("size", [1, 3, 5])
def test_simhash_matches_reference_on_edge_cases_and_long_texts(spark, size):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 20_000), "same " * 70_000]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    for text, actual in docs_df.select("text", simhash("text", size)).collect():
        assert actual == fingerprint(text, size)


@pytest.mark.parametrize(
    ("distance", "cell_limit"), [(0, 1024), (3, 1024), (3, 8), (4, 40)]
)
def test_hamming_link_components_match_brute_force(either, distance, cell_limit):
    rng, fingerprints = random.Random(distance), {0, 2**64 - 1, 2**63}
    for bit_range in [range(64), range(32), range(20, 44), range(52, 64)]:
        value = rng.getrandbits(64)
        for _ in range(150):
            value ^= sum(1 << bit for bit in rng.sample(bit_range, rng.randint(1, 5)))
            fingerprints.add(value)
    fingerprints = [to_signed_int64(value) for value in fingerprints]
    fingerprints_df = either.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = hamming_links(
        Sized(fingerprints_df, len(fingerprints)), distance, cell_limit
    ).collect()
    assert connected_components(fingerprints, edges) == near_duplicate_groups(
        fingerprints, distance
    )


def test_skewed_fingerprints_are_split_into_smaller_groups(spark, monkeypatch):
    def report_group_size(rows):
        return pa.table({"src": [len(rows)], "dst": [0]})

    monkeypatch.setattr("trisketch.llm.hamming._matcher", lambda _: report_group_size)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    fingerprints_df = session.range(3000).selectExpr(
        "xxhash64(id) | shiftleft(-1L, 32) AS fingerprint"
    )
    skewed_input = Sized(fingerprints_df, 3000)
    assert (
        hamming_links(skewed_input, 3, cell_limit=16).selectExpr("max(src)").first()[0]
        < 3000
    )


BASE_TEXT = random_text(7, 1500)
ROWS = [
    *((100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *((50 - i, f"{BASE_TEXT} {random_text(i, i)}") for i in range(12)),
    (None, BASE_TEXT),
    (None, random_text(8, 30)),
    *[(3, random_text(9, 30))] * 3,
    (3, random_text(10, 30)),
]


def test_clusters_duplicates_near_duplicates_and_edge_cases(either):
    assert collect_row_counts(
        cluster_near_duplicates(create_documents_df(either, ROWS))
    ) == expected_clusters(ROWS)


def test_keeps_one_unmodified_row_per_cluster(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    components = near_duplicate_groups([fingerprint(text) for _, text in ROWS], 3)
    expected = {
        (min(components[fp]), cluster_id)
        for _, fp, cluster_id in expected_clusters(ROWS)
    }
    row_counts = collect_row_counts(deduped_df)
    assert deduped_df.dtypes == docs_df.dtypes and row_counts <= collect_row_counts(
        docs_df
    )
    actual = [
        (min(components[fingerprint(row[1])]), row[0]) for row in row_counts.elements()
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0
