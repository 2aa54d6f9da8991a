"""Detect near-duplicate documents using SimHash fingerprints of their word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from trisketch.arguments import require_positive
from trisketch.llm.arrays import lengths_to_offsets, concat_ranges
from trisketch.llm.documents import DOC_KEY, key_documents
from trisketch.llm.hamming import hamming_links
from trisketch.llm.texts import map_texts
from trisketch.operators.graph.components import connected_components
from trisketch.plans.joins import HotKeys, lookup_join
from trisketch.plans.scratch import materialize

SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 14


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a whole text, as a signed long.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text with fewer words than a
    shingle is treated as one shingle, and a null text or one without words has the fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)
    return map_texts(
        text, lambda: lambda texts: _fingerprints(texts, shingle_words), "long"
    )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest id in the row's connected component; it is null only if all of those ids are null.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    return clusters.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    Null ids sort last. Ties on id are broken by a hash of the row's content.
    """
    canonical_keys = (
        _assign_clusters(docs, shingle_words, max_distance)
        .select("first.id", "first.tag")
        .distinct()
    )
    tie_breaker = xxhash64(to_json(col("row").dropFields("text")))
    return (
        key_documents(docs)
        .withColumn(
            "copy", row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tie_breaker))
        )
        .filter("copy = 1")
        .join(canonical_keys, DOC_KEY, "left_semi")
        .select("row.*")
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id and fingerprint, with its cluster's canonical document as ``first``."""
    fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
    rows = materialize(
        key_documents(docs).select(*DOC_KEY, "row.doc_id", fingerprint), "fingerprints"
    ).frame
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first"), count("*").alias("copies")
        ),
        "distinct",
    )
    edges = hamming_links(distinct.select("fingerprint"), max_distance)
    members = connected_components(edges).withColumnRenamed("vertex", "fingerprint")
    members = materialize(members.join(distinct.frame, "fingerprint"), "members").frame
    canonical_docs = materialize(
        members.groupBy("component").agg(F.min("first").alias("linked")), "firsts"
    )
    labeled_members = lookup_join(
        members.select("fingerprint", "component"), canonical_docs, ["component"]
    )
    clusters = materialize(
        distinct.frame.join(labeled_members, "fingerprint", "left").select(
            "fingerprint", coalesce("linked", "first").alias("first")
        ),
        "classes",
    )
    return lookup_join(
        rows,
        clusters,
        ["fingerprint"],
        HotKeys(distinct.frame, ["fingerprint"], "copies"),
    )


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(trimmed)
    words = word_lists.values.cast(pa.binary())
    offsets = word_lists.offsets.to_numpy()
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    sizes = np.minimum(np.diff(offsets), shingle_words)
    counts = (np.diff(offsets) - sizes + 1) * has_words
    text_ids = np.repeat(np.arange(len(texts)), counts)
    starts = concat_ranges(offsets[:-1], counts)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        hashes = _shingle_hashes(words, starts[batch], sizes[text_ids[batch]])
        batch_text_ids, group_starts = np.unique(text_ids[batch], return_index=True)
        bit_counts[batch_text_ids] += _bit_counts(hashes, group_starts)
    majority_bits = np.packbits(
        2 * bit_counts > counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _shingle_hashes(
    words: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    grouped = pa.LargeListArray.from_arrays(
        lengths_to_offsets(sizes), words.take(concat_ranges(starts, sizes))
    )
    shingles = pc.binary_join(grouped, pa.scalar(b" ")).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    return np.fromiter(hashes, "<u8", len(shingles))


def _bit_counts(hashes: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    """Count how often each bit is set per group of hashes, packing four 16-bit counters per sum."""
    lanes = [
        np.add.reduceat(hashes >> bit & 0x0001_0001_0001_0001, group_starts)
        for bit in range(16)
    ]
    return np.stack(
        [lane.view("<u2").reshape(-1, 4) for lane in lanes], axis=2
    ).reshape(-1, 64)
