"""Count the frequent phrases of each language exactly, using the SON algorithm (Savasere,
Omiecinski and Navathe, 1995).

Texts are hash-partitioned into a few shards. A phrase that meets the global minimum support meets a
proportional threshold in at least one shard, so each shard is mined exhaustively at that threshold,
the results are unioned, and a second pass counts those candidates in all texts. The shard count is
kept low because the local support would otherwise drop to 1, making every phrase a candidate.

Each shard is therefore distributed across the cluster: texts in blocks, phrases in buckets. Mining
shuffles only short hash codes, and the union is sent back to each block as one flag per phrase, so
nothing is broadcast. A hash collision only adds a candidate, as the second pass counts the phrases
themselves.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    when,
    xxhash64,
)

from trisketch.arguments import require_positive
from trisketch.llm.arrays import (
    to_binary_array,
    mark_group_starts,
    flatten_bytes,
    lengths_to_offsets,
)
from trisketch.plans.joins import Sized
from trisketch.plans.scratch import materialize

# STOPS delimit phrases; BLANKS only delimit words.
STOPS = ".,;:!?\n\x0b\x0c\r"
BLANKS = " \t"

_IS_STOP = np.isin(np.arange(256), list(STOPS.encode()))
_IN_WORD = ~np.isin(np.arange(256), list((STOPS + BLANKS).encode()))
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# 2^64 divided by the golden ratio, an odd multiplier that mixes bits well.
_SCATTER = np.uint64(0x9E3779B97F4A7C15)


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    shards: int = 3,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``(lang, phrase, words, count)`` for phrases that occur at least ``min_count`` times.

    A phrase is 1 to ``max_words`` consecutive words with none of ``STOPS`` between them, joined by
    spaces and with A-Z lowercased. The empty phrase holds its language's total word count. A null
    ``lang`` is treated as ``und`` and a null text as empty. Duplicate rows are each counted, and
    other columns are ignored.
    """
    require_positive(min_count=min_count, max_words=max_words)
    require_positive(shards=shards, block_bytes=block_bytes)
    local_support = math.ceil(min_count / shards)
    texts, blocks_per_shard = _assign_blocks(docs, shards, block_bytes)
    blocks = texts.groupBy("block")
    shard_buckets = blocks.applyInArrow(
        lambda block: _bucket_phrases(
            block, max_words, shards, blocks_per_shard, local_support
        ),
        "shard long, bucket long, block long, codes binary, counts binary",
    ).groupBy("shard", "bucket")
    local_frequent = shard_buckets.applyInArrow(
        lambda cell: _mine_frequent_codes(cell, local_support),
        "bucket long, codes binary",
    )
    candidates = local_frequent.withColumn(
        "shard", explode(expr(f"sequence(0L, {shards - 1})"))
    )
    candidate_masks = shard_buckets.cogroup(
        candidates.groupBy("shard", "bucket")
    ).applyInArrow(_mark_frequent_codes, "block long, bucket long, marks binary")
    counts = blocks.cogroup(candidate_masks.groupBy("block")).applyInArrow(
        lambda block, masks: _count(block, masks, max_words),
        "lang binary, phrase binary, words int, count long",
    )
    return (
        counts.groupBy("lang", "phrase", "words")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
        .selectExpr(
            "string(lang) AS lang", "string(phrase) AS phrase", "words", "count"
        )
    )


def _assign_blocks(
    docs: DataFrame, shards: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Return ``(block, lang, text, copies)`` rows and the number of blocks per shard.

    Long texts are split at ``STOPS``. Identical texts hash to the same block, so duplicates that
    would cause skew are first collapsed into one row.
    """
    chunk_size = max(1, block_bytes // 16)
    split_text = regexp_extract_all(
        "text", lit(f"(?s).{{1,{chunk_size}}}+[^{STOPS}]*+"), 0
    )
    chunks = when(octet_length("text") > chunk_size, split_text).otherwise(
        array("text")
    )
    texts = (
        docs.filter("text <> ''")
        .select(
            coalesce("lang", lit("und")).alias("lang"), explode(chunks).alias("text")
        )
        .withColumn("tag", xxhash64("lang", "text"))
    )
    is_hot_key = f"copies > 1 AND copies * bytes > {chunk_size}"
    text_stats = materialize(
        texts.groupBy("tag").agg(
            count("*").alias("copies"), F.max(octet_length("text")).alias("bytes")
        ),
        "text-loads",
        bytes=f"coalesce(sum(if({is_hot_key}, 1, copies) * bytes), 0)",
        crowds=f"count_if({is_hot_key})",
    )
    hot_keys = Sized(
        text_stats.frame.filter(is_hot_key).select("tag"), text_stats.metrics["crowds"]
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    blocks_per_shard = math.ceil(
        max(text_stats.metrics["bytes"] / block_bytes, parallelism) / shards
    )
    assigned = _collapse_hot_duplicates(texts, hot_keys).selectExpr(
        f"pmod(tag, {shards * blocks_per_shard}) AS block",
        "binary(lang) AS lang",
        "binary(text || '.') AS text",
        "count AS copies",
    )
    return assigned, blocks_per_shard


def _collapse_hot_duplicates(texts: DataFrame, crowds: Sized) -> DataFrame:
    if not crowds.small:
        return texts.groupBy(texts.columns).count()
    uncollapsed = texts.withColumn("count", expr("1L"))
    if not crowds.rows:
        return uncollapsed
    collapsed = (
        texts.join(crowds.join_side(), "tag", "left_semi")
        .groupBy(texts.columns)
        .count()
    )
    return uncollapsed.join(crowds.join_side(), "tag", "left_anti").unionByName(
        collapsed
    )


class _TrieLevel(NamedTuple):
    """The distinct phrases of one length, each a prefix from the previous level plus a last word."""

    stems: np.ndarray
    last_words: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


class _PhraseTrie:
    """A trie of a block's phrases, with one root per language. Texts must end in one of ``STOPS``."""

    def __init__(self, block: pa.Table, max_words: int) -> None:
        data, offsets = flatten_bytes(block["text"].combine_chunks())
        in_word = _IN_WORD[data]
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        words = to_binary_array(
            _LOWER_CASE[data[in_word]], lengths_to_offsets(ends - starts)
        )
        words = words.dictionary_encode()
        langs = block["lang"].combine_chunks().dictionary_encode()
        self.words = words.dictionary
        self.langs = langs.dictionary
        self.levels = []
        words_per_text = np.diff(np.searchsorted(starts, offsets))
        segment_ids = np.searchsorted(np.flatnonzero(_IS_STOP[data]), starts)
        has_next = np.diff(segment_ids, append=-1) == 0
        word_ids = words.indices.to_numpy()
        weights = block["copies"].to_numpy().repeat(words_per_text)
        ids = langs.indices.to_numpy().repeat(words_per_text)
        positions = np.arange(len(starts))
        hashes = _hash_values(self.langs)
        word_hashes = _hash_values(self.words)
        for _ in range(max_words):
            ngrams = pa.array(
                ids.astype(np.int64) << 32 | word_ids[positions]
            ).dictionary_encode()
            ids = ngrams.indices.to_numpy()
            pairs = ngrams.dictionary.to_numpy()
            prefix_ids = pairs >> 32
            last_words = pairs & 0xFFFFFFFF
            hashes = hashes[prefix_ids] * _SCATTER
            hashes = (hashes ^ hashes >> 29) + word_hashes[last_words]
            counts = np.bincount(ids, weights[positions]).astype(np.int64)
            self.levels.append(_TrieLevel(prefix_ids, last_words, hashes, counts))
            ids = ids[has_next[positions]]
            positions = positions[has_next[positions]] + 1

    def by_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all hashes in ascending order, and their indices in the concatenated levels."""
        hashes = np.concatenate([level.hashes for level in self.levels])
        order = np.argsort(hashes)
        return hashes[order], order

    def spelled(self, length: int, ids: np.ndarray) -> pa.Table:
        """Decode the ids of phrases of one length into ``(lang, phrase, words, count)`` rows."""
        counts = self.levels[length - 1].counts[ids]
        words = []
        for level in reversed(self.levels[:length]):
            words.insert(0, self.words.take(level.last_words[ids]))
            ids = level.stems[ids]
        phrases = pc.binary_join_element_wise(*words, b" ")
        columns = [
            self.langs.take(ids),
            phrases,
            np.full(len(ids), length, np.int32),
            counts,
        ]
        return pa.table(columns, ["lang", "phrase", "words", "count"])


def _hash_values(values: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values))


def _bucket_phrases(
    block: pa.Table, max_words: int, shards: int, buckets: int, local_support: int
) -> pa.Table:
    """Bucket a block's phrases by hash: the high 32 bits pick the bucket, the low 32 are the code."""
    trie = _PhraseTrie(block, max_words)
    block_id = block["block"][0].as_py()
    hashes, order = trie.by_hash()
    counts = np.concatenate([level.counts for level in trie.levels])
    counts = np.minimum(counts, local_support).astype(
        np.min_scalar_type(local_support)
    )[order]
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.int64)
    bucket_starts = np.flatnonzero(mark_group_starts(bucket_ids))
    offsets = np.append(bucket_starts, len(bucket_ids))
    return pa.table(
        {
            "shard": np.full(len(bucket_starts), block_id % shards),
            "bucket": bucket_ids[bucket_starts],
            "block": np.full(len(bucket_starts), block_id),
            "codes": to_binary_array(hashes.astype(np.uint32), offsets),
            "counts": to_binary_array(counts, offsets),
        }
    )


def _mine_frequent_codes(cell: pa.Table, local_support: int) -> pa.Table:
    """Return the hash codes in one ``(shard, bucket)`` group that meet the local support."""
    counts = flatten_bytes(cell["counts"].combine_chunks())[0].view(
        np.min_scalar_type(local_support)
    )
    codes = pa.array(_unpack_codes(cell)[0]).dictionary_encode()
    frequent = codes.dictionary.to_numpy()[
        np.bincount(codes.indices, counts) >= local_support
    ]
    return pa.table({"bucket": cell["bucket"][:1], "codes": [frequent.tobytes()]})


def _mark_frequent_codes(cell: pa.Table, union: pa.Table) -> pa.Table:
    """For each block in a ``(shard, bucket)`` group, flag the codes frequent in any shard."""
    codes, offsets = _unpack_codes(cell)
    is_candidate = pc.is_in(
        pa.array(codes), pa.array(_unpack_codes(union)[0])
    ).to_numpy(zero_copy_only=False)
    return cell.select(["block", "bucket"]).append_column(
        "marks", to_binary_array(is_candidate, offsets)
    )


def _count(block: pa.Table, masks: pa.Table, max_words: int) -> pa.Table:
    """Count a block's candidate phrases and its total words per language."""
    trie = _PhraseTrie(block, max_words)
    order = trie.by_hash()[1]
    is_candidate = np.empty(len(order), bool)
    is_candidate[order] = flatten_bytes(
        masks.sort_by("bucket")["marks"].combine_chunks()
    )[0]
    level_offsets = lengths_to_offsets([len(level.counts) for level in trie.levels])
    phrase_tables = [
        trie.spelled(length, np.flatnonzero(mask))
        for length, mask in enumerate(np.split(is_candidate, level_offsets[1:-1]), 1)
    ]
    unigrams = trie.levels[0]
    num_langs = len(trie.langs)
    totals = np.bincount(unigrams.stems, unigrams.counts, num_langs).astype(np.int64)
    totals_table = pa.table(
        [trie.langs, [b""] * num_langs, [0] * num_langs, totals],
        schema=phrase_tables[0].schema,
    )
    return pa.concat_tables([totals_table, *phrase_tables])


def _unpack_codes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(table["codes"].combine_chunks())
    return data.view(np.uint32), offsets // 4
