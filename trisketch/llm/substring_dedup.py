"""Deduplicate substrings across documents using a distributed suffix sort.

A byte is removed if it lies in a window of ``min_bytes`` that also occurs in a document with a
smaller id. Texts are compared as UTF-8 bytes, windows never cross document boundaries, and all
matches are evaluated against the original input. Null texts are treated as empty and null ids sort
last. Documents with equal ids are never deduplicated against each other.

Texts are partitioned into shards of a few megabytes, with long texts split into overlapping
segments. Then:

1. Each shard emits the anchor hashes of its windows to find those that also occur in other shards.
   Tree aggregation ensures that no single task receives data from every shard.
2. Each shard sorts the suffixes at its locally repeated anchors to find duplicates within the
   shard. An unresolved window is shuffled only if its anchor also occurs in another shard.
3. The shuffled suffixes are grouped by anchor and sorted again.
4. The suffixes of a hot anchor would not fit in one task, so step 3 spreads them across all tasks.
   Any of their windows still unresolved are handled with a minimum id per window and a salted join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trisketch.arguments import require_positive
from trisketch.llm.anchor_census import AnchorCounter
from trisketch.llm.anchored_windows import AnchoredWindows
from trisketch.llm.arrays import bounded_slices, mark_group_starts, flatten_bytes
from trisketch.llm.documents import DOC_KEY, key_documents, with_text
from trisketch.llm.packets import hash_partition, pack, packet_schema, unpack_packets
from trisketch.llm.texts import BATCH_BYTES
from trisketch.plans.joins import HotKeys, lookup_join, salted_join
from trisketch.plans.scratch import checkpoint, materialize

_RUN_SCHEMA = "id long, tag long, anchor int, key long, left int, right int, crowded boolean, text binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for every input row, including duplicate rows.

    ``spans`` holds the maximal removed byte ranges ``[start, end)`` in sorted order. ``kept`` holds
    the remaining bytes, which may include partial UTF-8 characters.
    """
    return _with_spans(docs, min_bytes, shard_bytes).select(
        "row.doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans"),
        _make_span_remover(whole_characters=False)("bytes", "spans").alias("kept"),
    )


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove duplicate passages and drop documents that become empty, preserving all columns.

    If any byte of a multi-byte character is removed, the whole character is removed.
    """
    affected_bytes = when(isnotnull("spans"), col("bytes"))
    remaining = _make_span_remover(whole_characters=True).asNondeterministic()(
        affected_bytes, "spans"
    )
    return with_text(
        _with_spans(docs, min_bytes, shard_bytes), remaining.cast("string")
    )


def _with_spans(docs: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    require_positive(min_bytes=min_bytes, shard_bytes=shard_bytes)
    keyed_docs = key_documents(docs)
    text_bytes = coalesce(col("row.text").cast("binary"), lit(b""))
    texts = keyed_docs.select(*DOC_KEY, text_bytes.alias("bytes"))
    spans = _merge_spans(_find_spans(texts, AnchoredWindows(min_bytes), shard_bytes))
    return keyed_docs.join(spans, DOC_KEY, "left").withColumn("bytes", text_bytes)


def _find_spans(
    texts: DataFrame, windows: AnchoredWindows, shard_bytes: int
) -> DataFrame:
    segments, num_shards = _shard_segments(texts, windows.length, shard_bytes)
    anchor_counter = AnchorCounter(num_shards, crowd=max(2, shard_bytes >> 9))
    shared_anchors = anchor_counter.shared(
        segments, lambda shard: windows.runs(shard)["key"].to_numpy()
    )
    cogrouped = segments.groupBy("shard").cogroup(
        checkpoint(shared_anchors).groupBy("destination")
    )
    runs = cogrouped.applyInArrow(
        lambda shard, packets: _sort_shard(shard, packets, windows, num_shards),
        packet_schema(_RUN_SCHEMA),
    )
    sort_results = checkpoint(
        runs.groupBy("destination").applyInArrow(
            lambda packets: _sort_across_shards(packets, windows),
            "id long, tag long, start long, end long, text binary",
        )
    )
    hot_anchor_spans = _find_duplicate_windows(sort_results.where("text IS NOT NULL"))
    return sort_results.where("text IS NULL").drop("text").unionByName(hot_anchor_spans)


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    window_stats = windows.groupBy("text").agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count("*").alias("copies"),
    )
    shared_windows = checkpoint(window_stats.where("first_id < last_id"))
    is_hot = HotKeys(shared_windows, ["text"], "copies").test("text")
    occurrences = salted_join(windows, shared_windows, ["text"], hot_left=is_hot)
    return occurrences.where("id > first_id").select(*DOC_KEY, "start", "end")


def _shard_segments(
    texts: DataFrame, window_bytes: int, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the segments ``(id, tag, start, text, shard)`` and the number of shards.

    Identical segments are colocated so that deduplicating them needs no further shuffle. If they
    would take up a large part of one shard, they are salted across as many shards as needed.
    """
    stride = max(window_bytes, shard_bytes >> 4)
    segments = (
        texts.where(length("bytes") >= window_bytes)
        .selectExpr(
            "*",
            f"explode(sequence(0, length(bytes) - {window_bytes}, {stride})) AS start",
        )
        .selectExpr(
            *DOC_KEY,
            "start",
            f"substring(bytes, start + 1, {stride + window_bytes - 1}) AS text",
        )
        .withColumn("content", xxhash64("text"))
    )
    sizes = segments.groupBy("content").agg(F.sum(length("text")).alias("bytes"))
    size_table = materialize(sizes, "loads", total="coalesce(sum(bytes), 0)")
    hot_hashes = materialize(size_table.frame.where(col("bytes") > 2 * stride), "heavy")
    size_table.discard()
    num_shards = max(1, math.ceil(size_table.metrics["total"] / shard_bytes))
    if hot_hashes.rows:
        joined = lookup_join(
            segments,
            hot_hashes,
            ["content"],
            HotKeys(hot_hashes.frame, ["content"], "bytes"),
        )
        salt = f"pmod(xxhash64(id, tag, start), bytes DIV {stride})"
        hot_segments = joined.where("bytes IS NOT NULL").distinct()
        hot_segments = hot_segments.withColumn(
            "content", expr(f"xxhash64(content, {salt})")
        )
        segments = joined.where("bytes IS NULL").unionByName(hot_segments)
    shard = pmod("content", lit(num_shards)).alias("shard")
    return segments.select(*DOC_KEY, "start", "text", shard), num_shards


def _sort_shard(
    segments: pa.Table, packets: pa.Table, windows: AnchoredWindows, num_shards: int
) -> pa.Table:
    """Return packed runs to compare across shards, plus null-text runs for local duplicates."""
    shared_anchors = unpack_packets(packets)
    runs = windows.runs(segments)
    data = flatten_bytes(segments["text"].combine_chunks())[0]
    keys = pd.Series(runs["key"].to_numpy())
    is_repeated_key = keys.duplicated(keep=False).to_numpy()
    duplicate_mask = np.zeros(len(runs), np.int64)
    duplicate_mask[is_repeated_key] = windows.repeated(
        windows.with_text(runs.filter(is_repeated_key), data)
    )

    anchor_idx = pd.Index(shared_anchors["key"].to_numpy()).get_indexer(keys)
    is_hot = np.append(shared_anchors["crowded"].to_numpy(), False)[anchor_idx]
    runs = runs.append_column("crowded", pa.array(is_hot, pa.bool_()))
    unresolved_mask = (windows.everything(runs) & ~duplicate_mask) * (anchor_idx >= 0)
    candidates = windows.with_text(windows.narrowed(runs, unresolved_mask), data)
    resolved = _spans_to_runs(_runs_to_spans(windows.narrowed(runs, duplicate_mask)))
    output_runs = pa.concat_tables([candidates, resolved], promote_options="default")
    scatter_keys = output_runs["tag"].to_numpy() + output_runs["anchor"].to_numpy()
    partition_keys = pc.if_else(
        output_runs["crowded"].fill_null(True), scatter_keys, output_runs["key"]
    )
    return pack(output_runs, hash_partition(partition_keys.to_numpy(), num_shards))


def _sort_across_shards(packets: pa.Table, windows: AnchoredWindows) -> pa.Table:
    """Return the spans to remove, plus the unresolved windows of hot anchors with their text."""
    runs = unpack_packets(packets)
    candidates = runs.filter(runs["text"].is_valid())
    resolved = runs.filter(runs["text"].is_null())
    duplicate_mask = windows.repeated(candidates)
    hot_idx = np.flatnonzero(candidates["crowded"].to_numpy())
    spans = _runs_to_spans(
        pa.concat_tables([windows.narrowed(candidates, duplicate_mask), resolved])
    )
    unresolved = windows.listed(
        candidates.take(hot_idx),
        (windows.everything(candidates) & ~duplicate_mask)[hot_idx],
    )
    return pa.concat_tables([spans, unresolved], promote_options="default")


def _runs_to_spans(runs: pa.Table) -> pa.Table:
    """Convert runs to byte ranges ``(id, tag, start, end)``, merging any that overlap or touch."""
    ids, tags, anchors = (runs[name].to_numpy() for name in ("id", "tag", "anchor"))
    starts = anchors - runs["left"].to_numpy()
    ends = anchors + runs["right"].to_numpy()
    order = np.lexsort((starts, tags, ids))
    ids, tags = ids[order], tags[order]
    doc_offsets = np.cumsum(mark_group_starts(ids, tags)) << 32
    starts = doc_offsets + starts[order]
    max_ends = np.maximum.accumulate(doc_offsets + ends[order])
    start_idx = np.flatnonzero(starts > np.append(-1, max_ends)[:-1])
    return pa.table(
        {
            "id": ids[start_idx],
            "tag": tags[start_idx],
            "start": starts[start_idx] - doc_offsets[start_idx],
            "end": max_ends[np.roll(start_idx, -1) - 1] - doc_offsets[start_idx],
        }
    )


def _spans_to_runs(spans: pa.Table) -> pa.Table:
    starts, ends = (
        spans[name].to_numpy().astype(np.int32) for name in ("start", "end")
    )
    columns = [spans["id"], spans["tag"], starts, np.zeros_like(starts), ends - starts]
    return pa.table(columns, ["id", "tag", "anchor", "left", "right"])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn(
            "opens", when(col("start") <= prev_max_end, None).otherwise(col("start"))
        )
        .withColumn("start", F.max("opens").over(running_window))
        .groupBy(*DOC_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _make_span_remover(whole_characters: bool):
    """Build an Arrow UDF that removes the given spans from a text's bytes."""

    def remove_spans(text: bytes | None, spans: list[dict] | None) -> bytes | None:
        if not spans:
            return text
        bounds = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        parts = (text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in bounded_slices(
                flatten_bytes(texts.fill_null(b""))[1], BATCH_BYTES
            ):
                remaining = map(
                    remove_spans,
                    texts[row_slice].to_pylist(),
                    spans[row_slice].to_pylist(),
                )
                yield pa.array(remaining, pa.binary())

    return arrow_udf(process_batches, "binary")
