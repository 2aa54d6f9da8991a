"""Tests for streaming exact deduplication across batches, restarts and digest collisions."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    id_order,
    random_text,
    get_python_plan_nodes,
)
from trisketch.llm.exact_dedup import ExactDedupStream

LONG_TEXT = random_text(1, 100_000)
FIRST_BATCH = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    (20, "a b"),
    (21, "a \t\n b"),
    (22, "a b "),
    (23, "A b"),
    (24, LONG_TEXT),
    (None, "a\rb"),
    *[(None, "nameless")] * 2,
    *[(30, "same row")] * 2,
    (30, "same id"),
    *((200 + i, "hot") for i in range(100)),
]
LATER_BATCH = [
    (1, "a\x0bb"),
    (2, "a c"),
    (3, LONG_TEXT[:-1] + "!"),
    (40, LONG_TEXT),
    (41, "hot"),
    (42, None),
]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            i,
            min(ids, key=id_order),
            len(ids),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, i in enumerate(sorted(ids, key=id_order))
    )


def deliver(spark, base_dir, rows, **options):
    source_path = str(base_dir / "my docs")
    create_documents_df(spark, rows).write.mode("append").parquet(source_path)
    return ExactDedupStream(spark, source_path, str(base_dir / "job"), **options)


def test_deduplicates_across_batches(either, tmp_path):
    original_conf = either.conf.getAll
    deliver(either, tmp_path, FIRST_BATCH).run()
    job = deliver(either, tmp_path, LATER_BATCH)
    assert collect_row_counts(job.groups()) == expected_groups(FIRST_BATCH)
    job.run()
    job.run()
    groups_df = job.groups()
    assert collect_row_counts(groups_df) == expected_groups(FIRST_BATCH + LATER_BATCH)
    assert job.decisions().filter("doc_id = 1").first().first_id == 20
    assert not get_python_plan_nodes(groups_df) and either.conf.getAll == original_conf
    assert list((tmp_path / "job/state/state").rglob("*.changelog"))


def test_digest_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    def weak_digest(text):
        return (length(text) % 3).cast("string")

    deliver(spark, tmp_path, FIRST_BATCH, digest=weak_digest).run()
    job = deliver(spark, tmp_path, LATER_BATCH, digest=weak_digest)
    job.run()
    expected = Counter(
        row[:4] for row in expected_groups(FIRST_BATCH + LATER_BATCH).elements()
    )
    assert (
        collect_row_counts(job.groups(), "doc_id", "keep_id", "group_size", "kept")
        == expected
    )


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    job = deliver(spark, tmp_path, LATER_BATCH + LATER_BATCH)
    original_record = job._record

    def record_then_crash(changes_df, batch_id):
        original_record(changes_df, batch_id)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(job, "_record", record_then_crash)
        job.run()
    job.run()
    assert collect_row_counts(job.groups()) == expected_groups(
        LATER_BATCH + LATER_BATCH
    )


def test_source_file_is_fetched_only_on_first_digest_match(spark, tmp_path):
    batches = [[(1, "often"), (2, "once")], [(3, "often")], [(4, "often"), (5, "new")]]
    files_read = []
    for rows in batches:
        job = deliver(spark, tmp_path, rows)
        files_read.append(set())

        def fetch_spy(files_df, fetch=job._fetch):
            files_read[-1].update(file for (file,) in files_df.collect())
            return fetch(files_df)

        job._fetch = fetch_spy
        job.run()
    source_file = job.decisions().filter("doc_id = 1").first().file
    assert [source_file in files for files in files_read] == [False, True, False]
    assert collect_row_counts(job.groups()) == expected_groups(sum(batches, []))


def test_supports_partitioned_source_table(spark, tmp_path):
    rows = [(*row, lang) for row in LATER_BATCH for lang in ("en", "a b/c", None)]
    create_documents_df(spark, rows).write.parquet(
        str(tmp_path / "docs"), partitionBy="lang"
    )
    job = ExactDedupStream(spark, str(tmp_path / "docs"), str(tmp_path / "job"))
    job.run()
    assert collect_row_counts(job.groups()) == expected_groups(LATER_BATCH * 3)


def test_empty_input_returns_no_groups(spark, tmp_path):
    job = deliver(spark, tmp_path, [])
    job.run()
    assert job.groups().count() == 0
