"""Exact deduplication of an append-only Parquet table, using built-in stateful streaming.

State is stored in RocksDB and never expires. For each digest it holds the id and locator (file and
row) of the first document seen, but no text. Rows are pre-aggregated by digest before they reach
the state store, so a duplicate group costs one row per task. When a digest repeats, the full texts
are compared, so even a hash collision cannot merge distinct documents.

The first document is read back from the source only the first time its digest repeats. Its text is
saved to a table partitioned by digest bucket, so later lookups read only the buckets they need.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    isnull,
    lit,
    regexp_replace,
    sha2,
    struct,
)

from trisketch.plans.joins import (
    HotKeys,
    Sized,
    lookup_join,
    prefilter_by_keys,
    salted_join,
)
from trisketch.plans.scratch import materialize, scratch_scope
from trisketch.sources.filesystem import escape_glob
from trisketch.streaming.sink import EpochTable, TableLayout
from trisketch.streaming.state import ROCKSDB_STATE_CONFIG

_UNREGISTERED_SETTINGS = ("spark.trisketch.", "spark.sql.streaming.stateStore.rocksdb.")
_LOCATOR_COLUMNS = ["file", "row"]
_DECISION_SCHEMA = (
    "doc_id long, file string, row long, digest string, first_id long, variant string"
)
_SAVED_TEXT_SCHEMA = "digest string, first_id long, first_text string, bucket int"
_BUCKET_SQL = "int(pmod(xxhash64(digest), 64))"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    # Skip single spaces, which would otherwise account for most matches.
    pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return regexp_replace(coalesce(text, lit("")), pattern, " ")


class ExactDedupStream:
    """Incrementally groups the documents at ``source`` by normalized text as files arrive.

    ``output_dir`` stores the checkpoint, decisions and saved texts; rerunning with the same
    directory processes only new files. Source files must be immutable, because they are read again
    when a digest first repeats. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output_dir: str,
        digest: Callable[[Column], Column] = lambda text: sha2(text, 256),
        bytes_per_batch: int = 2**38,
    ) -> None:
        self._spark = spark
        self._source = source
        self._folder = output_dir
        self._digest = digest
        self._bytes_per_batch = bytes_per_batch
        self._schema = spark.read.parquet(source).select("doc_id", "text").schema
        self._decisions = EpochTable(
            spark, f"{output_dir}/decisions", TableLayout(_DECISION_SCHEMA)
        )
        self._texts = EpochTable(
            spark, f"{output_dir}/texts", TableLayout(_SAVED_TEXT_SCHEMA, ("bucket",))
        )

    def run(self) -> None:
        """Process all currently available files, then stop."""
        parent, _, name = self._source.rstrip("/").rpartition("/")
        reader = _create_rocksdb_session(self._spark).readStream.schema(self._schema)
        recursive_reader = reader.option("recursiveFileLookup", True)
        # A file stream accepts a single file only through a glob pattern.
        stream = recursive_reader.option(
            "maxBytesPerTrigger", self._bytes_per_batch
        ).parquet(f"{parent or '.'}/{{{name}}}")
        arrival_order = struct(
            current_timestamp().alias("batch_time"),
            isnull("doc_id").alias("unnamed"),
            "doc_id",
            *_LOCATOR_COLUMNS,
        )
        # Also group by file, so each micro-batch's updates list the files it read.
        updates = (
            self._located(stream)
            .select("digest", "file", arrival_order.alias("arrival"))
            .groupingSets([["digest"], ["file"]], "digest", "file")
            .agg(F.min("arrival").alias("first"), count("*").alias("seen"))
        )
        query = (
            updates.writeStream.outputMode("update")
            .foreachBatch(self._record)
            .option("checkpointLocation", f"{self._folder}/state")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def decisions(self) -> DataFrame:
        """Return ``(doc_id, file, row, digest, first_id, variant)`` for each ingested row.

        ``first_id`` is the first document seen with this digest. ``variant`` is null if the row's
        text matches that document's, and holds the row's own text on a hash collision.
        """
        return self._decisions.through(self._decisions.last_epoch()).drop("epoch")

    def groups(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each ingested row.

        Exactly one row per group is kept: the one with the smallest id, regardless of arrival
        order. Null ids sort last, and ties are broken by file path and row index.
        """
        rows = self.decisions().selectExpr(
            "doc_id",
            "digest",
            "coalesce(concat('=', variant), '') AS variant",
            "struct(isnull(doc_id) AS unnamed, doc_id, file, row) AS place",
        )
        keys = ["digest", "variant"]
        summary = rows.groupBy(*keys).agg(
            F.min("place").alias("keep"), count("*").alias("size")
        )
        duplicates = materialize(summary.filter("size > 1"), "copies")
        return lookup_join(
            rows, duplicates, keys, HotKeys(duplicates.frame, keys, "size")
        ).selectExpr(
            "doc_id",
            "coalesce(keep, place).doc_id AS keep_id",
            "coalesce(size, 1) AS group_size",
            "coalesce(keep, place) <=> place AS kept",
            "digest AS text_sha256",
        )

    def _located(self, docs: DataFrame) -> DataFrame:
        # Make the digest non-nullable; otherwise a join on it would recompute it to filter nulls.
        digest = coalesce(self._digest(col("plain")), lit(""))
        return docs.select(
            col("doc_id").cast("long"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("row"),
            normalize_whitespace("text").alias("plain"),
        ).withColumn("digest", digest)

    def _fetch(self, files: DataFrame) -> DataFrame:
        """Read the files listed in ``files``. Only their paths are collected to the driver."""
        paths = [escape_glob(unquote(path)) for (path,) in files.distinct().collect()]
        return self._located(
            files.sparkSession.read.schema(self._schema).parquet(*paths)
        )

    @scratch_scope()
    def _record(self, updates: DataFrame, batch_id: int) -> None:
        is_hit = "digest IS NOT NULL AND seen > 1"
        buckets = f"collect_set(if({is_hit}, {_BUCKET_SQL}, NULL))"
        # Consume the updates even for a replayed batch, because doing so commits the state.
        staged = materialize(
            updates, "changes", hits=f"count_if({is_hit})", buckets=buckets
        )
        if batch_id <= self._decisions.last_epoch():
            return
        updates = self._spark.read.schema(updates.schema).parquet(staged.folder.path)
        decisions = updates.filter("digest IS NOT NULL AND seen = 1").selectExpr(
            "first.doc_id",
            "first.file",
            "first.row",
            "digest",
            "first.doc_id AS first_id",
            "string(NULL) AS variant",
        )
        if staged.metrics["hits"]:
            hits = Sized(updates.filter(is_hit), staged.metrics["hits"])
            self._save_first_texts(hits, staged.metrics["buckets"], batch_id)
            first_texts = prefilter_by_keys(
                self._saved_texts(staged.metrics["buckets"]), hits, ["digest"]
            )
            new_docs = self._fetch(updates.filter("digest IS NULL").select("file"))
            decisions = decisions.unionByName(self._verify(new_docs, hits, first_texts))
        self._decisions.write(decisions, batch_id)

    def _saved_texts(self, buckets: list[int]) -> DataFrame:
        saved = self._texts.through(self._texts.last_epoch())
        return saved.filter(col("bucket").isin(buckets)).drop("bucket", "epoch")

    def _save_first_texts(self, hits: Sized, buckets: list[int], batch_id: int) -> None:
        """Read and save the first-seen text of each digest that repeats for the first time."""
        unsaved = hits.frame.join(self._saved_texts(buckets), "digest", "left_anti")
        locators = materialize(
            unsaved.select("first.file", "first.row", "digest"), "locators"
        )
        if not locators.rows:
            return
        texts = (
            self._fetch(locators.frame.select("file"))
            .drop("digest")
            .join(locators.join_side(), _LOCATOR_COLUMNS)
            .selectExpr("digest", "doc_id AS first_id", "plain AS first_text")
            .withColumn("bucket", expr(_BUCKET_SQL))
        )
        self._texts.write(texts.hint("rebalance", "bucket"), batch_id)

    def _verify(
        self, new_docs: DataFrame, hits: Sized, first_texts: DataFrame
    ) -> DataFrame:
        """Compare each duplicate candidate with the first-seen text for its digest."""
        hot_keys = HotKeys(hits.frame, ["digest"], "seen")
        candidates = lookup_join(
            new_docs, hits.select("digest"), ["digest"], hot_keys, "left_semi"
        )
        # Full texts are unbounded in size, so they are never broadcast.
        is_hot = hot_keys.test("digest")
        pairs = salted_join(
            candidates, first_texts.hint("merge"), ["digest"], hot_left=is_hot
        )
        return pairs.selectExpr(
            "doc_id",
            *_LOCATOR_COLUMNS,
            "digest",
            "first_id",
            "nullif(plain, first_text) AS variant",
        )


def _create_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Copy the caller's config into a new session with RocksDB state; ``spark`` is not modified."""
    session = spark.newSession()
    for key, value in (ROCKSDB_STATE_CONFIG | spark.conf.getAll).items():
        if session.conf.isModifiable(key) or key.startswith(_UNREGISTERED_SETTINGS):
            session.conf.set(key, value)
    return session
