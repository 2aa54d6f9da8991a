"""A durable buffer between a non-replayable source, such as a socket, and a streaming job."""

from pyspark.sql import DataFrame

from trisketch.plans.scratch import scratch_path
from trisketch.sources import filesystem
from trisketch.streaming.job import WHOLE_BATCH, Output, StreamJob
from trisketch.streaming.sink import TableLayout


class Spool(StreamJob):
    """Persists each micro-batch of a source to Parquet unchanged, for downstream jobs to read.

    Ingestion runs as a separate query, so a slow job does not block it. Once persisted, a line is
    counted exactly once, regardless of later failures. Only lines that were received but not yet
    written can be lost, because the source cannot replay them.

    Each line keeps the ID of the batch that ingested it. A lagging job reads many batches at once,
    but still reports results for each and stops after the same batch.
    """

    TABLES = {"lines": TableLayout("batch_id BIGINT, line STRING")}

    def checkpoint_path(self) -> str:
        """Return a new checkpoint path on each call, as offsets are invalid across connections."""
        return scratch_path(self.spark, "connection")

    def commit(self, batch_df: DataFrame, epoch: int) -> None:
        """Commit as the spool's next epoch, since Spark's epochs restart at 0 per connection."""
        super().commit(batch_df.select("line"), self.epoch + 1)

    def absorb(self, batch_df: DataFrame) -> Output:
        return {"lines": batch_df}

    def result(self) -> DataFrame:
        """Return every ``line`` ingested so far."""
        return self.read("lines").select("line")

    def stream(self) -> DataFrame:
        """Return a replayable stream of existing and future spooled batches."""
        path = self.tables["lines"].path
        filesystem.make_folder(self.spark, path)
        reader = self.spark.readStream.schema(self.TABLES["lines"].schema)
        lines_df = reader.option("recursiveFileLookup", True).parquet(path)
        # Batches are never split: each is committed atomically, and a trigger reads all new files.
        return lines_df.selectExpr("*", f"true AS {WHOLE_BATCH}")

    def serve(
        self, source_df: DataFrame, job: StreamJob, every: str | None = None
    ) -> None:
        """Like ``job.run(source_df, every)``, but through the spool, starting with its backlog.

        If the source fails, the job is stopped and the error is raised. Call again to resume.
        """
        if every is None:
            self.run(source_df)
            job.run(self.stream())
            return
        ingest_query = self.start(source_df, every)
        try:
            job.run(self.stream(), every, until=lambda: not ingest_query.isActive)
            if error := ingest_query.exception():
                raise error
        finally:
            ingest_query.stop()
