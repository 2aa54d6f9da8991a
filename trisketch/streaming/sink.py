"""Streaming sink: plain Parquet tables with one ``epoch=N`` partition per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trisketch.sources import filesystem
from trisketch.sources.tables import create_empty_df


@dataclass(frozen=True)
class TableLayout:
    """A table's DDL schema and the partition columns used within each epoch."""

    schema: str
    partition_by: tuple[str, ...] = ()


class EpochTable:
    """A plain Parquet table whose epoch partitions are immutable and committed atomically.

    Like Spark checkpoints, it requires atomic renames and a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self._spark = spark
        self.path = path
        self._layout = layout

    def last_epoch(self) -> int:
        """Return the latest committed epoch, or -1 if there is none."""
        name_parts = (
            name.partition("=")
            for name in filesystem.list_names(self._spark, self.path)
        )
        return max(
            (int(value) for key, _, value in name_parts if key == "epoch"), default=-1
        )

    def write(self, df: DataFrame, epoch: int) -> None:
        """Write the partition for ``epoch``, unless it already exists."""
        if filesystem.exists(self._spark, self._folder(epoch)):
            return
        staging_dir = filesystem.OwnFolder(self._spark, self.path, "_unfinished")
        conformed_df = df.to(StructType.fromDDL(self._layout.schema))
        conformed_df.write.parquet(
            staging_dir.path, partitionBy=list(self._layout.partition_by)
        )
        staging_dir.publish(self._folder(epoch))

    def at(self, epoch: int) -> DataFrame:
        """Read a single epoch, or return an empty DataFrame if ``epoch`` is -1."""
        if epoch < 0:
            return create_empty_df(self._spark, self._layout.schema)
        return self._read(self._layout.schema, self._folder(epoch))

    def through(self, epoch: int) -> DataFrame:
        """Read all epochs up to and including ``epoch``, with the ``epoch`` partition column."""
        schema = f"{self._layout.schema}, epoch BIGINT"
        if epoch < 0:
            return create_empty_df(self._spark, schema)
        return self._read(schema, self.path).filter(f"epoch <= {epoch}")

    def _read(self, schema: str, path: str) -> DataFrame:
        parsed_schema = StructType.fromDDL(schema)
        return (
            self._spark.read.schema(parsed_schema)
            .parquet(path)
            .select(parsed_schema.names)
        )

    def _folder(self, epoch: int) -> str:
        return f"{self.path}/epoch={epoch}"
