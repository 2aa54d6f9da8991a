"""Parquet table I/O and small constant DataFrames used as operator inputs."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.functions.coloring import ColorHash


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str = ""
) -> DataFrame:
    """Read ``name.parquet``, a single file or a directory of files, from ``data_dir``.

    Passing ``schema`` avoids a Spark job for schema inference.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int = 2**36
) -> DataFrame:
    """Read ``name.parquet`` in place as a file stream. File order is not guaranteed."""
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema).option(
            "maxBytesPerTrigger", bytes_per_trigger
        )
        # A file stream accepts a single file only through a glob pattern.
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(quoted_columns)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns, for selecting literals."""
    return spark.sql("SELECT 1").select()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(cast(NULL AS ARRAY<STRUCT<{schema}>>))").limit(0)


def load_hashes(df: DataFrame, runs: int | None = None) -> list[ColorHash]:
    """Load color hashes from ``(run, a, b)`` rows in run order, limited to ``runs`` if given."""
    rows = df.collect() if runs is None else df.orderBy("run").head(runs)
    return [
        ColorHash(row.a, row.b, row.run)
        for row in sorted(rows, key=lambda row: row.run)
    ]
