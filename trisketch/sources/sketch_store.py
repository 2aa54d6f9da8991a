"""Store count sketches as Parquet tables with shape metadata."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trisketch.functions.sketching import SketchShape
from trisketch.sources import filesystem

_SHAPE_FILE = "_shape.json"


def write_sketches(sketches_df: DataFrame, shape: SketchShape, path: str) -> None:
    """Write one or more sketches of the same shape to a new table."""
    sketches_df.write.parquet(path)
    filesystem.write_text(
        sketches_df.sparkSession, f"{path}/{_SHAPE_FILE}", json.dumps(vars(shape))
    )


def read_sketches(spark: SparkSession, *paths: str) -> tuple[DataFrame, SketchShape]:
    """Read sketch cells and their shape from the paths. Raise ``ValueError`` if shapes differ."""
    shape_jsons = (
        filesystem.read_text(spark, f"{path}/{_SHAPE_FILE}") for path in paths
    )
    shapes = {SketchShape(**json.loads(shape_json)) for shape_json in shape_jsons}
    if len(shapes) != 1:
        raise ValueError(f"sketches need one shape to be used together, not {shapes}")
    return spark.read.parquet(*paths), shapes.pop()


def merge_stored_sketches(
    spark: SparkSession, paths: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge stored sketches per key by summing counters; ``sketches`` counts the inputs per cell."""
    cells_df, _ = read_sketches(spark, *paths)
    return cells_df.groupBy(*keys, "row_id", "bucket").agg(
        expr("sum(counter) AS counter"), expr("count(*) AS sketches")
    )
