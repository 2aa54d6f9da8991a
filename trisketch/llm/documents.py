"""Shared helpers for keying documents and restoring their original columns.

A document table requires ``doc_id`` and ``text``; both may contain duplicates and nulls. A document
is identified by ``DOC_KEY``: its id, with null mapped to the maximum value, and a hash of its text.
Rows with the same key are treated as one document and get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64
from pyspark.sql.types import IntegerType, LongType

DOC_KEY = ["id", "tag"]

_MAX_ID = 2**63 - 1


def key_documents(docs: DataFrame) -> DataFrame:
    """Return ``(id, tag, row)``, nesting the input columns in ``row`` to avoid name collisions."""
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64(isnull("doc_id"), "text").alias("tag"),
        struct("*").alias("row"),
    )


def with_text(rows: DataFrame, text: Column) -> DataFrame:
    """Unnest the documents in ``row``, replacing their text wherever ``text`` is not null.

    An int or long ``n_chars`` column is updated to match. Documents whose new text is empty or only
    whitespace are dropped.
    """
    rows = rows.select("row", text.alias("new")).filter(
        r"new IS NULL OR new RLIKE '\\S'"
    )
    row = col("row").withField("text", coalesce("new", "row.text"))
    schema = rows.schema["row"].dataType
    if "n_chars" in schema.names and schema["n_chars"].dataType in (
        IntegerType(),
        LongType(),
    ):
        length = F.length("new").cast(schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return rows.select(row.alias("row")).select("row.*")
