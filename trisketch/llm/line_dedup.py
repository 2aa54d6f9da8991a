"""Delete later copies of repeated runs of lines, in built-in functions only.

Each distinct line gets an id, and the documents become sequences of ids. A line that occurs once
can be in no repeat, so only the stretches of repeated lines enter the suffix array. Its nested LCP
intervals give each line the longest run from there that also begins at an earlier place. The runs
that lie inside no other are the maximal later copies, and they are deleted.

So a line goes exactly if it lies in ``min_lines`` consecutive lines that also begin at an earlier
place: in a document with a smaller id, or higher up in the same one. A null id counts as the
largest, and different texts under one id are ordered by their hash. Lines end at line feeds and are
told apart by 128 bits of their SHA-256. Blank lines are not counted; they go with the line above.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    substring,
    unhex,
)

from trisketch.arguments import require_positive
from trisketch.llm.documents import DOC_KEY, key_documents, with_text
from trisketch.llm.lcp_intervals import longest_earlier_matches
from trisketch.llm.suffix_array import suffix_array
from trisketch.plans.joins import HotKeys, Sized, lookup_join
from trisketch.plans.scratch import materialize


def find_repeated_line_runs(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """``(id, tag, line, end_line, run_lines, source_id, source_line)`` per maximal later copy.

    The copy covers the lines from ``line`` up to but not including ``end_line``, counted from 0.
    Its ``run_lines`` lines that are not blank also begin at the source, an earlier place. With one
    more line at either end they would begin at none. Copies from different sources may overlap.
    """
    require_positive(min_lines=min_lines)
    lines = materialize(_find_candidate_lines(docs, min_lines), "lines").frame
    at = ["sequence", "position"]
    suffixes = suffix_array(lines.select(*at, "length", "symbol")).join(lines, at)
    suffixes = suffixes.select(
        "place", "lcp", struct(*DOC_KEY, "line", *at).alias("origin")
    )
    matches = longest_earlier_matches(materialize(suffixes, "sorted").frame, min_lines)
    # A match never ends before the one above it, so it lies inside another only if they end alike.
    return (
        matches.groupBy(
            "origin.sequence", expr("origin.position + matched - 1 AS position")
        )
        .agg(F.min(struct("origin.line", "matched", "source")).alias("run"))
        .join(lines.select(*at, *DOC_KEY, "end_line"), at)
        .selectExpr(
            *DOC_KEY,
            "run.line",
            "end_line",
            "run.matched AS run_lines",
            "run.source.id AS source_id",
            "run.source.line AS source_line",
        )
    )


def build_line_dedup_report(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)`` for every row: what is left, and the line counts.

    A null text stays null and has no lines. Repeated rows each get the result of their document.
    """
    return _apply_line_dedup(docs, min_lines).selectExpr(
        "row.doc_id",
        "coalesce(array_join(kept, '\\n'), row.text) AS text",
        "bigint(coalesce(array_size(lines), 0)) AS n_lines",
        "bigint(coalesce(array_size(lines) - array_size(kept), 0)) AS n_removed",
    )


def drop_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """The documents with all their columns and without the later copies; emptied ones go."""
    return with_text(_apply_line_dedup(docs, min_lines), array_join("kept", "\n"))


def _find_candidate_lines(docs: DataFrame, min_lines: int) -> DataFrame:
    """The lines that lie in ``min_lines`` or more consecutive lines which each occur again."""
    split = key_documents(docs).select(
        *DOC_KEY, F.split("row.text", "\n").alias("texts")
    )
    numbered = split.select(
        *DOC_KEY,
        size("texts").alias("n_lines"),
        posexplode("texts").alias("line", "text"),
    )
    digest = unhex(substring(sha2("text", 256), 1, 32))
    digests = (
        numbered.filter(col("text").rlike(r"\S"))
        .withColumn("digest", digest)
        .drop("text")
    )
    in_document = Window.partitionBy(*DOC_KEY).orderBy("line")
    placed = digests.distinct().withColumns(
        {
            "ordinal": row_number().over(in_document),
            "end_line": coalesce(lead("line").over(in_document), "n_lines"),
        }
    )
    lines = materialize(placed.drop("n_lines"), "digests").frame
    counts = lines.groupBy("digest").count().filter("count > 1")
    ids = materialize(
        counts.withColumn("symbol", monotonically_increasing_id()), "line-ids"
    )
    crowded = HotKeys(ids.frame, ["digest"], "count")
    repeated = lookup_join(
        lines, ids.select("digest", "symbol"), ["digest"], crowded, "inner"
    )
    stretch = Window.partitionBy(*DOC_KEY, col("ordinal") - col("among_repeated"))
    return (
        repeated.withColumn("among_repeated", row_number().over(in_document))
        .withColumn("number", monotonically_increasing_id())
        .select(
            *DOC_KEY,
            "line",
            "end_line",
            "symbol",
            F.min("number").over(stretch).alias("sequence"),
            (col("ordinal") - F.min("ordinal").over(stretch))
            .cast("long")
            .alias("position"),
            count("*").over(stretch).alias("length"),
        )
        .filter(col("length") >= min_lines)
    )


def _apply_line_dedup(docs: DataFrame, min_lines: int) -> DataFrame:
    """Each ``row`` with its ``lines``, and the ``kept`` ones if any are deleted."""
    above = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    copies = find_repeated_line_runs(docs, min_lines).withColumn(
        "resume", coalesce(F.max("end_line").over(above), lit(0))
    )
    in_order = (
        "sort_array(collect_list(struct(resume, line)) FILTER (WHERE resume < line))"
    )
    cuts = copies.groupBy(*DOC_KEY).agg(
        expr(f"{in_order} AS gaps"), F.max("end_line").alias("rest")
    )
    cuts = materialize(cuts, "cuts", ranges="coalesce(sum(size(gaps) + 1), 0)")
    between = "flatten(transform(gaps, gap -> slice(lines, gap.resume + 1, gap.line - gap.resume)))"
    return (
        key_documents(docs)
        .join(Sized(cuts.frame, cuts.metrics["ranges"]).join_side(), DOC_KEY, "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn(
            "kept", expr(f"concat({between}, slice(lines, rest + 1, size(lines)))")
        )
    )
