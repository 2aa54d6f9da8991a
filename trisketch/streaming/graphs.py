"""Graphs that grow by deliveries of edge rows ``(src, dst, batch_id)``."""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, inline, lit, when

from trisketch.functions.coloring import (
    ColorHash,
    build_colorings,
    is_monochromatic_in_any,
)
from trisketch.operators.graph.edges import normalize_endpoints
from trisketch.operators.graph.estimators import explode_monochromatic
from trisketch.operators.graph.pairs import PairSearch
from trisketch.operators.graph.triangles import OrientedGraph, triangle_count
from trisketch.plans.combine import sum_by_key, stack
from trisketch.plans.joins import Sized, lookup_join, prefilter_by_keys
from trisketch.plans.scratch import MaterializedTable, materialize, scratch_scope
from trisketch.sources.tables import create_single_row_df
from trisketch.streaming.job import OrderedJob, Output, StreamJob, get_batch_id_columns
from trisketch.streaming.sink import EpochTable, TableLayout
from trisketch.streaming.state import compute_running_totals

_EDGE_COLUMNS = ["src", "dst"]
_COUNTS_SCHEMA = "batch_id BIGINT, new_edges BIGINT, edges BIGINT, new_triangles BIGINT, triangles BIGINT"
_DELTA_TO_TOTAL_COLUMNS = {"new_edges": "edges", "new_triangles": "triangles"}

# At or above this fraction of new edges, enumerating all triangles is cheaper than per-edge search.
BULK_THRESHOLD_RATIO = 0.25

# The sampling rate decreases in discrete steps and halves after this many.
_STEPS_PER_HALVING = 256
_STEPS_PER_BAND = 64


class StoredGraph:
    """A persisted simple graph that supports upserting complete batches in any order.

    Each merge writes the edge deltas and their batch IDs in a single write, so it is atomic and
    its cost is proportional to its input.
    """

    LAYOUT = TableLayout(
        "src BIGINT, dst BIGINT, copies BIGINT, first_batch BIGINT, last_batch BIGINT, "
        "batch_id BIGINT, kind STRING",
        ("kind",),
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = EpochTable(spark, path, self.LAYOUT)

    @scratch_scope()
    def merge(self, df: DataFrame) -> None:
        """Upsert edges, skipping any ``batch_id`` that has already been merged."""
        batch_ids_df = df.select("batch_id").distinct()
        new_ids = materialize(
            batch_ids_df.join(self._stored("delivery"), "batch_id", "left_anti"), "new"
        )
        if not new_ids.rows:
            return
        edges_df = lookup_join(
            normalize_endpoints(df, ["batch_id"]),
            new_ids,
            ["batch_id"],
            how="left_semi",
        )
        deltas_df = edges_df.selectExpr(
            *_EDGE_COLUMNS,
            "1L AS copies",
            "batch_id AS first_batch",
            "batch_id AS last_batch",
        )
        changes_df = stack(
            _aggregate_by_edge(deltas_df).selectExpr("*", "'edge' AS kind"),
            new_ids.frame.selectExpr("*", "'delivery' AS kind"),
        )
        self._table.write(changes_df, self._table.last_epoch() + 1)

    def edges(self) -> DataFrame:
        """Return ``(src, dst, copies, first_batch, last_batch)`` with ``src < dst``."""
        return _aggregate_by_edge(self._stored("edge"))

    def _stored(self, kind: str) -> DataFrame:
        return self._table.through(self._table.last_epoch()).filter(col("kind") == kind)


class _IncrementalTriangleJob(OrderedJob):
    """Base class for jobs that count the triangles completed by new edges.

    Edges are deduplicated in Spark's state store. The ``edges`` table is append-only and is scanned
    once per micro-batch for the neighbors of the new edges' endpoints.
    """

    CARRIED = "counts"
    OUTPUT_MODE = "update"

    def keeps(self) -> Column:
        """Return the filter condition for rows to include as graph edges."""
        return expr("src <> dst")

    @abstractmethod
    def count(self, batches_df: DataFrame, triangles_df: DataFrame) -> DataFrame:
        """Build ``counts`` rows from ``(batch_id, new_edges)`` and ``_find_new_triangles`` output."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        edge = expr(
            "struct(bigint(least(src, dst)) AS src, bigint(greatest(src, dst)) AS dst)"
        )
        # Keep rejected rows with null endpoints so that batches without edges are still reported.
        df = stream.select(
            *get_batch_id_columns(stream), inline(array(when(self.keeps(), edge)))
        )
        new_edges_df = df.select(_EDGE_COLUMNS).dropna().dropDuplicates()
        return stack(df, new_edges_df.withColumn("unseen", lit(True)))

    def condense(self, df: DataFrame) -> DataFrame:
        """``(src, dst, batch_id)`` for each new edge, and with null ends for each batch."""
        return (
            df.groupingSets([_EDGE_COLUMNS, ["batch_id"]], *_EDGE_COLUMNS, "batch_id")
            .agg(expr("min(batch_id) AS arrival"), expr("any(unseen) AS unseen"))
            .filter("nvl2(src, unseen, batch_id IS NOT NULL)")
            .selectExpr(*_EDGE_COLUMNS, "arrival AS batch_id")
        )

    def absorb_batches(self, aggregated: MaterializedTable, df: DataFrame) -> Output:
        delta = Sized(aggregated.frame.filter("src IS NOT NULL"), aggregated.rows)
        num_existing_edges = self.last_row.edges if self.last_row else 0
        graph = Sized(
            stack(delta.frame, self.read("edges")), delta.rows + num_existing_edges
        )
        batches_df = aggregated.frame.groupBy("batch_id").agg(
            expr("count(src) AS new_edges")
        )
        return {
            "edges": delta.frame,
            "counts": self.count(batches_df, _find_new_triangles(delta, graph)),
        }


class RunningTriangleCount(_IncrementalTriangleJob):
    """Computes the exact triangle count after every batch."""

    TABLES = {
        "edges": TableLayout("src BIGINT, dst BIGINT"),
        "counts": TableLayout(_COUNTS_SCHEMA),
    }

    def count(self, batches_df: DataFrame, triangles_df: DataFrame) -> DataFrame:
        deltas_df = stack(
            batches_df, triangles_df.selectExpr("batch_id", "1L AS new_triangles")
        )
        return compute_running_totals(
            deltas_df, self.carried(), _DELTA_TO_TOTAL_COLUMNS
        )

    def result(self) -> DataFrame:
        """Return ``(batch_id, new_edges, new_triangles, triangles)`` for each batch."""
        return self.current("counts", ["batch_id"]).drop("edges")


class RunningTriangleEstimate(_IncrementalTriangleJob):
    """Computes the median coloring estimate after every batch, storing only monochromatic edges."""

    TABLES = {
        **RunningTriangleCount.TABLES,
        "counts": TableLayout(f"run BIGINT, {_COUNTS_SCHEMA}"),
    }

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        colors: int,
        hashes: Sequence[ColorHash],
    ) -> None:
        self.colors = colors
        self.colorings = build_colorings([colors], hashes)
        super().__init__(spark, job_dir, self.colorings)

    def keeps(self) -> Column:
        return super().keeps() & is_monochromatic_in_any(self.colorings, *_EDGE_COLUMNS)

    def count(self, batches_df: DataFrame, triangles_df: DataFrame) -> DataFrame:
        runs = explode(lit([coloring.hash.run for coloring in self.colorings])).alias(
            "run"
        )
        matched_df = explode_monochromatic(
            triangles_df, self.colorings, *_EDGE_COLUMNS, "neighbor"
        )
        deltas_df = stack(
            batches_df.select("*", runs),
            matched_df.selectExpr("batch_id", "run", "1L AS new_triangles"),
        )
        return compute_running_totals(
            deltas_df, self.carried(), _DELTA_TO_TOTAL_COLUMNS, ["run"]
        )

    def result(self) -> DataFrame:
        """Return ``(batch_id, median_estimate)`` for each batch."""
        median = expr(f"median(triangles) * {self.colors**2} AS median_estimate")
        return (
            self.current("counts", ["batch_id", "run"]).groupBy("batch_id").agg(median)
        )


class SampledTriangles(StreamJob):
    """Estimates the triangle count from a uniform sample of at most ``budget`` distinct edges.

    Each edge is hashed to a geometrically distributed priority (the ``luck`` column). The sample
    holds the edges at or above a threshold, which is raised whenever the budget is exceeded.
    Duplicates and arrival order do not affect the result. Conditional on a triangle being sampled,
    the threshold depends only on the other edges, so scaling by its sampling rate is unbiased.

    Each micro-batch writes only the newly sampled edges, partitioned by priority band. Partitions
    below the threshold are pruned on read.
    """

    TABLES = {
        "sizes": TableLayout("luck INT, edges BIGINT"),
        "sample": TableLayout("src BIGINT, dst BIGINT, luck INT, band INT", ("band",)),
    }

    def __init__(
        self, spark: SparkSession, job_dir: str, budget: int, seed: int = 0
    ) -> None:
        if budget < 0:
            raise ValueError(f"the budget cannot be {budget}")
        super().__init__(spark, job_dir, budget, seed)
        self.budget, self.seed = budget, seed

    @property
    def bar(self) -> int:
        """The priority threshold for sampling an edge. It always has a row in ``sizes``."""
        threshold_row = self.top_row("sizes", "-luck")
        return threshold_row.luck if threshold_row else 0

    @property
    def rate(self) -> float:
        """The probability that an edge is sampled."""
        return 2 ** (-self.bar / _STEPS_PER_HALVING)

    def prepare(self, stream: DataFrame) -> DataFrame:
        uniform_expr = (
            f"(shiftrightunsigned(xxhash64({self.seed}L, src, dst), 11) + 1) / {2**53}D"
        )
        return normalize_endpoints(stream).selectExpr(
            "*", f"int(-log2({uniform_expr}) * {_STEPS_PER_HALVING}) AS luck"
        )

    def absorb(self, df: DataFrame) -> Output:
        eligible_df = df.filter(f"luck >= {self.bar}")
        stored_df = prefilter_by_keys(
            self.sample(), Sized(eligible_df, eligible_df.count()), _EDGE_COLUMNS
        )
        new_df = (
            eligible_df.select(*_EDGE_COLUMNS, "luck")
            .distinct()
            .join(stored_df, _EDGE_COLUMNS, "left_anti")
        )
        counts_df = sum_by_key(
            ["luck"], self.previous("sizes"), new_df.selectExpr("luck", "1L AS edges")
        )
        # The unpartitioned window is small: there are at most 53 * 256 distinct priorities.
        sizes = materialize(
            counts_df.selectExpr("*", "sum(edges) OVER (ORDER BY luck DESC) AS size"),
            "sizes",
            bar=f"coalesce(max(if(size > {self.budget}, luck + 1, NULL)), {self.bar})",
        )
        threshold = sizes.metrics["bar"]
        threshold_df = create_single_row_df(self.spark).selectExpr(
            f"{threshold} AS luck", "0L AS edges"
        )
        added_df = new_df.filter(f"luck >= {threshold}").selectExpr(
            "*", f"luck DIV {_STEPS_PER_BAND} AS band"
        )
        return {
            "sizes": stack(sizes.frame.filter(f"luck >= {threshold}"), threshold_df),
            "sample": added_df.hint("rebalance", "band"),
        }

    def sample(self) -> DataFrame:
        """Return the sampled edges as ``(src, dst, luck)``."""
        meets_threshold = (
            f"band >= {self.bar // _STEPS_PER_BAND} AND luck >= {self.bar}"
        )
        return self.read("sample").filter(meets_threshold).drop("band")

    def result(self) -> DataFrame:
        """Return a single ``(budget, estimate)`` row."""
        return triangle_count(self.sample()).selectExpr(
            f"{self.budget}L AS budget", f"triangles / {self.rate**3}D AS estimate"
        )


def _aggregate_by_edge(df: DataFrame) -> DataFrame:
    return df.groupBy(*_EDGE_COLUMNS).agg(
        expr("sum(copies) AS copies"),
        expr("min(first_batch) AS first_batch"),
        expr("max(last_batch) AS last_batch"),
    )


def _find_new_triangles(new_edges: Sized, graph: Sized) -> DataFrame:
    """Return one ``(src, dst, neighbor, batch_id)`` row per new triangle.

    A triangle takes the ``batch_id`` of its latest edge. In ``graph``, only new edges have a
    ``batch_id``; existing edges are ordered before them. When there are few new edges, a per-edge
    search finds each triangle from its latest edge. Ties within a batch are broken by choosing
    the edge opposite the smallest vertex.
    """
    if new_edges.rows >= BULK_THRESHOLD_RATIO * graph.rows:
        labeled_graph = OrientedGraph(
            graph.frame.withColumnRenamed("batch_id", "label"), labeled=True
        )
        labels_df = labeled_graph.side_labels("u AS src", "v AS dst", "w AS neighbor")
        triangles_df = labels_df.selectExpr(
            *_EDGE_COLUMNS, "neighbor", "greatest(uv, uw, vw) AS batch_id"
        )
        return triangles_df.filter("batch_id IS NOT NULL")

    def is_earlier_edge(endpoint: str, opposite: str) -> str:
        column = f"{endpoint}_batch_id"
        return f"if({column} = batch_id, neighbor < {opposite}, coalesce({column} < batch_id, true))"

    search = PairSearch(new_edges, graph, labels=["batch_id"])
    return search.common_neighbors(is_earlier_edge("near", "far")).filter(
        is_earlier_edge("far", "near")
    )
