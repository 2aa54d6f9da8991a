"""Common neighbours of given vertex pairs, i.e. the triangles an edge between them would close."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trisketch.operators.graph.edges import arcs, canonical_edges
from trisketch.plans.combine import sum_by_key
from trisketch.plans.joins import (
    HotKeys,
    Sized,
    lookup_join,
    prefilter_by_keys,
    salted_join,
)
from trisketch.plans.scratch import materialize

# Track vertices above this degree even if they are in no pair, as they may be hot common neighbours.
_HIGH_DEGREE_THRESHOLD = 1000


class PairSearch:
    """Finds the common neighbours of distinct ``pairs`` in a simple ``graph``.

    Both inputs must have ``src < dst`` and should be materialized, as they are read several times.
    The search starts from each pair's lower-degree endpoint to avoid expanding a hub's neighbours.
    ``labels`` are graph columns to return for the two edges at each common neighbour.
    """

    def __init__(self, pairs: Sized, graph: Sized, labels: Sequence[str] = ()) -> None:
        self._pairs, self._labels = pairs, labels
        self._arcs = Sized(arcs(graph.frame, labels), 2 * graph.rows)
        endpoints = pairs.frame.selectExpr(
            "explode(array(src, dst)) AS vertex", "1L AS asks"
        )
        if not graph.small and (filter_keys := Sized(endpoints, 2 * pairs.rows)).small:
            # With few pairs, prefilter the large graph in a single scan without a shuffle.
            self._arcs = materialize(
                prefilter_by_keys(self._arcs.frame, filter_keys, ["vertex"]), "near"
            )
        counts = sum_by_key(
            ["vertex"], endpoints, self._arcs.frame.selectExpr("vertex", "1L AS degree")
        )
        self._ends = materialize(
            counts.filter(f"asks > 0 OR degree > {_HIGH_DEGREE_THRESHOLD}"), "ends"
        )
        self._hubs = HotKeys(self._ends.frame, ["vertex"], load="degree")
        self._much_asked = HotKeys(self._ends.frame, ["vertex"], load="asks")

    def with_degrees(self) -> DataFrame:
        """Add ``src_degree`` and ``dst_degree`` to the pairs; vertices not in the graph get 0."""
        pairs = self._pairs.frame
        for endpoint in ("src", "dst"):
            degree = self._ends.select(
                f"vertex AS {endpoint}", f"degree AS {endpoint}_degree"
            )
            pairs = lookup_join(pairs, degree, [endpoint], self._much_asked)
        return pairs

    def common_neighbors(self, where: str = "true") -> DataFrame:
        """Return one row per pair and common ``neighbor``, including the pair's columns.

        ``near`` and ``far`` are the lower- and higher-degree endpoints. Each label is returned as
        ``near_<label>`` and ``far_<label>``. ``where`` filters paths before the far edge is joined.
        """
        oriented_pairs = self.with_degrees().selectExpr(
            *self._pairs.frame.columns,
            "if(src_degree <= dst_degree, src, dst) AS near",
            "if(src_degree <= dst_degree, dst, src) AS far",
        )
        return self._close(self._walk(oriented_pairs).filter(where))

    def _walk(self, pairs: DataFrame) -> DataFrame:
        pairs = Sized(pairs, self._pairs.rows).join_side()
        near_arcs = self._arcs_from("near")
        if self._pairs.small:
            return pairs.join(near_arcs, "near")
        return salted_join(
            pairs,
            near_arcs,
            ["near"],
            hot_left=self._much_asked.test("near"),
            hot_right=self._hubs.test("near"),
        )

    def _close(self, paths: DataFrame) -> DataFrame:
        far_arcs = Sized(self._arcs_from("far"), self._arcs.rows)
        if far_arcs.small:
            return paths.join(far_arcs.join_side(), ["far", "neighbor"])
        is_hot = f"{self._much_asked.test('far')} AND {self._hubs.test('neighbor')}"
        return salted_join(
            paths, far_arcs.join_side(), ["far", "neighbor"], hot_left=is_hot
        )

    def _arcs_from(self, endpoint: str) -> DataFrame:
        labels = (f"{label} AS {endpoint}_{label}" for label in self._labels)
        return self._arcs.frame.selectExpr(f"vertex AS {endpoint}", "neighbor", *labels)


def pair_features(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``adjacent``, ``common_neighbors``, ``jaccard``, ``min_degree`` and ``max_degree``.

    ``pairs`` has vertex columns ``u`` and ``v``. If either is null or they are equal, all five
    features are null.
    """
    join_keys = ["src", "dst"]
    keyed = pairs.selectExpr(
        "*",
        "if(u <> v, bigint(least(u, v)), NULL) AS src",
        "if(u <> v, bigint(greatest(u, v)), NULL) AS dst",
    )
    graph = materialize(canonical_edges(edges), "edges")
    query_pairs = materialize(canonical_edges(keyed), "pairs")
    search = PairSearch(query_pairs, graph)
    counts = sum_by_key(
        join_keys,
        search.with_degrees(),
        search.common_neighbors().selectExpr(*join_keys, "1L AS common"),
        graph.frame.join(query_pairs.join_side(), join_keys).selectExpr(
            *join_keys, "1L AS edges"
        ),
    )
    features = Sized(counts, query_pairs.rows).select(
        *join_keys,
        "edges > 0 AS adjacent",
        "common AS common_neighbors",
        "try_divide(common, src_degree + dst_degree - common) AS jaccard",
        "least(src_degree, dst_degree) AS min_degree",
        "greatest(src_degree, dst_degree) AS max_degree",
    )
    return lookup_join(keyed, features, join_keys).drop(*join_keys)


def pair_common_neighbors(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``adjacent``, ``common_neighbors`` and ``jaccard`` to the pairs ``(u, v)``."""
    return pair_features(pairs, edges).drop("min_degree", "max_degree")
