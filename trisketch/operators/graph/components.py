"""Connected components, and communities of triangles connected by shared edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from trisketch.operators.graph.edges import arcs, canonical_edges
from trisketch.operators.graph.triangles import OrientedGraph, list_triangles
from trisketch.plans.combine import sum_by_key
from trisketch.plans.joins import HotKeys, Sized, lookup_join
from trisketch.plans.packets import iter_column_chunks, runs
from trisketch.plans.scratch import MaterializedTable, materialize

# Approximate number of triangles that a task merges into local communities per batch.
TRIANGLE_BATCH_SIZE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component)``, where a component's ID is its smallest vertex."""
    labels = _label_components(materialize(canonical_edges(edges), "edges").frame)
    labeled = materialize(labels.frame, "labels").frame
    component_ids = materialize(
        labeled.groupBy("label").agg(expr("min(vertex) AS component")), "names"
    )
    return lookup_join(labeled, component_ids, ["label"]).select("vertex", "component")


def component_triangles(edges: DataFrame) -> DataFrame:
    """Return ``(component, vertices, edges, triangles)``, with the smallest vertex as the ID."""
    graph = OrientedGraph(edges)
    labels = _label_components(graph.edges())
    counts_per_vertex = sum_by_key(["vertex"], graph.counts("u AS vertex"))
    return (
        labels.frame.join(counts_per_vertex, "vertex", "left")
        .groupBy("label")
        .agg(
            expr("min(vertex) AS component"),
            expr("count(*) AS vertices"),
            expr("sum(edges) AS edges"),
            expr("sum(triangles) AS triangles"),
        )
        .drop("label")
    )


def triangle_communities(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, vertices, edges, triangles)`` per community of edge-sharing triangles.

    A community is identified by its smallest edge. Each task first merges the triangles it finds
    into local communities (the ``patch`` column), so only those need to be connected across the
    cluster. Each local community is linked only to the first one on each of its edges, so an edge
    shared by n local communities produces n links instead of n^2.
    """
    triangles = list_triangles(edges).withColumn(
        "triangle", monotonically_increasing_id()
    )
    local_communities = triangles.mapInArrow(
        _find_local_communities, "src long, dst long, support long, patch long"
    )
    triangle_edges = materialize(local_communities, "patches")
    # An edge has at most one row per triangle batch, so there are no hot keys.
    by_edge = triangle_edges.frame.repartition("src", "dst").groupBy("src", "dst")
    aggregates = (
        "sum(support) AS support",
        "sort_array(collect_list(patch)) AS patches",
    )
    edge_communities = materialize(by_edge.agg(*map(expr, aggregates)), "sides").select(
        "src", "dst", "support", "patches", "patches[0] AS anchor"
    )
    triangle_edges.discard()
    community_links = edge_communities.frame.selectExpr(
        "anchor AS src", "explode(patches) AS dst"
    )
    community_links = materialize(canonical_edges(community_links), "ties").frame
    labels = _label_components(community_links).select("vertex AS anchor", "label")
    labeled_edges = edge_communities.frame.join(labels.join_side(), "anchor", "left")
    return _summarize_communities(
        labeled_edges.withColumn("community", coalesce("label", "anchor"))
    )


def _find_local_communities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``(src, dst, support, patch)`` for each edge in each batch of triangles.

    ``patch`` identifies the edge's local community by the ID of one of its triangles.
    """
    for u, v, w, triangle_ids in iter_column_chunks(batches, TRIANGLE_BATCH_SIZE):
        src = np.concatenate([u, u, v])
        dst = np.concatenate([v, w, w])
        order = np.lexsort((dst, src))
        src = src[order]
        dst = dst[order]
        triangle_indices = order % len(triangle_ids)
        starts, support = runs(src, dst)
        first_indices = triangle_indices[starts]
        community_ids = triangle_ids[
            _min_component_labels(
                len(triangle_ids), np.repeat(first_indices, support), triangle_indices
            )[first_indices]
        ]
        columns = [src[starts], dst[starts], support, community_ids]
        yield pa.record_batch(columns, ["src", "dst", "support", "patch"])


def _min_component_labels(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex in ``range(num_vertices)`` with the smallest vertex in its component."""
    parents = np.arange(num_vertices)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return parents


def _summarize_communities(labeled_edges: DataFrame) -> DataFrame:
    vertex_stats = (
        arcs(labeled_edges, ["community", "support"])
        .groupBy("community", "vertex")
        .agg(
            expr("min(neighbor) AS neighbor"),
            expr("count(*) AS degree"),
            expr("sum(support) AS support"),
        )
    )
    return (
        vertex_stats.groupBy("community")
        .agg(
            expr("min(vertex) AS src"),
            expr("min_by(neighbor, vertex) AS dst"),
            expr("count(*) AS vertices"),
            expr("sum(degree) DIV 2 AS edges"),
            # Each triangle is counted six times: at both endpoints of each of its three edges.
            expr("sum(support) DIV 6 AS triangles"),
        )
        .drop("community")
    )


def _label_components(edges: DataFrame) -> Sized:
    """Return ``(vertex, label)``, labelling each endpoint with one vertex of its component.

    The input must have no self-loops. The graph is contracted iteratively: each vertex points to
    the vertex with the smallest hash among itself and its neighbours, and vertices that reach the
    same target in two hops are merged. Hashing randomizes the order, so even a path graph shrinks
    geometrically.
    """
    mappings: list[Sized] = []
    contracted: MaterializedTable | None = None
    while contracted is None or contracted.rows:
        pointers = materialize(_contraction_targets(edges), "pointers")
        hubs = HotKeys(pointers.frame, ["vertex"], load="degree")
        second_hop = pointers.select("vertex AS target", "target AS label")
        mapping = Sized(
            lookup_join(pointers.frame, second_hop, ["target"], hubs).select(
                "vertex", "label"
            ),
            pointers.rows,
        )
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            endpoint_labels = mapping.select(
                f"vertex AS {endpoint}", f"label AS new_{endpoint}"
            )
            edges = lookup_join(edges, endpoint_labels, [endpoint], hubs)
        previous = contracted
        contracted = materialize(
            canonical_edges(edges.selectExpr("new_src AS src", "new_dst AS dst")),
            "contracted",
        )
        edges = contracted.frame
        if previous:
            previous.discard()
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping.frame, labels.select("vertex AS label", "label AS last"), ["label"]
        )
        labels = Sized(
            resolved.selectExpr("vertex", "coalesce(last, label) AS label"),
            mapping.rows,
        )
    return labels


def _contraction_targets(edges: DataFrame) -> DataFrame:
    min_hash_neighbor = "min_by(neighbor, xxhash64(neighbor))"
    return (
        arcs(edges)
        .groupBy("vertex")
        .agg(
            expr(
                f"if(min(xxhash64(neighbor)) < xxhash64(vertex), {min_hash_neighbor}, vertex) AS target"
            ),
            expr("count(*) AS degree"),
        )
    )
