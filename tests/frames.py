"""Helpers for building small test DataFrames and graphs."""

import random
from itertools import combinations

import pyarrow as pa

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def table(rows, schema):
    """Build an Arrow table from tuples and a schema such as ``"src, dst, name string"``."""
    fields = [(*field.split(), "bigint")[:2] for field in schema.split(",")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def frame(spark, rows, schema):
    return spark.createDataFrame(table(rows, schema))


def create_edges_df(spark, edges):
    return frame(spark, edges, "src, dst")


def items(spark, values):
    return frame(spark, [(value,) for value in values], "item")


def rows(df):
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is not None, x) for x in row]
    )


def clique_edges(vertices):
    return list(combinations(vertices, 2))


def path(vertices):
    vertices = list(vertices)
    return list(zip(vertices, vertices[1:]))


def wheel_edges(n):
    """Build a wheel graph with n rim vertices and a mid-range hub id: 2n edges and n triangles."""
    hub = n // 2
    rim = [vertex for vertex in range(n + 1) if vertex != hub]
    return path([*rim, rim[0]]) + [(hub, vertex) for vertex in rim]


def make_messy_graph(seed=0):
    """Build a graph with dense clusters, two hubs, a dangling path and disconnected components.

    Includes extreme ids, duplicate edges, self-loops and null endpoints.
    """
    rng = random.Random(seed)
    ids = [LOWEST, HIGHEST, 0, 8191, 16382, -7, *rng.sample(range(1, 8000), 54)]
    edges = [
        edge
        for start in range(0, 54, 9)
        for edge in clique_edges(ids[start : start + 11])
        if rng.random() < 0.55
    ]
    edges += [(9000, vertex) for vertex in ids] + [
        (vertex, 9001) for vertex in [9000, *ids[::2]]
    ]
    edges += (
        path([0, 9100, 9101, 9102]) + clique_edges(range(9200, 9206)) + [(9300, 9301)]
    )
    edges += [(v, u) for u, v in rng.sample(edges, 30)] + [(9000, 9001)] * 40
    return [*edges, (5, 5), (9999, 9999), (None, 3), (3, None), (None, None)]
