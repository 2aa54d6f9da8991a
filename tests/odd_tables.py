"""Small edge-case datasets. All data, including the malformed lines, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.frames import HIGHEST, LOWEST, clique_edges, make_messy_graph, table

SCHEMAS = {
    "edge_lines": "dataset string, line string",
    "graph_edges": "src, dst, batch_id",
    "vertex_pairs": "pair_id, u, v, linked int",
    "item_lines": "batch_id, line string",
    "item_arrivals": "msg_id, port, batch_id, sent_at timestamp, item",
    "item_probes": "probe_id, item",
    "color_hashes": "run, a, b",
    "triangle_requests": "request_id, colors int, runs int, flag int, dataset string",
    "sketch_requests": (
        "request_id, depth int, width int, range_left, range_right, top_k int, port"
    ),
    "lineitem": "l_orderkey, l_partkey",
}

_LONG_NAME = "a name too long for a folder " * 11
_BATCH_IDS = [LOWEST, -3, 0, 1, 7, 8, 10**12, HIGHEST]
_INVALID_INTEGERS = [
    "",
    " ",
    "\t",
    "x",
    "1.0",
    "1e3",
    "1_0",
    "+-1",
    "-",
    "４２",
    "1 2",
    '"1"',
    "1L",
]
_INVALID_INTEGERS += ["\x0b1", "1\x00", "1\N{LINE SEPARATOR}", "\N{BYTE ORDER MARK}1"]
_INVALID_INTEGERS += [str(HIGHEST + 1), str(LOWEST - 1), "9" * 3000]
_ITEMS = [-1_000_001, -1_000_000, -6000, -1, 0, 1, 6001, 4_000_000_000, 4_000_000_001]
_ITEMS += [LOWEST, HIGHEST, HIGHEST - 1, None]

_PARAMETER_TABLES = {
    "color_hashes": [(9, 1, 0), (-2, 8190, 8190), (4, 1234, 567), (5, 1234, 567)],
    "triangle_requests": [
        (1, 2, 4, 0, "main"),
        (2, 2, 4, 0, "main"),
        (3, 3, 3, 0, "main"),
        (4, 2, 5, 0, "main"),
        (5, 2, 99, 1, "main"),
        (6, 2**31 - 1, 1, 0, "a/b=c %20 ü"),
        (7, 1, 1, 0, ""),
        (8, 2, 1, 1, "broken"),
        (9, 2, 1, 1, "MAIN"),
        (10, 0, 1, 1, "main"),
        (11, 2, 1, 2, "main"),
        (12, None, None, None, None),
        (13, 2, 2, 0, "007"),
    ],
    "sketch_requests": [
        (1, 4, 6, LOWEST, HIGHEST, 2**31 - 1, 1),
        (2, 3, 2**31 - 1, LOWEST, HIGHEST, 3, 2),
        (3, 2, 1, -1, 1, 3, 1),
        (4, 2, 1, -1, 1, 3, 1),
        (5, 2, 1, -1, 1, 4, 1),
        (6, 2, 8, 5, 4, 1, 1),
        (7, 2, 8, 10**15, 10**16, 1, 1),
        (8, 2, 8, 0, 255, 1, 404),
        (9, 0, 8, -256, -1, 1, 1),
        (10, 2, 8, None, 9, 1, 1),
        (11, 2, 8, HIGHEST, HIGHEST, 1, None),
    ],
}


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(7 + seed)
    edges = make_messy_graph(seed)
    vertices = [
        None,
        123_456,
        *sorted({x for edge in edges for x in edge if x is not None}),
    ]
    values = [rng.choice(_ITEMS) for _ in range(150)] + [42] * 200
    values += [int(rng.paretovariate(0.4)) % 50_000 * 30 for _ in range(250)]
    pairs = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(150)]
    pairs += [(9000, 9001), (9001, 9000), (5, 5), (123_456, 654_321)] * 20
    lines = [
        f"{pad}{n:+05}{pad}" for n in values if n is not None for pad in ("", " \t")
    ]
    _write(
        data_dir,
        edge_lines=_make_edge_lines(edges),
        graph_edges=[(*edge, rng.choice(_BATCH_IDS)) for edge in edges]
        + [(1, 1, 2), (None, 1, 3)],
        vertex_pairs=[
            (i - 9, *pair, rng.choice([0, 1, 2, None])) for i, pair in enumerate(pairs)
        ],
        item_lines=[
            (rng.choice(_BATCH_IDS), line) for line in lines + _INVALID_INTEGERS
        ],
        item_arrivals=_make_stream_rows(rng, values),
        item_probes=list(enumerate([*_ITEMS, 42, 42, 6042, 17])),
        lineitem=[(rng.randrange(25), rng.choice(vertices)) for _ in range(150)],
    )


def write_empty_tables(data_dir):
    _write(data_dir)


def _make_edge_lines(edges):
    suffixes = ["", ",", ',"x', ",1,2"]
    lines = [
        ("main", f" {u:+04},\t{v} {suffixes[i % 4]}")
        for i, (u, v) in enumerate(edges)
        if None not in (u, v)
    ]
    for name in (
        "",
        "a/b=c %20 ü",
        "broken",
        "Main",
        "__HIVE_DEFAULT_PARTITION__",
        "~",
        _LONG_NAME,
    ):
        lines += [(name, f"{u},{v}") for u, v in clique_edges([0, 8191, 16382, 5])]
    for text in _INVALID_INTEGERS:
        lines += [("broken", text), ("broken", f"{text},1"), ("broken", f"1,{text}")]
    lines += [
        ("marked", "\N{BYTE ORDER MARK}1,2"),
        ("marked", "2,3"),
        ("marked", "1,3"),
    ]
    return [*lines, ("007", "3,3"), ("only a header", "src,dst")]


def _make_stream_rows(rng, values):
    def random_timestamp():
        seconds = rng.choice([rng.randrange(-30, 60, 5), rng.uniform(-30, 60), None])
        return (
            None
            if seconds is None
            else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(0, seconds)
        )

    events = [
        (
            rng.randrange(300),
            rng.choice([1, 1, 2, -5]),
            rng.choice(_BATCH_IDS[1:]),
            random_timestamp(),
            value,
        )
        for value in values
    ]
    invalid_events = [
        (1, 8, LOWEST, random_timestamp(), None),
        (2, 8, 5, random_timestamp(), HIGHEST),
    ]
    uniform_freq_events = [
        (3, 9, 1, None, 7),
        (4, 9, 1, None, 7 + 60 * 2**16),
        (5, 10, 1, None, 11),
    ]
    return events + events[:40] + invalid_events + uniform_freq_events


def _write(data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        rows = {**_PARAMETER_TABLES, **rows_by_table}.get(name, [])
        pq.write_table(table(rows, schema), f"{data_dir}/{name}.parquet")
