"""Running triangle counts for micro-batches that are large or small relative to the stored graph."""

import random
from math import comb

from tests.costs import shuffled
from tests.frames import clique_edges, rows, table
from tests.test_streaming import MicroBatchSource
from trisketch.streaming import graphs


def test_bulk_load_avoids_per_edge_triangle_search(shuffling, tmp_path):
    rng, n = random.Random(0), 40
    cliques = [clique_edges(rng.sample(range(2**33), n)) for _ in range(20)]
    bulk_rows = [(0, *edge) for clique in cliques for edge in clique[2:]]
    incremental_rows = [
        (batch, *clique[batch - 1]) for batch in (1, 2) for clique in cliques
    ]
    edges = table(bulk_rows + incremental_rows, "batch_id, src, dst")
    source = MicroBatchSource(shuffling, tmp_path / "inbox", edges)
    job = graphs.RunningTriangleCount(shuffling, f"{tmp_path}/job")
    source.deliver(edges[: len(bulk_rows)])
    with shuffled(shuffling) as shuffle_metrics:
        job.run(source.stream)
    source.deliver(edges[len(bulk_rows) :])
    job.run(source.stream)
    total = 20 * comb(n, 3)
    second_delta = 20 * (n - 3)
    third_delta = 20 * (n - 2)
    first_delta = total - second_delta - third_delta
    assert rows(job.result()) == [
        (0, len(bulk_rows), first_delta, first_delta),
        (1, 20, second_delta, first_delta + second_delta),
        (2, 20, third_delta, total),
    ]
    assert shuffle_metrics.bytes < 300 * len(bulk_rows)
