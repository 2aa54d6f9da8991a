"""Brute-force reference implementations of the operators in pure Python."""

from collections import Counter, defaultdict
from itertools import combinations
from math import comb
from statistics import median


def canonical_edges(rows):
    return {
        (min(u, v), max(u, v)) for u, v, *_ in rows if None not in (u, v) and u != v
    }


def build_adjacency(edges):
    neighbors = defaultdict(set)
    for u, v in edges:
        neighbors[u].add(v)
        neighbors[v].add(u)
    return neighbors


def triangles(edges):
    neighbors = build_adjacency(edges)
    return {
        tuple(sorted((u, v, w))) for u, v in edges for w in neighbors[u] & neighbors[v]
    }


def edge_support(edges):
    neighbors = build_adjacency(edges)
    return {(u, v): len(neighbors[u] & neighbors[v]) for u, v in edges}


def clustering(edges):
    triangle_counts = Counter(
        vertex for triangle in triangles(edges) for vertex in triangle
    )
    degrees = {
        vertex: len(neighbors) for vertex, neighbors in build_adjacency(edges).items()
    }
    return {
        x: 2 * triangle_counts[x] / (d * (d - 1)) for x, d in degrees.items() if d >= 2
    }


def k_truss(edges, k):
    while True:
        supported_edges = {
            edge: n for edge, n in edge_support(edges).items() if n >= k - 2
        }
        if len(supported_edges) == len(edges):
            return supported_edges
        edges = set(supported_edges)


def truss_numbers(edges):
    trussness, k = {}, 2
    while edges := set(k_truss(edges, k)):
        trussness.update(dict.fromkeys(edges, k))
        k += 1
    return trussness


def core_numbers(edges):
    coreness, k = {}, 1
    while edges:
        neighbors = build_adjacency(edges)
        if low_degree := {vertex for vertex in neighbors if len(neighbors[vertex]) < k}:
            edges = {edge for edge in edges if low_degree.isdisjoint(edge)}
        else:
            coreness.update(dict.fromkeys(neighbors, k))
            k += 1
    return coreness


def connected_components(edges):
    neighbors = build_adjacency(edges)
    components = []
    visited = set()
    for start in list(neighbors):
        if start not in visited:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = (
                    set().union(*(neighbors[vertex] for vertex in frontier)) - members
                )
            visited |= members
            components.append(members)
    return components


def component_triangles(edges):
    all_triangles = triangles(edges)
    return {
        (
            min(c),
            len(c),
            sum(u in c for u, _ in edges),
            sum(u in c for u, _, _ in all_triangles),
        )
        for c in connected_components(edges)
    }


def triangle_communities(edges):
    all_triangles = triangles(edges)
    edge_pairs = [
        ((u, v), side) for u, v, w in all_triangles for side in ((u, w), (v, w))
    ]
    return {
        (
            *min(c),
            len({x for edge in c for x in edge}),
            len(c),
            sum(t[:2] in c for t in all_triangles),
        )
        for c in connected_components(edge_pairs)
    }


def maximal_cliques(edges):
    """Build maximal cliques incrementally, adding each vertex to its neighbors in each clique."""
    neighbors = build_adjacency(edges)
    cliques_by_vertex = defaultdict(set)
    for vertex in sorted(neighbors, key=lambda vertex: -len(neighbors[vertex])):
        adjacent_cliques = set().union(
            *(cliques_by_vertex[other] for other in neighbors[vertex])
        )
        subsets = {
            frozenset(),
            *(clique & neighbors[vertex] for clique in adjacent_cliques),
        }
        for subset in subsets:
            if not any(subset < other for other in subsets):
                for member in subset | {vertex}:
                    cliques_by_vertex[member] = cliques_by_vertex[member] - {subset} | {
                        subset | {vertex}
                    }
    return sorted(sorted(clique) for clique in set().union(*cliques_by_vertex.values()))


def overlap(a, b):
    in_a, in_b = triangles(a), triangles(b)
    subsets = (a & b, a - b, b - a, in_a & in_b, in_a - in_b, in_b - in_a)
    return *map(len, subsets), len(triangles(a | b) - in_a - in_b)


def basket_edges(line_items):
    baskets = defaultdict(set)
    for basket, item in line_items:
        if None not in (basket, item):
            baskets[basket].add(item)
    return {
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    }


def vertex_color(vertex, coloring):
    return (coloring.hash.a * vertex + coloring.hash.b) % 8191 % coloring.colors


def color_estimate(edges, coloring):
    color_sets = (
        {vertex_color(vertex, coloring) for vertex in triangle}
        for triangle in triangles(edges)
    )
    return coloring.colors**2 * sum(len(color_set) == 1 for color_set in color_sets)


def sketch_estimate(freqs, item, depth, width):
    """Return the median, across modular sketch rows, of the total count in the item's bucket."""
    return median(
        sum(n for other, n in freqs.items() if (other - item) * factor % width == 0)
        for factor in range(1, depth + 1)
    )


def four_vertex_census(edges):
    """Count the four-vertex stars, paths, squares, tailed triangles, diamonds and cliques."""
    neighbors = build_adjacency(edges)
    motif_counts = Counter()
    for u, v in edges:
        common = neighbors[u] & neighbors[v]
        only_u = neighbors[u] - common - {v}
        only_v = neighbors[v] - common - {u}

        def count_edges(sources, targets):
            return sum(len(neighbors[x] & targets) for x in sources)

        for exclusive in (only_u, only_v):
            motif_counts["star"] += (
                comb(len(exclusive), 2) - count_edges(exclusive, exclusive) // 2
            )
            motif_counts["tail"] += count_edges(exclusive, exclusive) // 2
        motif_counts["path"] += len(only_u) * len(only_v) - count_edges(only_u, only_v)
        motif_counts["square"] += count_edges(only_u, only_v)
        motif_counts["diamond"] += (
            comb(len(common), 2) - count_edges(common, common) // 2
        )
        motif_counts["clique"] += count_edges(common, common) // 2
    multiplicities = {
        "star": 3,
        "path": 1,
        "square": 4,
        "tail": 1,
        "diamond": 1,
        "clique": 6,
    }
    return tuple(
        motif_counts[motif] // n_edges for motif, n_edges in multiplicities.items()
    )


def heavy_ranges(values, min_fraction):
    remaining, ranges = list(values), []
    for bits in range(64):
        residual, total = (
            Counter(x >> bits for x in items) for items in (remaining, values)
        )
        heavy = {
            prefix for prefix, n in residual.items() if n >= min_fraction * len(values)
        }
        ranges += [
            (bits, b << bits, (b + 1 << bits) - 1, residual[b], total[b]) for b in heavy
        ]
        remaining = [x for x in remaining if x >> bits not in heavy]
    return sorted(ranges)
