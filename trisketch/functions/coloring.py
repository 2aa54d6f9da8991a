"""Hash-based vertex coloring: with C colors, vertex x gets ``((a*x + b) mod 8191) mod C``.

Ids that are equal modulo 8191 share a color under every hash, and at most 8191 colors occur.
"""

import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from trisketch.arguments import require_positive

# The prime modulus of the color hash.
PRIME = 8191

# Above this limit, evaluate predicates in a loop so that codegen does not emit an oversized method.
MAX_COMPILED_PREDICATES = 16


@dataclass(frozen=True)
class ColorHash:
    """The coefficients of a color hash; ``run`` identifies the repetition."""

    a: int
    b: int
    run: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.a < PRIME and 0 <= self.b < PRIME):
            raise ValueError(f"need 1 <= a < {PRIME} and 0 <= b < {PRIME}, not {self}")


@dataclass(frozen=True)
class Coloring:
    """A vertex coloring defined by a number of colors and a hash."""

    colors: int
    hash: ColorHash

    def __post_init__(self) -> None:
        require_positive(colors=self.colors)

    def of(self, vertex_col: str) -> Column:
        """Return the color of each vertex in ``vertex_col``."""
        return expr(
            f"int({_color_sql(vertex_col, self.hash.a, self.hash.b, self.colors)})"
        )

    def unites(self, *vertex_cols: str) -> str:
        """Return a SQL predicate that checks whether the vertices all have the same color."""
        return _monochromatic_sql(vertex_cols, self.hash.a, self.hash.b, self.colors)


# Every triangle is monochromatic under this coloring, so its estimate equals the exact count.
ONE_COLOR = Coloring(1, ColorHash(1, 0))


def draw_hashes(num_runs: int, seed: int | None = None) -> list[ColorHash]:
    """Generate one random hash per run, deterministically for a given seed."""
    require_positive(runs=num_runs)
    rng = random.Random(seed)
    return [
        ColorHash(rng.randrange(1, PRIME), rng.randrange(PRIME), run)
        for run in range(num_runs)
    ]


def build_colorings(
    color_counts: Iterable[int], hashes: Sequence[ColorHash]
) -> list[Coloring]:
    """Build a coloring for each combination of distinct color count and hash."""
    require_positive(runs=len(hashes))
    if len({color_hash.run for color_hash in hashes}) < len(hashes):
        raise ValueError("every hash needs a run number of its own")
    return [
        Coloring(num_colors, h)
        for num_colors in dict.fromkeys(color_counts)
        for h in hashes
    ]


def coloring_array(colorings: Iterable[Coloring]) -> Column:
    """Return the colorings as a literal array of ``(colors, run, a, b)`` structs."""
    return expr(_coloring_array_sql(colorings))


def is_monochromatic(*vertex_cols: str) -> Column:
    """Return whether the vertices share a color, using each row's ``a``, ``b`` and ``colors``."""
    return expr(_monochromatic_sql(vertex_cols, "a", "b", "colors"))


def is_monochromatic_in_any(colorings: Sequence[Coloring], *vertex_cols: str) -> Column:
    """Return whether the vertices share a color under at least one of the colorings."""
    color_counts = defaultdict(set)
    for coloring in colorings:
        color_counts[coloring.hash].add(coloring.colors)
    # Skip redundant colorings: for a given hash, vertices that are monochromatic with C colors
    # are also monochromatic with any divisor of C.
    minimal_colorings = [
        c
        for c in colorings
        if not any(n < c.colors and c.colors % n == 0 for n in color_counts[c.hash])
    ]
    if len(minimal_colorings) > MAX_COMPILED_PREDICATES:
        predicate = _monochromatic_sql(vertex_cols, "c.a", "c.b", "c.colors")
        return expr(
            f"exists({_coloring_array_sql(minimal_colorings)}, c -> {predicate})"
        )
    return expr(" OR ".join(c.unites(*vertex_cols) for c in minimal_colorings))


def monochromatic_mask_sql(colorings: Sequence[Coloring], *vertex_cols: str) -> str:
    """Return SQL for a bitmask with bit i set if the vertices share a color under coloring i."""
    return " | ".join(
        f"if({c.unites(*vertex_cols)}, {1 << i}, 0)" for i, c in enumerate(colorings)
    )


def _coloring_array_sql(colorings: Iterable[Coloring]) -> str:
    structs = ", ".join(
        f"struct({c.colors} AS colors, {c.hash.run}L AS run, {c.hash.a}L AS a, {c.hash.b}L AS b)"
        for c in colorings
    )
    return f"array({structs})"


def _monochromatic_sql(
    vertex_cols: Sequence[str], a: int | str, b: int | str, num_colors: int | str
) -> str:
    first, *others = (
        _color_sql(vertex_col, a, b, num_colors) for vertex_col in vertex_cols
    )
    return " AND ".join(f"{first} = {other}" for other in others)


def _color_sql(
    vertex_col: str, a: int | str, b: int | str, num_colors: int | str
) -> str:
    # Reduce the id modulo PRIME before multiplying to avoid 64-bit overflow.
    return f"({a} * pmod({vertex_col}, {PRIME}) + {b}) % {PRIME} % {num_colors}"
