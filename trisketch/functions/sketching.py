"""Hash functions for count sketches."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from trisketch.arguments import require_positive


@dataclass(frozen=True)
class SketchShape:
    """The dimensions (``depth`` rows by ``width`` buckets) and hashing scheme of a count sketch.

    Without a seed the hashing is modular: in row j, item x maps to bucket ``x*(j+1) mod width``,
    with sign +1 in odd buckets and -1 in even ones. Collisions are then always additive, so
    frequencies are never underestimated, and items equal modulo the width are indistinguishable.

    With a seed, buckets and signs are independent of each other and across rows. Collisions then
    cancel in expectation, which gives the error bound of Charikar, Chen and Farach-Colton (2002).

    ``depth`` and ``width`` may be names of grouping key columns, to size the sketch per group.
    """

    depth: int | str
    width: int | str
    seed: int | None = None

    def __post_init__(self) -> None:
        sizes = {"depth": self.depth, "width": self.width}
        require_positive(
            **{name: n for name, n in sizes.items() if not isinstance(n, str)}
        )

    @property
    def modular(self) -> bool:
        """Whether an item's buckets are determined by its residue modulo the width."""
        return self.seed is None

    def residue(self) -> Column:
        """Return the non-negative residue of the ``item`` column modulo the width."""
        return expr(self._residue)

    def row_ids(self) -> Column:
        """Return an array of the sketch's row indices."""
        return expr(f"sequence(0, {self.depth} - 1)")

    def bucket(self) -> Column:
        """Return the bucket index of the ``item`` column in sketch row ``row_id``."""
        return expr(self._bucket)

    def sign(self) -> Column:
        """Return the counter increment (+1 or -1) for ``item`` in sketch row ``row_id``."""
        sign_hash = self._bucket if self.modular else self._seeded_hash("sign")
        return expr(f"if({sign_hash} % 2 = 0, -1, 1)")

    @property
    def _residue(self) -> str:
        return f"pmod(bigint(item), {self.width})"

    @property
    def _bucket(self) -> str:
        bucket_hash = (
            f"{self._residue} * (row_id + 1)"
            if self.modular
            else self._seeded_hash("bucket")
        )
        return f"int(pmod({bucket_hash}, {self.width}))"

    def _seeded_hash(self, salt: str) -> str:
        return f"xxhash64(xxhash64('{salt}', {self.seed}L), row_id, bigint(item))"
