"""Pieces of DuckDB SQL that the queries' ``..._SQL`` statements are made of.

They are naive on purpose: three-way self-joins, 128-bit arithmetic and sketches built from every
row. So they share no shortcut with the operators that are checked against them.
"""

IN_RANGE = "item BETWEEN -1000000 AND 4000000000"
IN_RANGE_ITEMS = f"kept AS (SELECT * FROM item_arrivals WHERE {IN_RANGE})"

EDGES = """edges AS (
    SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
    FROM graph_edges WHERE src <> dst)"""

DEGREES = """arcs AS (
    SELECT src AS vertex, dst AS neighbor FROM edges UNION ALL SELECT dst, src FROM edges),
degrees AS (SELECT vertex, count(*) AS degree FROM arcs GROUP BY ALL)"""


def mod(value: str, modulus: int | str) -> str:
    """The remainder that is never negative."""
    return f"((({value}) % {modulus} + {modulus}) % {modulus})"


def color(
    vertex: str, colors: int | str = 4, a: int | str = 1234, b: int | str = 567
) -> str:
    """A vertex's colour."""
    return f"({mod(f'{a} * {vertex}::HUGEINT + {b}', 8191)} % {colors})::INTEGER"


def is_monochromatic(
    vertices: str, colors: int | str, a: int | str = "a", b: int | str = "b"
) -> str:
    """Whether the space-separated vertex columns have one colour."""
    first, *others = (color(vertex, colors, a, b) for vertex in vertices.split())
    return " AND ".join(f"{first} = {other}" for other in others)


def try_cast_bigint(text: str) -> str:
    """The text as a 64-bit integer, or null."""
    digits = rf"regexp_extract({text}, '^[ \t]*([+-]?[0-9]+)[ \t]*$', 1)"
    return f"try_cast(nullif({digits}, '') AS BIGINT)"


def triangles(key: str = "") -> str:
    """``triangles(u, v, w)`` of ``edges``, within each value of the key if there is one."""
    same = f"AND x.{key} = y.{key} AND x.{key} = z.{key}" if key else ""
    return f"""triangles AS (
    SELECT {f"x.{key}, " if key else ""}x.src AS u, x.dst AS v, y.dst AS w
    FROM edges x, edges y, edges z
    WHERE x.dst = y.src AND z.src = x.src AND z.dst = y.dst {same})"""


GRAPH = f"{EDGES},\n{DEGREES},\n{triangles()}"


def cells(rows: str, depth: int | str = 5, width: int | str = 6000) -> str:
    """A subquery of the rows, once per sketch row, with ``row_id``, ``bucket`` and ``sign``."""
    return f"""(
    SELECT *, {mod("item::HUGEINT * (row_id + 1)", width)}::INTEGER AS bucket,
        CASE WHEN bucket % 2 = 1 THEN 1 ELSE -1 END AS sign
    FROM (SELECT *, unnest(range({depth}))::INTEGER AS row_id FROM {rows}))"""


def build_frequency_ctes(
    key: str = "0", depth: int | str = 5, width: int | str = 6000
) -> str:
    """From ``kept``, per value ``g`` of the key expression, the tables of a frequency report.

    They are ``freqs(g, item, freq, rank)``, ``sketch(g, row_id, bucket, counter)``,
    ``estimates(g, rank, item, freq, est_freq, rel_err)`` and
    ``moments(g, f1, distinct_items, f2, f2_est)``.
    """
    return f"""freqs AS (
    SELECT *, (row_number() OVER (PARTITION BY g ORDER BY freq DESC, item DESC))::INTEGER AS rank
    FROM (SELECT g, d, w, item, count(*) AS freq
          FROM (SELECT {key} AS g, {depth} AS d, {width} AS w, item FROM kept) GROUP BY ALL)),
cells AS {cells("freqs", "d", "w")},
sketch AS (SELECT g, row_id, bucket, sum(sign * freq)::BIGINT AS counter FROM cells GROUP BY ALL),
estimates AS (
    SELECT *, abs(est_freq - freq) / freq AS rel_err
    FROM (SELECT g, rank, item, freq, median((counter * sign)::DOUBLE) AS est_freq
          FROM cells JOIN sketch USING (g, row_id, bucket) GROUP BY ALL)),
moments AS (
    FROM (SELECT g, sum(freq)::BIGINT AS f1, count(*) AS distinct_items,
              sum(freq::HUGEINT * freq) AS f2
          FROM freqs GROUP BY g)
    JOIN (SELECT g, median(squares::DOUBLE) AS f2_est
          FROM (SELECT g, sum(counter::HUGEINT * counter) AS squares FROM sketch GROUP BY g, row_id)
          GROUP BY g) USING (g))"""


def build_report_columns(k: int | str) -> str:
    """The report's columns from ``f1`` on, for a row ``m`` of ``moments`` that may be missing."""
    return f"""coalesce(f1, 0) AS f1, coalesce(distinct_items, 0) AS distinct_items,
    (SELECT avg(rel_err) FROM estimates e WHERE e.g = m.g AND rank <= {k}) AS avg_rel_err,
    f2 / m.f1 ** 2 AS f2_norm, f2_est / m.f1 ** 2 AS f2_est_norm"""
