"""Triangle-based metrics for individual vertices, edges and vertex pairs."""

from pyspark.sql import DataFrame, SparkSession

from trisketch.operators.graph import clustering, link_prediction, pairs, suggestions
from trisketch.plans.scratch import scratch_path
from trisketch.queries import inputs, sql
from trisketch.sources.tables import read_table

_CORNERS = f"""{sql.GRAPH},
corners AS (SELECT unnest([u, v, w]) AS vertex, * FROM triangles)"""


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each vertex."""
    return clustering.vertex_clustering(inputs.edges(spark, data_dir))


VERTEX_CLUSTERING_SQL = f"""
WITH {_CORNERS}
SELECT vertex, degree, count(u) AS triangles,
    2 * count(u) / nullif(degree * (degree - 1), 0) AS clustering
FROM degrees LEFT JOIN corners USING (vertex) GROUP BY vertex, degree"""


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution and clustering statistics per degree."""
    return clustering.clustering_by_degree(inputs.edges(spark, data_dir))


CLUSTERING_BY_DEGREE_SQL = f"""
SELECT degree, count(*) AS vertices, count(*) FILTER (triangles = 0) AS triangle_free,
    sum(triangles)::BIGINT AS triangle_corners, avg(clustering) AS avg_clustering
FROM ({VERTEX_CLUSTERING_SQL}) GROUP BY degree"""


def approx_average_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the average clustering coefficient without counting triangles."""
    return clustering.approx_average_clustering(inputs.edges(spark, data_dir))


def triangle_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vertices against the triangle count expected for their degree to detect cliques and stars."""
    return clustering.triangle_outliers(inputs.edges(spark, data_dir))


TRIANGLE_OUTLIERS_SQL = f"""
WITH points AS (
    SELECT *, ln(degree) AS x, ln(triangles + 1) AS y
    FROM ({VERTEX_CLUSTERING_SQL}) WHERE degree >= 2),
line AS (
    SELECT if(min(degree) = max(degree), 0, regr_slope(y, x)) AS slope,
        if(min(degree) = max(degree), avg(y), regr_intercept(y, x)) AS intercept
    FROM points)
SELECT vertex, degree, triangles, (triangles + 1) / exp(intercept + slope * x) AS ratio
FROM points, line"""


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each edge, to distinguish embedded edges from bridges."""
    return clustering.edge_support(inputs.edges(spark, data_dir))


EDGE_SUPPORT_SQL = f"""
WITH {sql.GRAPH},
sides AS (SELECT unnest([u, u, v]) AS src, unnest([v, w, w]) AS dst, u FROM triangles)
SELECT src, dst, count(u) AS support FROM edges LEFT JOIN sides USING (src, dst) GROUP BY ALL"""


def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 vertices by triangle count, with their 4-colour estimates."""
    edges_df = inputs.edges(spark, data_dir)
    hashes = inputs.hashes(spark, data_dir)
    return clustering.top_triangle_vertices(edges_df, k=100, colors=4, hashes=hashes)


TOP_TRIANGLE_VERTICES_SQL = f"""
WITH {_CORNERS},
per_run AS (
    SELECT vertex, run, count(*) AS triangles,
        16 * count(*) FILTER ({sql.is_monochromatic("u v w", 4)}) AS estimate
    FROM corners, color_hashes GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY triangles DESC, vertex DESC))::INTEGER AS rank,
    vertex, triangles, avg(estimate) AS est_triangles
FROM per_run GROUP BY vertex, triangles QUALIFY rank <= 100"""


def pair_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjacency, common neighbour count and Jaccard similarity for each stored pair."""
    pairs_df = read_table(spark, data_dir, "vertex_pairs").select("pair_id", "u", "v")
    return pairs.pair_common_neighbors(pairs_df, inputs.edges(spark, data_dir)).drop(
        "u", "v"
    )


PAIR_COMMON_NEIGHBORS_SQL = f"""
WITH {sql.GRAPH},
asked AS (
    SELECT pair_id, u, v, coalesce(x.degree, 0) AS at_u, coalesce(y.degree, 0) AS at_v
    FROM vertex_pairs LEFT JOIN degrees x ON x.vertex = u LEFT JOIN degrees y ON y.vertex = v
    WHERE u <> v),
paths AS MATERIALIZED (
    SELECT pair_id, if(at_u < at_v, v, u) AS vertex, neighbor
    FROM asked JOIN arcs ON vertex = if(at_u < at_v, u, v)),
shared AS (
    SELECT pair_id, count(*) AS n FROM paths JOIN arcs USING (vertex, neighbor) GROUP BY ALL),
answers AS (
    SELECT pair_id, EXISTS (FROM arcs WHERE vertex = u AND neighbor = v) AS adjacent,
        coalesce(n, 0) AS common_neighbors,
        common_neighbors / nullif(at_u + at_v - common_neighbors, 0) AS jaccard
    FROM asked LEFT JOIN shared USING (pair_id))
SELECT pair_id, adjacent, common_neighbors, jaccard
FROM vertex_pairs LEFT JOIN answers USING (pair_id)"""


def predict_pair_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a link prediction model, then score all vertex pairs with the saved model."""
    pairs_df = read_table(spark, data_dir, "vertex_pairs")
    edges_df = inputs.edges(spark, data_dir)
    return link_prediction.predict_pair_links(
        pairs_df, edges_df, scratch_path(spark, "link-model")
    )


def suggest_closing_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the five missing edges per vertex that would close the most triangles."""
    return suggestions.suggest_closing_edges(inputs.edges(spark, data_dir), k=5)


SUGGEST_CLOSING_EDGES_SQL = f"""
WITH {sql.EDGES}, {sql.DEGREES},
shared AS (
    SELECT x.neighbor AS vertex, y.neighbor, count(*) AS closes
    FROM arcs x JOIN arcs y USING (vertex) WHERE x.neighbor <> y.neighbor GROUP BY 1, 2)
SELECT vertex,
    (row_number() OVER (PARTITION BY vertex ORDER BY closes DESC, neighbor DESC))::INTEGER AS rank,
    neighbor AS candidate, closes
FROM shared ANTI JOIN arcs USING (vertex, neighbor) QUALIFY rank <= 5"""
