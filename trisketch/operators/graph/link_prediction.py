"""Link prediction for vertex pairs using common-neighbour features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trisketch.operators.graph.pairs import pair_features
from trisketch.plans.scratch import materialize
from trisketch.sources.tables import create_single_row_df

# All features are symmetric, so a pair scores the same in either order.
_FEATURES = (
    "log1p(common_neighbors)",
    "double(common_neighbors >= 1)",
    "double(common_neighbors >= 2)",
    "sqrt(coalesce(jaccard, 0))",
    "double(adjacent)",
    "log1p(min_degree)",
    "log1p(max_degree)",
)


def predict_pair_links(
    pairs: DataFrame, edges: DataFrame, model_path: str, test_every: int = 5
) -> DataFrame:
    """Train a model, save it to ``model_path``, and score all pairs with the reloaded model.

    ``pairs`` has the schema ``(pair_id, u, v, linked)``. Labelled pairs whose id is divisible by
    ``test_every`` are held out. Returns ``(pair_id, role, score)`` for pairs of distinct vertices.
    """
    with_roles = pairs.filter("u <> v").withColumn(
        "role",
        expr(
            f"if(linked IN (0, 1), if(pair_id % {test_every} = 0, 'test', 'train'), 'unlabeled')"
        ),
    )
    examples = materialize(pair_features(with_roles, edges), "examples").frame
    train_link_model(examples.filter("role = 'train'")).save(model_path)
    scored = score_pairs(LogisticRegressionModel.load(model_path), examples)
    return scored.select("pair_id", "role", "score")


def train_link_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to ``pair_features`` rows whose ``linked`` is 0 or 1."""
    observed = examples.selectExpr("linked", f"array({', '.join(_FEATURES)}) AS x")
    # One all-zero example per label is a weak prior that keeps the fit defined if a label is missing.
    prior = create_single_row_df(examples.sparkSession).selectExpr(
        "explode(array(0, 1)) AS linked", f"array_repeat(0D, {len(_FEATURES)}) AS x"
    )
    training = observed.union(prior).withColumn("features", array_to_vector("x"))
    return LogisticRegression(labelCol="linked", regParam=1e-3, tol=1e-4).fit(training)


def score_pairs(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability of a future link, to ``pair_features`` rows."""
    features = array_to_vector(expr(f"array({', '.join(_FEATURES)})"))
    predictions = model.transform(examples.withColumn("features", features))
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )
