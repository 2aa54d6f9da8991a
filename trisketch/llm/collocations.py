"""Rank collocations per language by how strongly the parts of each phrase co-occur."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trisketch.arguments import require_positive
from trisketch.plans.combine import stack
from trisketch.plans.joins import HotKeys, salted_join
from trisketch.plans.ranking import top_rows
from trisketch.plans.scratch import materialize

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000


def rank_collocations(
    phrases: DataFrame, top: int = 2000, covered_percent: int = 50
) -> DataFrame:
    """Return the ``top`` collocations per language from the output of ``find_frequent_phrases``.

    The result is ``(lang, rank, phrase, a, l, r, n, score)``, where ``a`` is the phrase count and
    ``n`` is the language's total word count. Splitting a phrase into two parts with counts ``l``
    and ``r`` scores exactly ``floor(MAX_SCORE * a * a / (l * r))``. The lowest-scoring split is
    used, with ties going to the leftmost.

    A phrase is excluded if a longer phrase contains it and has at least ``covered_percent`` of its
    count. Score ties are broken by descending count, then by phrase in ascending UTF-8 order. A
    language with no frequent bigram produces no rows.
    """
    require_positive(top=top)
    counts = materialize(phrases, "phrases").frame
    splits = (
        counts.filter("words > 1")
        .selectExpr(
            "lang",
            "phrase",
            "words",
            "count AS a",
            "explode(sequence(1, words - 1)) AS k",
        )
        .withColumn("head", expr("substring_index(phrase, ' ', k)"))
        .withColumn("tail", expr("substring_index(phrase, ' ', k - words)"))
    )
    decimal = "cast({} AS DECIMAL(19, 0))".format
    score = f"({decimal('a')} * a * {MAX_SCORE}) DIV ({decimal('l')} * r)"
    scored = _with_part_counts(splits, counts).selectExpr(
        "lang", "phrase", f"struct({score} AS score, k, a, l, r) AS cut"
    )
    ranked = top_rows(
        stack(scored, _get_extension_counts(counts))
        .groupBy("lang", "phrase")
        .agg(F.min("cut").alias("cut"), F.max("longer").alias("longer"))
        .select("lang", "phrase", "cut.*", "longer")
        .filter(
            f"longer IS NULL OR {decimal('longer')} * 100 < {decimal('a')} * {covered_percent}"
        ),
        top,
        ["score", "a"],
        ["lang"],
        then_least=["phrase"],
    )
    totals = counts.filter("words = 0").selectExpr("lang", "count AS n")
    return ranked.join(totals, "lang").selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _with_part_counts(splits: DataFrame, counts: DataFrame) -> DataFrame:
    """Join the counts ``l`` and ``r``. Parts of a frequent phrase are frequent, so all match."""
    joined = splits
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        keys = ["lang", part_col]
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {part_col}", f"count AS {count_col}"
        )
        joined = salted_join(
            joined, part_counts, keys, hot_left=HotKeys(splits, keys).test(*keys)
        )
    return joined


def _get_extension_counts(counts: DataFrame) -> DataFrame:
    """Return ``(lang, phrase, longer)`` with the count of each one-word extension at either end.

    Any longer extension contains one of these, so it cannot be more frequent.
    """
    subphrases = "substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)"
    ngrams = counts.filter("words > 2")
    return ngrams.selectExpr(
        "lang", f"explode(array({subphrases})) AS phrase", "count AS longer"
    )
