"""Language identification with one unigram model per language over a fixed vocabulary.

Each model assigns a probability to every subword piece. The likelihood of a text is the product of
its piece probabilities, summed over all segmentations. Text is lowercased and each word is prefixed
with one space. Pieces never cross word boundaries, so the likelihood factorizes over words and a
task scores each distinct word once. Word length is unbounded, which supports scripts without
spaces. Training uses expectation maximization (EM).
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from trisketch.arguments import require_positive
from trisketch.llm.arrays import to_binary_array, bounded_slices, flatten_bytes
from trisketch.llm.piece_lattice import LEAST_PROBABILITY, PieceLattice
from trisketch.llm.texts import BATCH_BYTES, Kernel, WordMemo, map_texts
from trisketch.llm.vocabularies import read_ranks
from trisketch.plans.scratch import materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "struct<lang: string, score: double, bits_per_byte: double>"


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, with one row per piece and one column per language."""

    pieces: list[bytes]
    languages: list[str]
    probabilities: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return ``struct(lang, score, bits_per_byte)`` for the most likely language of each text.

        ``score`` is the posterior probability under a uniform prior. Ties are broken
        alphabetically. ``bits_per_byte`` is the cross-entropy under the predicted language, and is
        high for text in none of the trained languages. Returns ``und`` with score 0 and null
        ``bits_per_byte`` if the text is null or has no letters, or if the model has no languages.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
                _PREDICTION_SCHEMA
            )
        return map_texts(text, self._kernel, _PREDICTION_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table with columns ``(lang, piece, probability)``."""
        columns = {
            "lang": pa.array(self.languages * len(self.pieces), pa.string()),
            "piece": pa.array(
                [p for p in self.pieces for _ in self.languages], pa.binary()
            ),
            "probability": self.probabilities.ravel(),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model from ``path``."""
        table = spark.read.parquet(path).orderBy("piece", "lang").toArrow()
        pieces, languages = (
            table[name].unique().to_pylist() for name in ("piece", "lang")
        )
        probabilities = (
            table["probability"].to_numpy().reshape(len(pieces), len(languages))
        )
        return cls(pieces, languages, probabilities)

    def _kernel(self) -> Kernel:
        lattice = PieceLattice(self.pieces)
        labels = pa.array(self.languages)

        def score_words(words: pa.Array) -> pa.Array:
            scores = lattice.log_likelihoods(words, self.probabilities)
            return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(labels))

        score_cache = WordMemo(score_words)

        def predict_batch(texts: pa.Array) -> pa.Array:
            words, text_starts = _words(texts)
            indices, word_scores = score_cache.index(words)
            lang_scores = word_scores.flatten().to_numpy().reshape(-1, len(labels)).T
            log_probs = np.array(
                [np.add.reduceat(row[indices], text_starts) for row in lang_scores]
            )
            posterior = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(axis=0)
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            lang = pc.if_else(
                has_letter, labels.take(log_probs.argmax(axis=0)), UNDETERMINED
            )
            score = pc.if_else(has_letter, posterior, 0.0)
            n_bytes = np.add.reduceat(pc.binary_length(words).to_numpy(), text_starts)
            bits = pc.if_else(
                has_letter, -log_probs.max(axis=0) / np.log(2) / n_bytes, None
            )
            fields = ["lang", "score", "bits_per_byte"]
            return pa.StructArray.from_arrays([lang, score, bits], fields)

        return predict_batch


def train_language_model(
    labelled_df: DataFrame,
    ranks_path: str,
    docs_per_language: int | None = 5000,
    steps: int = 4,
    max_languages: int = 1000,
) -> LanguageModel:
    """Train a model on ``(text, lang)`` rows using the vocabulary of a byte-level rank file.

    Rows with no language label or no letters are ignored. Languages with more than
    ``docs_per_language`` rows are downsampled to that expected size; ``None`` disables sampling.
    The model is serialized to every task and takes 0.4 MB per language for 50,000 pieces, so
    exceeding ``max_languages`` raises ``ValueError``.
    """
    require_positive(steps=steps)
    pieces = sorted({*read_ranks(ranks_path), *(bytes([byte]) for byte in range(256))})
    train_df = labelled_df.filter(col("lang") != UNDETERMINED).select("lang", "text")
    doc_counts = dict(train_df.groupBy("lang").count().head(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    if docs_per_language is not None and doc_counts:
        fractions = {
            lang: min(1.0, docs_per_language / count)
            for lang, count in doc_counts.items()
        }
        train_df = train_df.sampleBy("lang", fractions, seed=0)
    word_counts_df = (
        train_df.filter(col("text").rlike(_LETTER_PATTERN))
        .mapInArrow(_count_words, "lang string, word binary, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("lang")
    )
    word_counts = materialize(word_counts_df, "words")
    languages = sorted(
        row.lang for row in word_counts.frame.select("lang").distinct().collect()
    )
    uniform_probs = np.full((len(pieces), len(languages)), 1 / len(pieces))
    model = LanguageModel(pieces, languages, uniform_probs)
    for _ in range(steps if languages else 0):
        model = _run_em_step(model, word_counts.frame)
    word_counts.discard()
    return model


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the unmodified rows whose prediction meets ``min_score`` and ``max_bits_per_byte``.

    The score is only relative to the other languages, so noise can still get a high score. The
    default ``max_bits_per_byte`` requires a fit at least as good as uniformly random bytes.

    A model with no languages cannot classify text. In that case, emit a warning and keep every row
    that contains a letter.
    """
    if not model.languages:
        warnings.warn(
            "no language was learned; only texts without a letter go", stacklevel=2
        )
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    prediction = model.identify("text")
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    """Run one EM iteration, collecting one expected count per piece and language to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = None
        expected_counts = np.zeros(model.probabilities.shape)
        for batch in batches:
            lattice = lattice or PieceLattice(model.pieces)
            for lang, rows in _group_by_language(batch):
                lang_index = model.languages.index(lang)
                expected_counts[:, lang_index] += lattice.expected_uses(
                    rows["word"],
                    rows["count"].to_numpy(),
                    model.probabilities[:, lang_index],
                )
        flat_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": expected_counts.ravel()[flat_indices]}
        )

    totals_df = (
        word_counts_df.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, totals = (column.to_numpy() for column in totals_df.toArrow().columns)
    expected_counts = np.zeros(model.probabilities.shape)
    expected_counts.ravel()[flat_indices] = totals
    remaining_mass = 1 - LEAST_PROBABILITY * len(expected_counts)
    probabilities = (
        remaining_mass * expected_counts / expected_counts.sum(axis=0)
        + LEAST_PROBABILITY
    )
    return LanguageModel(model.pieces, model.languages, probabilities)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, examples in _group_by_language(batch):
            for row_slice in bounded_slices(
                flatten_bytes(examples["text"])[1], BATCH_BYTES
            ):
                words, counts = (
                    _words(examples["text"][row_slice])[0].value_counts().flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(words)),
                        "word": words,
                        "count": counts,
                    }
                )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in batch["lang"].unique():
        yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's start index. Every text yields at least one word."""
    normalized = pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts)), " "
    )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(normalized), " ")
    )
    word_offsets = np.append(np.flatnonzero(data == ord(" ")), len(data))
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, offsets[:-1]
    )
