"""Tests for language identification and the forward algorithm that sums over segmentations."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    random_text,
)
from trisketch.llm import piece_lattice
from trisketch.llm.language_id import filter_identified_documents, train_language_model
from trisketch.llm.piece_lattice import LEAST_PROBABILITY, PieceLattice
from trisketch.llm.vocabularies import vocabulary_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES = [bytes([byte]) for byte in range(256)] + [b"ab", b"ba", b"aba", b"aa", b"abbb"]
WORDS = [b"a", b"", b"abab", b"aaabbba", b"xyz", b"ababaabbbaba"]
ALPHABETS = {"one": "aeinrst", "two": "ouklmpt", "три": "абвгдео"}


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_likelihoods_and_expected_counts_match_brute_force():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = PieceLattice(PIECES)
    counts = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        likelihoods.append(
            sum(probabilities[path].prod(axis=0) for path in segmentations(word))
        )
        for path in segmentations(word):
            np.add.at(
                expected_counts,
                path,
                count * probabilities[path, 0].prod() / likelihoods[-1][0],
            )
    assert np.allclose(
        lattice.log_likelihoods(pa.array(WORDS), probabilities), np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_uses(pa.array(WORDS), counts, probabilities[:, 0]),
        expected_counts,
    )


def forward_backward(word, pieces, probabilities):
    """Compute a word's log-likelihood and expected piece counts byte by byte in log space."""
    edges = [
        (start, start + len(piece), piece_id, math.log(probabilities[piece_id]))
        for start in range(len(word))
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece, start)
    ]
    log_alpha, log_beta = np.full((2, len(word) + 1), -np.inf)
    log_alpha[0] = log_beta[-1] = 0
    expected_counts = np.zeros(len(pieces))
    for start, end, _, log_prob in edges:
        log_alpha[end] = np.logaddexp(log_alpha[end], log_alpha[start] + log_prob)
    for start, end, piece_id, log_prob in reversed(edges):
        log_beta[start] = np.logaddexp(log_beta[start], log_prob + log_beta[end])
        expected_counts[piece_id] += math.exp(
            log_alpha[start] + log_prob + log_beta[end] - log_alpha[-1]
        )
    return log_alpha[-1], expected_counts


@pytest.mark.parametrize("sums_at_once", [1, 1000, 1 << 20])
@pytest.mark.parametrize("pieces", [PIECES, [*PIECES, b"a" * 33, b"ab" * 35]])
def test_pieces_can_span_block_boundaries_in_long_words(
    monkeypatch, pieces, sums_at_once
):
    monkeypatch.setattr(piece_lattice, "SUMS_AT_ONCE", sums_at_once)
    rng = np.random.default_rng(1)
    words = [
        bytes(rng.choice(list(b"ab"), n).tolist())
        for n in (31, 32, 33, 0, 64, 5, 65, 700)
    ]
    words += [b"a" * 300, b"x" + b"ab" * 150, b""]
    probabilities = rng.dirichlet(np.ones(len(pieces)), 2)
    counts = np.arange(1, len(words) + 1)
    lattice = PieceLattice(pieces)
    actual = lattice.log_likelihoods(pa.array(words), probabilities.T)
    for piece_probs, scores in zip(probabilities, actual.T):
        log_likelihoods, expected_counts = zip(
            *(forward_backward(word, pieces, piece_probs) for word in words)
        )
        assert scores == pytest.approx(log_likelihoods, abs=1e-8)
        assert np.allclose(
            lattice.expected_uses(pa.array(words), counts, piece_probs),
            counts @ expected_counts,
        )


@pytest.mark.parametrize("length", [0, 32, 100_000])
@pytest.mark.parametrize("probability", [LEAST_PROBABILITY, 1.0])
def test_log_likelihood_is_numerically_stable(probability, length):
    word = pa.array([b"z" * length])
    probabilities = np.full((len(PIECES), 1), probability)
    actual = PieceLattice(PIECES).log_likelihoods(word, probabilities).item()
    assert actual == pytest.approx(length * math.log(probability), rel=1e-12)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, random_text(i, 40, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for i in range(60)
    ]
    rows += [
        (1, "unlabelled", None),
        (2, None, "mute"),
        (3, "123", "mute"),
        (None, "x", "und"),
    ]
    labelled_df = create_documents_df(spark, rows)
    return train_language_model(
        labelled_df, vocabulary_path(RANKS_FILE), docs_per_language=30
    )


def test_identifies_language_of_unseen_texts(spark, model):
    assert model.languages == sorted(ALPHABETS)
    assert np.allclose(model.probabilities.sum(axis=0), 1)
    unseen_seeds = range(100, 109)
    rows = [
        (i, random_text(i, 8, ALPHABETS[lang]).upper(), lang)
        for lang in ALPHABETS
        for i in unseen_seeds
    ]
    # Add one text whose prefix is not in its dominant language, and one with no spaces.
    rows.append(
        (
            0,
            random_text(1, 20_000, ALPHABETS["one"])
            + random_text(2, 60_000, ALPHABETS["two"]),
            "two",
        )
    )
    rows.append(
        (0, "x" + random_text(3, 50_000, ALPHABETS["три"]).replace(" ", ""), "три")
    )
    for lang, prediction in (
        create_documents_df(spark, rows)
        .select("lang", model.identify("text"))
        .collect()
    ):
        assert prediction.lang == lang and 0.99 < prediction.score <= 1


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = create_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    for text, prediction in docs_df.select("text", model.identify("text")).collect():
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in ALPHABETS and 1 / 3 <= prediction.score <= 1
        else:
            assert tuple(prediction) == ("und", 0, None)


def test_filter_returns_identified_rows_unchanged(spark, model):
    valid_row = (1, random_text(5, 30, ALPHABETS["one"]))
    docs_df = create_documents_df(
        spark, [valid_row, valid_row, (2, None), (3, "42 ...")]
    )
    assert collect_row_counts(
        filter_identified_documents(docs_df, model)
    ) == collect_row_counts(docs_df.filter("doc_id = 1"))


def test_prediction_matches_reference_forward_algorithm(spark, model):
    text = f"{random_text(7, 2, ALPHABETS['one'])}\n {random_text(8, 2, ALPHABETS['two']).upper()}"
    words = [b" " + word.encode() for word in text.lower().split()]
    piece_ids = [
        i
        for i, piece in enumerate(model.pieces)
        if any(piece in word for word in words)
    ]
    pieces = [model.pieces[i] for i in piece_ids]
    log_likelihoods = np.array(
        [
            sum(forward_backward(word, pieces, piece_probs)[0] for word in words)
            for piece_probs in model.probabilities[piece_ids].T
        ]
    )
    prediction = (
        create_documents_df(spark, [(1, text)])
        .select(model.identify("text"))
        .first()[0]
    )
    assert prediction.lang == model.languages[log_likelihoods.argmax()]
    assert prediction.score == pytest.approx(
        1 / np.exp(log_likelihoods - log_likelihoods.max()).sum()
    )
    assert prediction.bits_per_byte == pytest.approx(
        -log_likelihoods.max() / math.log(2) / len(b"".join(words))
    )


def test_filter_rejects_noise_despite_high_confidence(spark, model):
    # Synthetic noise: a few in-language words followed by random hexadecimal digits.
    noise = f"{random_text(5, 10, ALPHABETS['три'])} {np.random.default_rng(0).bytes(400).hex()}"
    docs_df = create_documents_df(spark, [(1, noise)])
    assert (
        filter_identified_documents(docs_df, model, max_bits_per_byte=math.inf).count()
        == 1
    )
    assert filter_identified_documents(docs_df, model).count() == 0


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(
        create_documents_df(spark, []), vocabulary_path(RANKS_FILE)
    )
    docs_df = create_documents_df(spark, [(1, "some text")])
    assert tuple(docs_df.select(empty_model.identify("text")).first()[0]) == (
        "und",
        0,
        None,
    )
