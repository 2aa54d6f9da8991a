"""Tests for the built-in corpus queries and the corpus pipeline, using the sample tables."""

import hashlib
import zlib
from collections import Counter
from html.parser import HTMLParser

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, when
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    random_text,
)
from tests.llm.test_byte_bpe import expected_ids
from tests.llm.test_line_dedup import expected_report
from tests.llm.test_simhash import expected_clusters
from tests.llm.test_substring_dedup import expected_spans
from trisketch.llm import queries
from trisketch.llm.language_id import LanguageModel, train_language_model
from trisketch.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="module")
def rows(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def packing_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.phrase_collocations, queries.PHRASE_COLLOCATIONS_SQL),
    ],
    ids=["exact_duplicates", "nearest_embeddings", "phrase_collocations"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    result_df = query(spark, sample_dir)
    expected = conn.sql(statement)
    assert result_df.columns == expected.columns
    assert collect_row_counts(result_df) == Counter(expected.fetchall())


def test_deduplicated_lines(spark, sample_dir, rows):
    assert collect_row_counts(
        queries.deduplicated_lines(spark, sample_dir)
    ) == expected_report(rows, 1)


def test_removes_duplicate_line_between_distinct_lines(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(1, "a\nshared\nb"), (2, "c\nshared\nd\nc"), (3, "shared")]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(1, "a\nshared\nb", 3, 0), (2, "c\nd", 4, 2), (3, "", 1, 1)]
    assert collect_row_counts(
        queries.deduplicated_lines(spark, str(tmp_path))
    ) == Counter(expected)


class PlainTextExtractor(HTMLParser):
    """Extract non-whitespace text and list bullets from well-formed HTML, skipping title, scripts and styles."""

    def __init__(self, page):
        super().__init__()
        self.text, self._shown = "", True
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.text += "-" * (tag == "li")
        self._shown = self._shown and tag not in (
            "noscript",
            "script",
            "style",
            "title",
        )

    def handle_endtag(self, tag):
        self._shown = self._shown or tag in ("noscript", "script", "style", "title")

    def handle_data(self, data):
        self.text += "".join(data.split()) * self._shown


def test_page_texts_preserves_text_and_strips_markup(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = {
        page["page_id"]: PlainTextExtractor(page["html"]).text for page in pages
    }
    actual = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: "".join(row.text.split()) for row in actual} == expected


def test_packed_pieces(spark, sample_dir, rows, packing_ids):
    tokens_by_doc = {doc_id: packing_ids(text) for doc_id, text in rows}
    pieces_df = queries.packed_pieces(spark, sample_dir)
    global_offset = 0
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        tokens = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(tokens[piece.start : piece.start + piece.length])
        )
        assert piece.doc_tokens == len(tokens)
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 2048)
        global_offset += piece.length
    assert global_offset == sum(map(len, tokens_by_doc.values()))


def test_bpe_round_trip(spark, sample_dir, rows):
    encoded = ((doc_id, expected_ids()(text), text.encode()) for doc_id, text in rows)
    expected = [
        (i, len(ids), sha256(pack_token_ids(ids)), sha256(text))
        for i, ids, text in encoded
    ]
    assert collect_row_counts(queries.bpe_round_trip(spark, sample_dir)) == Counter(
        expected
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    true_labels = {
        i: lang
        for i, lang in collect_row_counts(docs_df, "doc_id", "lang")
        if zlib.crc32(b"%d" % i) % 5 == 0
    }
    masked_label = when(col("doc_id").isin(*true_labels), "scrambled").otherwise(
        col("lang")
    )
    docs_df.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in predictions if row.held_out} == set(true_labels)
    assert all(
        row.lang_pred != "scrambled" and 0 <= row.score <= 1 for row in predictions
    )
    assert sum(
        true_labels.get(row.doc_id) == row.lang_pred for row in predictions
    ) >= 0.95 * len(true_labels)


def test_simhash_components(spark, sample_dir, rows):
    expected = [
        (i, f"{fp % 2**64:016x}", cluster_id)
        for i, fp, cluster_id in expected_clusters(rows)
    ]
    assert collect_row_counts(queries.simhash_components(spark, sample_dir)) == Counter(
        expected
    )


def test_repeated_passages(spark, sample_dir, rows):
    expected = [
        (doc_id, size, size - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in expected_spans(rows, 50)
    ]
    assert collect_row_counts(queries.repeated_passages(spark, sample_dir)) == Counter(
        expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path, packing_ids):
    long_text = random_text(1, 3000)
    passage = random_text(2, 60)
    unique_text = random_text(3, 50)
    texts = {
        1: f"{long_text}.",
        2: f"{long_text}!",
        3: f"home\nabout\n({passage})",
        4: f"home\nabout\n{unique_text}",
        5: f"before[{passage}]after",
        6: "12345",
        7: None,
        8: "a line above\nhome\nand one below",
    }
    docs_df = create_documents_df(
        spark, [(doc_id, text, "en") for doc_id, text in texts.items()] * 2
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    packed_by_doc = dict.fromkeys((1, 3, 4, 5, 8), b"")
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "pieces")])
    for piece in (
        spark.read.parquet(str(tmp_path / "pieces")).orderBy("start").collect()
    ):
        packed_by_doc[piece.doc_id] += piece.ids
    expected_texts = {
        1: texts[1],
        3: texts[3],
        4: unique_text,
        5: "before[]after",
        8: "a line above\nand one below",
    }
    assert packed_by_doc == {
        doc_id: pack_token_ids(packing_ids(text))
        for doc_id, text in expected_texts.items()
    }


def test_language_filter_accepts_unlabelled_corpus_with_warning(spark):
    docs_df = create_documents_df(
        spark, [(1, random_text(1, 30)), (2, "日本語"), (3, "12345"), (4, None)]
    )
    with pytest.warns(UserWarning, match="no language was learned"):
        filtered_df = corpus_pipeline.filter_by_language(spark, docs_df, "")
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs_df.filter("doc_id < 3")
    )


def test_saved_model_filters_unlabelled_corpus(spark, sample_dir, tmp_path):
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    model = train_language_model(
        labelled_df, vocabulary_path(queries.MULTILINGUAL_RANKS_FILE)
    )
    model.save(spark, str(tmp_path / "language_model.parquet"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "language_model.parquet"))
    assert (loaded_model.pieces, loaded_model.languages) == (
        model.pieces,
        model.languages,
    )
    assert np.array_equal(loaded_model.probabilities, model.probabilities)
    # The second text is synthetic noise.
    docs_df = create_documents_df(
        spark, [(1, labelled_df.first().text), (2, sha256(b"") * 9)]
    )
    filtered_df = corpus_pipeline.filter_by_language(spark, docs_df, str(tmp_path))
    assert collect_row_counts(filtered_df) == collect_row_counts(
        docs_df.filter("doc_id = 1")
    )


def test_non_numeric_n_chars_column_is_unchanged(spark):
    docs_df = create_documents_df(spark, [(1, "a\nb"), (2, "a\nc")]).withColumn(
        "n_chars", array("doc_id")
    )
    deduped_row = (
        corpus_pipeline.dedup_lines(spark, docs_df, "").filter("doc_id = 2").first()
    )
    assert (deduped_row.text, deduped_row.n_chars) == ("c", [2])


@pytest.mark.filterwarnings("ignore:no language was learned")
@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_every_stage_handles_edge_cases_and_preserves_schema(spark, texts):
    docs_df = create_documents_df(
        spark, [(n % 5 or None, text, "en") for n, text in enumerate(texts)]
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, "")
        assert bool(result_df.collect()) == bool(texts)
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
