"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from trisketch.llm import (
    exact_dedup,
    html_text,
    language_id,
    line_dedup,
    simhash,
    substring_dedup,
)
from trisketch.llm.byte_bpe import ByteBPE
from trisketch.llm.collocations import rank_collocations
from trisketch.llm.packing import pack
from trisketch.llm.phrase_counts import find_frequent_phrases
from trisketch.llm.texts import coalesce_small_partitions
from trisketch.llm.tokenization import token_ids
from trisketch.llm.vector_search import quantize, top_inner_products
from trisketch.llm.vocabularies import ID_BYTES, vocabulary_path
from trisketch.plans.scratch import scratch_path
from trisketch.sources.tables import read_table

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 1
SEQUENCE_LENGTH = 2048


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines and runs of lines seen earlier in the corpus."""
    return line_dedup.build_line_dedup_report(
        read_table(spark, data_dir, "documents"), min_lines=1
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's exact-duplicate group using stateful streaming."""
    job = exact_dedup.ExactDedupStream(
        spark, f"{data_dir}/documents.parquet", scratch_path(spark, "exact-dedup")
    )
    job.run()
    return job.groups()


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       row_number() OVER (equal ORDER BY doc_id) = 1 AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
      FROM documents)
WINDOW equal AS (PARTITION BY plain)
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its rendered layout."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select(
        "page_id", "url", html_text.extract_visible_text("html").alias("text")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences; return the segments and token ids."""
    ids = token_ids("text", vocabulary_path(PACKING_TOKENIZER_FILE), EOD_TOKEN_ID)
    return pack(
        coalesce_small_partitions(docs).select("doc_id", ids.alias("ids")),
        SEQUENCE_LENGTH,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed sequences, with a checksum."""
    segments = pack_documents(read_table(spark, data_dir, "documents"))
    return segments.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    bpe = ByteBPE(vocabulary_path(MULTILINGUAL_RANKS_FILE))
    docs = coalesce_small_partitions(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", bpe.round_trip("text").alias("coded")).selectExpr(
        "doc_id",
        f"length(coded.ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(cast(doc_id AS string)) % 5 = 0 AS held_out"
    )
    model = language_id.train_language_model(
        docs.filter("NOT held_out"), vocabulary_path(MULTILINGUAL_RANKS_FILE)
    )
    predictions = coalesce_small_partitions(docs).withColumn(
        "guess", model.identify("text")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors, col("vec_id") % 50 == 0, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
  SELECT row_number() OVER () AS place, vec_id,
         list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
  FROM embeddings
  WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.place ORDER BY score DESC, c.vec_id)::INT AS rank,
       c.vec_id, score
FROM vectors q JOIN vectors c ON q.place <> c.place AND q.vec_id % 50 = 0,
     LATERAL (SELECT list_inner_product(q.vector, c.vector)::BIGINT AS score)
QUALIFY rank <= 5
"""


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id (Hamming distance <= 3)."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's coverage by 50-byte substrings of documents with smaller ids."""
    return substring_dedup.find_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 two- or three-word collocations seen at least ten times."""
    docs = read_table(spark, data_dir, "documents")
    return rank_collocations(
        find_frequent_phrases(docs, min_count=10, max_words=3), top=2000
    )


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
places AS (
  SELECT lang, w, unnest(range(1, len(w) + 1)) AS i
  FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces)),
counts AS MATERIALIZED (
  SELECT lang, w[i : i + size - 1] AS words, count(*) AS f
  FROM places, range(1, 4) sizes(size) WHERE i + size - 1 <= len(w) GROUP BY ALL),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
covered AS (
  SELECT c.lang, c.words
  FROM candidates c
  JOIN (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a
        FROM candidates WHERE len(words) = 3) longer USING (lang, words)
  WHERE 100 * longer.a >= 50 * c.a),
scored AS (
  SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, x.f AS l, y.f AS r,
         (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS k
        FROM candidates ANTI JOIN covered USING (lang, words)) c
  JOIN counts x ON x.lang = c.lang AND x.words = c.words[1:k]
  JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
