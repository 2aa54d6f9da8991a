"""Small test corpora. All text is synthetic."""

import hashlib
import random
from collections import Counter

import pyarrow as pa

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "tag",
    "row",
    "kept",
    "spans",
    "bytes",
    "lines",
    "digest",
    "fingerprint",
    "a.b c",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "Two WORDS",
    "12345 !?",
    "it's  we'LL   'd ''s.,a, b.\n\nc\n d \n\te.\n",
    "Ünï çödé İstanbul ΟΔΟΣ e\u0301 \u0301x straße",
    "no\u00a0break \u00a0 \u2003em \u3000 \u0085 \x1c\x1f \u200b \u1680\n\u2028",
    "日本語のテキストには空白がありません。" * 9,
    "😀 emoji👩\u200d👩\u200d👧 \x00 nul \ufeff",
    "<|endoftext|> spelled<|startoftext|>out",
    "a" * 700,
]


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, with standard and conflicting columns."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def random_text(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate ``n_words`` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def id_order(doc_id):
    """Return a sort key matching the operators' id ordering, nulls last."""
    return doc_id is None, doc_id


def collect_row_counts(df, *columns):
    """Collect rows into a Counter for unordered comparison, optionally selecting ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_python_plan_nodes(df):
    """Return the kinds of Python execution nodes found in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [name for name in ("Python", "Pandas", "Arrow") if name in plan]


def create_conversations_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(conv_id, turn, role, text)`` rows, plus conflicting columns."""
    dtypes = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = {
        name: pa.array([r[i] for r in rows], dtypes[name])
        for i, name in enumerate(dtypes)
    }
    for name in (
        *CONFLICTING_COLUMNS,
        "before",
        "total",
        "load",
        "tokens",
        "section",
        "fault",
        "offset",
    ):
        columns[name] = pa.array([name] * len(rows), pa.string())
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def group_sorted_turns(rows):
    """Group ``(turn, role, text)`` by conversation, normalized and sorted as in the operators."""

    def sort_key(row):
        turn, role, text = row
        prefix = text[:64].encode()
        digest = hashlib.sha256(text.encode()).digest()
        return turn is not None, turn, role.encode(), prefix, digest

    grouped = {}
    for conv_id, turn, role, text in rows:
        grouped.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {conv_id: sorted(turns, key=sort_key) for conv_id, turns in grouped.items()}
