"""Shared helpers for reading conversations from a table of turns ``(conv_id, turn, role, text)``.

A conversation is all rows with the same ``conv_id``, including null, ordered by ascending ``turn``
with nulls first. Ties are broken by role, then text prefix, then text digest. Duplicate rows are
separate turns, a null role or text is treated as empty, and other columns are ignored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trisketch.arguments import require_positive
from trisketch.plans.joins import HotKeys, lookup_join
from trisketch.plans.scratch import materialize

TURN_ORDER = ("turn", "role", "opening", "digest")
PREFIX_CHARS = 64
# Non-null join key derived from the conversation id.
JOIN_KEY_SQL = "coalesce('#' || string(conv_id), '') AS conversation"

# A turn's load is 1, plus 1 for every full 4 kB of text.
MAX_TASK_LOAD = 4096
_BYTES_PER_LOAD = 4096


def process_by_length(
    turns: DataFrame,
    process: Callable[[DataFrame, bool], DataFrame],
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Run ``process(turns, spread)`` separately on short and long conversations, then union them.

    A conversation is short if its total ``load`` is at most ``task_load``. Short conversations are
    shuffled once and processed whole. For long ones ``spread`` is true, and ``process`` must not
    send an entire conversation to a single task.
    """
    require_positive(task_load=task_load)
    rows = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') AS role", "coalesce(text, '') AS text"
    ).selectExpr(
        "*",
        f"left(text, {PREFIX_CHARS}) AS opening",
        "sha2(text, 256) AS digest",
        f"1 + octet_length(text) DIV {_BYTES_PER_LOAD} AS load",
        JOIN_KEY_SQL,
    )
    keys = ["conversation"]
    loads = rows.groupBy(keys).agg(F.sum("load").alias("load"))
    long_convs = materialize(loads.filter(f"load > {task_load}"), "long-conversations")
    if not long_convs.rows:
        return process(rows, False)
    hot_keys = HotKeys(long_convs.frame, keys, "load")
    short_df = process(
        lookup_join(rows, long_convs, keys, hot_keys, "left_anti"), False
    )
    return short_df.unionByName(
        process(lookup_join(rows, long_convs, keys, hot_keys, "left_semi"), True)
    )
