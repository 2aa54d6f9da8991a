"""Format conversations as training windows within a token budget, with built-in functions only.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Prefix sums of the token counts determine window boundaries, which always fall between turns. Every
window repeats the leading system turn and as much history as is allowed; the loss mask excludes
those repeated turns, so each assistant response contributes to the loss exactly once.

The same prefix sums split a conversation into sections of ``WINDOWS_PER_SECTION`` token budgets.
Each section starts a new window and is packed independently, which bounds the data a task holds
regardless of conversation length.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    expr,
    instr,
    lit,
    regexp_count,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from trisketch.arguments import require_positive
from trisketch.llm.conversations import TURN_ORDER, MAX_TASK_LOAD, process_by_length
from trisketch.llm.prefix_sums import with_group_sums

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Per-turn token overhead: two markers and two newlines.
MARKUP_TOKENS = 4
WINDOWS_PER_SECTION = 32

_TOKEN_PATTERN = r"(?s) ?(?:[A-Za-z]{1,4}|[0-9]{1,3}|.)"


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per 4 ASCII letters, 3 digits or other character."""
    return regexp_count(text, lit(_TOKEN_PATTERN))


def escape(text: Column) -> Column:
    """Escape markers by adding a backslash after each ``<`` that precedes a pipe or backslash."""
    escaped = replace(text, lit("<\\"), lit("<\\\\"))
    return replace(escaped, lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def build_chat_windows(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Return ``(conv_id, offset, text, loss_spans, n_tokens, n_repeated)`` for each window.

    ``offset`` is the number of conversation tokens before the window's first new turn, and defines
    the window order. The first ``n_repeated`` turns of ``text`` are repeated context: the system
    turn, plus whole turns totaling at most ``history_tokens``. ``loss_spans`` are ``[start, end)``
    code point ranges in ``text``.

    Within a section, an assistant response shares a window with the preceding turn if both fit.
    Turns are never truncated or dropped: one that does not fit alongside the system turn gets its
    own window, with ``n_tokens`` above the budget. Empty input produces no windows; see
    ``trisketch.llm.conversations`` for the handling of nulls, ties and duplicate rows.
    """
    require_positive(max_tokens=max_tokens)
    if not 0 <= history_tokens < max_tokens:
        raise ValueError(
            f"the history must lie in [0, {max_tokens}), not at {history_tokens}"
        )
    section_tokens = WINDOWS_PER_SECTION * max_tokens

    def process(rows: DataFrame, spread: bool) -> DataFrame:
        tokens = (
            MARKUP_TOKENS + count_tokens(url_encode("role")) + count_tokens(col("text"))
        )
        counted = rows.withColumn("text", escape(col("text"))).withColumn(
            "tokens", tokens
        )
        with_offsets = with_group_sums(
            counted, ["conv_id"], TURN_ORDER, col("tokens"), spread
        )
        sections = _build_sections(
            _dealt(with_offsets, section_tokens, history_tokens, spread)
        )
        return _render_windows(_pack_windows(sections, max_tokens, history_tokens))

    return process_by_length(turns, process, task_load)


def parse_turns(text: Column | str) -> Column:
    """Parse a window's text into an array of its original ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, "\n", 1), lit(len(TURN_START) + 1))
        body = substr(turn, instr(turn, "\n") + 1)
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_loss_text(text: Column | str, loss_spans: Column | str) -> Column:
    """Concatenate the unescaped text of a window's loss spans, without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(substr(text, span["start"] + 1, span["end"] - span["start"]))

    return array_join(transform(loss_spans, extract_span), "")


def _dealt(
    rows: DataFrame, section_tokens: int, history_tokens: int, spread: bool
) -> DataFrame:
    """Replicate each turn to every section that may need it, keyed by its start offset ``begin``.

    The system turn is flagged as ``pinned`` and copied only to sections in which a turn starts. A
    long turn can span many other sections, which produce no windows.
    """
    section_start = f"before - before % {section_tokens}"
    target_sections = (
        f"sequence({section_start}, before + {history_tokens}, {section_tokens})"
    )
    turns = rows.withColumn("pinned", expr("before = 0 AND role = 'system'"))
    if not spread:
        nonempty_sections = expr(
            f"collect_set({section_start}) OVER (PARTITION BY conv_id)"
        )
        start_offsets = explode(expr(f"if(pinned, opened, {target_sections})"))
        return turns.withColumn("opened", nonempty_sections).withColumn(
            "begin", start_offsets
        )
    nonempty_sections = rows.selectExpr(
        "conversation", f"{section_start} AS begin"
    ).distinct()
    unpinned = turns.filter("NOT pinned").withColumn(
        "begin", explode(expr(target_sections))
    )
    return unpinned.unionByName(
        turns.filter("pinned").join(nonempty_sections, "conversation")
    )


def _build_sections(rows: DataFrame) -> DataFrame:
    """Group into ``(conv_id, begin, turns)``, with each section's context turns before its own."""
    turn = struct(
        "before",
        expr("before + tokens AS after"),
        "pinned",
        expr("role = 'assistant' AS target"),
        concat(lit(TURN_START), url_encode("role"), lit("\n")).alias("head"),
        "text",
    )
    return rows.groupBy("conv_id", "begin").agg(
        sort_array(collect_list(turn)).alias("turns")
    )


def _pack_windows(
    sections: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Greedily pack turns into windows, returning ``(conv_id, offset, turns)`` for each.

    A window is represented by the token offsets of its history (``origin``) and its first new turn.
    ``needs`` is the offset a window must reach to include a turn: the end of that turn, or of the
    response to it.
    """
    steps = """transform(turns, (t, i) -> struct(t.before, if(
        NOT t.target AND get(turns, i + 1).target AND get(turns, i + 1).after - t.before <= room,
        get(turns, i + 1).after, t.after) AS needs))"""
    fits = "step.needs - greatest(try_element_at(opened, -1).origin, system) <= room"
    min_origin = f"least(step.before, greatest(step.before - {history_tokens}, step.needs - room))"
    origin = f"array_min(filter(turns.before, before -> before >= {min_origin}))"
    window_starts = f"""aggregate(
        filter({steps}, step -> step.before >= begin),
        cast(array() AS array<struct<origin: long, offset: long>>),
        (opened, step) -> if(size(opened) > 0 AND (step.before = system OR {fits}), opened,
            array_append(opened, struct({origin} AS origin, step.before AS offset))))"""
    in_window = (
        "t.before >= w.origin AND coalesce(t.before < get(opened, i + 1).offset, true)"
    )
    window = f"struct(w.offset, filter(turns, t -> t.pinned OR {in_window}) AS turns)"
    return (
        sections.selectExpr("*", "if(turns[0].pinned, turns[0].after, 0) AS system")
        .selectExpr("*", f"{max_tokens} - system AS room")
        .selectExpr("*", f"{window_starts} AS opened")
        .selectExpr("conv_id", f"inline(transform(opened, (w, i) -> {window}))")
    )


def _render_windows(windows: DataFrame) -> DataFrame:
    start = "so_far.chars + length(t.head)"
    end = f"{start} + length(t.text)"
    loss_spans = f"""aggregate(
        turns,
        struct(0 AS chars, cast(array() AS array<struct<start: int, end: int>>) AS spans),
        (so_far, t) -> struct({end} + {len(TURN_END)} AS chars, if(t.target AND t.before >= offset,
            array_append(so_far.spans, struct({start} AS start, {end} AS end)),
            so_far.spans) AS spans),
        so_far -> so_far.spans)"""
    rendered = transform("turns", lambda t: concat(t["head"], t["text"], lit(TURN_END)))
    return windows.withColumn("text", array_join(rendered, "")).selectExpr(
        "conv_id",
        "offset",
        "text",
        f"{loss_spans} AS loss_spans",
        "aggregate(turns, 0L, (n, t) -> n + t.after - t.before) AS n_tokens",
        "size(filter(turns, t -> t.before < offset)) AS n_repeated",
    )
