"""Formatting conversations as training windows of a bounded number of tokens. Built-in functions only.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Wherever a role or text holds one of the control strings, an
escape character is put after its first character, and the escape character itself is doubled.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sha2,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

TURN = "<|turn|>"
TEXT = "<|text|>"
END = "<|end|>"
ESCAPE = "␛"

# What begins this template's markers, and the markers that common chat tokenizers act on.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

# The three markers and the role.
TOKENS_PER_TURN = 4

_MAX_TURN = 2**63 - 1


def estimated_tokens(text: Column) -> Column:
    """About what a subword tokenizer needs: one token per four letters, per three digits, and per other sign."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|[^ ]"))


@dataclass(frozen=True)
class ChatSettings:
    """A window has a ``budget`` of tokens, as ``count_tokens`` counts them.

    Up to ``history_turns`` turns of ``history_tokens`` together are repeated at its start. A conversation is worked on
    in sections of ``2 ** section_bits`` turn numbers, so that none is too long for a task. Each begins a new window.
    """

    budget: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_bits: int = 8
    count_tokens: Callable[[Column], Column] = estimated_tokens

    def __post_init__(self) -> None:
        if (
            self.budget < 1
            or not 1 <= self.section_bits < 31
            or not 0 <= self.history_turns <= 2**self.section_bits
        ):
            raise ValueError(
                "budget and section_bits must be positive, and history_turns must fit in a section"
            )


def format_chats(
    conversations: DataFrame, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into windows of whole turns.

    Each window takes new turns for as long as they fit. Before them it repeats the conversation's first system turn,
    if that came earlier, and as much history as fits. Returns ``conv_id``, ``section`` and ``window`` (which order the
    windows), ``text``, ``n_tokens``, the number of leading turns that are ``repeated``, and ``loss_spans``: the
    ``start`` and ``length``, in code points from 0, of each assistant text that is not repeated. A conversation
    ``is_split`` if it has several sections.

    Turns are never cut, so one that does not fit beside the system turn makes a window over the budget. A null role or
    text is empty, null turns come last, and rows without a ``conv_id`` are one conversation. Rows with one turn number,
    repeated ones too, all count, ordered by role and text. Other columns are ignored.
    """
    sections = _build_sections(
        _with_window_start_candidates(
            _repartition_by_section(_prepare_turns(conversations, settings), settings),
            settings,
        ),
        settings,
    )
    windows = sections.select(
        "conv_id",
        "section",
        "is_split",
        posexplode(_window_spans()).alias("window", "span"),
    )
    turns = col("span.turns")
    repeated = col("span.repeated")
    new_turns = F.slice(turns, repeated + 1, F.size(turns))
    shift = (
        F.length(array_join(F.slice(turns["formatted"], 1, repeated), ""))
        - new_turns[0]["chars_before"]
    )

    def loss_span(turn: Column) -> Column:
        header = len(f"{TURN}assistant{TEXT}")
        start = col("shift") + turn.chars_before + header
        length = F.length(turn.formatted) - header - len(END)
        return struct(start.cast("int").alias("start"), length.alias("length"))

    return windows.withColumn("shift", shift).select(
        "conv_id",
        "section",
        "window",
        array_join(turns["formatted"], "").alias("text"),
        aggregate(
            turns["tokens"], lit(0).cast("long"), lambda total, tokens: total + tokens
        ).alias("n_tokens"),
        repeated.alias("repeated"),
        transform(
            F.filter(new_turns, lambda turn: turn.role == "assistant"), loss_span
        ).alias("loss_spans"),
        "is_split",
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add what a window's text and mask say: its new ``turns`` as role and text, and its ``targets``, unescaped."""

    def parse(formatted: Column) -> Column:
        role = substring_index(substring_index(formatted, TEXT, 1), TURN, -1)
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(formatted, TEXT, -1)).alias("text"),
        )

    def target(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["length"]))

    parts = split("text", re.escape(END))
    new_turns = F.slice(parts, col("repeated") + 1, F.size(parts) - col("repeated") - 1)
    return windows.withColumns(
        {
            "turns": transform(new_turns, parse),
            "targets": transform("loss_spans", target),
        }
    )


def audit_chats(windows: DataFrame) -> DataFrame:
    """Read windows back into one row of digests per conversation, to prove that nothing was lost or taught twice.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each followed by a line feed), ``loss_chars``
    and ``loss_sha256`` (of all targets), and ``formatted_chars``.

    A conversation of one section is digested where it was formatted, and only the text of longer ones is shuffled.
    SHA-256 cannot be merged from parts, so unlike formatting this needs the text of each to fit in a task.
    """
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    sizes = {"n_turns": F.size("turns"), "formatted_chars": F.length("text")}
    totals = [F.sum(name).alias(name) for name in sizes]
    is_split = col("is_split")
    read = col("read")
    sections = (
        parse_windows(windows)
        .withColumns(
            {**sizes, "lines": array_join(lines, ""), "loss": array_join("targets", "")}
        )
        .groupBy("conv_id", "section", "is_split")
        .agg(*totals, _concat_in_order("window").alias("read"))
        .withColumns(
            {"lines": when(is_split, read.lines), "loss": when(is_split, read.loss)}
        )
        .withColumn("own", when(~is_split, _compute_digests(read)))
    )
    digests = coalesce(
        F.max("own"), _compute_digests(_concat_in_order("section"))
    ).alias("digests")
    conversations = sections.groupBy("conv_id").agg(*totals, digests)
    return conversations.select("conv_id", "n_turns", "digests.*", "formatted_chars")


def escape(text: Column) -> Column:
    """Break up every control string, in a way that ``unescape`` undoes."""
    changes = [
        (ESCAPE, 2 * ESCAPE),
        *((control, control[0] + ESCAPE + control[1:]) for control in CONTROL_STRINGS),
    ]
    return reduce(lambda rest, change: replace(rest, *map(lit, change)), changes, text)


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return regexp_replace(text, f"{ESCAPE}(.)", "$1")


def _concat_in_order(order: str) -> Column:
    """Aggregate: the ``lines`` and the ``loss`` of all rows, each joined in ``order``."""
    parts = sort_array(collect_list(struct(order, "lines", "loss")))
    return struct(
        *(array_join(parts[name], "").alias(name) for name in ("lines", "loss"))
    )


def _compute_digests(read: Column) -> Column:
    return struct(
        sha2(read.lines, 256).alias("turns_sha256"),
        F.length(read.loss).cast("long").alias("loss_chars"),
        sha2(read.loss, 256).alias("loss_sha256"),
    )


def _prepare_turns(conversations: DataFrame, settings: ChatSettings) -> DataFrame:
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    turn = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    section = shiftright(turn, settings.section_bits)
    return conversations.select(
        "conv_id", section.alias("section"), turn.alias("turn"), role, text
    )


def _repartition_by_section(turns: DataFrame, settings: ChatSettings) -> DataFrame:
    """Bring each section's turns and context together, in the one shuffle that moves texts.

    A row without a role goes along to tell a section that its conversation ``is_split``.
    """
    sections = turns.select("conv_id", "section").distinct()
    counted = sections.withColumn(
        "sections", count("*").over(Window.partitionBy("conv_id"))
    )
    markers = counted.filter("sections > 1").drop("sections")
    rows = _with_context(turns, sections, settings).unionByName(
        markers, allowMissingColumns=True
    )
    is_split = bool_or(isnull("role")).over(Window.partitionBy("conv_id", "section"))
    return rows.withColumn("is_split", is_split).filter(col("role").isNotNull())


def _with_context(
    turns: DataFrame, sections: DataFrame, settings: ChatSettings
) -> DataFrame:
    """Copy the first system turn to every later section, and the last turns of a section to the next one."""
    size = 2**settings.section_bits
    is_system = col("role") == "system"
    is_last = (pmod("turn", lit(size)) >= size - settings.history_turns) & ~is_system
    copies = explode(when(is_last, lit([False, True])).otherwise(lit([False])))
    own = turns.withColumn("is_copy", copies).withColumn(
        "section", col("section") + col("is_copy").cast("int")
    )

    first = F.min(struct("section", "turn", "role", "text")).alias("first")
    systems = (
        turns.filter(is_system).groupBy(col("conv_id").alias("system_of")).agg(first)
    )
    is_later = col("conv_id").eqNullSafe(col("system_of")) & (
        col("section") > col("first.section")
    )
    later = sections.join(systems, is_later)
    return own.union(
        later.select(
            "conv_id", "section", "first.turn", "first.role", "first.text", lit(True)
        )
    )


def _with_window_start_candidates(
    turns: DataFrame, settings: ChatSettings
) -> DataFrame:
    """Add prefix sums, and the ``opening`` that a window would have if this were its first new turn.

    An opening is the ``place`` where history begins, and an ``origin`` such that the window holds ``through - origin``
    tokens up to any turn, the repeated system turn included.
    """
    in_order = Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    formatted = concat(
        lit(TURN), escape(col("role")), lit(TEXT), escape(col("text")), lit(END)
    )
    measured = turns.withColumns(
        {
            "tokens": settings.count_tokens(col("text")).cast("long") + TOKENS_PER_TURN,
            "formatted": formatted,
        }
    )
    system_tokens = F.first(
        when(col("role") == "system", col("tokens")), ignorenulls=True
    ).over(earlier)
    summed = measured.withColumns(
        {
            "place": row_number().over(in_order),
            "through": F.sum("tokens").over(so_far),
            "chars_before": F.sum(F.length("formatted")).over(so_far)
            - F.length("formatted"),
            "system_tokens": coalesce(system_tokens, lit(0)),
        }
    )
    before = col("through") - col("tokens")
    here = struct(
        "place", (before - col("system_tokens")).alias("origin"), before.alias("before")
    )
    recent = collect_list(here).over(in_order.rowsBetween(-settings.history_turns, 0))

    def fits(opening: Column) -> Column:
        is_short = before - opening.before <= settings.history_tokens
        return is_short & (col("through") - opening.origin <= settings.budget)

    earliest = coalesce(get(F.filter("recent", fits), 0), here)
    return summed.withColumn("recent", recent).withColumn("opening", earliest)


def _build_sections(turns: DataFrame, settings: ChatSettings) -> DataFrame:
    """The ``turns`` of each section in order, the place of its ``system`` turn, and the ``starts`` of its windows."""

    def advance(starts: Column, turn: Column) -> Column:
        overflows = coalesce(
            turn.through - try_element_at(starts, lit(-1)).origin > settings.budget,
            lit(True),
        )
        opening = turn.opening.place.alias("history"), turn.opening.origin.alias(
            "origin"
        )
        start = struct(turn.place.alias("new"), *opening)
        return when(overflows & ~turn.is_copy, array_append(starts, start)).otherwise(
            starts
        )

    turn = struct(
        "place",
        "role",
        "formatted",
        "tokens",
        "through",
        "chars_before",
        "opening",
        "is_copy",
    )
    sections = turns.groupBy("conv_id", "section", "is_split").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    none = array().cast("array<struct<new:int,history:int,origin:long>>")
    system = array_position("turns.role", "system").cast("int")
    return sections.withColumns(
        {"starts": aggregate("turns", none, advance), "system": system}
    )


def _window_spans() -> Column:
    """For each window of a section, its ``turns`` and how many of them are ``repeated``."""

    def span(start: Column, number: Column) -> Column:
        stop = coalesce(get("starts", number + 1)["new"], F.size("turns") + 1)
        retained = col("system").between(1, start.history - 1).cast("int")
        system = F.slice("turns", greatest("system", lit(1)), retained)
        turns = concat(system, F.slice("turns", start.history, stop - start.history))
        return struct(
            turns.alias("turns"),
            (retained + start["new"] - start.history).alias("repeated"),
        )

    return transform("starts", span)
