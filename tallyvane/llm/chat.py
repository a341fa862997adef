"""Conversations as training windows within a token budget, in SQL functions only.

A turn is written as ``<|role|>``, a line break, its text and ``</s>``. Inside roles and texts, a
backslash is put after the first character of every control string and after every backslash. No
text can therefore end a turn or open one, and dropping those backslashes gives the text back.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyvane.llm.rows import word_count
from tallyvane.operators.ranking import with_position
from tallyvane.operators.skew import split_by_group_size

ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# The first characters of this template's control strings, and of <s>, [INST] and [/INST].
_NEEDS_ESCAPE = r"\\|<(?=\||/?s>)|\|(?=>)|\[(?=/?INST\])"
# The role with its marks, and the end of the turn.
_TEMPLATE_TOKENS = 2
# Why a turn is in a section, in the order in which such turns stand there.
_SYSTEM, _HISTORY, _OWN = range(3)


@dataclass(frozen=True)
class TokenBudget:
    """The most ``tokens`` in a window, and the most history that it repeats of the one before.

    A new window also begins after every ``section_turns`` turns. That lets many tasks share a very
    long conversation.
    """

    tokens: int = 512
    history_tokens: int = 192
    history_turns: int = 2
    section_turns: int = 512

    def __post_init__(self):
        if self.tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "tokens must be positive, and history_turns less than section_turns"
            )


def escape(text: Column) -> Column:
    """The text with every control string broken up."""
    return F.regexp_replace(text, _NEEDS_ESCAPE, r"$0\\")


def unescape(text: Column) -> Column:
    """The reverse of :func:`escape`."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def build_chat_windows(
    turns: DataFrame, budget: TokenBudget = TokenBudget(), tokens: Column | None = None
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of whole turns.

    A window holds the conversation's opening system turn if there is one, the latest earlier turns
    that fit the history limits, and as many new turns as fit the budget. ``tokens`` is a turn's
    size; by default its words and the template's tokens. Each window has:

    - ``conv_id``, and ``first_turn``, the place of its first new turn counted from 0;
    - ``text``, ``n_tokens``, and ``repeated_turns``, how many of its first turns are not new;
    - ``loss_spans``, the code-point ``start`` (from 0) and ``length`` of each new assistant text.

    No turn is cut or dropped: one too long for the budget gets a window marked ``over_budget``. A
    null role or text is empty, and null is a conversation like any other. Null turn numbers come
    last, ties go by role and text, and a repeated row is a further turn. Other columns are ignored,
    and no rows give no rows.
    """
    tokens = word_count(F.col("text")) + _TEMPLATE_TOKENS if tokens is None else tokens
    turn = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.greatest(tokens, F.lit(0)).cast("long").alias("tokens"),
    )
    rows = turns.select(F.struct("conv_id").alias("conversation"), turn.alias("turn"))
    windows = _split_into_windows(_build_sections(rows, budget), budget)
    parts = F.transform(
        "turns",
        lambda turn: F.struct(
            F.concat(F.lit(ROLE_START), escape(turn.role), F.lit(ROLE_END)).alias(
                "head"
            ),
            escape(turn.text).alias("body"),
            (turn.role == "assistant").alias("is_target"),
        ),
    )
    written = F.transform(
        "parts", lambda part: F.concat(part.head, part.body, F.lit(TURN_END))
    )
    loss_spans = F.expr(
        """array_compact(transform(parts, (part, i) -> if(part.is_target and i >= repeated_turns,
            struct(offsets[i] + length(part.head) as start, length(part.body) as length), null)))"""
    )
    part_length = f"length(item.head) + length(item.body) + {len(TURN_END)}"
    return (
        windows.withColumn("parts", parts)
        .withColumn("offsets", _prevent_inlining(_prefix_sums("parts", part_length)))
        .select(
            "conv_id",
            "first_turn",
            F.array_join(written, "").alias("text"),
            "n_tokens",
            "repeated_turns",
            loss_spans.alias("loss_spans"),
            (F.col("n_tokens") > budget.tokens).alias("over_budget"),
        )
    )


def parse_turns(window_text: Column) -> Column:
    """The ``role`` and ``text`` of each turn in a formatted window."""
    written = F.array_remove(F.split(window_text, TURN_END), "")
    halves = F.transform(
        written,
        lambda turn: F.split(
            F.substr(turn, F.lit(len(ROLE_START) + 1)), rf"\Q{ROLE_END}"
        ),
    )
    return F.transform(
        halves,
        lambda pair: F.struct(
            unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
        ),
    )


def extract_targets(window_text: Column, loss_spans: Column) -> Column:
    """The unescaped text under each span of the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(window_text, span.start + 1, span.length)),
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Read each conversation back from its windows, as counts and digests to hold against its rows.

    ``turns_sha256`` covers role, line break, text, line break of each turn once, and
    ``loss_sha256`` all text under the loss mask. A digest is sequential, so this audit, unlike the
    formatting, brings each conversation together.
    """
    turns = F.filter(
        parse_turns(F.col("text")), lambda _, i: i >= F.col("repeated_turns")
    )
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    targets = extract_targets(F.col("text"), F.col("loss_spans"))
    read = F.struct("first_turn", lines.alias("turns"), targets.alias("targets"))
    return (
        windows.groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(read)).alias("read"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "bigint(size(flatten(read.turns))) as n_turns",
            "sha2(array_join(flatten(read.turns), ''), 256) as turns_sha256",
            "bigint(length(array_join(flatten(read.targets), ''))) as loss_chars",
            "sha2(array_join(flatten(read.targets), ''), 256) as loss_sha256",
            "formatted_chars",
            "size(read) as n_windows",
        )
    )


def _build_sections(rows: DataFrame, budget: TokenBudget) -> DataFrame:
    """The ``turns`` of each ``section`` in order, after copies of those that it may repeat."""
    size = budget.section_turns
    short, long = split_by_group_size(rows, ["conversation"], size)
    in_order = F.sort_array(F.collect_list(F.struct("reason", "turn.*"))).alias("turns")
    # Grouped by conversation alone, these need no further shuffle for work per conversation.
    whole = (
        short.withColumn("reason", F.lit(_OWN))
        .groupBy("conversation.conv_id")
        .agg(in_order)
    )
    whole = whole.withColumn("section", F.lit(0).cast("long"))
    if long is None:
        return whole
    copies = f"""if(position = 0 and turn.role = 'system',
        transform(sequence(0, group_size div {size}),
            s -> struct(s as section, {_SYSTEM} as reason)),
        array(struct(
            (position + {budget.history_turns}) div {size} as section, {_HISTORY} as reason)))"""
    homes = f"""array(struct(position div {size} as section, {_OWN} as reason)) || filter(
        {copies}, copy -> copy.section * {size} between position + 1 and group_size - 1)"""
    numbered = with_position(long, ["conversation"], ["turn"])
    members = numbered.select("conversation", "turn", F.inline(F.expr(homes)))
    return whole.unionByName(
        members.groupBy("conversation.conv_id", "section").agg(in_order)
    )


def _split_into_windows(sections: DataFrame, budget: TokenBudget) -> DataFrame:
    """Walk through each section's prefix sums, and open a window where a turn no longer fits."""

    def fits(since: str) -> str:
        return f"sums[pinned] + sums[i + 1] - sums[{since}] <= {budget.tokens}"

    earliest_history = f"""greatest(pinned, array_min(filter(
        sequence(greatest(i - {budget.history_turns}, 0), i),
        j -> j = i or (sums[i] - sums[j] <= {budget.history_tokens} and {fits("j")}))))"""
    # A window is the pinned turn and the turns from ``since`` on, which are new from ``first`` on.
    starts = f"""aggregate(
        sequence(copies, size(turns) - 1),
        cast(array() as array<struct<since: int, first: int>>),
        (starts, i) -> if(i > copies and (i = pinned or {fits("element_at(starts, -1).since")}),
            starts,
            array_append(starts, struct({earliest_history} as since, i as first))))"""
    stop = "coalesce(get(starts, n + 1).first, size(turns))"
    windows = f"""transform(starts, (start, n) -> struct(
        section * {budget.section_turns} + start.first - copies as first_turn,
        if(start.first = 0, 0, pinned + start.first - start.since) as repeated_turns,
        sums[pinned] + sums[{stop}] - sums[start.since] as n_tokens,
        slice(turns, 1, pinned) || slice(turns, start.since + 1, {stop} - start.since) as turns))"""
    has_system = (
        f"if(section = 0, turns[0].role = 'system', turns[0].reason = {_SYSTEM})"
    )
    measures = {
        "sums": _prefix_sums("turns", "item.tokens"),
        "pinned": F.expr(has_system).cast("int"),
        "copies": F.expr(f"size(filter(turns, turn -> turn.reason != {_OWN}))"),
    }
    planned = sections.withColumns(measures).withColumn("starts", F.expr(starts))
    return planned.select("conv_id", F.inline(F.expr(windows)))


def _prefix_sums(items: str, amount: str) -> Column:
    """For each ``item`` of an array, the sum of ``amount`` over those before it; then the total."""
    step = f"array_append(sums, element_at(sums, -1) + {amount})"
    return F.expr(f"aggregate({items}, array(0L), (sums, item) -> {step})")


def _prevent_inlining(value: Column) -> Column:
    """Keeps Catalyst from moving a value into a lambda, to be computed for every element."""
    return F.explode(F.array(value))
