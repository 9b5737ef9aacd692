"""Conversations as training text, in windows that fit a token budget.

Prefix sums of turn tokens cut each conversation into spans of whole turns.  A
window is a span after the system turn and the turns just before the span.  Only what an
assistant says in the span itself is a target, so each answer is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = "<|im_start|>"
END = "<|im_end|>\n"
#: Tokens of a window, and of the turns that it repeats.
BUDGET = 2048
HISTORY = 256
#: Turn numbers that one task takes at least; a longer conversation is split.
BLOCK_TURNS = 1024
#: Tokens that mark a turn.
MARKS = 4

# What follows "<" or "[" in the control strings of common chat templates.
_CONTROL = r"(?=\|[A-Za-z0-9_]*\|>|/?(?:s|SYS>)>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash goes after the first character of each,
    behind those already there."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``, for any text."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def rough_tokens(text: Column) -> Column:
    """About how many tokens ``text`` has: a count that needs no vocabulary.

    Three letters or digits count as a token, as does each one after the sixteenth of a run, which is rather code
    than a word, each sign, and white space other than single blanks.  Other scripts count by their bytes too.
    With a byte-level vocabulary of 50,000 tokens, texts of many kinds had 0.4 to 1.35 times as many, so a window
    may be over its budget by a third; pass ``tokens`` to ``format_chats`` where it must not be.
    """
    pieces = F.regexp_count(text, F.lit(r"(?<=\w{16})\w|\w{1,3}|[^\w\s]|[^\S ]|(?<=\s) "))
    return pieces + F.floor((F.octet_length(text) - F.length(text)) / 2)


def _in_blocks(df: DataFrame, history: int, tokens: Column | None) -> DataFrame:
    """The turns of conversations in blocks that tasks can take apart without each other.

    ``kind`` is 0 for the turns of a block.  A later block also gets the turns before it that its first windows may
    repeat (1), and one row (2) with the tokens ``before`` it and the system turn, if there is one.
    """
    size = max(BLOCK_TURNS, 4 * history)
    turns = df.select(
        df["conv_id"].alias("conv"),
        df["turn"].alias("turn"),
        F.coalesce(df["role"], F.lit("")).alias("role"),
        F.coalesce(df["text"], F.lit("")).alias("text"),
        (F.coalesce(rough_tokens(df["text"]) if tokens is None else tokens, F.lit(0)) + MARKS).cast("bigint").alias("tokens"),
        F.coalesce(F.floor(df["turn"] / size), F.lit(0)).cast("bigint").alias("block"),
    )
    blocks = turns.groupBy("conv", "block").agg(F.sum("tokens").alias("t"), F.min(F.struct("turn", "role")).alias("head"))
    so_far = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    later = blocks.select(
        "conv", "block", (F.sum("t").over(so_far) - F.col("t")).alias("before"), F.first("head").over(so_far).alias("head")
    ).filter("before > 0")
    systems = turns.filter("role = 'system'").groupBy(F.col("conv").alias("c"), F.col("turn").alias("n"))
    first = F.col("conv").eqNullSafe(F.col("c")) & F.col("head.turn").eqNullSafe(F.col("n")) & (F.col("head.role") == "system")
    leads = later.join(systems.agg(F.min(F.struct("text", "tokens")).alias("s")), first, "left").select(
        "conv",
        F.col("head.turn").alias("turn"),
        F.when(F.col("s").isNotNull(), "system").otherwise("").alias("role"),
        F.coalesce("s.text", F.lit("")).alias("text"),
        F.coalesce("s.tokens", F.lit(0)).alias("tokens"),
        "block",
        F.lit(2).alias("kind"),
        "before",
    )
    here = F.struct(F.col("block"), F.lit(0).alias("kind"))
    following = F.struct((F.col("block") + 1).alias("block"), F.lit(1).alias("kind"))
    # A turn has at least MARKS tokens, so only so many fit the history.
    at_end = F.pmod("turn", F.lit(size)) >= size - history // MARKS
    placed = F.inline(F.when(at_end, F.array(here, following)).otherwise(F.array(here)))
    return turns.select("conv", "turn", "role", "text", "tokens", placed).withColumn("before", F.lit(0)).unionByName(leads)


def _windows(rows: DataFrame, budget: int, history: int) -> DataFrame:
    """The windows of the blocks from ``_in_blocks``.  All steps group by conversation and block, so texts move once."""
    order = Window.partitionBy("conv", "block").orderBy(F.desc("kind"), "turn", "role", "text")
    so_far, whole = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, Window.unboundedFollowing))
    kind, tokens = F.col("kind"), F.col("tokens")
    rows = rows.withColumns(
        {
            "lead": F.first(F.struct("kind", "turn", "role", "tokens", "before")).over(so_far),
            "is_first": F.row_number().over(order) == 1,
            "sum": F.sum(F.when(kind < 2, tokens).otherwise(0)).over(so_far) - tokens,
            "copied": F.sum(F.when(kind == 1, tokens).otherwise(0)).over(whole),
        }
    )
    is_system = F.col("is_first") & (F.col("role") == "system") & (kind != 1)
    copy_of_system = (kind == 1) & (F.col("role") == "system") & F.col("turn").eqNullSafe(F.col("lead.turn"))
    room = F.greatest(budget - history - F.when(F.col("lead.role") == "system", F.col("lead.tokens")).otherwise(0), F.lit(4))
    rows = rows.select(
        "conv",
        "block",
        "kind",
        "role",
        "text",
        "tokens",
        is_system.alias("is_system"),
        copy_of_system.alias("is_copy"),
        F.when(kind < 2, F.col("lead.before") + F.col("sum") - F.col("copied")).otherwise(-1).alias("first"),
        room.alias("room"),
    )

    # A span holds the turns that end in one cell of 3/4 of the room.  The first may start
    # before the cell; if it is too long for the last quarter, it is a span of its own.
    cell = F.floor(F.col("room") * 3 / 4)
    rows = rows.withColumn("cell", F.floor((F.col("first") + tokens - 1) / cell))
    alone = (F.col("first") < F.col("cell") * cell) & (tokens > F.col("room") - cell)
    rows = rows.withColumn("span", F.struct("kind", "cell", alone.alias("alone")))
    by_first = Window.partitionBy("conv", "block").orderBy("first")
    begins = (kind == 0) & ~F.col("span").eqNullSafe(F.lag("span").over(by_first))
    rows = rows.withColumn("start", F.when(begins, F.col("first")))
    rows = rows.withColumns(
        {
            "own": F.last("start", ignorenulls=True).over(by_first.rowsBetween(Window.unboundedPreceding, 0)),
            "next": F.collect_list("start").over(by_first.rangeBetween(1, history)),
        }
    )
    # The system turn is written once a block, as window -1, and then put before the others.
    none = F.array().cast("array<bigint>")
    again = F.when(F.col("is_system"), F.array(F.lit(-1).cast("bigint"))).when(F.col("is_copy"), none).otherwise(F.col("next"))
    in_windows = F.concat(F.when(kind == 0, F.array("own")).otherwise(none), again)
    head = F.concat(F.lit(TURN), escape(_role_out(F.col("role"))), F.lit("\n"))
    rows = rows.withColumns({"head": head, "body": escape(F.col("text"))}).select(
        "conv",
        "block",
        "first",
        "tokens",
        F.length("head").alias("head_length"),
        F.length("body").alias("length"),
        F.concat("head", "body", F.lit(END)).alias("written"),
        (F.col("role") == "assistant").alias("is_answer"),
        "kind",
        "own",
        F.explode(in_windows).alias("window"),
    )
    rows = rows.withColumn("is_own", (kind == 0) & (F.col("own") == F.col("window")))
    before = Window.partitionBy("conv", "block", "window").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)) + F.col("head_length")
    target = F.when(F.col("is_own") & F.col("is_answer"), F.struct(start.alias("start"), F.col("length")))
    parts = F.sort_array(F.collect_list(F.struct("first", "written", "target")))
    windows = (
        rows.withColumn("target", target)
        .groupBy("conv", "block", "window")
        .agg(parts.alias("parts"), F.count_if(~F.col("is_own")).alias("n_repeated"), F.sum("tokens").alias("n_tokens"))
        .withColumn("text", F.array_join("parts.written", ""))
    )
    block = Window.partitionBy("conv", "block").orderBy("window").rowsBetween(Window.unboundedPreceding, 0)
    system = F.first(F.when(F.col("window") < 0, F.struct("text", "n_tokens"))).over(block)
    windows = windows.withColumn("system", system).filter("window >= 0")
    # The first window has the system turn as a turn of its own.
    windows = windows.withColumn("system", F.when(F.col("window") > 0, F.col("system")))
    shift = F.coalesce(F.length("system.text"), F.lit(0))
    targets = F.filter("parts.target", lambda t: t.isNotNull())
    return windows.select(
        F.col("conv").alias("conv_id"),
        "window",
        F.concat(F.coalesce("system.text", F.lit("")), "text").alias("text"),
        F.transform(targets, lambda t: F.struct((t["start"] + shift).alias("start"), t["length"].alias("length"))).alias("loss"),
        (F.col("n_repeated") + F.col("system").isNotNull().cast("int")).alias("n_repeated"),
        (F.col("n_tokens") + F.coalesce("system.n_tokens", F.lit(0))).alias("n_tokens"),
    )


def format_chats(
    df: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None
) -> DataFrame:
    """Training windows of conversations given as rows (conv_id, turn, role, text).

    Returns per window: ``conv_id``, ``window`` (tokens before its span; orders the windows),
    ``text``, ``loss`` (start and length of each target in ``text``, in characters),
    ``n_repeated`` (leading turns that earlier windows hold too) and ``n_tokens``.

    ``tokens`` counts a turn's tokens (default ``rough_tokens``).  A window has
    at most ``budget`` tokens unless its only turn of its own is longer, or the system turn leaves no
    room; turns are never cut.  Up to ``history`` tokens of turns before the span
    are repeated, and the system turn if the conversation starts with one.  Null roles
    and texts are empty.  Turns sharing a number follow each other by role
    and text; those without a number come just before turn 0.

    Conversations are split into blocks by turn number, so none needs to fit a task.  A span ends with its block.
    The history at the start of a block skips turns whose numbers lie too far back, which needs gaps in the numbers.
    """
    if not 0 < history < budget:
        raise ValueError("history must be positive and below the budget")
    return _windows(_in_blocks(df, history, tokens), budget, history)


def read_turns(text: Column) -> Column:
    """The turns written in a window: an array of (role, text)."""
    turns = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        body = F.substr(written, F.length(role) + 2, F.length(written) - F.length(role) - 1 - len(END))
        return F.struct(_role_in(unescape(role)).alias("role"), unescape(body).alias("text"))

    return F.transform(turns, turn)


def read_targets(text: Column, loss: Column) -> Column:
    """What is under the loss mask of a window: an array of texts."""
    return F.transform(loss, lambda t: unescape(F.substr(text, t["start"] + 1, t["length"])))


def chat_digests(df: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold when read back: turns, targets and size.

    One row per conversation is written from all of its text, so this report, unlike the
    windows, needs a conversation to fit a task.
    """
    # Once dealt by conversation, the texts stay where they are until the report is done.
    windows = _windows(_in_blocks(df, HISTORY, None).repartition("conv"), BUDGET, HISTORY)
    own = F.slice(read_turns(F.col("text")), F.col("n_repeated").cast("int") + 1, F.lit(1 << 30))
    windows = windows.select(
        "conv_id",
        "window",
        F.size(own).alias("n"),
        F.array_join(F.transform(own, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join(read_targets(F.col("text"), F.col("loss")), "").alias("learned"),
        F.length("text").alias("chars"),
    )
    parts = F.sort_array(F.collect_list(F.struct("window", "said", "learned")))
    all_parts = windows.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), parts.alias("parts"), F.sum("chars").alias("formatted_chars")
    )
    said, learned = F.array_join("parts.said", ""), F.array_join("parts.learned", "")
    return all_parts.select(
        "conv_id",
        "n_turns",
        F.sha2(F.encode(said, "UTF-8"), 256).alias("turns_sha256"),
        F.length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(F.encode(learned, "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
