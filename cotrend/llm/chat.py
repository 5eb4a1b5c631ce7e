"""Formatting conversations as training windows that fit a token budget, with built-in functions only.

The prefix sums of a conversation's turn tokens cut it into spans of whole turns. A window holds
the system turn, some repeated history and one span. Only the span's assistant texts are under the
loss mask, so each of them is learned exactly once. No step holds more of a conversation than one
block of turn numbers or one window.

Turns are ordered by ``turn``, nulls last, and then by role and text. A repeated row is a turn of
its own. A null role or text is empty, and the rows without a ``conv_id`` form one conversation. A
turn is never cut: one that cannot fit gets a window to itself, marked ``over_budget``. An empty table
gives no windows. Other columns are ignored.

By default every byte counts as a token. No vocabulary that works on bytes or falls back to them needs
more, so no unmarked window overflows. True counts, from a column, fill the windows better.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotrend.llm.corpus import null_to_empty
from cotrend.operators.columns import with_columns_evaluated_once

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# The most that a turn's markers and line breaks can cost, with the space that some tokenizers put first.
TEMPLATE_TOKENS = len(f" {TURN_START}\n{TURN_END}")
DEFAULT_TOKEN_BUDGET = 1_024
DEFAULT_HISTORY_TOKENS = 256
TURNS_PER_BLOCK = 256
SHUFFLE_KEY = ("conversation", "block")
BLOCK_COLUMNS = (*SHUFFLE_KEY, "only_block")


def escape_markers(text: Column) -> Column:
    """A text that cannot spell a marker: every ``<|``, ``<\\|`` and so on gets one more backslash."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _with_turn_offsets(
    conversations: DataFrame,
    count_tokens: Callable[[Column], Column],
    counts_col: str | None,
    template_tokens: int,
) -> DataFrame:
    """Each turn with its ``position``, the ``start`` of its tokens, and its conversation's ``opening`` turn.

    The sums run within blocks of turn numbers, and then over the totals of the blocks.
    """
    role = F.url_encode(null_to_empty("role"))
    text = escape_markers(null_to_empty("text"))
    turns = conversations.select(
        # Structs are equal even where their fields are null, so these join like any other key.
        F.struct("conv_id").alias("conversation"),
        F.struct(F.isnull("turn"), F.floor(F.col("turn") / TURNS_PER_BLOCK)).alias(
            "block"
        ),
        "turn",
        role.alias("role"),
        text.alias("text"),
        # Escaping changes a text's tokens, so a given count holds only for a text that needs none.
        (
            F.when(text == null_to_empty("text"), F.col(counts_col))
            if counts_col
            else F.lit(None)
        ).alias("counted"),
    )
    tokens = (
        count_tokens(F.col("role"))
        + F.coalesce("counted", count_tokens(F.col("text")))
        + template_tokens
    )
    turns = turns.withColumn("tokens", tokens.cast("bigint"))

    def before(amount: Column, order: Window) -> Column:
        return (
            F.sum(amount).over(order.rowsBetween(Window.unboundedPreceding, 0)) - amount
        )

    system_text = F.when(F.col("role") == "system", F.col("text"))
    blocks = turns.groupBy("conversation", "block").agg(
        F.count("*").alias("turns"),
        F.sum("tokens").alias("tokens"),
        F.min(F.struct("turn", "role", system_text.alias("text"), "tokens")).alias(
            "opening"
        ),
    )
    by_block = Window.partitionBy("conversation").orderBy("block")
    blocks = blocks.select(
        "conversation",
        "block",
        before(F.col("turns"), by_block).alias("turns_before"),
        before(F.col("tokens"), by_block).alias("tokens_before"),
        F.first("opening").over(by_block).alias("opening"),
        (F.count("*").over(Window.partitionBy("conversation")) == 1).alias(
            "only_block"
        ),
    )
    in_block = Window.partitionBy("conversation", "block").orderBy(
        "turn", "role", "text"
    )
    return turns.join(blocks, ["conversation", "block"]).select(
        *BLOCK_COLUMNS,
        "role",
        "text",
        "tokens",
        "opening",
        (F.col("turns_before") + before(F.lit(1), in_block)).alias("position"),
        (F.col("tokens_before") + before(F.col("tokens"), in_block)).alias("start"),
        F.lag("tokens").over(in_block).alias("previous_tokens"),
    )


def _group_turns_into_cells(
    turns: DataFrame, budget: int, history: int
) -> tuple[DataFrame, DataFrame]:
    """Gather the turns that start in the same cell of a grid over the prefix sums, and the history before them.

    A cell is as wide as the ``room`` beside the system turn, less the history. The first needs no history.
    The cells of the conversations of one block come first, still partitioned by ``SHUFFLE_KEY``, then all others.
    """
    if budget < 1 or history < 0:
        raise ValueError("The budget must be positive, and the history not negative")
    has_system = F.col("opening.role") == "system"
    turns = turns.withColumn(
        "reserved", F.when(has_system, F.col("opening.tokens")).otherwise(0)
    )
    turns = turns.withColumn("room", F.greatest(budget - F.col("reserved"), F.lit(1)))
    turns = turns.withColumn("history", F.least(F.lit(history), F.expr("room DIV 2")))

    def cell_at(start: str) -> Column:
        return F.expr(f"greatest({start} - reserved - history, 0) DIV (room - history)")

    # One copy of the system text for each cell is enough.
    opens_cell = F.isnull("previous_tokens") | (
        cell_at("start") != cell_at("start - previous_tokens")
    )
    is_system = has_system & (F.col("position") == 0)
    is_history = ~is_system & (F.col("tokens") <= F.col("history"))
    last_cell = F.when(is_history, cell_at("start + history")).otherwise(
        cell_at("start")
    )
    turn = F.struct(
        "position", "start", "tokens", cell_at("start").alias("cell"), "role", "text"
    )
    dealt = turns.select(
        *BLOCK_COLUMNS,
        "reserved",
        "room",
        "history",
        F.when(has_system & opens_cell, F.col("opening.text")).alias("system"),
        F.when(~is_system, turn).alias("turn"),
        F.explode(F.sequence(cell_at("start"), last_cell)).alias("cell"),
    )
    # The turns are already grouped by block, so only conversations of several blocks are shuffled again.
    cell = ["cell", "reserved", "room", "history"]
    system = F.max("system").alias("system")
    parts = dealt.groupBy(*BLOCK_COLUMNS, *cell).agg(
        system, F.collect_list("turn").alias("turns")
    )
    scattered = parts.filter("NOT only_block").groupBy("conversation", *cell)
    joined = scattered.agg(system, F.flatten(F.collect_list("turns")).alias("turns"))
    return parts.filter("only_block"), joined


def _array_sum(values: Column) -> Column:
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )


def _compute_window_spans(cells: DataFrame) -> DataFrame:
    """The ``fresh`` and the ``repeated`` turns of each window. A cell's last turn goes apart if it overhangs."""
    cells = cells.withColumn("turns", F.sort_array("turns"))
    cells = cells.withColumn(
        "own", F.filter("turns", lambda turn: turn["cell"] == F.col("cell"))
    )
    fitting = F.size("own") - (
        (_array_sum(F.col("own.tokens")) > F.col("room")) & (F.size("own") > 1)
    ).cast("int")
    parts = F.array(F.slice("own", 1, fitting), F.slice("own", fitting + 1, 1))
    # A conversation that has only a system turn still gets its window.
    wanted = F.filter(
        parts,
        lambda part, place: (F.size(part) > 0) | ((F.col("cell") == 0) & (place == 0)),
    )
    spans = cells.withColumn("fresh", F.explode(wanted))

    start = F.get("fresh", 0)["start"]
    spans = spans.withColumn(
        "earliest",
        start - F.least("history", F.col("room") - _array_sum(F.col("fresh.tokens"))),
    )
    return spans.withColumn(
        "repeated",
        F.filter(
            "turns", lambda turn: turn["start"].between(F.col("earliest"), start - 1)
        ),
    )


def _render_windows(
    cells: DataFrame, budget: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Write out the windows of some cells, with the ``carried`` columns after their own."""

    def head(role: Column) -> Column:
        return F.concat(F.lit(TURN_START), role, F.lit("\n"))

    def written(turns: str) -> Column:
        return F.array_join(
            F.transform(
                turns,
                lambda turn: F.concat(
                    head(turn["role"]), turn["text"], F.lit(TURN_END)
                ),
            ),
            "",
        )

    def with_mask(state: Column, turn: Column) -> Column:
        start = state["end"] + F.length(head(turn["role"]))
        span = F.struct(start.alias("start"), F.length(turn["text"]).alias("length"))
        masked = F.when(
            turn["role"] == "assistant", F.array_append(state["spans"], span)
        ).otherwise(state["spans"])
        return F.struct(
            (start + span["length"] + len(TURN_END)).alias("end"), masked.alias("spans")
        )

    system = F.concat(head(F.lit("system")), "system", F.lit(TURN_END))
    spans = with_columns_evaluated_once(
        _compute_window_spans(cells),
        lead=F.concat_ws("", system, written("repeated")),
        tokens=F.col("reserved")
        + _array_sum(F.concat("repeated.tokens", "fresh.tokens")),
    )
    no_spans = F.array().cast("array<struct<start: int, length: int>>")
    mask = F.aggregate(
        "fresh",
        F.struct(F.length("lead").alias("end"), no_spans.alias("spans")),
        with_mask,
    )
    continues = F.coalesce(F.get("fresh", 0)["start"] > F.col("reserved"), F.lit(False))
    return spans.select(
        "conversation.conv_id",
        F.when(continues, F.get("fresh", 0)["position"])
        .otherwise(0)
        .alias("first_turn"),
        F.concat("lead", written("fresh")).alias("text"),
        "tokens",
        (F.size("repeated") + (continues & F.isnotnull("system")).cast("int")).alias(
            "repeated_turns"
        ),
        (F.col("tokens") > budget).alias("over_budget"),
        mask["spans"].alias("loss_spans"),
        *carried,
    )


def build_chat_windows(
    conversations: DataFrame,
    budget: int = DEFAULT_TOKEN_BUDGET,
    history: int = DEFAULT_HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = F.octet_length,
    counts_col: str | None = None,
    template_tokens: int = TEMPLATE_TOKENS,
) -> DataFrame:
    """Format the rows ``(conv_id, turn, role, text)`` as windows of at most ``budget`` tokens.

    A conversation's first turn opens every window if its role is ``system``. Up to ``history``
    tokens of earlier turns follow, as far as they fit whole. A window has its ``conv_id``, the
    position of its ``first_turn`` that is new, its ``text``, its ``tokens``, the number of leading
    ``repeated_turns``, ``over_budget``, and its loss mask as ``loss_spans`` in code points from 0.

    A turn costs ``template_tokens``, plus ``count_tokens`` of its role and of its text. The column
    ``counts_col`` may hold the true number of tokens of each text instead.
    """
    short, long = _group_turns_into_cells(
        _with_turn_offsets(conversations, count_tokens, counts_col, template_tokens),
        budget,
        history,
    )
    return _render_windows(long.union(short.select(*long.columns)), budget)


def parse_turns(text: Column) -> Column:
    """The original ``role`` and ``text`` of each turn of a window's text."""

    def parsed(turn: Column) -> Column:
        role, body = (F.split(turn, "\n", 2)[part] for part in (0, 1))
        return F.struct(
            F.url_decode(role).alias("role"), unescape_markers(body).alias("text")
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")),
        parsed,
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """The original texts under a window's loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape_markers(
            F.substr(text, span["start"] + 1, span["length"])
        ),
    )


def compute_window_digests(
    windows: DataFrame, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """For each conversation, the count and SHA-256 of the turns and of the loss text that its windows hold.

    All is parsed from the windows' texts and masks. A turn is digested as its role and its text, each on a line.
    Windows that are ``partitioned_by`` columns on which all of a conversation agrees are not shuffled.
    """

    def plain(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    text = F.col("text")
    new_turns = F.filter(
        parse_turns(text), lambda _, place: place >= F.col("repeated_turns")
    )
    under_mask = extract_loss_texts(text, F.col("loss_spans"))
    read_back = F.struct(
        "first_turn",
        F.transform(new_turns, plain).alias("turns"),
        under_mask.alias("loss"),
    )
    # One SHA-256 over a whole conversation needs that conversation in one row; formatting it does not.
    gathered = windows.groupBy("conv_id", *partitioned_by).agg(
        F.sort_array(F.collect_list(read_back)).alias("windows"),
        F.sum(F.length(text)).alias("formatted_chars"),
    )
    turns = F.flatten("windows.turns")
    loss = F.array_join(F.flatten("windows.loss"), "")
    return gathered.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").alias("n_windows"),
    )


def compute_round_trip_digests(
    conversations: DataFrame,
    budget: int = DEFAULT_TOKEN_BUDGET,
    history: int = DEFAULT_HISTORY_TOKENS,
) -> DataFrame:
    """The ``read_back_digests`` of the conversations' ``chat_windows``.

    Windows are read back in the task that wrote them. Only those of a conversation with several
    blocks of turn numbers lie in several tasks, and are shuffled once more.
    """
    short, long = _group_turns_into_cells(
        _with_turn_offsets(conversations, F.octet_length, None, TEMPLATE_TOKENS),
        budget,
        history,
    )
    in_place = compute_window_digests(
        _render_windows(short, budget, SHUFFLE_KEY), SHUFFLE_KEY
    )
    return in_place.union(compute_window_digests(_render_windows(long, budget)))
