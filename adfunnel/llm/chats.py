"""Chat transcripts as training texts of limited length.

Running sums of the turns' tokens part a conversation into windows of whole turns.  A window
after the first starts with the system turn and a little history; both are repeated only to
be read, so the loss covers each assistant turn once.

The sums are taken over rows of one turn each.  Turns then come together in blocks of limited
length, which are parted into windows; a block gets the system turn and the last turns before
it from the blocks ahead of it.  So no row holds more than a block, however long a conversation is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
MARKS = 4  # tokens that mark a turn
BLOCK = 32  # budgets that a block's turns start within


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, so that no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _window_starts(turns: Column, room: Column) -> Column:
    """Places of the turns that start a window: those that the room left cannot take."""
    first = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).cast("bigint").alias("base"))

    def step(state: Column, turn: Column) -> Column:
        fits = (F.size(state["starts"]) > 0) & (turn["until"] - state["base"] <= room)
        return F.when(fits, state).otherwise(F.struct(
            F.concat(state["starts"], F.array(turn["place"])).alias("starts"),
            (turn["until"] - turn["tokens"]).alias("base")))

    return F.aggregate(turns, first, step, lambda state: state["starts"])


def _segments(turns: Column) -> Column:
    """Where each turn's text lies in the window's text."""
    lead = len(START) + 1

    def step(state: Column, turn: Column) -> Column:
        start = state["end"] + lead + F.length(turn["role"])
        return F.struct(
            (start + F.length(turn["text"]) + len(END) + 1).alias("end"),
            F.concat(state["found"], F.array(F.struct(
                turn["place"].alias("place"), F.length(turn["role"]).alias("role_length"), start.alias("start"),
                F.length(turn["text"]).alias("length"), turn["repeated"].alias("repeated"),
                ((turn["role"] == "assistant") & ~turn["repeated"]).alias("target")))).alias("found"))

    kind = ("array<struct<place:int,role_length:int,start:int,length:int,repeated:boolean,target:boolean>>")
    first = F.struct(F.lit(0).alias("end"), F.array().cast(kind).alias("found"))
    return F.aggregate(turns, first, step, lambda state: state["found"])


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", budget: int = 1024, history: int = 128) -> DataFrame:
    """Format conversations as windows of about ``budget`` tokens at most.

    Returns a row for each window: the conversation, ``window`` (from 0), ``text`` and
    ``segments``, which tell for each turn where its text starts (in characters, from 0), its
    length and its role's, whether it is ``repeated`` and whether it is a ``target`` of the
    loss.  Tokens are counted as words and punctuation marks.  A turn that exceeds the budget
    alone has a window to itself.  Turns with equal numbers are ordered by role and text;
    repeated rows are turns of their own, and null roles and texts are empty.  Rows without a
    conversation form one.  A turn that starts a block always starts a window.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    parts = turns.select(
        F.col(conversation), F.col(turn).alias("turn"), escape(F.coalesce(F.col(role), F.lit(""))).alias("role"),
        escape(said).alias("text"), (F.regexp_count(said, F.lit(r"\w+|[^\w\s]")) + MARKS).cast("bigint").alias("tokens"))
    order = Window.partitionBy(conversation).orderBy("turn", "role", "text")
    placed = parts.select("*", (F.row_number().over(order) - 1).alias("place"), F.sum("tokens").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("until"))
    block = F.floor((F.col("until") - F.col("tokens")) / (BLOCK * budget))
    blocks = placed.groupBy(conversation, block.alias("block")).agg(F.sort_array(F.collect_list(
        F.struct("place", "role", "text", "tokens", "until"))).alias("turns"))

    def recent(turns: Column, end: Column) -> Column:
        """The last of these turns, as far as they start within the history before ``end``."""
        count = F.least(F.size(turns), F.lit(history // MARKS))
        return F.filter(F.slice(turns, F.size(turns) - count + 1, count), lambda at: (
            end - at["until"] + at["tokens"] <= history))

    ahead = Window.partitionBy(conversation).orderBy("block")
    none = F.slice("turns", 1, 0)
    head = F.when(F.col("turns")[0]["role"] == "system", F.slice("turns", 1, 1)).otherwise(none)
    blocks = blocks.select("*", head.alias("head"), recent(F.col("turns"), F.element_at("turns", -1)["until"]).alias("tail"))
    blocks = blocks.select(conversation, "block", "turns", F.first("head").over(ahead).alias("system"), F.coalesce(
        F.lag("tail").over(ahead), none).alias("before"))
    room = F.lit(budget - history) - F.coalesce(
        F.try_element_at(F.transform("system", lambda at: at["tokens"]), F.lit(1)), F.lit(0))
    blocks = blocks.withColumn("starts", _window_starts(F.col("turns"), room))
    earlier = F.sum(F.size("starts")).over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("windows", F.coalesce(earlier, F.lit(0)).cast("int"))

    def mark(turns: Column, repeated: bool) -> Column:
        return F.transform(turns, lambda at: at.withField("repeated", F.lit(repeated)))

    first = F.col("turns")[0]["place"]

    def window(start: Column, number: Column) -> Column:
        at, stop = start - first, F.coalesce(F.try_element_at("starts", number + 2) - first, F.size("turns"))
        opening = F.element_at("turns", at + 1)
        seen = F.slice("turns", F.greatest(at - history // MARKS, F.lit(0)) + 1, F.least(at, F.lit(history // MARKS)))
        again = F.filter(recent(F.concat("before", seen), opening["until"] - opening["tokens"]),
                         lambda at: at["place"] >= F.size("system"))
        return F.struct((F.col("windows") + number).alias("window"), F.concat(
            mark(F.when(start > 0, F.concat("system", again)).otherwise(none), True),
            mark(F.slice("turns", at + 1, stop - at), False)).alias("turns"))

    windows = blocks.select(conversation, F.explode(F.transform("starts", window)).alias("at"))
    shown = F.transform("at.turns", lambda at: F.concat(
        F.lit(START), at["role"], F.lit("\n"), at["text"], F.lit(END + "\n")))
    return windows.select(conversation, F.col("at.window").alias("window"), F.array_join(shown, "").alias("text"),
                          _segments(F.col("at.turns")).alias("segments"))


def read_turns(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read conversations back from their windows.

    Returns for each the number of turns, ``turns`` (role and text, a line break after
    each), ``loss`` (the text under the loss mask) and the windows' total length.  Each
    conversation is one value of the result, so it is put together in one task.
    """

    def cut(start: Column, length: Column) -> Column:
        return unescape(F.substring(F.col("text"), start + 1, length))

    own = F.filter("segments", lambda at: ~at["repeated"])
    read = formatted.select(
        conversation, F.length("text").cast("bigint").alias("chars"), F.size(own).alias("count"),
        F.struct("window", F.array_join(F.transform(own, lambda at: F.concat(
            cut(at["start"] - 1 - at["role_length"], at["role_length"]), F.lit("\n"),
            cut(at["start"], at["length"]), F.lit("\n"))), "").alias("turns"),
            F.array_join(F.transform(F.filter("segments", lambda at: at["target"]), lambda at: cut(
                at["start"], at["length"])), "").alias("loss")).alias("part"))
    whole = read.groupBy(conversation).agg(
        F.sum("count").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list("part")).alias("parts"))
    return whole.select(conversation, "n_turns", F.array_join("parts.turns", "").alias("turns"),
                        F.array_join("parts.loss", "").alias("loss"), "formatted_chars")
