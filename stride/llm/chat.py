"""Chat formatting: conversations as training texts of a limited number of tokens.

Prefix sums of turn tokens cut a conversation into spans of whole turns. A
window holds the system turn, then as many earlier turns as the history
budget allows, then its own span. Only assistant texts of the own span count
in the loss, so each is learned once however often it is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: What follows the first character of a control string, of this template and of other common ones.
_CONTROL = r"(?=/?s>|\|\w+\|>|/?INST\]|</?SYS>>)"

#: Tokens that the template adds to each turn.
TURN_TOKENS = 4

#: Turn numbers of a conversation that one task orders at once.
BLOCK_TURNS = 1024


def escape(text: Column) -> Column:
    """``text`` with one more backslash after the first character of each control string, written or escaped."""
    return F.regexp_replace(text, rf"([<\[])(\\*+){_CONTROL}", r"$1$2\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_CONTROL}", "$1")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def estimated_tokens(text: Column) -> Column:
    """About one token for every four bytes; replace it by exact counts where they are at hand."""
    return F.ceil(F.octet_length(text) / 4).cast("long")


def _span(start: Column, end: Column, room: Column) -> Column:
    """The span of a turn that takes the tokens from ``start`` to ``end``.

    The running total is cut into cells of ``room`` tokens: turns inside one
    cell are a span, a turn across cells is a span of its own.
    """
    first, last = F.floor(start / room), F.floor((end - 1) / room)
    return 2 * first + F.when(first == last, 0).otherwise(1)


def _totals(told: DataFrame) -> DataFrame:
    """For each block of turns: the tokens before it, those of the turn before it, and the conversation's system turn."""
    turn = F.struct("turn", "role", "tokens")
    blocks = told.groupBy("conv", "block").agg(
        F.count("*").alias("turns"), F.sum("tokens").alias("sum"), F.min(turn).alias("first"), F.max(turn).alias("last"))
    whole = Window.partitionBy("conv")
    in_order = whole.orderBy("block")
    first = F.min("first").over(whole)
    return blocks.select(
        "conv", "block",
        F.coalesce(F.sum("sum").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lag("last.tokens").over(in_order).alias("tokens_before"),
        F.when((first["role"] == "system") & (F.sum("turns").over(whole) > 1), first["tokens"]).otherwise(0).alias("system_tokens"))


def format_chats(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None) -> DataFrame:
    """Windows of at most ``budget`` tokens over conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (increasing, with gaps), ``text``,
    ``repeated`` (how many of its first turns an earlier window has already),
    and ``loss``, the spans of ``text`` to learn, as ``start`` (from 0) and
    ``length`` in code points. ``tokens`` counts the tokens of column
    ``text``. A turn is never cut: only one that is too long by itself, or a
    system turn that leaves no room, makes a window exceed the budget.

    Turns are taken by the number ``turn``, then role, tokens and text; null
    roles and texts are empty, repeated rows are turns of their own, and rows
    without ``conv_id`` are one conversation.

    A conversation of any length is spread over many tasks: sums over blocks
    of turns tell where each block starts, and every later step groups turns
    by their place in the running total. Turns of one number stay together.
    """
    spent = F.lit(TURN_TOKENS) + F.coalesce(estimated_tokens(F.col("text")) if tokens is None else tokens, F.lit(0))
    # A struct, because null ids are equal inside one.
    told = turns.select(F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), spent.cast("long").alias("tokens"),
                        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 62)).alias("block"))
    ordered = Window.partitionBy("conv", "block").orderBy("turn", "role", "tokens", "text")
    summed = (told.join(_totals(told), ["conv", "block"])
              .withColumn("end", F.col("before") - F.col("system_tokens") + F.sum("tokens").over(
                  ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("start", F.col("end") - F.col("tokens"))
              .withColumn("tokens_before", F.coalesce(F.lag("tokens").over(ordered), "tokens_before"))
              .where("start >= 0"))     # all but the system turn, which windows get at last
    room = F.greatest(F.lit(budget - history) - F.col("system_tokens"), F.lit(max(1, budget // 4)))
    start, end = F.col("start"), F.col("end")
    opens = (start == 0) | (_span(start - F.col("tokens_before"), start, room) != _span(start, end, room))
    # The turn that opens a span tells the turns up to `history` tokens before it that they are repeated there.
    reach = start - F.greatest(F.lit(0), F.least(start, F.lit(history), F.lit(budget) - F.col("system_tokens") - F.greatest("tokens", room)))
    spans = summed.select(
        "conv", "start", _span(start, end, room).alias("span"), F.when(opens, reach).otherwise(start).alias("reach"),
        (F.col("system_tokens") > 0).alias("has_system"),
        F.struct("start", F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")).alias("head"),
                 escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("learned")).alias("piece"))
    width = max(1, history)
    asked = F.when(F.col("reach") < start, F.transform(
        F.sequence(F.floor(F.col("reach") / width), F.floor((start - 1) / width)),
        lambda cell: F.struct(cell.alias("cell"), F.struct("span", "reach", "start").alias("asks"))))
    own = F.array(F.struct(F.floor(start / width).alias("cell"), F.lit(None).cast("struct<span: bigint, reach: bigint, start: bigint>").alias("asks")))
    met = spans.select("conv", "span", "start", "has_system", "piece", F.explode(F.concat(own, F.coalesce(asked, F.array().cast(
        "array<struct<cell: bigint, asks: struct<span: bigint, reach: bigint, start: bigint>>>")))).alias("at"))
    asking = F.collect_list("at.asks").over(Window.partitionBy("conv", "at.cell"))
    repeats = F.transform(F.filter("asking", lambda a: (a["reach"] <= F.col("start")) & (F.col("start") < a["start"])),
                          lambda a: F.struct(a["span"].alias("span"), F.lit(False).alias("own")))
    dealt = (met.withColumn("piece", F.when(F.col("at.asks").isNull(), F.col("piece"))).withColumn("asking", asking)
             .where("at.asks is null")
             .select("conv", "has_system", "piece", F.explode(
                 F.concat(F.array(F.struct("span", F.lit(True).alias("own"))), repeats)).alias("to")))
    windows = (dealt.groupBy("conv", "has_system", F.col("to.span").alias("window"))
               .agg(F.array_sort(F.collect_list(F.struct("piece", F.col("to.own").alias("own")))).alias("turns")))
    systems = (told.where("role = 'system'").groupBy("conv").agg(F.min(F.struct("turn", "tokens", "text")).alias("first"))
               .select("conv", F.lit(True).alias("has_system"), F.concat(
                   F.lit(START + "system\n"), escape(F.col("first.text")), F.lit(END)).alias("opening")))
    # The system turn is new in the window whose own turns begin the conversation, and repeated in all others.
    begins = F.exists("turns", lambda t: t["own"] & (t["piece"]["start"] == 0))
    return (windows.join(systems, ["conv", "has_system"], "left").withColumn("opening", F.coalesce("opening", F.lit("")))
            .select("conv.conv_id", "window",
                    F.concat("opening", F.array_join(F.transform("turns", lambda t: F.concat(t["piece"]["head"], t["piece"]["body"], F.lit(END))), "")).alias("text"),
                    (F.size(F.filter("turns", lambda t: ~t["own"])) + F.when(F.col("has_system") & ~begins, 1).otherwise(0)).alias("repeated"),
                    F.expr(f"""aggregate(turns,
                        named_struct('at', cast(length(opening) as bigint), 'spans', cast(array() as array<struct<start: bigint, length: bigint>>)),
                        (a, t) -> named_struct(
                            'at', a.at + length(t.piece.head) + length(t.piece.body) + {len(END)},
                            'spans', if(t.own and t.piece.learned,
                                concat(a.spans, array(named_struct('start', a.at + length(t.piece.head), 'length', cast(length(t.piece.body) as bigint)))),
                                a.spans)),
                        a -> a.spans)""").alias("loss")))


def read_turns(formatted: DataFrame) -> DataFrame:
    """What formatted windows say, read back from their texts.

    Returns ``conv_id``, ``window``, ``turns`` (role and text of the turns
    that no earlier window has), ``learned`` (the texts under the loss) and
    ``chars`` (the window's length in code points).
    """
    marked = F.split("text", r"<\|im_start\|>")
    told = F.slice(marked, F.col("repeated") + 2, F.size(marked))

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        return F.struct(_unescape_role(head).alias("role"),
                        unescape(F.substring(piece, F.length(head) + 2, F.length(piece) - F.length(head) - 1 - len(END))).alias("text"))

    return formatted.select("conv_id", "window", F.transform(told, turn).alias("turns"),
                            F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"].cast("int") + 1, s["length"].cast("int")))).alias("learned"),
                            F.length("text").cast("long").alias("chars"))
