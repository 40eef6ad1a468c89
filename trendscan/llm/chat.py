"""Formats conversations as training texts of a limited size.

Prefix sums of the turns' sizes cut a conversation into spans of whole turns.
Each span becomes one text, which opens with the conversation's system turn
and the last turns before the span. Only assistant turns of the span itself
are learnt from; what is repeated is masked, so each is a target once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
#: Text is taken to have this many characters a token, and one more token for each byte that
#: UTF-8 needs beyond the first of a character; each turn's marks take this many tokens.
CHARACTERS_A_TOKEN = 3
MARK_TOKENS = 4
START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: What follows < or [ in control strings of this and other chat templates.
_CONTROL = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Puts a backslash into every control string inside a text, after its
    first character and any backslashes there."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{_CONTROL}", "$1$2")


def _marked(turn: Column) -> Column:
    return F.concat(F.lit(START), escape(turn["role"]), F.lit(MESSAGE), escape(turn["text"]), F.lit(END))


def format_conversations(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """One row per text: conv_id, window (from 1), formatted, context_turns (how
    many turns at its start are repeated) and loss, the character ranges to
    learn from.

    ``turns`` has conv_id, turn, role and text. A text stays within ``budget``
    estimated tokens unless its system turn or a single turn alone exceeds it.
    Null roles and texts are empty; turns with equal numbers are ordered by
    role and text, and repeated rows are turns of their own; rows without a
    conv_id form one conversation; no rows give none."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    clean = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    sized = clean.withColumn("size", F.ceil(F.length("text") / CHARACTERS_A_TOKEN) + F.octet_length("text") - F.length("text") + MARK_TOKENS).withColumn("number", F.row_number().over(order))
    system = F.when(F.first("role").over(order) == "system", F.first("size").over(order)).otherwise(0)
    sized = sized.withColumn("before", F.sum("size").over(order) - F.col("size")).withColumn("half", F.greatest(F.lit(1), F.floor((budget - history - system) / 2)))
    # turns that start in the same half-budget fill one span; a longer turn stands alone
    placed = sized.withColumn("place", F.when(F.col("size") > F.col("half"), -F.col("number")).otherwise(F.floor(F.col("before") / F.col("half"))))
    opens = F.coalesce((F.lag("place").over(order) != F.col("place")).cast("int"), F.lit(1))
    spans = placed.withColumn("opens", opens).withColumn("window", F.sum("opens").over(order))
    turn = F.struct("number", "before", "role", "text")
    texts = spans.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    along = Window.partitionBy("conv_id").orderBy("window")
    texts = texts.withColumn("earlier", F.lag("turns").over(along)).withColumn("opening", F.first(F.slice("turns", 1, 1)).over(along))
    is_system = lambda t: (t["number"] == 1) & (t["role"] == "system")
    recent = F.filter("earlier", lambda t: (t["before"] >= F.col("turns")[0]["before"] - history) & ~is_system(t))
    context = F.when(F.col("window") == 1, F.slice("turns", 1, 0)).otherwise(F.concat(F.filter("opening", is_system), recent))
    texts = texts.select("conv_id", "window", "turns", context.alias("context"))
    texts = texts.select("conv_id", "window", F.size("context").alias("context_turns"), F.transform(F.concat("context", "turns"), lambda t: F.struct(t["role"].alias("role"), _marked(t).alias("marked"))).alias("all"))

    def ranges(state: Column, t: Column) -> Column:
        end = state["at"] + F.length(t["marked"])
        target = F.struct((state["at"] + F.locate(MESSAGE, t["marked"]) - 1 + len(MESSAGE)).cast("long").alias("start"), (end - len(END)).cast("long").alias("end"))
        learnt = (t["role"] == "assistant") & (state["seen"] >= F.col("context_turns"))
        loss = F.when(learnt, F.concat(state["loss"], F.array(target))).otherwise(state["loss"])
        return F.struct(end.cast("long").alias("at"), (state["seen"] + 1).alias("seen"), loss.alias("loss"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("seen"), F.expr("CAST(array() AS array<struct<start: bigint, end: bigint>>)").alias("loss"))
    return texts.select("conv_id", "window", F.array_join(F.col("all.marked"), "").alias("formatted"), "context_turns", F.aggregate("all", start, ranges, lambda s: s["loss"]).alias("loss"))


def read_back(texts: DataFrame) -> DataFrame:
    """The turns in formatted texts without repeated ones, as (conv_id, window,
    formatted, turns, learnt): each turn's role and text, and the texts under the loss mask."""
    parts = F.split("formatted", START.replace("|", r"\|"))
    parts = F.slice(parts, F.col("context_turns") + 2, F.size(parts))
    turn = lambda part: F.split(F.substring_index(part, END, 1), MESSAGE.replace("|", r"\|"), -1)
    turns = F.transform(parts, lambda p: F.struct(unescape(turn(p)[0]).alias("role"), unescape(turn(p)[1]).alias("text")))
    learnt = F.transform("loss", lambda r: unescape(F.substring(F.col("formatted"), (r["start"] + 1).cast("int"), (r["end"] - r["start"]).cast("int"))))
    return texts.select("conv_id", "window", "formatted", turns.alias("turns"), learnt.alias("learnt"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests, for each, what the texts hold."""
    texts = format_conversations(turns)
    said = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    parts = read_back(texts).select(
        "conv_id",
        F.struct(
            "window",
            F.size("turns").alias("n"),
            F.array_join(F.transform("turns", said), "").alias("said"),
            F.array_join("learnt", "").alias("learnt"),
            F.length("formatted").alias("chars"),
        ).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    total = lambda field: F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p[field])
    learnt = F.array_join(F.col("parts.learnt"), "")
    return whole.select(
        "conv_id",
        total("n").alias("n_turns"),
        F.sha2(F.array_join(F.col("parts.said"), ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        total("chars").alias("formatted_chars"),
    )
