"""Chat formatting that survives a round trip.

A conversation is rendered as ``<|turn|>role<|text|>text<|end|>`` for each turn.  A
deterministic parser reads the result back and each recovered turn is compared with its
source.  Text that the parser would misread is escaped, and rendered again, until what
comes back is identical: an exclamation mark goes into every ``<|``, ``<!|``, ``<!!|``
and so on, and the parser takes one out.  Escaped text never holds a control string, so
one repetition is enough, and ordinary text stays as it is.

Null roles and texts count as empty.  Turns are ordered by turn number, nulls first, then
by role and text; repeated rows are repeated turns.  An empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farspark.llm.text import let

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2)
        return let(halves, lambda h: F.struct(unescape(F.get(h, F.lit(0))).alias("role"),
                                              unescape(F.get(h, F.lit(1))).alias("text")))

    parts = F.split(formatted, r"<\|end\|>")
    return let(parts, lambda p: F.transform(F.slice(p, 1, F.size(p) - 1), turn))


def safe_turn(turn: Column) -> Column:
    """``turn`` rendered as it is if that reads back identically, else with its conflicts escaped."""
    source = F.array(F.struct(turn["role"].alias("role"), turn["text"].alias("text")))
    plain = render_turn(turn["role"], turn["text"])
    return F.when(~F.contains(F.concat(turn["role"], turn["text"]), F.lit("<")), plain).otherwise(
        let(plain, lambda p: F.when(parse(p) == source, p).otherwise(
            render_turn(escape(turn["role"]), escape(turn["text"])))))


def format_conversations(rows: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: key, formatted, loss_spans (begin, length) and identical.

    ``loss_spans`` are the stretches of ``formatted``, in characters from 0, that a model
    learns from.  ``identical`` tells that the parser gives back exactly the source turns.
    """
    def value(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)

    turns = rows.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        F.col(order).alias("turn"), value(role).alias("role"), value(text).alias("text")))).alias("_turns"))
    rendered = turns.withColumn("_parts", F.transform("_turns", safe_turn))
    formatted = rendered.withColumn("formatted", F.array_join("_parts", ""))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,length:int>>").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        head = F.instr(part, TEXT) - 1 + len(TEXT)
        learned = F.startswith(part, F.lit(TURN + learn_role + TEXT))
        span = F.struct((acc["at"] + head).cast("int").alias("begin"),
                        (F.length(part) - head - len(END)).cast("int").alias("length"))
        return F.struct((acc["at"] + F.length(part)).alias("at"),
                        F.when(learned, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    source = F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (formatted.withColumn("loss_spans", F.aggregate("_parts", start, step, lambda acc: acc["spans"]))
            .withColumn("identical", parse(F.col("formatted")) == source)
            .select(key, "formatted", "loss_spans", "identical"))


def read_back(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What the rendered text and its loss spans say: counts and digests per conversation."""
    turns = F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["begin"] + 1, s["length"]))), "")
    return (formatted.withColumns({"_turns": turns, "_learned": learned})
            .select(key, F.size("_turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("_turns", ""), 256).alias("turns_sha256"),
                    F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "identical"))
