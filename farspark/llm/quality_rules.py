"""Quality rules as a short-circuit cascade of SQL conditions.

Every text gets its base counts.  Texts that pass the base rule go through further rules,
and the first one that rejects a text ends its evaluation.  The order is chosen from a
sample: each rule's cost is timed, the rules' joint outcomes are counted, and the next
rule is always the one that rejects the most of what is left per second.  The order
changes the running time only, never the verdict.

Null and empty texts have no words and fail the base rule.  Repeated rows each get their
row.  Other columns pass through; a column of the input that has the name of a result
column is replaced.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.llm.text import let, unused, words

WINDOW = 8
SAMPLE_ROWS = 1000
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition on the text, its words and the base counts."""

    name: str
    rejects: Column


def default_rules(text: str = "text", word_array: str = "words") -> list[Rule]:
    """Rules for pages of symbols, shouting, stuttering, pasted lines and text without normal words."""
    t, w, n = F.col(text), F.col(word_array), F.col("n_words")
    same = F.zip_with(F.slice(w, 2, F.greatest(n - 1, F.lit(0)).cast("int")), w, lambda a, b: a == b)
    return [
        Rule("symbols", F.col("n_symbols") * 10 > n),
        Rule("exclamations", F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit(""))) > n * 0.5),
        Rule("shouting", F.length(F.regexp_replace(t, r"\P{Lu}+", "")) > F.col("word_chars") * 0.5),
        Rule("stuttering", F.size(F.filter(same, lambda x: x)) > n * 0.2),
        Rule("pasted_lines", F.col("n_dup_lines") * 2 > F.size(F.split(t, "\n"))),
        Rule("word_length", (F.col("word_chars") < n * 2) | (F.col("word_chars") > n * 20)),
    ]


def repeated_words(w: Column, size: int = WINDOW) -> Column:
    """Words that lie in a run of ``size`` words which the text has twice or more.

    Runs are compared by hash; the hash of a run comes from those of its halves, so ``size``
    is a power of two.  Texts without an equal pair, nearly all, stop there; for
    the others, equal runs are neighbours after sorting, and a pass over their positions
    adds up what they cover.
    """
    def covered(runs: Column) -> Column:
        def repeats(s: Column) -> Column:
            return F.array_sort(F.filter(F.transform(s, lambda x, i: F.when(
                (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["at"])), lambda p: p.isNotNull()))

        by_hash = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return let(let(by_hash, repeats), lambda at: F.aggregate(
            F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size))),
            F.lit(0), lambda total, step: total + step))

    def runs(hashes: Column, length: int) -> Column:
        if length == size:
            return F.slice(hashes, 1, F.size(hashes) - size + 1)
        return let(F.zip_with(hashes, F.slice(hashes, length + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b)),
                   lambda longer: runs(longer, 2 * length))

    counted = let(runs(F.transform(w, lambda x: F.xxhash64(x)), 1),
                  lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
    return F.when(F.size(w) <= size, 0).otherwise(counted).cast("long")


def with_metrics(docs: DataFrame, text: str, word_array: str) -> DataFrame:
    """Add the base counts, the array of words and ``base_failed``."""
    t, w = F.coalesce(F.col(text), F.lit("")), F.col(word_array)
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.withColumn(word_array, words(F.col(text)))
            .withColumns({
                "n_words": F.size(w).cast("long"),
                "word_chars": F.length(F.array_join(w, "")).cast("long"),
                "n_symbols": (F.length(t) - F.length(F.regexp_replace(t, r"[#*$%&|<>]+", ""))).cast("long"),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": repeated_words(w)})
            .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """The rules by share of still accepted rows rejected per second, measured on ``sample``."""
    def seconds(*cols: Column) -> float:
        began = time.perf_counter()
        sample.agg(F.count("*"), *cols).collect()
        return time.perf_counter() - began

    flags = [F.coalesce(r.rejects, F.lit(False)).alias(f"r{i}") for i, r in enumerate(rules)]
    outcomes = sample.groupBy(*flags).count().collect()
    idle = seconds()
    cost = {i: max(seconds(F.count_if(r.rejects)) - idle, 1e-3) for i, r in enumerate(rules)}
    order: list[int] = []
    while len(order) < len(rules):
        left = [o for o in outcomes if not any(o[f"r{i}"] for i in order)]
        order.append(max((i for i in cost if i not in order),
                         key=lambda i: (sum(o["count"] for o in left if o[f"r{i}"]) / cost[i], -cost[i])))
    return [rules[i] for i in order]


def judge(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None,
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the base counts, ``base_failed`` and ``kept``.

    At most ``sample_rows`` rows are read to choose the order of the rules.
    """
    docs = docs.drop(*METRICS, "base_failed", "kept")
    word_array = unused(docs, "words")
    rules = default_rules(text, word_array) if rules is None else rules
    measured = with_metrics(docs, text, word_array)
    share = min(1.0, 4.0 * sample_rows / max(docs.count(), 1))
    sample = with_metrics(docs.select(text).sample(share, seed=1).limit(sample_rows), text, word_array)
    sample = sample.filter(~F.col("base_failed")).persist()
    try:
        ordered = order_rules(sample, rules)
    finally:
        sample.unpersist()
    verdict = F.when(F.col("base_failed"), False)
    for rule in ordered:
        verdict = verdict.when(rule.rejects, False)
    return measured.withColumn("kept", verdict.otherwise(True)).drop(word_array)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", *METRICS, "base_failed", "kept")
