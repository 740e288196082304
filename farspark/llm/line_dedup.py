"""Removal of passages that an earlier document has too, line by line.

Lines are known by their hash, without outer white space.  Neighbouring lines that just
reach ten words form a run.  A run that two or more documents share leads each later one to
the first document that holds it, rare runs and common ones alike, so every shared passage
is covered by such pairs, and their number never exceeds the number of shared runs.  Each
pair is aligned by patience diff: lines that occur once on either side are matched in
order, matches grow in both directions, and the gaps between them are aligned in the same
way.  Blocks of ten words or more that the alignment leaves, because they stand repeatedly
or in another order, are looked up in the whole earlier document.  All these blocks are
deleted from the later document.  The first holder of a line keeps it, so no line vanishes
from the corpus.

Documents are ordered by id, null first, then by content.  Null texts stay null; a
text of which all is deleted becomes empty.  Repeated rows count as one document and share
its result.  Other columns pass through.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.llm.text import let, words
from farspark.session import job_dir

#: White space that may surround a line.
SPACES = " \t\r\v\f"
LEAST_WORDS = 10
RESULTS = ("n_lines", "n_deleted", "copied_from")


def unique_matches(a: Sequence, b: Sequence, a_from: int, a_to: int, b_from: int, b_to: int) -> list[tuple[int, int]]:
    """The longest rising series of places of lines that occur once in either stretch."""
    once_a, once_b = Counter(a[a_from:a_to]), Counter(b[b_from:b_to])
    place = {b[j]: j for j in range(b_from, b_to) if once_b[b[j]] == 1}
    pairs = [(i, place[a[i]]) for i in range(a_from, a_to) if once_a[a[i]] == 1 and a[i] in place]
    ends: list[int] = []
    last: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(ends, j)
        back.append(last[pile - 1] if pile else -1)
        ends[pile:pile + 1], last[pile:pile + 1] = [j], [k]
    series, k = [], last[-1] if last else -1
    while k >= 0:
        series.append(pairs[k])
        k = back[k]
    return series[::-1]


def patience_diff(a: Sequence, b: Sequence) -> list[tuple[int, int]]:
    """Pairs of places at which ``a`` and ``b`` are aligned on equal lines, in order."""
    matched, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a_from, a_to, b_from, b_to = todo.pop()
        while a_from < a_to and b_from < b_to and a[a_from] == b[b_from]:
            matched.append((a_from, b_from))
            a_from, b_from = a_from + 1, b_from + 1
        while a_from < a_to and b_from < b_to and a[a_to - 1] == b[b_to - 1]:
            a_to, b_to = a_to - 1, b_to - 1
            matched.append((a_to, b_to))
        if a_from < a_to and b_from < b_to:
            anchors = unique_matches(a, b, a_from, a_to, b_from, b_to)
            for i, j in anchors:
                todo.append((a_from, i, b_from, j))
                a_from, b_from = i, j
            if anchors:
                todo.append((a_from, a_to, b_from, b_to))
    return sorted(matched)


def shortest_runs(weight: Sequence[int], least: int) -> set[tuple[int, int]]:
    """Stretches (from, to) that reach ``least`` words and lose them without their first or without their last line.

    Every line with words that lies in a stretch of ``least`` words or more lies in one of these within it.
    """
    def ending(weight: Sequence[int]) -> Iterator[tuple[int, int]]:
        start = total = 0
        for end, own in enumerate(weight):
            total += own
            while start < end and total - weight[start] >= least:
                total -= weight[start]
                start += 1
            if own and total >= least:
                yield start, end + 1

    n = len(weight)
    return {*ending(weight), *((n - b, n - a) for a, b in ending(weight[::-1]))}


def common_blocks(later: Sequence, earlier: Sequence, weight: Sequence[int], least: int) -> list[int]:
    """Places in ``later`` of all blocks with ``least`` words or more that ``earlier`` has too.

    An alignment keeps the order and takes each line once.  Blocks that stand repeatedly or
    in another order are found among what it leaves, by their shortest runs.
    """
    found, block, after = set(), [], None
    for i, j in [*patience_diff(later, earlier), (-1, -1)]:
        if (i, j) != after:
            if sum(weight[k] for k in block) >= least:
                found.update(block)
            block = []
        block.append(i)
        after = (i + 1, j + 1)
    left = [(a, b) for a, b in shortest_runs(weight, least) if not found.issuperset(range(a, b))]
    if left:
        known = dict(zip(later, weight, strict=True))
        held = {tuple(earlier[a:b]) for a, b in shortest_runs([known.get(x, least) for x in earlier], least)}
        found.update(k for a, b in left if tuple(later[a:b]) in held for k in range(a, b))
    return sorted(found)


def run_hashes(lines: str, weights: str, least: int) -> Column:
    """Distinct hashes of the shortest runs of ``least`` words in an array of line hashes."""
    def places(weights: pd.Series) -> pd.Series:
        return weights.map(lambda w: [[a + 1, b - a] for a, b in shortest_runs(w.tolist(), least)])

    found = F.pandas_udf(places, "array<array<int>>")(weights)
    return F.array_distinct(F.transform(found, lambda x: F.xxhash64(F.slice(lines, x[0], x[1]))))


def _align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        blocks = [common_blocks(x.tolist(), y.tolist(), w.tolist(), int(n)) for x, y, w, n in
                  zip(batch["later_lines"], batch["earlier_lines"], batch["weights"], batch["least"], strict=True)]
        found = pd.DataFrame({"doc": batch["doc"], "source": batch["source"], "places": blocks})
        yield found[found["places"].map(len) > 0]


def delete_copied_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without passages of earlier documents; adds n_lines, n_deleted and copied_from (ids)."""
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "line-dedup")
    docs = docs.drop(*RESULTS)
    row = F.xxhash64(F.lit("document"), key, text)
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    docs.select(row.alias("doc"), F.col(key).alias("key"), F.transform(lines, lambda x: F.xxhash64(F.trim(x, F.lit(SPACES)))).alias("lines"),
                F.transform(lines, lambda x: F.size(words(x))).alias("weights")).write.parquet(f"{folder}/lines")
    rows = spark.read.parquet(f"{folder}/lines")

    rows.select("doc", "key", F.explode(run_hashes("lines", "weights", least)).alias("run")).write.parquet(f"{folder}/runs")
    held = spark.read.parquet(f"{folder}/runs")
    place = F.struct("key", "doc")
    first = (held.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter("first.doc <> last.doc").select("run", F.col("first.doc").alias("earlier")))
    pairs = held.select("doc", "run").join(first, "run").filter("doc <> earlier").select("doc", "earlier").distinct()
    later = rows.dropDuplicates(["doc"]).select("doc", F.col("lines").alias("later_lines"), "weights")
    earlier = rows.dropDuplicates(["doc"]).select(F.col("doc").alias("earlier"), F.col("key").alias("source"),
                                                  F.col("lines").alias("earlier_lines"))
    kind = docs.select(key).schema[0].dataType.simpleString()
    blocks = (pairs.join(later, "doc").join(earlier, "earlier").withColumn("least", F.lit(least)).drop("earlier")
              .mapInPandas(_align, f"doc long, source {kind}, places array<int>"))
    blocks.write.parquet(f"{folder}/blocks")
    deleted = (spark.read.parquet(f"{folder}/blocks").groupBy("doc")
               .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("_places"),
                    F.sort_array(F.collect_set("source")).alias("copied_from")).withColumnRenamed("doc", "_doc"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_places")
    left = let(lines, lambda x: F.array_join(F.transform(kept, lambda i: F.get(x, i)), "\n"))
    return (docs.withColumn("_doc", row).join(deleted, "_doc", "left").withColumns({
        "n_lines": F.size(lines).cast("long"), "n_deleted": F.coalesce(F.size("_places"), F.lit(0)).cast("long"),
        text: F.when(F.col("_places").isNull(), F.col(text)).otherwise(left)})
        .select(*docs.columns, *RESULTS))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return delete_copied_blocks(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
