"""Benchmark passages in training texts, found with a positional inverted index.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased.  A
window is ``size`` consecutive words of a benchmark item; an item with fewer words is one
window.  The search runs in these steps:

1. Store the index: the place of every training word that any test item has.
2. For each window, take its two rarest terms by their number of postings; for near
   matches, also the three rarest of the item.
3. Move their postings back by the term's place in the item.  Both terms of a window that
   occurs agree on where the item would begin; this intersection leaves few alignments.
4. Compare the whole item with the index along each alignment.  Every run of matching
   words that is as long as a window is an exact match.

Texts are told apart by id and content, so repeated rows share one result and rows with a
null id work.  Null and empty texts have no words and no matches.  An empty benchmark or
corpus gives no matches.  Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farspark.llm.text import ascii_lower
from farspark.session import job_dir

WINDOW = 10
NEAR_WORDS = 8
NEAR_TERMS = 3


def terms(text: Column) -> Column:
    """Lower-cased words without ASCII punctuation."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def text_key(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def test_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """One row per item and word: item, item_id, n (words of the item), at, term."""
    split = items.select(text_key(key, text).alias("item"), F.col(key).cast("string").alias("item_id"),
                         terms(F.col(text)).alias("w")).distinct()
    return split.select("item", F.coalesce("item_id", F.lit("null")).alias("item_id"), F.size("w").alias("n"),
                        F.posexplode("w").alias("at", "word")).withColumn("term", F.xxhash64("word"))


def build_index(docs: DataFrame, tests: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the postings (doc, term, pos) of all test terms in ``docs`` to ``path``."""
    postings = docs.select(text_key(key, text).alias("doc"), F.posexplode(terms(F.col(text))).alias("pos", "word"))
    vocabulary = tests.select("word", "term").distinct()
    postings.join(vocabulary, "word").select("doc", "term", "pos").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def rarest_terms(index: DataFrame, tests: DataFrame, size: int, how_many: int = 2, least: int = NEAR_TERMS) -> DataFrame:
    """Places in each item that hold one of the rarest terms of some window (``exact``) or of the item.

    For the item, those are the ``least`` rarest terms that the texts have, since a changed
    copy can lack any other.
    """
    found = index.groupBy("term").agg(F.count("*").alias("postings"))
    starts = F.explode(F.sequence(F.greatest(F.col("at") - size + 1, F.lit(0)),
                                  F.least(F.col("at"), F.greatest(F.col("n") - size, F.lit(0)))))
    in_item = F.dense_rank().over(Window.partitionBy("item").orderBy(F.col("postings").asc_nulls_last(), "term"))
    in_window = F.row_number().over(Window.partitionBy("item", "window").orderBy(F.coalesce("postings", F.lit(0)), "at"))
    return (tests.join(found, "term", "left").withColumn("in_item", in_item)
            .withColumn("window", starts).withColumn("exact", in_window <= how_many)
            .filter(F.col("exact") | (F.col("in_item") <= least))
            .groupBy("item", "item_id", "n", "at", "term").agg(F.max("exact").alias("exact")))


def exact_matches(index: DataFrame, tests: DataFrame, anchors: DataFrame, size: int = WINDOW) -> DataFrame:
    """Runs of words (doc, item_id, start, length) that cover one or more whole windows."""
    aligned = (index.join(anchors.filter("exact"), "term").withColumn("shift", F.col("pos") - F.col("at"))
               .groupBy("doc", "item", "shift", "n").agg(F.count("*").alias("agree"))
               .filter(F.col("agree") >= F.least(F.col("n"), F.lit(2))))
    expected = (aligned.select("doc", "item", "shift").join(tests, "item")
                .withColumn("pos", F.col("shift") + F.col("at")))
    same = expected.join(index, ["doc", "pos", "term"]).select("doc", "item", "item_id", "shift", "n", "at").distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("doc", "item", "shift").orderBy("at"))
    return (same.withColumn("run", run).groupBy("doc", "item", "item_id", "shift", "n", "run")
            .agg(F.min("at").alias("first"), F.count("*").alias("length"))
            .filter(F.col("length") >= F.least(F.col("n"), F.lit(size)))
            .select("doc", "item_id", (F.col("shift") + F.col("first")).alias("start"), "length"))


def near_matches(index: DataFrame, anchors: DataFrame, slack: int = NEAR_WORDS, least: int = NEAR_TERMS) -> DataFrame:
    """Pairs (doc, item_id) where ``least`` rare terms of an item lie in place give or take ``slack`` words.

    An item of fewer words needs all of them.  A word of the text stands for one word of the item only.
    Alignments are grouped in two overlapping grids of width 2 * ``slack``, so terms whose
    alignments differ by up to ``slack`` always share a cell.
    """
    shift = F.col("pos") - F.col("at")
    cells = F.array(F.floor(shift / (2 * slack)) * 2, F.floor((shift + slack) / (2 * slack)) * 2 + 1)
    return (index.join(anchors, "term")
            .select("doc", "item", "item_id", "n", "at", "pos", F.explode(cells).alias("cell"))
            .groupBy("doc", "item", "item_id", "n", "cell")
            .agg(F.least(F.count_distinct("at"), F.count_distinct("pos")).alias("terms"))
            .filter(F.col("terms") >= F.least(F.col("n"), F.lit(least))).select("doc", "item_id").distinct())


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", size: int = WINDOW) -> DataFrame:
    """One row per text with an exact or a near match.

    Columns: doc (see ``text_key``), n_hit (words inside matches), item_ids (sorted, of
    exact matches) and n_near (items with a near match).
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "postings")
    test_terms(items, item_key, item_text).write.parquet(f"{folder}/tests")
    tests = spark.read.parquet(f"{folder}/tests")
    index = build_index(docs, tests, f"{folder}/index", key, text)
    rarest_terms(index, tests, size).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    exact_matches(index, tests, anchors, size).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")
    covered = (matches.select("doc", F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos")).distinct()
               .groupBy("doc").agg(F.count("*").alias("n_hit")))
    named = matches.groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    near = near_matches(index, anchors).groupBy("doc").agg(F.count("*").alias("n_near"))
    return covered.join(named, "doc").join(near, "doc", "full")


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without an exact match."""
    hit = contamination(docs, items).filter(F.col("n_hit") > 0).select(F.col("doc").alias("_hit_doc"))
    return docs.join(hit, text_key("doc_id", "text") == F.col("_hit_doc"), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (docs.select("doc_id", F.size(terms(F.col("text"))).cast("long").alias("n_words"),
                        text_key("doc_id", "text").alias("doc"))
            .join(contamination(docs, items), "doc", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
                    F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near_items")))
