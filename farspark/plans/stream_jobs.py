"""Jobs over the ``item_events`` delivery log and the ``streams`` catalog.

Frequent-items jobs look at the first ``n`` items of every stream (``n`` is the same for
all streams; a shorter stream contributes all of its items).  Samplers are seeded, so a
run is repeatable; their laws, not their exact rows, are what a user can rely on.

Batch jobs read the log as a table.  The streaming jobs (``read_item_stream``,
``stream_prefix``, ``stream_histogram``, ``reservoir_sample``, ``sticky_sample``,
``running_frequent_items`` and ``frequent_items_report``) read it with Structured
Streaming from a checkpoint and give the same rows.  A job that is given the ``work_dir`` of
an earlier run continues where that one stopped; without it, a run starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.functions import params as P
from farspark.operators import frequent as FQ
from farspark.operators.common import stored
from farspark.operators.spells import hot_spells
from farspark.session import job_dir
from farspark.sources.items import (events_of_first_items, item_events, item_lines, items_by_day, malformed_stream_lines as _malformed,
                                    out_of_order_events as _out_of_order, positioned_items,
                                    redelivered_events as _redelivered, stream_catalog,
                                    stream_ingest_stats as _ingest)
from farspark.sources.tables import read_table
from farspark.streaming import samples
from farspark.streaming.item_stream import (EVENT_SCHEMA, PrefixChange, event_stream, land_items, land_lines, landed_positions,
                                          latest_epoch, previous_epoch, read_epochs, run_prefix, socket_lines)

DEFAULT_N = 5000
DEFAULT_SEED = 42
SWEEP_PHIS = ["0.01", "0.02", "0.05", "0.1", "0.2"]


def _prefix(spark, path, n):
    """The first n items of every stream, written once because several summaries read them."""
    early = events_of_first_items(item_events(spark, path), n)
    return stored(FQ.prefix(positioned_items(item_lines(early)), n), "stream-prefix")


# ---------------------------------------------------------------- log quality

def malformed_stream_lines(spark: SparkSession, path: str) -> DataFrame:
    return _malformed(item_events(spark, path))


def stream_ingest_stats(spark: SparkSession, path: str) -> DataFrame:
    return _ingest(item_events(spark, path))


def redelivered_events(spark: SparkSession, path: str) -> DataFrame:
    return _redelivered(item_events(spark, path))


def out_of_order_events(spark: SparkSession, path: str) -> DataFrame:
    return _out_of_order(item_events(spark, path))


def stream_param_checks(spark: SparkSession, path: str) -> DataFrame:
    """Whether each stream's parameters are usable, with its reservoir size and sticky constant."""
    cat = stream_catalog(spark, path)
    ok = P.stream_ok()
    return cat.select("stream_id", ok.alias("ok"),
                      F.when(ok, P.reservoir_size()).alias("m"),
                      F.when(ok, P.sticky_r()).alias("r"))


# ---------------------------------------------------------------- batch frequent items

def exact_frequent_items(spark: SparkSession, path: str, n: int = DEFAULT_N) -> DataFrame:
    pre = _prefix(spark, path, n)
    return FQ.exact_frequent(FQ.histogram(pre), FQ.stream_lengths(pre), stream_catalog(spark, path))


def reservoir_frequent_items(spark: SparkSession, path: str, n: int = DEFAULT_N,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    pre = _prefix(spark, path, n)
    return FQ.reservoir_frequent(FQ.reservoir_sample(pre, stream_catalog(spark, path), seed))


def sticky_frequent_items(spark: SparkSession, path: str, n: int = DEFAULT_N,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    pre = _prefix(spark, path, n)
    cat = stream_catalog(spark, path)
    return FQ.sticky_frequent(FQ.sticky_sample(pre, cat, n, seed), FQ.stream_lengths(pre), cat)


class _Results:
    """All frequent-items results over one prefix, sharing its tables."""

    def __init__(self, pre: DataFrame, cat: DataFrame, n: int | str, seed: int):
        self.pre, self.cat = pre, cat
        self.hist = FQ.histogram(pre)
        self.lengths = FQ.stream_lengths(pre)
        self.exact = FQ.exact_frequent(self.hist, self.lengths, cat)
        self.reservoir = FQ.reservoir_sample(pre, cat, seed)
        self.reservoir_items = FQ.reservoir_frequent(self.reservoir)
        self.sticky = FQ.sticky_sample(pre, cat, n, seed)
        self.sticky_items = FQ.sticky_frequent(self.sticky, self.lengths, cat)

    def labels(self) -> DataFrame:
        return FQ.label_estimates(self.reservoir_items, self.sticky_items, self.exact)

    def report(self) -> DataFrame:
        exact = self.exact.select("stream_id", F.lit("exact").alias("method"), "item",
                                  F.lit(True).alias("is_true_frequent"))
        return exact.unionByName(self.labels())


def label_estimates(spark: SparkSession, path: str, n: int = DEFAULT_N, seed: int = DEFAULT_SEED) -> DataFrame:
    return _Results(_prefix(spark, path, n), stream_catalog(spark, path), n, seed).labels()


def frequent_items_summary(spark: SparkSession, path: str, n: int = DEFAULT_N, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per usable stream and method: the size of its summary structure and items reported."""
    r = _Results(_prefix(spark, path, n), stream_catalog(spark, path), n, seed)
    usable = FQ.usable_streams(r.cat).select("stream_id", P.reservoir_size().alias("m"))

    def per_stream(df, col):
        return df.groupBy("stream_id").agg(F.count(F.lit(1)).alias(col))

    base = (usable.join(r.lengths, "stream_id")
            .join(per_stream(r.hist, "_hist"), "stream_id", "left")
            .join(per_stream(r.exact, "_exact"), "stream_id", "left")
            .join(per_stream(r.reservoir_items, "_res"), "stream_id", "left")
            .join(per_stream(r.sticky, "_tracked"), "stream_id", "left")
            .join(per_stream(r.sticky_items, "_sticky"), "stream_id", "left"))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    rows = F.array(
        F.struct(F.lit("exact").alias("method"), z("_hist").alias("structure_size"), z("_exact").alias("n_reported")),
        F.struct(F.lit("reservoir").alias("method"), F.least(F.col("m"), F.col("n_items")).cast("bigint")
                 .alias("structure_size"), z("_res").alias("n_reported")),
        F.struct(F.lit("sticky").alias("method"), z("_tracked").alias("structure_size"),
                 z("_sticky").alias("n_reported")))
    return base.select("stream_id", F.inline(rows))


def sampler_accuracy(spark: SparkSession, path: str, n: int = DEFAULT_N, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per usable stream and sampler: true frequent items, reported, hits and false reports."""
    r = _Results(_prefix(spark, path, n), stream_catalog(spark, path), n, seed)
    labels = r.labels()
    usable = FQ.usable_streams(r.cat).select("stream_id").join(r.lengths.select("stream_id"), "stream_id")
    methods = usable.withColumn("method", F.explode(F.array(F.lit("reservoir"), F.lit("sticky"))))
    n_true = r.exact.groupBy("stream_id").agg(F.count(F.lit(1)).alias("n_true"))
    per = labels.groupBy("stream_id", "method").agg(
        F.count(F.lit(1)).alias("n_reported"),
        F.count_if(F.col("is_true_frequent")).alias("n_hits"))
    return (methods.join(n_true, "stream_id", "left").join(per, ["stream_id", "method"], "left")
            .select("stream_id", "method",
                    F.coalesce("n_true", F.lit(0)).cast("bigint").alias("n_true"),
                    F.coalesce("n_reported", F.lit(0)).cast("bigint").alias("n_reported"),
                    F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"),
                    (F.coalesce("n_reported", F.lit(0)) - F.coalesce("n_hits", F.lit(0))).cast("bigint")
                    .alias("n_false")))


def sticky_count_error(spark: SparkSession, path: str, n: int = DEFAULT_N, seed: int = DEFAULT_SEED) -> DataFrame:
    pre = _prefix(spark, path, n)
    sticky = FQ.sticky_sample(pre, stream_catalog(spark, path), n, seed)
    return (sticky.join(FQ.histogram(pre), ["stream_id", "item"])
            .select("stream_id", "item", "est_cnt", "cnt", (F.col("cnt") - F.col("est_cnt")).alias("undercount")))


def frequent_items_sweep(spark: SparkSession, path: str, n: int = DEFAULT_N) -> DataFrame:
    pre = _prefix(spark, path, n)
    return FQ.threshold_sweep(FQ.histogram(pre), FQ.stream_lengths(pre), SWEEP_PHIS)


def item_share_by_stream(spark: SparkSession, path: str, n: int = DEFAULT_N) -> DataFrame:
    return FQ.item_share(FQ.histogram(_prefix(spark, path, n)))


def cross_stream_frequent_items(spark: SparkSession, path: str, n: int = DEFAULT_N) -> DataFrame:
    """Items exactly frequent in at least two streams, with their counts combined."""
    return (exact_frequent_items(spark, path, n).groupBy("item").agg(
        F.count(F.lit(1)).alias("n_streams"), F.sum("cnt").cast("bigint").alias("total_cnt"),
        F.min("stream_id").alias("min_stream_id"))
        .filter(F.col("n_streams") >= 2))


def frequent_items_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Frequent items of each usable stream among the whole log's items of each UTC day.

    A line counts on the day of its earliest delivery, however often it came again.
    """
    counts = items_by_day(item_events(spark, path)).groupBy("stream_id", "day", "item").agg(F.count(F.lit(1)).alias("cnt"))
    days = counts.groupBy("stream_id", "day").agg(F.sum("cnt").alias("n_items"))
    phi = FQ.usable_streams(stream_catalog(spark, path)).select("stream_id", "phi")
    return (counts.join(F.broadcast(phi), "stream_id").join(days, ["stream_id", "day"])
            .filter(F.col("cnt") >= F.col("phi") * F.col("n_items").cast("decimal(20,0)"))
            .select("stream_id", "day", "item", "cnt", "n_items"))


# ---------------------------------------------------------------- streaming jobs

def read_item_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                     work_dir: str | None = None) -> DataFrame:
    """Land the delivery log with Structured Streaming, write the positioned item table and return it."""
    out = work_dir or job_dir(spark, "read_item_stream")
    items, _ = land_items(spark, event_stream(spark, path, max_files_per_trigger=files_per_batch), out)
    return stored(positioned_items(items), "positioned-items")


def hot_item_spells(spark: SparkSession, path: str, files_per_batch: int | None = None,
                    work_dir: str | None = None) -> DataFrame:
    """When items were hot: the stretches of each usable stream in which an item fills at least phi
    of the latest 1000 items.

    The log is landed as by ``read_item_stream``, and continues in ``work_dir``.
    """
    items = read_item_stream(spark, path, files_per_batch, work_dir or job_dir(spark, "hot_item_spells"))
    return hot_spells(items, FQ.usable_streams(stream_catalog(spark, path)))


def _stream_prefix(spark, path, n, name, on_epoch=None, files_per_batch=None, work_dir=None):
    """Run the prefix stream; its result is written once because several summaries read it."""
    pre = run_prefix(spark, event_stream(spark, path, max_files_per_trigger=files_per_batch), n,
                     work_dir or job_dir(spark, name), on_epoch)
    return stored(pre, "stream-prefix")


def stream_prefix(spark: SparkSession, path: str, n: int = DEFAULT_N, files_per_batch: int | None = None,
                  work_dir: str | None = None) -> DataFrame:
    return _stream_prefix(spark, path, n, "stream_prefix", files_per_batch=files_per_batch, work_dir=work_dir).select(
        "stream_id", "seq", "item")


HIST_CHANGES = "stream_id int, item bigint, by bigint"


def stream_histogram(spark: SparkSession, path: str, n: int = DEFAULT_N,
                     files_per_batch: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Exact item counts over each stream's first n items, kept as changes per micro-batch.

    Every micro-batch writes what the lines that entered the prefix, and those that a late,
    earlier line pushed out of it, change in the counts; a restarted job adds to them.
    """
    out = work_dir or job_dir(spark, "stream_histogram")
    root = f"{out}/histogram"

    def write(prefix: DataFrame, epoch: int, change: PrefixChange) -> None:
        lines = change.entered.withColumn("by", F.lit(1)).unionByName(change.left.withColumn("by", F.lit(-1)))
        (lines.groupBy("stream_id", "item").agg(F.sum("by").alias("by")).filter("by <> 0")
         .write.mode("overwrite").parquet(f"{root}/epoch={epoch}"))

    run_prefix(spark, event_stream(spark, path, max_files_per_trigger=files_per_batch), n, out, write)
    return (read_epochs(spark, root, HIST_CHANGES).groupBy("stream_id", "item")
            .agg(F.sum("by").cast("bigint").alias("cnt")).filter("cnt > 0"))


def _sample_job(spark, path, schema, update, n, files_per_batch, out):
    """Follow the stream's first n items with a saved sample that ``update`` changes per micro-batch."""
    root = f"{out}/sample"

    def write(prefix: DataFrame, epoch: int, change: PrefixChange) -> None:
        saved = previous_epoch(spark, root, epoch, schema)
        if saved is None:
            saved = spark.createDataFrame([], schema)
        update(saved, prefix, change).write.mode("overwrite").parquet(f"{root}/epoch={epoch}")

    run_prefix(spark, event_stream(spark, path, max_files_per_trigger=files_per_batch), n, out, write)
    return latest_epoch(spark, root, schema)


def reservoir_sample(spark: SparkSession, path: str, n: int = DEFAULT_N, seed: int = DEFAULT_SEED,
    files_per_batch: int | None = None, work_dir: str | None = None) -> DataFrame:
    """The reservoir of each usable stream, carried from one micro-batch to the next."""
    cat = stream_catalog(spark, path)
    out = work_dir or job_dir(spark, "reservoir_sample")
    saved = _sample_job(spark, path, samples.RESERVOIR_SCHEMA,
                        lambda saved, prefix, change: samples.updated_reservoir(saved, change, prefix, cat, seed),
                        n, files_per_batch, out)
    return landed_positions(spark, samples.reservoir_of(saved, cat), out).select("stream_id", "seq", "item")


def sticky_sample(spark: SparkSession, path: str, n: int = DEFAULT_N, seed: int = DEFAULT_SEED,
    files_per_batch: int | None = None, work_dir: str | None = None) -> DataFrame:
    """The tracked items of each usable stream, carried from one micro-batch to the next."""
    cat = stream_catalog(spark, path)
    saved = _sample_job(spark, path, samples.TRACKED_SCHEMA,
                        lambda saved, prefix, change: samples.updated_tracked(saved, change, cat, n, seed),
                        n, files_per_batch, work_dir or job_dir(spark, "sticky_sample"))
    return saved.select("stream_id", "item", "est_cnt")


def frequent_items_report(spark: SparkSession, path: str, n: int = DEFAULT_N, seed: int = DEFAULT_SEED,
    files_per_batch: int | None = None, work_dir: str | None = None) -> DataFrame:
    """The whole streaming job: exact, reservoir and sticky items over each stream's first n."""
    pre = _stream_prefix(spark, path, n, "frequent_items_report", files_per_batch=files_per_batch, work_dir=work_dir)
    return _Results(pre, stream_catalog(spark, path), n, seed).report()


def running_frequent_items(spark: SparkSession, path: str, n: int = DEFAULT_N,
                           files_per_batch: int | None = None) -> DataFrame:
    """Exact frequent items of every usable stream after each micro-batch, as the stream is read."""
    cat = stream_catalog(spark, path)
    out = job_dir(spark, "running_frequent_items")

    def report(pre: DataFrame, epoch: int, change: PrefixChange) -> None:
        exact = FQ.exact_frequent(FQ.histogram(pre), FQ.stream_lengths(pre), cat)
        (exact.join(FQ.stream_lengths(pre), "stream_id").withColumn("batch", F.lit(epoch).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out}/reports/epoch={epoch}"))

    run_prefix(spark, event_stream(spark, path, max_files_per_trigger=files_per_batch), n, out, report)
    return (spark.read.schema("stream_id int, item bigint, cnt bigint, n_items bigint, batch bigint")
            .parquet(f"{out}/reports").select("batch", "stream_id", "n_items", "item", "cnt"))


def frequent_items_from_lines(spark: SparkSession, lines: DataFrame, catalog: DataFrame, n: int = DEFAULT_N,
                              seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """The frequent-items job over a live stream of bare item lines (a socket or text files).

    Lines are landed with offsets until n have arrived, then read back as a delivery log
    by the same streaming prefix job as the table form; ``catalog`` holds the stream's
    phi, epsilon and delta under stream_id 1.
    """
    out_dir = out_dir or job_dir(spark, "frequent_items_from_lines")
    log = land_lines(spark, lines, f"{out_dir}/landing", n=n)
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(log)
    pre = run_prefix(spark, events, n, f"{out_dir}/prefix")
    return _Results(pre, catalog, n, seed).report()


def frequent_items_from_socket(spark: SparkSession, host: str, port: int, catalog: DataFrame,
                               n: int = DEFAULT_N, seed: int = DEFAULT_SEED) -> DataFrame:
    """The frequent-items job reading item lines live from ``host:port`` until n arrive."""
    return frequent_items_from_lines(spark, socket_lines(spark, host, port), catalog, n, seed)


def frequent_items_of_sessions(spark: SparkSession, path: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The frequent-items job over recorded socket sessions, each with its own run's arguments.

    A session's lines are replayed in the order in which they arrived, up to its first n
    items; a session that closed earlier counts with what it received.  Sessions with n
    below 1 or an unusable phi, epsilon or delta are left out.  One row per session, method
    and reported item, which says whether the item is truly frequent.
    """
    runs = read_table(spark, path, "socket_sessions").filter("n >= 1").select(
        F.col("session_id").alias("stream_id"), "n", "phi", "epsilon", "delta")
    lines = read_table(spark, path, "socket_lines").select(
        F.col("session_id").alias("stream_id"), F.col("line_id").alias("offset"), F.col("text").alias("payload"))
    known = item_lines(lines.join(FQ.usable_streams(runs), "stream_id", "left_semi"))
    pre = (positioned_items(known).join(runs.select("stream_id", "n"), "stream_id")
           .filter(F.col("seq") <= F.col("n")).drop("n"))
    return _Results(stored(pre, "session-items"), runs, "n", seed).report().withColumnRenamed("stream_id", "session_id")
