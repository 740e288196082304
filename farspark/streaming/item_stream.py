"""Reading the item delivery log as a stream.

Two stream shapes are offered, both run with a checkpoint so that a stopped or failed
job resumes where it left off without counting a line twice:

* :func:`land_items` lands every line once: items are written to an item table and other
  lines to a quarantine table, one folder per micro-batch.
* :func:`run_prefix` does the same for the first n items of each stream.  A line beyond the
  n-th item so far is dropped on arrival.  A late, earlier line moves that end forward,
  and the lines behind it no longer count.  At the end, exactly the first n items of
  every stream count, whatever the arrival order.

What was seen is kept as bitmaps of offsets, which drop redeliveries across batches and
restarts.  A micro-batch writes its own new lines and bitmaps and rewrites nothing of
earlier ones; when it is replayed, it reads only what came before it and rewrites its own
folders, so the output is exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farspark.functions.parsing import parse_item
from farspark.operators import bitmaps
from farspark.sources.items import item_lines

EVENT_SCHEMA = "stream_id int, offset bigint, batch_id bigint, received_at timestamp, payload string"
ITEM_SCHEMA = "stream_id int, offset bigint, item bigint"
BAD_SCHEMA = "stream_id int, offset bigint, payload string"
PREFIX_SCHEMA = "stream_id int, n_items bigint, stop bigint"

#: Micro-batches after which the bitmaps of all earlier ones are merged into one table.
MERGE_EVERY = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def event_stream(spark: SparkSession, path: str, name: str = "item_events",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the delivery log ``name`` stored below ``path``.

    The log may be a folder of Parquet files or a single Parquet file in ``path``.
    """
    target = f"{path.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    p, fs = _fs(spark, target)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(target)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)


def _parsed(batch: DataFrame) -> DataFrame:
    return batch.select("stream_id", "offset", "payload").withColumn("item", parse_item(F.col("payload")))


def _epochs(spark: SparkSession, root: str) -> list[int]:
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("epoch="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_epochs(spark: SparkSession, root: str, schema: str, before: int | None = None, after: int = -1) -> DataFrame:
    """The rows of all micro-batches below ``root``, or of those between two numbers."""
    paths = [f"{root}/epoch={e}" for e in _epochs(spark, root) if e > after and (before is None or e < before)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _seen(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Bitmaps of all offsets landed before a micro-batch: the last merged table and what follows it."""
    whole = [e for e in _epochs(spark, f"{out_dir}/seen-merged") if before is None or e < before]
    last = whole[-1] if whole else -1
    recent = read_epochs(spark, f"{out_dir}/seen", bitmaps.SCHEMA, before, last)
    if whole:
        recent = recent.unionByName(spark.read.schema(bitmaps.SCHEMA).parquet(f"{out_dir}/seen-merged/epoch={last}"))
    return bitmaps.merged(recent)


def _land(lines: DataFrame, epoch: int, out_dir: str) -> None:
    """Write the parsed ``lines`` that no earlier micro-batch landed, and mark their offsets."""
    spark = lines.sparkSession
    new = bitmaps.unseen(lines, _seen(spark, out_dir, epoch)).persist()
    (new.filter(F.col("item").isNotNull()).select("stream_id", "offset", "item")
     .write.mode("overwrite").parquet(f"{out_dir}/items/epoch={epoch}"))
    (new.filter(F.col("item").isNull()).select("stream_id", "offset", "payload")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine/epoch={epoch}"))
    bitmaps.offset_bitmaps(new).write.mode("overwrite").parquet(f"{out_dir}/seen/epoch={epoch}")
    new.unpersist()
    if epoch % MERGE_EVERY == MERGE_EVERY - 1:
        _seen(spark, out_dir, epoch + 1).write.mode("overwrite").parquet(f"{out_dir}/seen-merged/epoch={epoch}")


def _run(events: DataFrame, write: Callable[[DataFrame, int], None], out_dir: str) -> None:
    """Hand all that has arrived to ``write``, continuing from the checkpoint in ``out_dir``."""
    query = (events.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def land_items(spark: SparkSession, events: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land every line of the stream once; return the item table and the quarantine table."""
    _run(events, lambda batch, epoch: _land(_parsed(batch), epoch, out_dir), out_dir)
    return (read_epochs(spark, f"{out_dir}/items", ITEM_SCHEMA),
            read_epochs(spark, f"{out_dir}/quarantine", BAD_SCHEMA))


@dataclass
class PrefixChange:
    """What one micro-batch did to the first n items of each stream.

    ``entered``  its lines that count: stream_id, offset, item
    ``left``     lines of earlier micro-batches that counted until now
    ``earlier``  all lines of earlier micro-batches, also those that no longer count
    ``ends``     one row per stream: n_items, and stop, the offset of its n-th item if it has one
    """
    entered: DataFrame
    left: DataFrame
    earlier: DataFrame
    ends: DataFrame


def counting(lines: DataFrame, ends: DataFrame) -> DataFrame:
    """The lines that are not behind their stream's n-th item."""
    return (lines.join(ends.select("stream_id", F.col("stop").alias("_stop")), "stream_id", "left")
            .filter(F.col("_stop").isNull() | (F.col("offset") <= F.col("_stop"))).drop("_stop"))


def _left(earlier: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Lines between the new and the old end of their stream.

    Ends rarely move back over stored lines, so the smallest new end is given to the scan,
    which then skips the files of earlier offsets.
    """
    moved = (new.filter("stop is not null").select("stream_id", F.col("stop").alias("_new"))
             .join(old.select("stream_id", F.col("stop").alias("_old")), "stream_id", "left")
             .filter(F.col("_old").isNull() | (F.col("_new") < F.col("_old"))))
    least = moved.agg(F.min("_new")).first()[0]
    if least is None:
        return earlier.limit(0)
    return (earlier.filter(F.col("offset") > least).join(moved, "stream_id")
            .filter((F.col("offset") > F.col("_new")) & (F.col("_old").isNull() | (F.col("offset") <= F.col("_old"))))
            .drop("_new", "_old"))


def run_prefix(spark: SparkSession, events: DataFrame, n: int, out_dir: str,
               on_epoch: Callable[[DataFrame, int, PrefixChange], None] | None = None) -> DataFrame:
    """Read the stream keeping the first ``n`` items of each stream; return them positioned.

    ``on_epoch(prefix_so_far, epoch, change)`` is called after each micro-batch, for summaries
    and reports that follow the stream as it is read.  The prefix is read only if it is used.
    """
    if n < 1:
        raise ValueError("n must be at least 1")

    def prefix(before: int | None = None) -> DataFrame:
        items = read_epochs(spark, f"{out_dir}/items", ITEM_SCHEMA, before)
        return (bitmaps.with_positions(items, _seen(spark, out_dir, before)).filter(F.col("seq") <= F.lit(n))
                .select("stream_id", "offset", "seq", "item"))

    def write(batch: DataFrame, epoch: int) -> None:
        old = previous_epoch(spark, f"{out_dir}/ends", epoch, PREFIX_SCHEMA)
        if old is None:
            old = spark.createDataFrame([], PREFIX_SCHEMA)
        lines = _parsed(batch)
        _land(lines.filter(F.col("item").isNull()).unionByName(counting(lines.filter(F.col("item").isNotNull()), old)),
              epoch, out_dir)
        (bitmaps.prefix_ends(_seen(spark, out_dir, epoch + 1), n)
         .write.mode("overwrite").parquet(f"{out_dir}/ends/epoch={epoch}"))
        if on_epoch is not None:
            new = spark.read.schema(PREFIX_SCHEMA).parquet(f"{out_dir}/ends/epoch={epoch}")
            earlier = read_epochs(spark, f"{out_dir}/items", ITEM_SCHEMA, epoch)
            own = spark.read.schema(ITEM_SCHEMA).parquet(f"{out_dir}/items/epoch={epoch}")
            on_epoch(prefix(epoch + 1), epoch, PrefixChange(counting(own, new), _left(earlier, old, new), earlier, new))

    _run(events, write, out_dir)
    return prefix()


def landed_positions(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Add ``seq`` to some of the lines that a job in ``out_dir`` landed, without reading the others."""
    return bitmaps.with_positions(lines, _seen(spark, out_dir))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Item lines read live from a TCP socket, one ``value`` per line.

    Spark's socket source keeps no replayable log, so a failed job cannot resume from
    it; land the lines with :func:`land_lines` and read the landed log instead.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .option("numPartitions", "1").load())


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Item lines from text files arriving in a folder, one ``value`` per line."""
    return spark.readStream.format("text").load(path)


def land_lines(spark: SparkSession, lines: DataFrame, out_dir: str, n: int | None = None,
               stream_id: int = 1, poll_seconds: float = 0.5) -> str:
    """Turn a stream of bare lines into a delivery log with offsets; return the log folder.

    Lines carry no position, so each micro-batch gets offsets after the lines landed
    before it, in arrival order (the source is read as one partition).  The log is
    written per micro-batch, with the running total beside it, so a replayed batch
    rewrites the same offsets.  With ``n`` given, the query stops once n well-formed items
    are in, counting those landed before a restart.
    """
    log_dir = f"{out_dir}/events"
    totals = f"{out_dir}/totals"
    done_before = _epochs(spark, totals)
    landed = {"items": spark.read.parquet(f"{totals}/epoch={done_before[-1]}").first()["items"] if done_before else 0}

    def write(batch: DataFrame, epoch: int) -> None:
        done = [e for e in _epochs(spark, totals) if e < epoch]
        before, items = 0, 0
        if done:
            before, items = spark.read.parquet(f"{totals}/epoch={done[-1]}").select("total", "items").first()
        # Arrival order is partition order, then row order: number the rows by the sizes
        # of the partitions before them (one small row per partition), not in one task.
        tagged = batch.select(F.col("value").alias("payload"),
                              F.spark_partition_id().alias("_part"),
                              F.monotonically_increasing_id().alias("_mid"))
        sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
        sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        pos = F.col("_before") + (F.col("_mid") - F.col("_first"))
        rows = (tagged.join(F.broadcast(sizes.select("_part", "_first", "_before")), "_part")
                .select(F.lit(stream_id).cast("int").alias("stream_id"),
                        (F.lit(before) + pos).cast("bigint").alias("offset"),
                        F.lit(epoch).cast("bigint").alias("batch_id"),
                        F.current_timestamp().alias("received_at"), "payload"))
        rows.write.mode("overwrite").parquet(f"{log_dir}/epoch={epoch}")
        written = spark.read.parquet(f"{log_dir}/epoch={epoch}")
        total, items = before + written.count(), items + item_lines(written).count()
        spark.createDataFrame([(total, items)], "total bigint, items bigint").write.mode("overwrite").parquet(f"{totals}/epoch={epoch}")
        landed["items"] = items

    query = (lines.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/checkpoint").start())
    if n is None:
        query.processAllAvailable()
    else:
        while query.isActive and landed["items"] < n:
            query.awaitTermination(poll_seconds)
            if query.exception() is not None:
                break
        if query.isActive and landed["items"] < n:
            query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return log_dir


def latest_epoch(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table written by the last completed micro-batch below ``root`` (empty if none)."""
    done = _epochs(spark, root)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/epoch={done[-1]}")


def previous_epoch(spark: SparkSession, root: str, epoch: int, schema: str) -> DataFrame | None:
    done = [e for e in _epochs(spark, root) if e < epoch]
    return spark.read.schema(schema).parquet(f"{root}/epoch={done[-1]}") if done else None
