"""Near-duplicate documents by HyperMinHash.

A text is the set of its distinct five-word sequences.  Each of 128 buckets keeps the
smallest value that its own hash gives to any member, packed into 16 bits: the count of
leading zeros and ten bits of what follows.  (Every bucket sees the whole set, so short
texts leave none empty.)  Four neighbouring buckets make a band; sets with an equal band
are candidates.  The share of equal buckets, corrected for chance collisions of the short
registers, estimates the similarity, and pairs that may reach the threshold are confirmed
on their full sets.  At a similarity of 0.75, bands miss a pair once in about 200,000.

Groups of copies may hold a large part of all documents, so pairs within a group are
never listed.  Equal sets count as one.  The hub of a band is the set that meets the most
others over all its bands, which is the text that a group's copies were made from, or one
close to it.  Each set is first compared with the hub that it shares most bands with.
That joins almost all of a group.  Sets that are still apart but share a band are compared
afterwards, all of them, in blocks of bounded size: a task looks its sets up in an index of
the others and reports links only, so no table of pairs arises.

Null and empty texts have an empty set and stay alone.  Repeated rows are copies of one
another; a null id never names a group that has another id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from farspark.llm.shingles import chunks, sets_of_texts, shingle_sets
from farspark.operators.components import connected_components
from farspark.session import job_dir

BUCKETS = 128
BAND = 4
FRACTION_BITS = 10
PERCENT = 75
#: Below the threshold by 4.5 standard deviations of the estimate, sqrt(0.75 * 0.25 / 128).
LEAST_ESTIMATE = 0.58
#: Word sequences on either side of a block of comparisons.
BLOCK = 500_000


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of packed registers for each non-empty set."""
    members = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    rng = np.random.default_rng(11)
    low = np.empty((BUCKETS, len(sets)), np.uint64)
    for row in low:
        flip, factor = rng.integers(0, 2**63, 2, dtype=np.uint64)
        np.minimum.reduceat((members ^ flip) * (factor * np.uint64(2) + np.uint64(1)), starts, out=row)
    fraction, exponent = np.frexp(np.maximum(low >> np.uint64(11), np.uint64(1)).astype(np.float64))
    follow = ((fraction * 2 - 1) * 2**FRACTION_BITS).astype(np.uint16)
    return ((53 - exponent).astype(np.uint16) << FRACTION_BITS | follow).T.copy()


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in chunks(batch["text"]):
            sets = shingle_sets(texts)
            part = batch.iloc[first:first + len(texts)].drop(columns="text")
            full = [i for i, s in enumerate(sets) if len(s)]
            packed = iter(registers([sets[i] for i in full]) if full else [])
            yield part.assign(
                n_shingles=[len(s) for s in sets],
                set_id=pd.array([int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                                 if len(s) else None for s in sets], "Int64"),
                registers=[next(packed).tobytes() if len(s) else None for s in sets])


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keeps the pairs whose full sets reach the threshold."""
    for batch in batches:
        for first, left in chunks(batch["text_a"]):
            part = batch.iloc[first:first + len(left)]
            right = [t.encode("utf-8", "surrogatepass") for t in part["text_b"]]
            both = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                    for a, b in zip(shingle_sets(left), shingle_sets(right), strict=True)]
            yield part.loc[[100 * same >= PERCENT * (total - same) for same, total in both], ["a", "b"]]


def estimated_similarity(left: np.ndarray, right: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, less what equals by chance.

    Smallest values of sets of n and m members that differ still share a register with
    probability 0.7213 * n * m / (n + m)**2 / 2**FRACTION_BITS.
    """
    chance = 0.7213 * n * m / (n + m) ** 2 / 2**FRACTION_BITS
    return ((left == right).mean(axis=1) - chance) / (1 - chance)


def _unpacked(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint16).reshape(-1, BUCKETS)


@F.pandas_udf(DoubleType())
def estimate(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    return pd.Series(estimated_similarity(_unpacked(a), _unpacked(b), n_a.to_numpy(np.float64), n_b.to_numpy(np.float64)))


class _Index:
    """Finds how many members each of many sets shares with a given one."""

    def __init__(self, sets: list[np.ndarray]):
        members, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(members, kind="stable")
        self.members, self.owners, self.size = members[order], owners[order], len(sets)

    def shared(self, asked: np.ndarray) -> np.ndarray:
        first, last = (np.searchsorted(self.members, asked, side) for side in ("left", "right"))
        found = last - first
        at = np.arange(found.sum()) + np.repeat(first - np.cumsum(found) + found, found)
        return np.bincount(self.owners[at], minlength=self.size)


def _links_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links from the sets that ask to the others; one to each component suffices."""
    asking, others = block[block["asks"]], block[~block["asks"]]
    links = []
    if len(asking) and len(others):
        registers, size = _unpacked(others["registers"]), others["n_shingles"].to_numpy(np.float64)
        ids, component = others["set_id"].to_numpy(), others["component"].to_numpy()
        place = np.arange(BUCKETS // BAND, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        bands = _Index(list(registers.view(np.uint64) ^ place))
        members = _Index(sets_of_texts(others["text"]))
        for x in asking.itertuples():
            own = np.frombuffer(x.registers, np.uint16)
            near = np.flatnonzero((bands.shared(own.view(np.uint64) ^ place) > 0) & (component != x.component)
                                  & (np.minimum(size, x.n_shingles) * 100 >= np.maximum(size, x.n_shingles) * PERCENT))
            near = near[estimated_similarity(registers[near], own, size[near], float(x.n_shingles)) >= LEAST_ESTIMATE]
            if len(near):
                same = members.shared(sets_of_texts([x.text])[0])[near]
                near = near[100 * same >= PERCENT * (size[near] + x.n_shingles - same)]
                links += [(x.set_id, ids[near[i]]) for i in np.unique(component[near], return_index=True)[1]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def text_of_sets(wanted: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``sets`` that ``wanted`` (set_id) names, each with one text that has it."""
    return sets.join(wanted, "set_id").join(texts, "row").dropDuplicates(["set_id"])


def links_between_groups(apart: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between sets of different components that share a band.

    ``apart`` has (main, set_id, component): sets in bands with more than one component, and
    the largest component there.  Sets outside the main component ask all that meet it.  Few
    sets share a block with those of other components; many are cut into parts on either
    side, and each part meets each.
    """
    spark, stored = apart.sparkSession, job_dir(apart.sparkSession, "block-sizes")
    asks = F.col("component") != F.col("main")
    placed = apart.join(sets.select("set_id", "n_shingles"), "set_id")
    placed.groupBy("main").agg(F.sum("n_shingles").alias("whole"), F.sum(F.when(asks, F.col("n_shingles"))).alias("asking")
                               ).write.parquet(stored)
    sizes = spark.read.parquet(stored)
    small = F.col("whole") <= BLOCK
    blocks = (sizes.filter(small).agg(F.sum("whole")).first()[0] or 0) // BLOCK + 1
    sizes = sizes.select("main", F.when(small, F.pmod(F.xxhash64("main"), F.lit(blocks))).otherwise(F.col("main")).alias("block"),
                         F.ceil(F.col("whole") / BLOCK).alias("parts"), F.ceil(F.col("asking") / BLOCK).alias("asking_parts"))
    full = apart.join(sizes, "main").join(text_of_sets(apart.select("set_id").distinct(), sets, texts), "set_id")

    def side(rows: DataFrame, asking: bool) -> DataFrame:
        own, other = ("asking_parts", "parts") if asking else ("parts", "asking_parts")
        return (rows.withColumn(f"{own}_at", F.pmod(F.xxhash64("set_id"), own))
                .withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("block", "parts_at", "asking_parts_at", F.lit(asking).alias("asks"),
                        "set_id", "component", "n_shingles", "registers", "text"))

    return (side(full.filter(asks), True).unionByName(side(full, False))
            .groupBy("block", "parts_at", "asking_parts_at").applyInPandas(_links_in_block, "a long, b long"))


def confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``pairs`` that are similar, by estimate and then by full sets."""
    def side(x: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(x), F.col("registers").alias(f"r_{x}"), F.col("n_shingles").alias(f"n_{x}"))

    def text(x: str) -> DataFrame:
        return wanted.select(F.col("set_id").alias(x), F.col("text").alias(f"text_{x}"))

    likely = (pairs.join(side("a"), "a").join(side("b"), "b")
              .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * PERCENT)
              .filter(estimate("r_a", "r_b", "n_a", "n_b") >= LEAST_ESTIMATE).select("a", "b"))
    path = job_dir(pairs.sparkSession, "likely-pairs")
    likely.write.parquet(path)
    likely = pairs.sparkSession.read.parquet(path)
    wanted = likely.select(F.col("a").alias("set_id")).union(likely.select("b")).distinct()
    wanted = text_of_sets(wanted, sets.select("set_id", "row"), texts)
    return likely.join(text("a"), "a").join(text("b"), "b").mapInPandas(_similar, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, key, n_shingles, component_id, kept) for each row of ``docs``.

    ``row`` is ``xxhash64(key, text)``.  ``component_id`` is the smallest key that links of
    similar documents reach; ``kept`` marks the document that has it.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.xxhash64(key, text).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = stored(texts.mapInPandas(_sketch, f"row long, key {kind}, n_shingles long, set_id long, registers binary"), "rows")
    sets = stored(rows.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min_by(F.struct("row", "registers", "n_shingles"), "row").alias("s")).select("set_id", "s.*"), "sets")

    band = F.expr(f"transform(sequence(0, {BUCKETS // BAND - 1}), "
                  f"i -> xxhash64(i, substring(registers, i * {2 * BAND} + 1, {2 * BAND})))")
    entries = sets.select("set_id", F.explode(band).alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(entries.join(shared, "band"), "shared-bands")
    company = shared.groupBy("set_id").agg(F.struct(F.sum("n"), "set_id").alias("company"))
    hubs = shared.join(company, "set_id").groupBy("band").agg(F.max_by("set_id", "company").alias("hub"))
    entries = stored(shared.drop("n").join(hubs, "band"), "bands")
    nearest = (entries.filter("set_id <> hub").groupBy("set_id", "hub").count()
               .groupBy("set_id").agg(F.max_by("hub", F.struct("count", "hub")).alias("b")).withColumnRenamed("set_id", "a"))
    links = stored(confirmed(nearest, sets, texts.drop("key")), "links-to-hubs")

    group = connected_components(links)
    placed = entries.drop("hub").join(group.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "band", "set_id", F.coalesce("component", "set_id").alias("component"))
    main = (placed.groupBy("band", "component").count().groupBy("band")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .filter("parts > 1").drop("parts"))
    apart = stored(placed.join(main, "band").select("main", "set_id", "component").distinct(), "apart")
    more = stored(links_between_groups(apart, sets, texts.drop("key")), "links-between-groups")

    group = connected_components(links.unionByName(more)).withColumnRenamed("node", "set_id")
    named = rows.drop("registers").join(group, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.filter("component is not null").groupBy("component").agg(F.min("key").alias("component_id"))
    component = F.coalesce("component_id", "key")
    return named.join(smallest, "component", "left").select(
        "row", F.col("key").alias(key), "n_shingles", component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    kept = near_duplicates(docs).filter("kept").select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(kept, "_row").dropDuplicates(["_row"]).drop("_row")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest id."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")
