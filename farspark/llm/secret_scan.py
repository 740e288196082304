"""Secrets in every version of every document, each distinct text scanned once per rule.

A ledger holds what was found in each blob, a text known by its SHA-256, and by which
version of which rule.  A scan looks only for pairs of blob and rule version that the
ledger lacks, appends them, and joins the findings back to every path that has the blob.
Changing a rule's pattern makes a new version of it and leaves the other rules' entries.

Null texts count as empty and have no findings.  Repeated rows and null ids each get their
row.  Other columns play no part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.session import job_dir


@dataclass(frozen=True)
class Rule:
    """Non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = re.finditer(self.pattern, text, re.ASCII)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (Rule("assign", ASSIGN, 2, 6), Rule("access", "AKIA[A-Z0-9]+", 0, 20), Rule("hex", "[0-9a-f]{24,}", 0, 24))
#: Published formats: PEM private keys, JSON web tokens, prefixed tokens of code hosts and chat services.
MORE_RULES = (Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
              Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
              Rule("prefixed_token", r"(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,})"))
RULES = BASE_RULES + MORE_RULES
LEDGER = "blob string, versions array<string>, findings array<struct<version:string,begin:int,end:int>>"


def update_ledger(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the blobs of ``versions`` (blob, text) for what the ledger at path ``ledger`` lacks; returns the ledger."""
    spark = versions.sparkSession
    by_version = {r.version: r for r in rules}
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    done = known.groupBy("blob").agg(F.flatten(F.collect_set("versions")).alias("done"))
    wanted = F.array(*map(F.lit, by_version))
    texts = versions.groupBy("blob").agg(F.first("text").alias("text"))
    if not known.isEmpty():
        texts = texts.join(done, "blob", "left").withColumn("todo", F.array_except(
            wanted, F.coalesce("done", F.array().cast("array<string>")))).filter(F.size("todo") > 0)
    else:
        texts = texts.withColumn("todo", wanted)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            findings = [[{"version": v, "begin": a, "end": b} for v in todo for a, b in by_version[v].spans(text)]
                        for text, todo in zip(batch["text"], batch["todo"], strict=True)]
            yield pd.DataFrame({"blob": batch["blob"], "versions": batch["todo"], "findings": findings})

    texts.select("blob", "text", "todo").mapInPandas(scan, LEDGER).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def scan_documents(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per path and version: key, blob and findings (kind, begin, end), by place and then in rule order."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = update_ledger(docs.select(F.sha2(body, 256).alias("blob"), body.alias("text")), ledger, rules)
    kinds = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.version, i)])
    names = F.array(*[F.lit(r.kind) for r in rules])
    current = (found.select("blob", F.explode("findings").alias("f")).withColumn("rank", F.try_element_at(kinds, F.col("f.version")))
               .filter("rank is not null").groupBy("blob")
               .agg(F.sort_array(F.collect_set(F.struct("f.begin", "rank", "f.end"))).alias("found")))
    named = F.transform("found", lambda x: F.struct(F.get(names, x["rank"]).alias("kind"), x["begin"].alias("begin"),
                                                    x["end"].alias("end")))
    return (docs.select(F.col(key), F.sha2(body, 256).alias("blob")).join(current, "blob", "left")
            .select(key, "blob", F.coalesce(named, F.array()).alias("findings")))


def listed(findings: Column) -> Column:
    """kind:begin:end, comma-joined."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda x: x["kind"] == kind


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document; ``ledger`` keeps the findings for the next scan."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan_documents(docs, ledger or job_dir(spark, "secret-ledger"))
    base = F.filter("findings", lambda x: x["kind"].isin([r.kind for r in BASE_RULES]))
    counts = [F.size(F.filter("findings", of_kind(r.kind))).cast("long").alias(f"n_{r.kind}")
              for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
