"""Mixing sources to target weights under a token budget.

Documents hang in a tree, such as domain, language, source.  The budget runs down the
tree: at each node it is shared among the children by weight, and what a child cannot
fill, because its documents are too few even when repeated, goes to its siblings first.
Only what a whole subtree cannot fill reaches the branches beside it.  Each leaf then
reads its documents in a seeded order, as many whole epochs as its budget holds and the
prefix of one more.

Null tree values form a branch of their own.  Null and empty texts have no tokens; they
come along with whole epochs and where the prefix passes them.  Repeated rows are separate
documents.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farspark.functions.hashing import uniform
from farspark.llm.running import running_totals
from farspark.llm.text import words
from farspark.operators.common import checked_broadcast
from farspark.session import job_dir

BLOCK_ROWS = 5000
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def weight_of(value: Column, weights: Mapping[str, float] | None) -> Column:
    """The weight given for ``value``, else 1 without weights and the smallest weight with them."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for name, w in weights.items() for x in (name, float(w))])
    return F.coalesce(F.try_element_at(table, value), F.lit(float(min(weights.values()))))


def share_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Add ``budget``: the parent's ``_given`` by ``_weight``, with no child above its ``_room``.

    With children ordered by room per weight, the level at which the open ones stand is the
    largest of (budget - room of the children before) / (weight of the rest).
    """
    by_need = Window.partitionBy(*parent).orderBy(F.col("_room") / F.col("_weight"), "_room", "_weight", "_name")
    filled = F.coalesce(F.sum("_room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("_level").over(Window.partitionBy(*parent))
    return (children.withColumn("_level", (F.col("_given") - filled) / rest)
            .withColumn("budget", F.least(F.col("_room"), F.col("_weight") * F.greatest(level, F.lit(0.0)))))


def leaf_budgets(leaves: DataFrame, tree: list[str], weights: Mapping[str, Mapping[str, float]], share: float,
                 max_epochs: float) -> DataFrame:
    """``leaves`` (tree columns and ``tokens``) with the ``budget`` of each leaf."""
    room = leaves.withColumn("_room", F.col("tokens") * float(max_epochs)).withColumn("_root", F.lit(0))
    nodes = room.groupBy("_root").agg((F.sum("tokens") * float(share)).alias("budget"))
    path = ["_root"]
    for level in tree:
        below = room.groupBy(*path, level).agg(F.sum("_room").alias("_room"))
        below = (below.join(nodes.withColumnRenamed("budget", "_given"), path)
                 .withColumns({"_weight": weight_of(F.col(level), weights.get(level)), "_name": F.col(level)}))
        path = [*path, level]
        nodes = share_out(below, path[:-1]).select(*path, "budget")
    return leaves.join(nodes.drop("_root"), tree)


def mix(docs: DataFrame, tree: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
        share: float = 0.7, max_epochs: float = 4.0, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``copies``, how often the mixture takes each one; rows it leaves out are dropped.

    ``share`` is the budget as a part of all tokens, ``max_epochs`` how often a leaf may be
    read.  ``weights`` gives the weights of the values of each level named in ``tree``.
    """
    columns = [c for c in docs.columns if c.lower() != "copies"]
    levels = [f"_{i}_{name}" for i, name in enumerate(tree)]
    named = dict(zip(levels, (F.coalesce(c.cast("string"), F.lit("")) for c in tree.values()), strict=True))
    counted = docs.withColumns(named | {"_tokens": F.size(words(F.col(text))).cast("long")})
    folder = job_dir(docs.sparkSession, "mixture")
    counted.groupBy(*levels).agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("rows")).write.parquet(folder)
    leaves = docs.sparkSession.read.parquet(folder)
    by_level = {level: weights.get(name, {}) for level, name in zip(levels, tree, strict=True)}
    supply = F.greatest(F.col("tokens"), F.lit(1))
    plan = leaf_budgets(leaves, levels, by_level, share, max_epochs).select(
        *levels, F.floor(F.col("budget") / supply + 1e-9).alias("_epochs"),
        (F.col("budget") - F.floor(F.col("budget") / supply + 1e-9) * supply).alias("_rest"),
        F.ceil(F.col("rows") / BLOCK_ROWS).alias("_blocks"))
    placed = counted.join(checked_broadcast(plan, known_rows=leaves.count()), levels).withColumn("_draw", uniform(f"epoch {seed}", "_epochs", key, text))
    placed = placed.withColumn("_block", F.floor(F.col("_draw") * F.col("_blocks")))
    read = running_totals(placed, levels, ["_block"], [F.col("_draw")], "_tokens", "_before", "_position")
    last = (F.col("_before") + F.col("_tokens") <= F.col("_rest")).cast("long")
    return read.withColumn("copies", F.col("_epochs") + last).filter("copies > 0").select(*columns, "copies")


def document_tree() -> dict[str, Column]:
    """Collection family (the source's name without its number), language and source."""
    return {"domain": F.regexp_extract("source", r"^\D*", 0), "lang": F.col("lang"), "source": F.col("source")}


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mixture of 70 % of the corpus's tokens, at the language weights above, takes each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix(docs, document_tree(), {"lang": LANGUAGE_WEIGHTS}).select("doc_id", "lang", "source", "copies")
