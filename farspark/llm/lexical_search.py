"""The best documents for each of many queries, by the words that they share.

A term is a run of letters, digits and characters beyond ASCII, with A to Z in lower case.
Rare terms weigh more, further occurrences in a document count less and less, and long
documents count a little less:

    weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m      = 50 + 50 * n * N div L
    score  = sum of weight * (10**9 * tf div (1000 * tf + 20 * m)) over the query's terms

N documents have terms, L in all; a document has n terms and each term tf times; df
documents have the term.  All but the logarithm is in whole numbers.

The documents are searched in shares of bounded size, wherever they lie.  A share has a list
for each term, by falling impact.  The best position algorithm reads the lists of a query side
by side; each document that it meets is looked up in all of them at once.  It keeps, for each
list, the best position: the last one before which everything has been seen.  A document not
yet met can score at most the sum of the impacts there, so the search ends once that lies
strictly below the score in last place, and ties are never cut.

Null texts and texts without terms match nothing.  Equal scores are ordered by key, null
first; repeated rows are results of their own.  Queries with the same id, null included,
are one query with the terms of all.  Empty tables give no results.  Texts of any length
are read whole.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from farspark.llm.shingles import chunks
from farspark.operators.common import stored, top_per_group

#: Postings (a term in a document) that a share may hold before it is searched.
SHARE_POSTINGS = 2_000_000
#: Bytes of query texts that are searched at a time.
QUERY_BYTES = 8 << 20
FIRST_STEP = 64

#: Bytes of UTF-8 texts: letters in lower case, digits and bytes beyond ASCII stay, all others end a term.
LETTERS = bytes(b if b > 127 or chr(b) in string.ascii_lowercase + string.digits else
                b + 32 if chr(b) in string.ascii_uppercase else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def count_terms(docs: DataFrame, numbers: dict[bytes, int], key: str, text: str) -> DataFrame:
    """(key, n, terms, counts) for each document with terms: those that ``numbers`` has, and how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch["text"].to_pylist()):
                found = [terms(t) for t in texts]
                own = [np.array([numbers[w] for w in words if w in numbers], np.int64) for words in found]
                owner = np.repeat(np.arange(len(own)), [len(x) for x in own])
                pairs, counts = np.unique(owner * len(numbers) + np.concatenate(own), return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(own) + 1) * len(numbers)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].slice(first, len(texts)), pa.array([len(words) for words in found], pa.int64()),
                     pa.ListArray.from_arrays(ends, (pairs % max(len(numbers), 1)).astype(np.int32)),
                     pa.ListArray.from_arrays(ends, counts.astype(np.int32))], ["key", "n", "terms", "counts"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(count, f"key {kind}, n long, terms array<int>, counts array<int>").filter("n > 0")


class ImpactLists:
    """For each term, the documents that have it by falling impact, and places by document.

    Postings come as equally long arrays in the order of documents, which are numbered from 0.
    """

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int, vocabulary: int):
        self.size, self.edges = size, np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=vocabulary))])
        falling, listed = np.lexsort((-impacts, terms)), np.argsort(terms, kind="stable")
        self.documents, self.impacts, self.holders = documents[falling], impacts[falling], documents[listed]
        place = np.empty(len(terms), np.int64)
        place[falling] = np.arange(len(terms)) - self.edges[terms[falling]]
        self.places = place[listed]

    def best(self, query: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score above 0 and not below ``least``, and their scores."""
        spans = [(a, b) for a, b in zip(self.edges[query], self.edges[query + 1], strict=True) if b > a]
        scores, met = np.zeros(self.size, np.int64), np.zeros(self.size, bool)
        seen, reached = [np.zeros(b - a + 1, bool) for a, b in spans], [0] * len(spans)
        depth, step, bound = 0, FIRST_STEP, math.inf if spans else 0
        while bound > 0:
            fresh = np.concatenate([self.documents[min(a + depth, b):min(a + depth + step, b)] for a, b in spans])
            fresh = np.unique(fresh[~met[fresh]])
            met[fresh], bound = True, 0
            for i, (a, b) in enumerate(spans):
                at = np.searchsorted(self.holders[a:b], fresh)
                at = at[self.holders[a + np.minimum(at, b - a - 1)] == fresh]
                place = self.places[a + at]
                scores[self.documents[a + place]] += self.impacts[a + place]
                seen[i][place] = True
                reached[i] += int(np.argmin(seen[i][reached[i]:]))
                if reached[i] < b - a:
                    bound += int(self.impacts[a + reached[i] - 1])
            kth = int(np.partition(scores, self.size - k)[self.size - k]) if self.size >= k else 0
            if bound < max(kth, least):
                break
            depth, step = depth + step, 2 * step
        found = np.flatnonzero(scores >= max(least, 1))
        found = found[np.lexsort((found, -scores[found]))][:k]
        return found, scores[found]


def search(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query_key, rank, key, score) of the ``k`` best documents of each query.

    Queries are taken in blocks of about ``QUERY_BYTES`` bytes of text, each searched in all documents.
    """
    asked = queries.select(F.col(query_key).alias("query"), F.col(query_text).alias("text")).filter("text is not null")
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = [_search_block(docs, asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block), k, key, text)
             for block in range(blocks)]
    return reduce(DataFrame.unionByName, found).select(
        F.col("query").alias(query_key), F.col("rank").cast("int"), F.col("key").alias(key), "score")


def _search_block(docs: DataFrame, asked: DataFrame, k: int, key: str, text: str) -> DataFrame:
    wanted: dict[object, set[bytes]] = {}
    for query, words in asked.collect():
        wanted.setdefault(query, set()).update(terms(words.encode()))
    numbers = {w: i for i, w in enumerate(sorted(set().union(*wanted.values())))}
    counted = stored(count_terms(docs, numbers, key, text), "term-counts")

    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weight = np.zeros(len(numbers), np.int64)
    for term, df in holders:
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    ids = pa.array(list(wanted), to_arrow_type(asked.schema["query"].dataType))
    lists = [np.array(sorted(numbers[w] for w in words if weight[numbers[w]] > 0), np.int64) for words in wanted.values()]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = [np.zeros(k, np.int64)] * len(lists)
        for share in _shares(batches):
            order = pc.sort_indices(share["key"], null_placement="at_start")
            share = share.take(order).combine_chunks()
            per_doc = pc.list_value_length(share["terms"]).to_numpy()
            owner = np.repeat(np.arange(len(share)), per_doc)
            term, tf = (pc.list_flatten(share[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
            m = 50 + 50 * share["n"].to_numpy() * n_docs // n_terms
            index = ImpactLists(owner, term, weight[term] * (10**9 * tf // (1000 * tf + 20 * m[owner])), len(share), len(numbers))
            for i, query in enumerate(lists):
                found, scores = index.best(query, k, int(least[i][0]))
                least[i] = np.sort(np.concatenate([least[i], scores]))[-k:]
                if len(found):
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.full(len(found), i))), share["key"].take(pa.array(found))
                                                      .combine_chunks(), pa.array(scores)], ["query", "key", "score"])

    kinds = f"query {asked.schema['query'].dataType.simpleString()}, key {counted.schema['key'].dataType.simpleString()}, score long"
    near = stored(counted.mapInArrow(best, kinds), "best-of-shares").withColumns({"falling": -F.col("score"), "k": F.lit(k)})
    return top_per_group(near, ["query"], ["falling", "key"], "k", k)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Documents with about ``SHARE_POSTINGS`` postings at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch["terms"].flatten()) + len(batch)
        if size >= SHARE_POSTINGS:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return search(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
