"""Ranked search against scores worked out for every document."""

import math
import re
from collections import Counter

import numpy as np

from farspark.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, Query string, score long"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, queries, k):
    held = [(key, Counter(terms(text))) for key, text in docs if terms(text)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for query, text in queries:
        wanted.setdefault(query, set()).update(terms(text))
    out = []
    for query, words in wanted.items():
        scores = []
        for key, c in held:
            m = 50 + 50 * c.total() * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in words if t in c), key is not None, key or 0))
        out += [(query, rank, key if known else None, -score)
                for rank, (score, known, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out, key=repr)


def found(spark, docs, queries, k):
    docs = spark.createDataFrame([(*d, None, None) for d in docs], DOCS)
    rows = lexical_search.search(docs, spark.createDataFrame(queries, "item_id long, text string"), k).collect()
    return sorted((tuple(r) for r in rows), key=repr)


def random_texts(seed, n):
    # Made-up words, a few of them in most texts.
    rng = np.random.default_rng(seed)
    return [" ".join(f"W{int(x)}" for x in rng.zipf(1.4, rng.integers(1, 60)) % 300) for _ in range(n)]


def test_results_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARE_POSTINGS", 2000)
    texts = random_texts(1, 800)
    docs = list(enumerate(texts)) + [(None, texts[0]), (5, texts[5]), (9000, None), (9001, "..."), (9002, "É w1 É " * 3000)]
    queries = [(i, t) for i, t in enumerate(random_texts(2, 12))] + [(0, "w7"), (None, "w3 É"), (77, None), (78, "unknown"), (79, "")]
    assert found(spark, docs, queries, 20) == brute_force(docs, queries, 20)


def test_ties_are_ordered_by_key(spark):
    docs = [(i, "same text") for i in range(300, 0, -1)] + [(0, "other words")]
    rows = found(spark, docs, [(1, "same")], 10)
    assert [(r[1], r[2]) for r in sorted(rows, key=lambda r: r[1])] == [(i, i) for i in range(1, 11)]


def test_queries_in_blocks_give_the_same(spark, monkeypatch):
    docs, queries = list(enumerate(random_texts(3, 100))), list(enumerate(random_texts(4, 6)))
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 300)
    assert found(spark, docs, queries, 5) == brute_force(docs, queries, 5)


def test_empty_tables_give_no_results(spark):
    assert found(spark, [], [(1, "a")], 5) == found(spark, [(1, "a")], [], 5) == []


def test_search_stops_before_the_end_of_the_lists():
    size = 50_000
    impacts = np.concatenate([np.arange(size, 0, -1), np.arange(size, 0, -1)])
    both = np.tile(np.arange(size), 2)
    index = lexical_search.ImpactLists(both, np.repeat([0, 1], size), impacts, size, 2)
    index.documents = Spy(index.documents)
    best, scores = index.best(np.array([0, 1]), 10)
    assert best.tolist() == list(range(10)) and scores[0] == 2 * size
    assert index.documents.read < 1000


class Spy:
    """An array that notes how much of it was read."""

    def __init__(self, values):
        self.values, self.read = values, 0

    def __getitem__(self, at):
        got = self.values[at]
        self.read += len(got)
        return got
