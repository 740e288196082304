"""Operators on whole collections: groups of copies, shards, mixtures, archives and scores."""

import io
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from farspark.llm import mixing, near_dedup, quality_classifier, sharding, warc
from farspark.operators import components
from farspark.session import job_dir


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [500_000, 40])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng, texts = random.Random(3), [None, "", " ", "one two", "One  two", "one"]
    for size in (7, 30, 120):
        base = [f"w{rng.randrange(10_000)}" for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = f"new{rng.randrange(10_000)}"
            texts.append(" ".join(copy))
    ids = rng.sample(range(1000), len(texts))
    sets, group = [shingles(t) for t in texts], {i: i for i in ids}
    for _ in ids:
        for i, a in zip(ids, sets):
            for j, b in zip(ids, sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = near_dedup.near_duplicates(rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == \
        {i: (len(s), group[i], group[i] == i) for i, s in zip(ids, sets)}
    again = near_dedup.distinct_documents(rows.union(rows))
    assert sorted(r.doc_id for r in again.collect()) == sorted(set(group.values()))


def test_registers_estimate_similarity():
    rng = np.random.default_rng(5)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = near_dedup.registers([np.unique(pool[:2000]), np.unique(pool[500:2500])])
    assert abs((a == b).mean() - 0.6) < 0.2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("range_bytes", [64 << 20, 200])
def test_shards_are_even_and_gapless(spark, range_bytes):
    texts = ["same text"] * 300 + ["x" * (i % 50) for i in range(300)] + [None, "é" * 40]
    rows = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, Slot string")
    done = sharding.assign_shards(rows, range_bytes=range_bytes).collect()
    size, slots = Counter(), defaultdict(list)
    for r in done:
        assert r["size"] == len((r.text or "").encode()) + 1
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(done) == len(texts) and len(size) == 8 and max(size.values()) - min(size.values()) <= 2 * 81
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(rows.limit(0)).count() == 0


def test_mixture_redistributes_among_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "d string, l string, tokens long")
    found = mixing.leaf_budgets(leaves, ["d", "l"], {"d": {"a": 1, "b": 1}}, 0.4, 1.0).collect()
    assert {r.l: round(r.budget, 6) for r in found} == {"x": 10, "y": 392, "z": 402}


def test_mixture_repeats_scarce_sources(spark):
    rows = [(i, "one two three four", "en" if i < 30 else "de", "s1") for i in range(330)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    done = mixing.mix(docs, mixing.document_tree(), {"lang": {"en": 0.5, "de": 0.5}}, share=0.5, max_epochs=3.0).collect()
    copies = Counter()
    for r in done:
        copies[r.lang] += r.copies
    assert copies["en"] == 82 and copies["de"] == 82
    assert mixing.mix(docs.limit(0), mixing.document_tree(), {}).count() == 0


def test_archives_round_trip(spark):
    pages = [(5, "http://a.example/\r\n", "<p>é</p>"), (3, None, "<p>é</p>"), (-9, "u", None), (8, "v", ""), (None, "w", "x" * 300_000)]
    folder = job_dir(spark, "warc")
    folder = folder if folder.startswith("file:") else "file://" + folder
    written = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in warc.read_archives(written, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        5: ("revisit", 3), 3: ("response", None), -9: ("response", None), 8: ("revisit", -9), None: ("response", None)}
    assert bytes(found[3].payload).decode() == "<p>é</p>" and found[5].payload_bytes == 9
    assert found[None].payload_bytes == 300_000


def test_damaged_archives_are_refused():
    record = warc.build_record(1, "u", b"payload", None, False)
    assert warc.parse_record(record)["payload"] == b"payload"
    # Deliberately damaged records.
    for bad in (record.replace(b"payload\r", b"pay1oad\r"), record[:-6], record.replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    with pytest.raises(ValueError, match="dictionary"):
        next(warc.read_archive(io.BytesIO(b"\0" * 20)))


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(1)

    def text(good):
        words = [rng.choice("the of and to in is that was for it".split()) for _ in range(40)]
        return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)

    rows = [(i, text(i % 3)) for i in range(300)] + [(900, None), (901, ""), (None, "the of")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = quality_classifier.classify(docs, quality_classifier.fit(docs, labels)).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scores if r.doc_id is not None and 200 <= r.doc_id < 300)
    blank = quality_classifier.classify(docs, quality_classifier.fit(docs, labels.limit(0))).collect()
    assert {r.score for r in blank} == {0.5}
