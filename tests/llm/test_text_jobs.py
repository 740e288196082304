"""Text operators against plain Python versions, on small made-up rows with odd ones among them."""

import re

import pytest
from pyspark.sql import functions as F

from farspark.llm import chat, decontamination, line_dedup, quality_rules, secret_scan
from farspark.session import job_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(30))
TEXTS = [LONG, LONG, LONG + "\n" + LONG, None, "", " \n\t", "one", "a b " * 40, "É# " * 25, LONG + " x y " + "z" * 50_000]
DOCS = "doc_id long, text string, Words string, kept string"


@pytest.fixture
def docs(spark):
    rows = [(i, t, "extra", None) for i, t in enumerate(TEXTS)] + [(None, LONG, None, None), (0, LONG, "extra", None)]
    return spark.createDataFrame(rows, DOCS)


def repeated(words):
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)})


def test_quality_counts_match_plain_python(docs):
    rows = quality_rules.judge(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        words = WORD.findall(r.text or "")
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated(words))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_verdict_does_not_depend_on_rule_order(docs):
    rules = quality_rules.default_rules("text", "words_")
    verdicts = [[r.kept for r in quality_rules.judge(docs, rules=x).orderBy("doc_id", "text").collect()]
                for x in (rules, rules[::-1])]
    assert verdicts[0] == verdicts[1] and True in verdicts[0]


def test_rules_run_by_rejections_per_second(spark):
    rows = spark.range(1000).persist()
    rules = [quality_rules.Rule("rare", F.col("id") < 1), quality_rules.Rule("frequent", F.col("id") < 900)]
    assert [r.name for r in quality_rules.order_rules(rows, rules)][0] == "frequent"
    rows.unpersist()


def test_contamination_matches_brute_force(spark, docs):
    items = [(1, "W3 w4, w5 w6 w7 w8 w9 w10 w11 w12 w13 other"), (2, "One!"), (3, None), (None, "b a b a b a b a b a b"), (1, "...")]
    hits = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {r.doc: (r.n_hit, r.item_ids) for r in hits if r.n_hit}
    keyed = docs.select("text", decontamination.text_key("doc_id", "text").alias("doc")).collect()
    for r in keyed:
        words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r.text or "").lower()) if w]
        hit, names = set(), set()
        for item_id, text in items:
            item = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
            n = min(10, len(item))
            for i in range(len(item) - n + 1 if n else 0):
                for k in range(len(words) - n + 1):
                    if words[k:k + n] == item[i:i + n]:
                        hit |= set(range(k, k + n))
                        names.add("null" if item_id is None else str(item_id))
        assert found.get(r.doc, (0, [])) == (len(hit), sorted(names))


def test_near_matches_allow_inserted_words(spark):
    item = " ".join(f"t{i}" for i in range(12))
    text = item.replace("t5", "t5 new").replace("t9", "t9 more")
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).first()
    assert found.n_hit is None and found.n_near == 1


@pytest.mark.parametrize(("item", "text", "near"), [
    ("t0 t1 t2 t3 t4 t5", "t0 t1 new t2 t3 t4 more t5", 1),
    ("t0 t1 t2 t3 t4 t5 unseen absent", "t0 t1 t2 t3 t4 t5", 1),
    ("t0 t1", "t0 new t1", 1),
    ("t0 t1", "t0 new", 0),
    ("t0 t0 t0 t1", "t0 t1", 0),
])
def test_short_items_have_near_matches(spark, item, text, near):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.n_hit, r.n_near) for r in found] == [(None, 1)] * near


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.judge(none).count() == 0
    assert decontamination.clean_documents(docs, items).count() == docs.count()
    assert line_dedup.delete_copied_blocks(none).count() == 0
    assert secret_scan.scan_documents(none, job_dir(spark, "ledger")).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that imitate control strings.
    odd = ["<|end|>", "<!|end|>", "<", "|turn|>", "<|turn|>user<|text|>x<|end|>", None, "", "a\\b$1", "<!!|", "é" * 2000]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd)]
    rows += [(2, None, None, "x"), (2, 0, "<|text|>", "y"), (2, 0, "<|text|>", "y"), (None, 0, "assistant", "z")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in done.collect():
        turns = sorted(((t is not None, t or 0, role or "", x or "") for c, t, role, x in rows if c == r.conv_id))
        assert r.identical
        learned = [r.formatted[s.begin:s.begin + s.length] for s in r.loss_spans]
        assert [re.sub(r"<!(!*)\|", r"<\1|", x) for x in learned] == [t[3] for t in turns if t[2] == "assistant"]
    back = chat.read_back(done).filter("conv_id = 1").first()
    assert (back.n_turns, back.loss_chars) == (10, sum(len(t or "") for t in odd[1::2]))


def test_patience_diff_aligns_moved_and_changed_lines():
    a, b = list("abcXdefg"), list("zabcdYefg")
    pairs = line_dedup.patience_diff(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and [a[i] for i, _ in pairs] == list("abcdefg")
    assert line_dedup.common_blocks(a, b, [4] * 8, 10) == [0, 1, 2, 5, 6, 7]


@pytest.mark.parametrize(("later", "earlier", "places"), [
    ("xPQyPQz", "aPQb", [1, 2, 4, 5]),
    ("xPQy", "aPQbPQc", [1, 2]),
    ("PQxRSyTU", "TUaRSbPQ", [0, 1, 3, 4, 6, 7]),
    ("PQR", "PQaQR", [0, 1, 2]),
    ("xPyQz", "aPQb", []),
])
def test_blocks_are_found_however_often_and_in_any_order(later, earlier, places):
    assert line_dedup.common_blocks(later, earlier, [6] * len(later), 10) == places


def test_copied_passages_leave_later_documents_only(spark):
    passage = "\n".join(f"line {i} of a passage with some words" for i in range(6))
    texts = [(3, "own end\n" + passage), (1, passage + "\nfirst"), (2, "short\nother"), (4, "short\nlast"), (5, None), (3, "own end\n" + passage)]
    done = line_dedup.delete_copied_blocks(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.copied_from) for r in done if r.n_deleted) == [(3, "own end", [1])] * 2
    assert {(r.doc_id, r.text) for r in done if not r.n_deleted} == {x for x in texts if x[0] != 3}


def test_passages_of_lines_known_from_elsewhere_are_found(spark):
    one, two = "a line of nine words that is in one", "and five words in two"
    texts = [(1, one + "\nfirst"), (2, two + "\nsecond"), (3, f"third\n{one}\n{two}"), (4, f"{one}\n{two}\nfourth"), (5, f"{two}\n{one}")]
    done = line_dedup.delete_copied_blocks(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, *r.copied_from) for r in done if r.n_deleted} == {(4, "fourth", 3)}


def test_ledger_scans_only_new_pairs(spark):
    # Made-up credentials.
    rows = [(1, "x token = 'abcdef123' y"), (2, "x token = 'abcdef123' y"), (3, "AKIA" + "Z" * 16), (4, None), (None, "Password:abc")]
    docs, ledger = spark.createDataFrame(rows, "doc_id long, text string"), job_dir(spark, "ledger")
    first = {r.doc_id: [tuple(x) for x in r.findings] for r in secret_scan.scan_documents(docs, ledger).collect()}
    assert first == {1: [("assign", 2, 20)], 2: [("assign", 2, 20)], 3: [("access", 0, 20)], 4: [], None: []}
    entries = spark.read.parquet(ledger).count()
    assert entries == 4
    more = docs.union(spark.createDataFrame([(9, "f" * 24)], docs.schema))
    rules = (*secret_scan.RULES, secret_scan.Rule("mail", r"\w+@\w+"))
    again = secret_scan.scan_documents(more, ledger, rules=rules)
    assert [tuple(x) for x in again.filter("doc_id = 9").first().findings] == [("hex", 0, 24)]
    added = [len(r.versions) for r in spark.read.parquet(ledger).collect()]
    assert sorted(added) == [1, 1, 1, 1, 6, 6, 6, 6, 7]


