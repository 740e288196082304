"""Line ends and texts of several megabytes in line deduplication and secret scans."""

import time

from farspark.llm import line_dedup, secret_scan


def test_copies_with_other_line_ends_are_deleted(spark):
    lines = [f"line {i} of a passage that both have" for i in range(6)]
    rows = [(1, "\n".join(lines)), (2, "own words first\r\n" + "\r\n".join(f"\t{x}" for x in lines) + "\r\nown words last")]
    found = {r.doc_id: r for r in line_dedup.delete_copied_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text == rows[0][1] and found[2].n_deleted == 6
    assert found[2].text == "own words first\r\nown words last"


def test_many_lines_take_time_in_proportion(spark):
    text = "\n".join(f"line {i} with some more words" for i in range(100_000))
    rows = spark.createDataFrame([(1, text), (2, text + "\nthe end")], "doc_id long, text string")
    start = time.monotonic()
    found = {r.doc_id: r.text for r in line_dedup.delete_copied_blocks(rows).collect()}
    assert found == {1: text, 2: "the end"} and time.monotonic() - start < 120


def test_repeated_token_starts_are_scanned_once():
    # Made-up text that begins like a web token again and again, and one made-up token at its end.
    token = "eyJabcdefgh.eyJabcdefgh.abc"
    text = "eyJabcdefgh" * 450_000 + " " + token
    rule = next(r for r in secret_scan.RULES if r.kind == "web_token")
    start = time.monotonic()
    assert rule.spans(text) == [(len(text) - len(token), len(text))]
    assert time.monotonic() - start < 10
