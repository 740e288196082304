"""Recorded socket sessions, on made-up lines whose results are worked out by hand."""

from farspark.plans import stream_jobs
from tests.helpers import rows_of


def test_sessions_stop_after_their_own_n_items(spark, scratch):
    # Session 1 stops after four items (7, 7, 8, 7) and never sees the nines; 2 closed early.
    # 3 asks for no items and 4 has no delta.  With r / n above 1 the sticky counts are exact.
    spark.createDataFrame(
        [(1, 4, "0.5", "0.1", "0.1"), (2, 100, "0.4", "0.01", "0.1"), (3, 0, "0.5", "0.1", "0.1"), (4, 4, "0.5", "0.1", None)],
        "session_id long, n int, phi string, epsilon string, delta string"
    ).selectExpr("session_id", "n", *[f"cast({c} as decimal(6,4)) as {c}" for c in ("phi", "epsilon", "delta")]
                 ).write.parquet(f"{scratch}/socket_sessions.parquet")
    texts = {1: ["7", "word", " 7", "7", "8", "7", "7", "9", "9", "9", "9"], 2: ["5", "6"], 3: ["1"], 4: ["1"]}
    rows = [(10 * i + s, s, t) for s, lines in texts.items() for i, t in enumerate(lines)]
    spark.createDataFrame(rows[::-1], "line_id long, session_id long, text string").write.parquet(f"{scratch}/socket_lines.parquet")
    found = rows_of(stream_jobs.frequent_items_of_sessions(spark, scratch))
    assert [r for r in found if r[1] != "reservoir"] == [
        (1, "exact", 7, True), (1, "sticky", 7, True),
        (2, "exact", 5, True), (2, "exact", 6, True), (2, "sticky", 5, True), (2, "sticky", 6, True)]
    assert [r for r in found if r[:2] == (2, "reservoir")] == [(2, "reservoir", 5, True), (2, "reservoir", 6, True)]
    assert {r[2:] for r in found if r[:2] == (1, "reservoir")} <= {(7, True), (8, False)}
