"""Ranks and ends found by counting bits equal those found by sorting."""

import random

from farspark.operators import bitmaps


def test_bitmaps_of_batches_equal_sorting(spark):
    rng = random.Random(1)
    rows = [(s, o, None if rng.random() < 0.2 else o * 3) for s in (1, 2) for o in rng.sample(range(-70_000, 100_000), 2000)]
    rows += [(3, 0, 5), (3, 32_767, 6), (3, 32_768, 6)]
    lines = spark.createDataFrame(rows, "stream_id int, offset long, item long")
    even = bitmaps.offset_bitmaps(lines.filter("offset % 2 = 0"))
    assert {tuple(r) for r in bitmaps.unseen(lines.union(lines), even).collect()} == {r for r in rows if r[1] % 2}

    both = bitmaps.merged(even.union(bitmaps.offset_bitmaps(lines.filter("offset % 2 <> 0")))).persist()
    offsets = {s: sorted(o for t, o, item in rows if t == s and item is not None) for s in (1, 2, 3)}
    ranked = bitmaps.with_positions(lines.filter("item is not null"), both).collect()
    assert {(r.stream_id, r.offset): r.seq for r in ranked} == {(s, o): i + 1 for s in offsets for i, o in enumerate(offsets[s])}
    for n in (1, 3, 1000, 5000):
        ends = {r.stream_id: (r.n_items, r.stop) for r in bitmaps.prefix_ends(both, n).collect()}
        assert ends == {s: (min(n, len(o)), o[n - 1] if len(o) >= n else None) for s, o in offsets.items()}
