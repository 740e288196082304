"""Spells of hot items against counting at every position."""

import random

from farspark.operators.spells import hot_spells


def counted(stream, phi, width):
    """Spells of a stream by counting each item in each window."""
    out, running = [], {}
    for t in range(width, len(stream) + 2):
        window = stream[t - width:t] if t <= len(stream) else []
        hot = {v: window.count(v) for v in set(window) if window.count(v) * 100 >= phi * width}
        for item in [v for v in running if v not in hot]:
            out.append((item, *running.pop(item)))
        for item, n in hot.items():
            first, _, peak = running.get(item, (t, t, 0))
            running[item] = (first, t, max(peak, n))
    return out


def test_spells_equal_counting(spark):
    rng = random.Random(8)
    # Made-up streams: items that come in bursts, one item only, too short, and just long enough.
    bursts = [rng.choice([i // 70, i // 70, 1, 2, 3, rng.randrange(50)]) for i in range(900)]
    streams = {1: (bursts, 30), 2: ([5] * 300, 100), 3: ([5] * 19, 10), 4: ([5, 6] * 10, 50), 5: (bursts[::-1], 7)}
    items = spark.createDataFrame([(s, i + 1, v) for s, (vs, _) in streams.items() for i, v in enumerate(vs)],
                                  "stream_id int, seq long, item long")
    shares = spark.createDataFrame([(s, phi) for s, (_, phi) in streams.items()], "stream_id int, percent int").selectExpr(
        "stream_id", "cast(percent / 100 as decimal(6,4)) as phi")
    expected = sorted((s, *spell) for s, (vs, phi) in streams.items() for spell in counted(vs, phi, 20))
    assert len(expected) > 100
    for block in (32, 100, 65_536):
        assert sorted(tuple(r) for r in hot_spells(items, shares, width=20, block=block).collect()) == expected


def test_work_does_not_grow_with_an_items_share(spark):
    # A made-up stream of one item: each of 100,000 positions has 50,000 occurrences in its window.
    items = spark.range(1, 100_001).selectExpr("1 as stream_id", "id as seq", "5L as item")
    shares = spark.sql("select 1 as stream_id, cast(0.5 as decimal(6,4)) as phi")
    spells = hot_spells(items, shares, width=50_000)
    assert "rangeframe, -" not in spells._jdf.queryExecution().analyzed().toString().lower()
    assert [tuple(r) for r in spells.collect()] == [(1, 5, 50_000, 100_000, 50_000)]
