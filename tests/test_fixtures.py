"""Golden values on small hand-made inputs, including the edge cases of the definitions."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farspark.operators import frequent, grid, kcenter, neighbors
from farspark.operators.fft import farthest_first
from farspark.sources import points as S
from farspark.sources.items import item_lines, malformed_stream_lines, positioned_items

# Made-up 2-D readings of one set: two dense spots, a line and a few loners.
READINGS = [(2.0, 7.25), (2.25, 7.0), (2.5, 7.5), (2.125, 7.375), (2.3, 7.3), (6.0, 0.5), (6.5, 0.75), (7.25, 0.6),
            (7.9, 0.4), (-3.0, 2.0), (-3.5, 2.9), (0.1, -4.0), (9.75, 9.0), (6.1, 0.55)]


def near(p, d):
    return sum(math.dist(p, q) <= d for q in READINGS)


def expected_cells(d, m):
    """(i, j, size, n3, n7, status) of every non-empty cell, by comparing all cells."""
    side = d / (2 * math.sqrt(2))
    size = Counter((math.floor(x / side), math.floor(y / side)) for x, y in READINGS)

    def block(cell, reach):
        return sum(n for c, n in size.items() if max(abs(c[0] - cell[0]), abs(c[1] - cell[1])) <= reach)

    return sorted((*c, n, block(c, 1), block(c, 3),
                   "sure" if block(c, 3) <= m else "uncertain" if block(c, 1) <= m else "inlier") for c, n in size.items())


def expected_centers(k):
    """Farthest-first centres and the radius after each, by comparing all points."""
    centers, radii = [0], []
    while True:
        reach = [min(math.dist(p, READINGS[c]) for c in centers) for p in READINGS]
        radii.append(max(reach))
        if len(centers) == k:
            return centers, radii
        centers.append(reach.index(max(reach)))


def pts(spark, coords, d=1.0, m=3, k=3, l=1):
    rows = [(1, i, float(x), float(y), float(d), m, k, l) for i, (x, y) in enumerate(coords)]
    return spark.createDataFrame(rows, "set_id int, point_id bigint, x double, y double, d double, m int, k int, l int")


def test_neighbor_counts_of_readings(spark):
    got = {r.point_id: r.n_neighbors for r in neighbors.point_neighbor_counts(pts(spark, READINGS), ["set_id"]).collect()}
    assert got == {i: near(p, 1) for i, p in enumerate(READINGS)}


@pytest.mark.parametrize("d,m", [(1, 3), (1, 2), (1, 14), (0.5, 2), (2, 4)])
def test_outlier_counts_of_readings(spark, d, m):
    p, cells = pts(spark, READINGS, d=d, m=m), expected_cells(d, m)
    classified = grid.classify_cells(p, ["set_id"])
    assert sorted((r.i, r.j, r.size, r.n3, r.n7, r.status) for r in classified.collect()) == cells
    assert neighbors.outlier_points(p, ["set_id"]).count() == sum(near(q, d) <= m for q in READINGS)
    row = grid.approx_outlier_counts(classified, ["set_id"]).first()
    assert (row.n_sure, row.n_uncertain) == tuple(sum(c[2] for c in cells if c[5] == s) for s in ("sure", "uncertain"))


def test_outlier_neighbor_pairs_explain_counts(spark):
    pairs = neighbors.outlier_neighbor_pairs(pts(spark, READINGS), ["set_id"]).groupBy("point_id").count().collect()
    counts = {r.point_id: r["count"] for r in pairs}
    assert all(counts.get(i, 0) == near(p, 1) - 1 for i, p in enumerate(READINGS) if near(p, 1) <= 3)


@pytest.mark.parametrize("coords,d,expected", [
    ([(0, 0), (3, 4)], 5.0, [2, 2]),          # inclusive boundary
    ([(0.1, 0), (0.4, 0)], 0.3, [1, 1]),      # double arithmetic: 0.4 - 0.1 > 0.3
    ([(2, 2), (2, 2), (2, 2)], 1.0, [3, 3, 3]),  # repeats count each other
    ([(0.0, 0.0), (-0.0, 0.0), (1e7, -1e7)], 0.5, [2, 2, 1]),
])
def test_neighbor_count_edge_cases(spark, coords, d, expected):
    got = neighbors.point_neighbor_counts(pts(spark, coords, d=d), ["set_id"]).orderBy("point_id")
    assert [r.n_neighbors for r in got.collect()] == expected


def test_floor_puts_negative_fraction_in_cell_minus_one(spark):
    r = grid.assign_cells(pts(spark, [(-0.1, -0.1)])).first()
    assert (r.i, r.j) == (-1, -1)


def test_farthest_first_of_readings(spark):
    t = farthest_first(pts(spark, READINGS, k=4), ["set_id"])
    centers, radii = expected_centers(4)
    assert [r.point_id for r in t.centers.orderBy("rank").collect()] == centers
    assert [r.radius for r in t.radii.orderBy("rank").collect()] == pytest.approx(radii)
    assert kcenter.radius(pts(spark, READINGS), t.centers, ["set_id"]).first().radius == pytest.approx(radii[-1])


def test_ties_are_decided_on_rounded_distances(spark):
    # The squares of the two distances differ, their roots are the same double.
    p = pts(spark, [(0, 0), (0.5, 1.0), (0.2, 1.1)], k=2)
    t = farthest_first(p, ["set_id"])
    assert [r.point_id for r in t.centers.orderBy("rank").collect()] == [0, 1]
    centers = spark.createDataFrame([(1, 1, 0.5, 1.0), (1, 2, 0.2, 1.1)], "set_id int, rank int, x double, y double")
    assert kcenter.nearest_center(p, centers, ["set_id"]).filter("point_id = 0").first().center_rank == 1


def test_farthest_first_stops_at_distinct_points(spark):
    t = farthest_first(pts(spark, [(1, 1), (1, 1), (2, 2)], k=5), ["set_id"])
    assert t.centers.count() == 2
    assert t.radii.orderBy(F.desc("rank")).first().radius == 0.0


def test_coreset_with_one_group_equals_single_pass(spark):
    p = pts(spark, READINGS, l=1)
    single = [r.point_id for r in farthest_first(p, ["set_id"]).centers.orderBy("rank").collect()]
    core = [r.point_id for r in kcenter.coreset_centers(p, ["set_id"]).orderBy("rank").collect()]
    assert core == single


def test_line_parsing(spark):
    # Made-up file lines covering the accepted and rejected forms.
    lines = [("f", 1, "1,2,3"), ("f", 2, "x,y"), ("f", 3, "1"), ("f", 4, "NaN,1"), ("f", 5, ""),
             ("f", 6, " 1.5 , -2e1 \r"), ("f", 7, "1e400,1"), ("f", 8, "1;2"), ("f", 9, "1.5d,2"),
             ("f", 10, "+.5,5."), ("f", 11, "1,"), ("f", 11, "1,"), ("f", 12, "1, 2")]
    df = spark.createDataFrame([(a, b, 1, c) for a, b, c in lines], "file_name string, line_no int, set_id int, text string")
    good = {r.line_no: (r.x, r.y) for r in S.read_points(df).collect()}
    assert good == {1: (1.0, 2.0), 6: (1.5, -20.0), 10: (0.5, 5.0)}
    bad = {r.line_no: r.reason for r in S.malformed_point_lines(df).collect()}
    assert bad == {2: "bad_x", 3: "too_few_fields", 4: "bad_x", 5: "too_few_fields", 7: "bad_x",
                   8: "too_few_fields", 9: "bad_x", 11: "bad_y", 12: "bad_y"}


def test_item_syntax(spark):
    # Made-up payloads of one stream.
    payloads = ["7", "+7", "007", "-0", " 7", "7\r", "7.0", "0x7", "1,000", "７", "",
                "9223372036854775807", "9223372036854775808", "-9223372036854775808", "seven"]
    ev = spark.createDataFrame([(1, i, p) for i, p in enumerate(payloads)], "stream_id int, offset bigint, payload string")
    items = {r.offset: r.item for r in item_lines(ev).collect()}
    assert items == {0: 7, 1: 7, 2: 7, 3: 0, 9: 7, 11: 9223372036854775807, 13: -9223372036854775808}
    assert malformed_stream_lines(ev).count() == len(payloads) - len(items)


# Made-up item stream: 22 deliveries, of which the first 20 form the prefix.
STREAM = [7, 3, 7, 9, 7, 3, 1, 7, 3, 5, 7, 2, 3, 7, 8, 7, 3, 4, 7, 6, 9, 9]


def items_df(spark, stream=STREAM, sid=1):
    ev = spark.createDataFrame([(sid, i * 10, str(v)) for i, v in enumerate(stream)],
                               "stream_id int, offset bigint, payload string")
    return positioned_items(item_lines(ev))


def catalog(spark, phi="0.25", eps="0.2", delta="0.5"):
    return spark.createDataFrame([(1, phi, eps, delta)], "stream_id int, phi string, epsilon string, delta string") \
        .select("stream_id", *[F.col(c).cast("decimal(6,4)").alias(c) for c in ("phi", "epsilon", "delta")])


def test_histogram_and_exact_frequent(spark):
    pre = frequent.prefix(items_df(spark), 20)
    hist = {r.item: r.cnt for r in frequent.histogram(pre).collect()}
    assert hist == {7: 8, 3: 5, 1: 1, 2: 1, 4: 1, 5: 1, 6: 1, 8: 1, 9: 1}
    ex = frequent.exact_frequent(frequent.histogram(pre), frequent.stream_lengths(pre), catalog(spark))
    assert sorted(r.item for r in ex.collect()) == [3, 7]


def test_decimal_threshold_is_exact(spark):
    stream = [1] * 7 + list(range(100, 193))
    pre = frequent.prefix(items_df(spark, stream), 100)
    ex = frequent.exact_frequent(frequent.histogram(pre), frequent.stream_lengths(pre), catalog(spark, "0.07", "0.03", "0.1"))
    assert [r.item for r in ex.collect()] == [1]


def test_sticky_with_rate_one_equals_histogram(spark):
    pre = frequent.prefix(items_df(spark), 20)
    st = frequent.sticky_sample(pre, catalog(spark, "0.25", "0.01", "0.01"), 20, seed=3)
    assert sorted((r.item, r.est_cnt) for r in st.collect()) == \
        sorted((r.item, r.cnt) for r in frequent.histogram(pre).collect())


def test_epsilon_above_phi_reports_every_tracked_item(spark):
    pre = frequent.prefix(items_df(spark), 20)
    cat = catalog(spark, "0.25", "0.5", "0.5")
    st = frequent.sticky_sample(pre, cat, 20, seed=1)
    rep = frequent.sticky_frequent(st, frequent.stream_lengths(pre), cat)
    assert rep.count() == st.count()


def test_prefix_requires_positive_n(spark):
    with pytest.raises(ValueError):
        frequent.prefix(items_df(spark), 0)


def test_reservoir_takes_everything_from_a_short_stream(spark):
    pre = frequent.prefix(items_df(spark, [5, 6, 5]), 20)
    res = frequent.reservoir_sample(pre, catalog(spark, "0.25"), seed=9)
    assert sorted(r.seq for r in res.collect()) == [1, 2, 3]
    assert math.ceil(1 / 0.25) == 4


def test_point_file_with_crlf_and_no_final_newline(spark, scratch):
    import os
    folder = os.path.join(scratch, "set-07")
    os.makedirs(folder)
    body = "\r\n".join(f"{x},{y}" for x, y in READINGS)
    with open(os.path.join(folder, "input.txt"), "w", newline="") as fh:
        fh.write(body)
    lines = S.read_point_files(spark, folder, r"set-(\d+)")
    rows = sorted(lines.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == list(range(1, len(READINGS) + 1))
    assert all(r.text.endswith("\r") for r in rows[:-1]) and not rows[-1].text.endswith("\r")
    assert {r.set_id for r in rows} == {7}
    got = sorted((r.line_no, r.x, r.y) for r in S.read_points(lines).collect())
    assert got == [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(READINGS)]


def test_line_numbers_survive_split_files(spark, scratch):
    import os
    path = os.path.join(scratch, "big.txt")
    with open(path, "w") as fh:
        fh.write("\n".join(f"{i},{i}" for i in range(1, 20001)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = S.read_point_files(spark, path)
        assert lines.rdd.getNumPartitions() > 1
        bad = lines.filter(F.col("text") != F.concat(F.col("line_no").cast("string"), F.lit(","),
                                                    F.col("line_no").cast("string")))
        assert lines.count() == 20000 and bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_pushed_validity_filters_keep_every_finite_reading(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    nan, inf = float("nan"), float("inf")
    # Made-up readings: row groups that mix NaN, infinities, nulls and finite values.
    xs = [nan, 1.0, nan, nan, inf, -2.5, None, nan, 3.0, -inf, 0.0, -0.0]
    ys = [1.0, nan, 2.0, nan, 1.0, 2.0, 1.0, nan, 4.0, 1.0, -0.0, 5.0]
    table = pa.table({"set_id": pa.array([1] * 12, pa.int32()), "point_id": pa.array(range(12), pa.int64()),
                      "x": pa.array(xs, pa.float64()), "y": pa.array(ys, pa.float64())})
    path = os.path.join(scratch, "points.parquet")
    pq.write_table(table, path, row_group_size=3)
    got = sorted(r.point_id for r in S.valid_points(spark.read.parquet(path)).collect())
    assert got == [5, 8, 10, 11]
