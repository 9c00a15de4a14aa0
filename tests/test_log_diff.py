"""Comparing two copies of a topic log, with records made up for the tests."""

from quotelake.operators.log_diff import differing_records, range_digests

LOG = "topic string, partition int, offset long, value binary"


def test_planted_differences_are_found(spark):
    source = [("a", p, i, b"%d" % i) for p in (0, 1) for i in range(300)] + [("a", 2, 0, None), ("a", 2, 1, b"")]
    copy = [r for r in source if r[:3] != ("a", 0, 7)]
    copy = [(t, p, o, b"x" if (p, o) == (1, 299) else v) for t, p, o, v in copy if p < 2]
    copy += [("a", 2, 0, b""), ("a", 2, 1, None), ("a", 0, 300, None), ("b", 0, 7, b"7")]
    # Repeated records and another order change nothing.
    ours = spark.createDataFrame(source + source[:50], LOG)
    theirs = spark.createDataFrame(copy[::-1] + copy[100:200], LOG)
    want = {("a", 0, 7): "missing", ("a", 1, 299): "changed", ("a", 2, 0): "changed", ("a", 2, 1): "changed",
            ("a", 0, 300): "extra", ("b", 0, 7): "extra"}
    for size in (1, 64, 1000):
        got = differing_records(ours, theirs, size).collect()
        assert len(got) == len(want) and {tuple(r[:3]): r.status for r in got} == want


def test_equal_and_empty_logs(spark):
    log = spark.createDataFrame([("a", 0, i, b"v") for i in range(100)], LOG)
    assert range_digests(log).count() == 2
    assert differing_records(log, log).count() == 0
    assert {r.status for r in differing_records(log, log.limit(0)).collect()} == {"missing"}


def test_ranges_are_grouped_without_values(spark):
    log = spark.createDataFrame([("a", 0, 0, b"v"), ("a", 0, 1, None)], LOG)
    grouped = range_digests(log)._jdf.queryExecution().optimizedPlan().child().output().mkString(" ")
    assert "record" in grouped and "value" not in grouped
