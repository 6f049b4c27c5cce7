"""Running sums over blocks, and over blocks of blocks, equal a plain loop."""

from __future__ import annotations

from learntrace.operators.ordering import cumulative_within, number_within


def test_small_blocks(spark):
    rows = [(g, i, (i * 7 + (g or 0)) % 5) for g, size in ((1, 100), (None, 20), (2, 1)) for i in range(size)]
    table = spark.createDataFrame(rows, "g int, i int, x long")
    numbered = number_within(table, "g", ["i"], size="n")
    got = cumulative_within(numbered, "g", ["x"], block=3).collect()
    assert len(got) == len(rows)
    for r in got:
        own = [x for g, i, x in rows if g == r["g"] and i < r["i"]]
        assert r["before_x"] == sum(own) and r["seq"] == r["i"]
        assert r["n"] == {1: 100, None: 20, 2: 1}[r["g"]]
