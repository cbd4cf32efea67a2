"""Comparison by content against plain dictionaries."""

from __future__ import annotations

import pytest

from starforge.operators import contents
from starforge.operators.contents import differing_rows

SCHEMA = "id long, place int, name string, other string"
ROWS = [(i * 37, p, f"n{i}", None if i % 5 else "x") for i in range(400) for p in (1, 2)]


def changed(rows):
    """The rows with some changed, dropped and added; made up for the test."""
    out = {r[:2]: list(r) for r in rows}
    out[0, 1][2] = None
    out[37, 2][2:] = [None, "n1"]
    out[3700, 1][3] = "X"
    del out[370, 1], out[14763, 2]
    out[-5, 1] = [-5, 1, "new", None]
    out[10**15, 1] = [10**15, 1, None, None]
    return [tuple(r) for r in out.values()]


def plain(one, other):
    one, other = ({r[:2]: r for r in rows} for rows in (one, other))
    out = []
    for key in one.keys() | other.keys():
        a, b = one.get(key), other.get(key)
        names = [n for n, x, y in zip(("name", "other"), (a or ())[2:], (b or ())[2:]) if x != y]
        if not b or not a or names:
            out.append((*key, "missing" if not b else "surplus" if not a else "changed", ",".join(names) if a and b else None))
    return sorted(out)


@pytest.mark.parametrize("bits,named", [((20, 10), 500), ((8, 2), 500), ((8, 2), 3), ((), 500)])
def test_every_difference_is_found(spark, monkeypatch, bits, named):
    monkeypatch.setattr(contents, "NAMED_RANGES", named)
    one, other = spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame(changed(ROWS), SCHEMA)
    assert sorted(map(tuple, differing_rows(one, other, ["id", "place"], bits).collect())) == plain(ROWS, changed(ROWS))


def test_swapping_the_sides_and_equal_sides(spark):
    one, other = spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame(changed(ROWS), SCHEMA)
    assert sorted(map(tuple, differing_rows(other, one, ["id", "place"]).collect())) == plain(changed(ROWS), ROWS)
    assert differing_rows(one, one, ["id", "place"]).count() == 0
    assert differing_rows(one.limit(0), other, ["id", "place"]).count() == len(changed(ROWS))


def test_rows_outside_differing_ranges_are_not_read_again(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "one"))
    one = spark.read.parquet(str(tmp_path / "one"))
    found = differing_rows(one, one.filter("id != 3700"), ["id", "place"], (8,))
    assert [r.status for r in found.collect()] == ["missing"] * 2
    assert "GreaterThanOrEqual(id,3584)" in found._jdf.queryExecution().executedPlan().toString()
