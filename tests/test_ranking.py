"""Places by ranges against a plain sort, with one group that holds most rows."""

from __future__ import annotations

from collections import defaultdict

from lapsekit.operators.encoding import ranked_levels
from lapsekit.operators.ranking import with_group_places, with_places, with_running_sums


def rows_of(spark):
    rows = [(None if i % 7 == 0 else "big" if i % 3 else f"g{i % 5}", i * 7919 % 1000, None) for i in range(1000)]
    return rows, spark.createDataFrame(rows, "g string, n long, place string").repartition(5)


def test_places_follow_the_order_over_all_ranges(spark):
    rows, frame = rows_of(spark)
    found = with_places(frame, ["g", "n"], "at").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [(r.g, r.n) for r in sorted(found, key=lambda r: r["at"])] == [r[:2] for r in ordered]
    assert sorted(r["at"] for r in found) == list(range(1000))
    assert with_places(frame.limit(0), ["n"], "at").count() == 0


def test_group_places_count_each_group_from_zero(spark):
    rows, frame = rows_of(spark)
    groups = defaultdict(list)
    for g, n, _ in rows:
        groups[g].append(n)
    expected = {(g, n, i, len(held)) for g, held in groups.items() for i, n in enumerate(sorted(held))}
    found = with_group_places(frame, "g", ["n"])
    assert found.columns == ["g", "n", "place", "size"]
    assert {tuple(r) for r in found.collect()} == expected


def test_ranked_levels_need_no_task_for_all_levels(spark):
    levels = ranked_levels(spark.range(1000).selectExpr("cast(id % 300 as string) as v"), "v")
    assert {r.v: r.code for r in levels.collect()} == {v: i for i, v in enumerate(sorted(map(str, range(300))))}
    plan = levels._jdf.queryExecution().toString()
    assert "Window" not in plan and "SinglePartition" not in plan


def test_running_sums_go_on_over_ranges(spark):
    rows = [(i, "a" if i % 4 else None, float(i % 5) if i % 6 else None, i % 3) for i in range(500)]
    frame = spark.createDataFrame(rows, "i int, g string, x double, n long").repartition(4)
    for group in (None, "g"):
        sums, expected = defaultdict(lambda: [0.0, 0]), {}
        for i, g, x, n in rows:
            held = sums[g if group else 0]
            held[0] += x or 0
            held[1] += n
            expected[i] = tuple(held)
        found = with_running_sums(frame, ["i"], ["x", "n"], group)
        assert found.columns == ["i", "g", "x", "n", "x_so_far", "n_so_far"]
        assert {r.i: (r.x_so_far, r.n_so_far) for r in found.collect()} == expected
