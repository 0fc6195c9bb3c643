"""Stretches of equal values against a loop over the days, on made-up records."""

from __future__ import annotations

import datetime as dt
import random

from lapsekit.operators.intervals import daily_values, value_intervals, values_on_record

SCHEMA = "customer long, day date, line long, channel string"
START = dt.date(2020, 1, 1)


def made_up_records(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *[START + dt.timedelta(rng.randrange(40))] * 9]), line,
             rng.choice(["a", "a", "b", None])) for line in range(300)]
    return rows + [(4, START, 300, None), (5, START, 301, "a")]


def by_loop(rows: list[tuple]) -> tuple[set, set]:
    """Intervals, and the value on record on each day."""
    spans, held = set(), set()
    for customer in {r[0] for r in rows} - {None}:
        own = [r for r in rows if r[0] == customer and r[1]]
        runs, value = [], None
        for day in sorted({r[1] for r in own}):
            known = [r[3] for r in sorted(own, key=lambda r: r[2]) if r[1] == day and r[3]]
            if known and known[-1] == value:
                runs[-1][2] = day
            elif known:
                value = known[-1]
                runs.append([value, day, day])
            held.add((customer, day, value))
        for (value, first, seen), after in zip(runs, [*runs[1:], None]):
            spans.add((customer, "channel", value, first, after and after[1] - dt.timedelta(1), seen))
    return spans, held


def test_intervals_and_values_on_record(spark):
    for seed in range(3):
        rows = made_up_records(seed)
        spans, held = by_loop(rows)
        days = daily_values(spark.createDataFrame(rows, SCHEMA), "customer", "day", "line", ["channel"])
        found = [tuple(r) for r in value_intervals(days, "customer", "day", ["channel"]).collect()]
        assert len(found) == len(spans) and set(found) == spans
        on_record = [tuple(r) for r in values_on_record(days, "customer", "day", ["channel"]).collect()]
        assert len(on_record) == len(held) and set(on_record) == held


def test_no_records(spark):
    days = daily_values(spark.createDataFrame([], SCHEMA), "customer", "day", "line", ["channel"])
    assert value_intervals(days, "customer", "day", ["channel"]).count() == 0
