"""Ordered per-key operators against pandas on rows built here, one key holding a third of them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from lapsekit.functions.columns import ledger_order
from lapsekit.operators.aggregates import agg_stat, first_row_per_key
from lapsekit.operators.joins import with_group_stat
from lapsekit.operators.windows import event_gaps, order_events


def made_up_records(spark):
    rng = np.random.default_rng(11)
    n = 3_000
    keys = np.where(rng.random(n) < 0.34, 1, rng.integers(2, 60, n))
    days = rng.integers(0, 40, n)
    dates = [None if rng.random() < 0.05 else dt.date(2019, 1, 1) + dt.timedelta(days=int(d)) for d in days]
    values = [None if rng.random() < 0.1 else float(v) for v in rng.normal(size=n)]
    lines = rng.permutation(n)
    rows = [(int(lines[i]), None if i < 5 else int(keys[i]), dates[i], values[i]) for i in range(n)]
    df = spark.createDataFrame(rows, "line_no long, k long, d date, v double").repartition(6)
    return df, df.toPandas()


def by_order(pdf):
    return pdf.assign(missing=pdf["d"].isna()).sort_values(["k", "missing", "d", "line_no"])


@pytest.mark.parametrize("block_bits", [2, 20])
def test_order_events(spark, block_bits):
    df, pdf = made_up_records(spark)
    got = order_events(df, "k", "d", "line_no", block_bits=block_bits).toPandas()
    got = got.set_index("line_no")["position"]
    want = by_order(pdf.dropna(subset=["k"]))
    want = want.assign(position=want.groupby("k").cumcount() + 1).set_index("line_no")["position"]
    assert got.sort_index().tolist() == want.sort_index().tolist()


def test_event_gaps(spark):
    df, pdf = made_up_records(spark)

    gaps = event_gaps(df, "k", "d", "line_no").toPandas().set_index("line_no")["gap"]
    dated = pdf.dropna(subset=["k", "d"]).sort_values(["k", "d", "line_no"])
    prev = dated.groupby("k")["d"].shift()
    want_gaps = pd.Series([None if p is None or pd.isna(p) else (d - p).days
                           for d, p in zip(dated["d"], prev)], index=dated["line_no"])
    assert [None if pd.isna(x) else int(x) for x in gaps.sort_index()] == \
        [None if pd.isna(x) else int(x) for x in want_gaps.sort_index()]


def test_first_last_and_first_row(spark):
    df, pdf = made_up_records(spark)
    order = ledger_order("d", "line_no")
    keyed = by_order(pdf.dropna(subset=["k"]))
    first = agg_stat(df, "k", "v", "first", order=order).toPandas().set_index("k")["first_v"]
    last = agg_stat(df, "k", "v", "last", order=order).toPandas().set_index("k")["last_v"]
    known = keyed.dropna(subset=["v"])
    assert first.sort_index().to_dict() == known.groupby("k")["v"].first().to_dict()
    assert last.sort_index().to_dict() == known.groupby("k")["v"].last().to_dict()
    rows = first_row_per_key(df, "k", order).toPandas().set_index("k").sort_index()
    want_rows = keyed.groupby("k").head(1).set_index("k").sort_index()
    assert rows["line_no"].tolist() == want_rows["line_no"].tolist()


def test_group_stat_repeated_on_every_row(spark):
    df, pdf = made_up_records(spark)
    got = with_group_stat(df, "k", "v", "sum", "total").toPandas()
    keyed = pdf.dropna(subset=["k"])
    totals = keyed.groupby("k")["v"].sum(min_count=0)
    assert len(got) == len(keyed)
    for k, total in got.groupby("k")["total"].first().items():
        assert abs(total - totals[k]) < 1e-9
