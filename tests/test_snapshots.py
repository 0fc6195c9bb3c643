"""Feature snapshots against the feature recipe in SQL, run over the records known on each day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import duck, frame_rows, sorted_rows
from lapsekit.plans.snapshots import feature_snapshots, write_snapshots
from lapsekit.queries import common, history
from lapsekit.queries.sql_fragments import features_ctes, typed_cte


def features_on(con, day: dt.date):
    """The feature table from the records dated on or before ``day``."""
    con.execute(f"""CREATE OR REPLACE TABLE known AS WITH {typed_cte()}
        SELECT * FROM bet_ledger SEMI JOIN (SELECT line_no FROM typed WHERE transaction_date <= DATE '{day}') USING (line_no)""")
    return con.execute(f"WITH {features_ctes('known', str(day), str(day - dt.timedelta(days=90)))} SELECT * FROM features").fetchdf()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_month_ends_match_the_recipe(spark, request, which):
    folder = request.getfixturevalue(which)
    table = history.monthly_features(spark, folder)
    assert table.columns == ["snapshot_date", "customer_key", "acquisition_channel_id", "year_of_birth", "customer_fidelity",
                             "ndays_last_transaction", "frequency_transactions", "total_bet_nb", "total_deposit_nb",
                             "mean_bet_amount", "target"]
    con = duck(folder)
    for day in (dt.date(2016, 7, 31), dt.date(2017, 2, 28), dt.date(2018, 12, 31), dt.date(2019, 6, 30)):
        found = table.filter(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")
        assert sorted_rows(found.collect()) == frame_rows(features_on(con, day))
    assert {r[0] for r in table.select("snapshot_date").distinct().collect()} <= set(history.MONTH_ENDS)


def test_days_do_not_depend_on_each_other(spark, small, tmp_path):
    ledger = common.keyed_typed(spark, small)
    day = dt.date(2018, 3, 31)
    alone = feature_snapshots(ledger, [day])
    among = feature_snapshots(ledger, [day, dt.date(2015, 1, 31), dt.date(2018, 4, 1), dt.date(2019, 7, 1)])
    assert sorted_rows(alone.collect()) == sorted_rows(among.filter(F.col("snapshot_date") == F.lit(day)).collect())
    written = write_snapshots(among, str(tmp_path / "days"))
    assert sorted(f for f in os.listdir(tmp_path / "days") if "=" in f) == [f"snapshot_date={d}" for d in ("2018-03-31", "2018-04-01", "2019-07-01")]
    assert written.count() == among.count()
    empty = write_snapshots(feature_snapshots(ledger.limit(0), [day]), str(tmp_path / "none"))
    assert empty.count() == 0 and empty.columns == among.columns


def test_month_ends():
    assert history.month_ends(dt.date(2019, 11, 30), 4) == [
        dt.date(2019, 11, 30), dt.date(2019, 12, 31), dt.date(2020, 1, 31), dt.date(2020, 2, 29)]
    assert (history.MONTH_ENDS[0], history.MONTH_ENDS[-1], len(history.MONTH_ENDS)) == (dt.date(2016, 7, 31), dt.date(2019, 6, 30), 36)
