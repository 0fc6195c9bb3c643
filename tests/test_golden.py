"""A small ledger whose feature table is derived by hand: edges of the label, bands and gaps.

The records are made up for the test. Observation date 2019-07-23, cutoff 2019-04-24.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapsekit.config import DEFAULT_CONFIG, FEATURES, KEY, LABEL
from lapsekit.plans.features import customer_table, fit_preprocessing
from lapsekit.sources.ledger import parse_export_lines

GOLDEN = """\
1;10/01/17;1950;M;10;01/04/19;2;10.0;-4.0;0;0.0;a
1;10/01/17;1950;M;10;11/04/19;0;0.0;0.0;1;50.0;a
1;10/01/17;1950;M;10;21/04/19;4;30.0;1,5E-05;0;0.0;a
1;10/01/17;1950;M;10;01/07/19;6;60.0;8.0;1;20.0;a
2;24/04/18;1959;F;13;24/04/19;1;5.0;2.5;0;0.0;b
3;23/04/18;1960;U;20;23/04/19;0;0.0;0.0;2;40.0;b
4;01/06/19;2001;M;11;02/06/19;3;15.0;-15.0;1;15.0;c
5;24/04/17;NaT;NaT;NaT;05/03/19;NaT;NaT;NaT;0;0.0;c
5;24/04/17;NaT;NaT;NaT;1/3/19;2;8.0;-2,1E-07;0;0.0;c
5;24/04/17;;NA;NaT;01/03/19;2;12.0;3.0;1;10.0;c
6;01/01/19;1985;f;17;NaT;2;16.0;1.0;0;0.0;a
6;01/01/19;1985;f;17;10/04/19;1;20.0;1.0;0;0.0;a
"""

# key: channel, birth band, tenure band, recency, mean gap, bets, deposits, mean stake, target
EXPECTED = {
    1: (1, 0, 2, 3, 10.0, 6.0, 1.0, 20.0, 0),
    2: (0, 0, 0, 0, 0.0, 1.0, 0.0, 5.0, 0),
    3: (1, 1, 1, 1, 1.0, 0.0, 2.0, 0.0, 1),
    5: (1, 0, 1, 50, 2.0, 67 / 11, 1.0, 12.0, 1),
    6: (1, 2, 0, 54, -40.0, 3.0, 0.0, 18.0, 1),
}


def golden_ledger(spark, text: str = GOLDEN):
    lines = [(i, line) for i, line in enumerate(text.splitlines())]
    records, rejected = parse_export_lines(spark.createDataFrame(lines, "line_no long, line string"))
    assert rejected.count() == 0
    return records


def table(features):
    return {r[KEY]: tuple(r[c] for c in (*FEATURES, LABEL)) for r in features.collect()}


def assert_table(got, expected):
    assert sorted(got) == sorted(expected)
    for key, row in expected.items():
        assert got[key][:4] == row[:4] and got[key][8] == row[8], key
        assert got[key][4:8] == pytest.approx(row[4:8]), key


def test_hand_derived_feature_table(spark):
    ledger = golden_ledger(spark)
    prep = fit_preprocessing(ledger, DEFAULT_CONFIG)
    fills = prep.fills.values
    assert fills["year_of_birth"] == "1950" and fills["acquisition_channel_id"] == "10"
    assert str(fills["transaction_date"]) == "2019-03-01"
    assert fills["bet_nb"] == pytest.approx(23 / 11) and fills["bet_amount"] == pytest.approx(16.0)
    assert_table(table(customer_table(ledger, prep)), EXPECTED)


def test_same_table_under_any_partitioning(spark):
    ledger = golden_ledger(spark).repartition(5, "transaction_date")
    assert_table(table(customer_table(ledger, fit_preprocessing(ledger))), EXPECTED)


def test_codes_count_only_bands_that_occur(spark):
    without_3 = golden_ledger(spark).filter(F.col(KEY) != 3)
    got = table(customer_table(without_3, fit_preprocessing(without_3)))
    assert got[6][1] == 1
    # A 1970 birth year fills the middle band again, though no output row carries it.
    with_1970 = without_3.withColumn(
        "year_of_birth", F.when(F.col(KEY) == 4, F.lit("1970")).otherwise(F.col("year_of_birth")))
    got = table(customer_table(with_1970, fit_preprocessing(with_1970)))
    assert got[6][1] == 2
    assert 4 not in got


def test_scoring_with_training_statistics_keeps_codes(spark):
    training = golden_ledger(spark)
    prep = fit_preprocessing(training)
    batch = training.filter(F.col(KEY) != 3)
    assert table(customer_table(batch, prep))[6][1] == 2
    assert table(customer_table(batch, fit_preprocessing(batch)))[6][1] == 1


def test_unused_dirty_text_changes_nothing(spark):
    dirty = GOLDEN.replace("21/04/19;4;30.0;1,5E-05", "21/04/19;4;30.0;12,5")
    ledger = golden_ledger(spark, dirty)
    assert_table(table(customer_table(ledger, fit_preprocessing(ledger))), EXPECTED)


def test_only_records_after_the_cutoff_give_an_empty_table(spark):
    late = golden_ledger(spark).filter(F.col(KEY) == 4)
    assert customer_table(late, fit_preprocessing(late)).count() == 0
