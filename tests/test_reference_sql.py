"""Every job whose result plain SQL can state is compared with that SQL run by DuckDB.

The SQL is written in the literal recipe form (lags, windows, joins); the Spark
jobs use fused plans. Both run over the same Parquet tables, at the smallest
scale and on the table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import duck, frame_rows
from lapsekit.queries import cleaning, customers, evaluation, history, modelling, quality, records, retention, streams, targeting

CASES = [
    (records.agg_min, records.AGG_MIN_SQL),
    (records.agg_max, records.AGG_MAX_SQL),
    (records.agg_mean, records.AGG_MEAN_SQL),
    (records.agg_sum, records.AGG_SUM_SQL),
    (records.agg_first, records.AGG_FIRST_SQL),
    (records.agg_last, records.AGG_LAST_SQL),
    (records.agg_where, records.AGG_WHERE_SQL),
    (records.first_row_per_key, records.FIRST_ROW_PER_KEY_SQL),
    (records.with_group_stat, records.WITH_GROUP_STAT_SQL),
    (records.drop_missing, records.DROP_MISSING_SQL),
    (records.observation_window, records.OBSERVATION_WINDOW_SQL),
    (records.flag_above, records.FLAG_ABOVE_SQL),
    (records.flag_in, records.FLAG_IN_SQL),
    (records.days_between, records.DAYS_BETWEEN_SQL),
    (records.days_between_timestamps, records.DAYS_BETWEEN_TIMESTAMPS_SQL),
    (records.event_gaps, records.EVENT_GAPS_SQL),
    (records.order_events, records.ORDER_EVENTS_SQL),
    (records.inactivity_label, records.INACTIVITY_LABEL_SQL),
    (records.inactivity_label_orders, records.INACTIVITY_LABEL_ORDERS_SQL),
    (records.attach_inner, records.ATTACH_INNER_SQL),
    (records.attach_left, records.ATTACH_LEFT_SQL),
    (cleaning.normalize_nulls, cleaning.NORMALIZE_NULLS_SQL),
    (cleaning.parse_dates, cleaning.PARSE_DATES_SQL),
    (cleaning.cast_strict, cleaning.CAST_STRICT_SQL),
    (cleaning.impute_table, cleaning.IMPUTE_TABLE_SQL),
    (cleaning.impute_mode, cleaning.IMPUTE_MODE_SQL),
    (cleaning.impute_mean, cleaning.IMPUTE_MEAN_SQL),
    (cleaning.impute_from, cleaning.IMPUTE_FROM_SQL),
    (cleaning.channel_flag, cleaning.CHANNEL_FLAG_SQL),
    (cleaning.age_band, cleaning.AGE_BAND_SQL),
    (cleaning.tenure_band, cleaning.TENURE_BAND_SQL),
    (cleaning.replace_literal, cleaning.REPLACE_LITERAL_SQL),
    (cleaning.replace_regex, cleaning.REPLACE_REGEX_SQL),
    (cleaning.repair_category, cleaning.REPAIR_CATEGORY_SQL),
    (cleaning.gender_flag, cleaning.GENDER_FLAG_SQL),
    (cleaning.repair_numeric_text, cleaning.REPAIR_NUMERIC_TEXT_SQL),
    (cleaning.bin_values, cleaning.BIN_VALUES_SQL),
    (cleaning.encode_ordinal, cleaning.ENCODE_ORDINAL_SQL),
    (cleaning.encode_one_hot, cleaning.ENCODE_ONE_HOT_SQL),
    (cleaning.encode_table, cleaning.ENCODE_TABLE_SQL),
    (cleaning.encode_one_hot_table, cleaning.ENCODE_ONE_HOT_TABLE_SQL),
    (retention.cohort_retention, retention.COHORT_RETENTION_SQL),
    (retention.return_rate_by_inactivity, retention.RETURN_RATE_BY_INACTIVITY_SQL),
    (cleaning.select_categorical, cleaning.SELECT_CATEGORICAL_SQL),
    (cleaning.ordinal_levels, cleaning.ORDINAL_LEVELS_SQL),
    (customers.customer_features, customers.CUSTOMER_FEATURES_SQL),
    (customers.recency, customers.RECENCY_SQL),
    (customers.mean_gap, customers.MEAN_GAP_SQL),
    (customers.activity_totals, customers.ACTIVITY_TOTALS_SQL),
    (customers.mean_stake, customers.MEAN_STAKE_SQL),
    (customers.split_features_label, customers.SPLIT_FEATURES_LABEL_SQL),
    (customers.assemble_features, customers.ASSEMBLE_FEATURES_SQL),
    (customers.churn_rate_by_channel, customers.CHURN_RATE_BY_CHANNEL_SQL),
    (customers.churn_rate_by_age_band, customers.CHURN_RATE_BY_AGE_BAND_SQL),
    (customers.churn_rate_by_tenure_band, customers.CHURN_RATE_BY_TENURE_BAND_SQL),
    (modelling.persist_model, modelling.PERSIST_MODEL_SQL),
    (modelling.predict_class, modelling.PREDICT_CLASS_SQL),
    (modelling.predict_probability, modelling.PREDICT_PROBABILITY_SQL),
    (modelling.score_customers, modelling.SCORE_CUSTOMERS_SQL),
    (modelling.score_with_training_statistics, modelling.SCORE_WITH_TRAINING_STATISTICS_SQL),
    (modelling.score_current_customers, modelling.SCORE_CURRENT_CUSTOMERS_SQL),
    (modelling.evaluate_accuracy, modelling.EVALUATE_ACCURACY_SQL),
    (streams.stream_inactivity_label, streams.STREAM_INACTIVITY_LABEL_SQL),
    (streams.stream_activity_totals, streams.STREAM_ACTIVITY_TOTALS_SQL),
    (quality.attribute_conflicts, quality.ATTRIBUTE_CONFLICTS_SQL),
    (customers.feature_summary, customers.FEATURE_SUMMARY_SQL),
    (modelling.score_deciles, modelling.SCORE_DECILES_SQL),
    (evaluation.evaluate_current_scores, evaluation.EVALUATE_CURRENT_SCORES_SQL),
    (history.survival_by_channel, history.SURVIVAL_BY_CHANNEL_SQL),
    (history.feature_drift, history.FEATURE_DRIFT_SQL),
    (history.attribute_history, history.ATTRIBUTE_HISTORY_SQL),
    (history.monthly_activity_by_channel, history.MONTHLY_ACTIVITY_BY_CHANNEL_SQL),
    (targeting.retention_targets, targeting.RETENTION_TARGETS_SQL),
    (streams.stream_inactivity_alerts, streams.STREAM_INACTIVITY_ALERTS_SQL),
    (streams.stream_repeated_records, streams.STREAM_REPEATED_RECORDS_SQL),
    (streams.stream_customer_scores, streams.STREAM_CUSTOMER_SCORES_SQL),
]


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    folder = request.getfixturevalue(request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    folder, con = tables
    got = job(spark, folder).toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    got_rows, want_rows = frame_rows(got), frame_rows(want)
    assert len(got_rows) == len(want_rows)
    mismatches = [(g, w) for g, w in zip(got_rows, want_rows) if g != w]
    assert not mismatches, mismatches[:3]
