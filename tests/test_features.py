"""Tests for feature tables: a hand-computed example, input validation, and options that affect feature values."""

import logging
from datetime import date

import pytest
from pyspark.sql.functions import lit

from memowatch import Output, Request, Scale, Tables, transform
from memowatch.columns import (
    LAGGED_FEATURES,
    MONTHLY_FEATURES,
    PAIR_KEYS,
    PAIR_MONTH_KEYS,
    feature_names,
)
from memowatch.errors import EmptyPeriodError, MemowatchError, MissingColumnsError
from memowatch.functions.calendar import first_day_of_month, previous_months
from memowatch.functions.escapes import unescape
from memowatch.operators.periods import get_scorable_months
from memowatch.operators.prepare import filter_by_month_range
from memowatch.operators.relationships import summarise
from memowatch.plans import features as feature_jobs
from memowatch.session import create_local_dataframe
from tests.support import assert_tables_equal, get_physical_plan

# Synthetic payments covering a reply, an inactive month, a year boundary, an invalid amount and an out-of-window date.
SAMPLE_PAYMENTS = [
    ("rent", "ann", "bob", "2023-11-05 09:00:00", "1,000.00", "web"),
    ("CALL ME", "ann", "bob", "2024-01-01 00:00:00", "0.01", "web"),
    ("call me now!", "ann", "bob", "2024-01-01 08:00:00", "0.02", "web"),
    ("Why", "ann", "bob", "2024-01-11 12:00:00", "abc", "web"),
    ("stop", "bob", "ann", "2024-01-12 10:00:00", "5", "app"),
    ("gym", "cal", "dee", "2023-12-31 23:59:59", "20", "app"),
    ("gym fee", "cal", "dee", "2024-01-20T18:00:00", "30", "app"),
    ("old", "eve", "fay", "2023-10-15", "10", "app"),
]


@pytest.fixture(scope="module")
def small_case(spark):
    columns = [
        "tx_description",
        "sender_id",
        "receiver_id",
        "tx_date",
        "amount",
        "channel",
    ]
    return create_local_dataframe(
        spark, SAMPLE_PAYMENTS, ", ".join(f"{name} string" for name in columns)
    )


def test_transform_matches_hand_computed_features(small_case, models, caplog):
    with caplog.at_level(logging.WARNING, "memowatch"):
        features_df = transform(small_case, models=models)
    assert "1 payments lie outside 202311 to 202401" in caplog.text
    assert features_df.columns == [*PAIR_MONTH_KEYS, *feature_names(2)]
    assert len(features_df.columns) == 102

    median_cols = [
        f"{prefix}length_transaction_median"
        for prefix in ["", "recip_", "month_min1_", "month_min2_"]
    ]
    assert sorted(
        map(
            tuple,
            features_df.select(
                *PAIR_MONTH_KEYS, *median_cols, "day_between_max_min"
            ).collect(),
        )
    ) == [
        ("ann", "bob", 202401, 1, 0.25, 0, 0.25, 1),
        ("bob", "ann", 202401, 0.25, 1, 0, 0, 0),
        ("cal", "dee", 202401, 1, 0, 0, 0, 0),
    ]


def test_lagged_features_are_configurable(small_case, models):
    features_df = transform(small_case, 12, lag=1, models=models, carried=["neg_max"])
    assert features_df.columns == [
        *PAIR_MONTH_KEYS,
        *MONTHLY_FEATURES,
        "recip_neg_max",
        "month_min1_neg_max",
    ]
    assert features_df.select(*PAIR_MONTH_KEYS).collect() == [("cal", "dee", 202312)]


def test_invalid_input_raises_descriptive_errors(small_case, models):
    with pytest.raises(MissingColumnsError, match="amount, tx_date"):
        transform(small_case.drop("tx_date", "amount"), models=models)
    with pytest.raises(MissingColumnsError, match="joy_sum"):
        transform(small_case, models=models, carried=["joy_sum"])
    with pytest.raises(EmptyPeriodError, match="202309"):
        transform(small_case, lag=4, models=models)
    with pytest.raises(EmptyPeriodError, match="score_month=6"):
        transform(small_case, 6, models=models)
    with pytest.raises(EmptyPeriodError):
        transform(small_case.where("false"), models=models)
    with pytest.raises(MemowatchError, match="both"):
        transform(small_case.withColumn("sender_id", lit(1)), models=models)


@pytest.mark.parametrize(
    "arguments",
    [{"score_month": "3"}, {"score_month": 13}, {"score_year": "2024"}, {"lag": -1}],
)
def test_request_rejects_invalid_arguments(arguments):
    with pytest.raises(MemowatchError):
        Request(**arguments)


def test_request_resolves_to_latest_matching_month():
    months = [202211, 202311, 202312, 202401]
    assert Request().resolve(months).months == [202401, 202312, 202311]
    assert Request(score_month=11, lag=0).resolve(months).year_month == 202311
    assert Request(score_year=2023, lag=1).resolve(months).year_month == 202312
    assert get_scorable_months(months, lag=1) == [202312, 202401]
    assert previous_months(202402, 0) == []
    assert first_day_of_month(202402) == date(2024, 2, 1)


def test_summarise_aggregates_custom_signal(spark):
    fees_by_day = [(1, 1), (1, 2), (4, 3), (9, 10)]
    rows = [
        (txn_id, 1, 2, 202401, date(2024, 1, day), fee)
        for txn_id, (day, fee) in enumerate(fees_by_day)
    ]
    schema = "txn_id int, sender_id int, receiver_id int, year_month int, tx_date date, fee int"
    summary_df = summarise(
        create_local_dataframe(spark, rows * 2, schema),
        {"fee": ["median", "percentile", "mean", "max"]},
    )
    assert summary_df.drop(*PAIR_MONTH_KEYS).collect() == [
        (2.5, 4.75, 4.0, 10, 3, 2, 8)
    ]


def test_features_are_scaled_with_stored_statistics(spark, folder, expected, tmp_path):
    statistics = {
        row["feature"]: row for row in expected["scaling_statistics"].to_pylist()
    }

    def min_max_scale(row: dict, name: str) -> float:
        if name not in statistics:
            return row[name]
        min_value = statistics[name]["min_value"]
        max_value = statistics[name]["max_value"]
        return (
            0
            if statistics[name]["is_constant"]
            else (row[name] - min_value) / (max_value - min_value)
        )

    latest_rows = expected.query(
        "FROM emotion_rates WHERE year_month = 202402", "emotion_rates"
    ).to_pylist()
    scaled_by_pair = {
        (row["sender_id"], row["receiver_id"]): {
            n: min_max_scale(row, n) for n in MONTHLY_FEATURES
        }
        for row in latest_rows
    }

    feature_jobs.features_with_stored_scale(spark, folder, str(tmp_path))
    actual_rows = (
        Output(spark, tmp_path).read().select(*PAIR_KEYS, *feature_names(0)).collect()
    )
    assert len(actual_rows) == len(scaled_by_pair)
    for sender, receiver, *values in actual_rows:
        reciprocal_values = [
            scaled_by_pair.get((receiver, sender), {}).get(name, 0)
            for name in LAGGED_FEATURES
        ]
        assert values == pytest.approx(
            [*scaled_by_pair[sender, receiver].values(), *reciprocal_values], abs=1e-9
        )
    assert max(max(row[2:]) for row in actual_rows) > 1


def test_stored_scale_warns_about_out_of_window_payments_unless_audit_disabled(
    spark, small_case, models, expected, caplog
):
    scale = Scale.from_table(spark.createDataFrame(expected["scaling_statistics"]))
    unaudited_df = transform(
        small_case, 1, 2024, lag=0, models=models, scale=scale, audit=False
    )
    assert "outside" not in caplog.text
    assert_tables_equal(
        transform(small_case, lag=0, models=models, scale=scale), unaudited_df
    )
    assert caplog.text.count("3 payments lie outside 202401 to 202401") == 1


def test_extra_columns_are_averaged_and_reciprocal_features_are_optional(spark, models):
    rows = [("a", 1, 2, "2024-01-09", 1, 8, 1), ("b", 1, 2, "2024-01-09", 1, None, 1)]
    rows += [("c", 2, 1, "2024-01-09", 1, 1, 3), ("d", 2, 1, "2023-12-09", 1, 13, 2)]
    base_schema = "tx_description string, sender_id int, receiver_id int, tx_date string, amount int"
    payments_df = create_local_dataframe(
        spark, rows, f"{base_schema}, `fee (a.b)` int, toxicity int"
    )
    features_df = transform(
        payments_df,
        lag=0,
        models=models,
        extra=["fee (a.b)", "toxicity"],
        replies=False,
    )
    assert sorted(features_df.columns) == sorted(
        [*PAIR_MONTH_KEYS, *MONTHLY_FEATURES, "fee (a.b)_mean", "toxicity_mean"]
    )
    assert [
        (row["fee (a.b)_mean"], row.toxicity_mean)
        for row in sorted(features_df.collect())
    ] == [(0.25, 0), (0, 1)]
    with pytest.raises(MissingColumnsError, match="absent"):
        transform(payments_df, models=models, extra=["absent"])


def test_stored_statistics_must_cover_every_feature(spark, expected):
    statistics_df = spark.createDataFrame(expected["scaling_statistics"])
    assert_tables_equal(Scale.from_table(statistics_df).to_table(spark), statistics_df)
    with pytest.raises(MissingColumnsError, match="neg_max"):
        Scale.from_table(statistics_df.where("feature <> 'neg_max'"))


def test_month_filter_is_pushed_down_to_scan(spark, folder, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(
        filter_by_month_range(Tables(spark, folder).deliveries, 202402, 202402)
    )
    assert (
        "GreaterThanOrEqual(tx_date,2024-02-01T00:00), LessThan(tx_date,2024-03-01T00:00)"
        in plan
    )
