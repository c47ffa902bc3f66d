"""Tests for the daily summary and anomaly scoring against the fleet."""

from __future__ import annotations

import statistics

import pytest

from tests.samples import START_TIME, create_df, values
from windrow.operators.summary import score_days, summarize_days

DAY = START_TIME.date()


def scored(spark, means, threshold=2.0):
    schema = "measurement_date date, turbine_id bigint, avg_power_output_mw double"
    summary_df = create_df(
        spark, schema, [(DAY, n, mean) for n, mean in enumerate(means)]
    )
    return (
        score_days(summary_df.repartition(3), threshold).orderBy("turbine_id").collect()
    )


def test_summary_counts_flags_and_includes_imputed_values(spark):
    schema = (
        "measurement_date date, turbine_id bigint, power_output double, is_gap_filled boolean, "
        "power_output_was_imputed boolean, power_output_was_outlier boolean"
    )
    slots = [
        (1.0, False, False, False),
        (1.0, True, True, False),
        (4.0, False, True, True),
    ]
    row = summarize_days(
        create_df(spark, schema, [(DAY, 1, *slot) for slot in slots])
    ).first()
    assert row[4:] == pytest.approx((3, 2, 2 / 3, 3, 2, 1, 1, 4, 2, 3**0.5))


def test_flags_high_and_low_anomalies_outside_bounds(spark):
    means = [4.5, 0.1, *[2.4] * 18]
    high, low, *others = scored(spark, means)
    fleet_mean = statistics.mean(means)
    fleet_stddev = statistics.stdev(means)
    assert (high.anomaly_direction, low.anomaly_direction) == ("HIGH", "LOW")
    assert high.anomaly_z_score == pytest.approx((4.5 - fleet_mean) / fleet_stddev)
    assert low.lower_anomaly_bound_mw == pytest.approx(fleet_mean - 2 * fleet_stddev)
    assert not any(row.is_anomaly for row in others)


@pytest.mark.parametrize(("fleet", "is_anomaly"), [(5, False), (6, True)])
def test_anomaly_detection_requires_at_least_six_turbines(spark, fleet, is_anomaly):
    assert scored(spark, [5.0] + [0.0] * (fleet - 1))[0].is_anomaly is is_anomaly


def test_z_score_equal_to_threshold_is_normal(spark):
    row = scored(spark, [3.0, 2.0, 1.0], threshold=1.0)[0]
    assert (row.anomaly_z_score, row.anomaly_direction) == (1.0, "NORMAL")


def test_stddev_is_zero_when_means_differ_only_by_rounding_error(spark):
    row = scored(spark, [0.1 + 0.2, *[0.3] * 20])[0]
    assert row.fleet_stddev_power_output_mw == 0
    assert (row.anomaly_z_score, row.is_anomaly) == (None, False)
    assert (
        row.lower_anomaly_bound_mw == row.upper_anomaly_bound_mw == pytest.approx(0.3)
    )


def test_single_mean_has_null_bounds_and_null_mean_is_not_flagged(spark):
    assert scored(spark, [2.0, None])[0][-5:] == (None, None, None, False, "NORMAL")
    assert scored(spark, [None, 1.0, 2.0])[0][-2:] == (False, "NORMAL")


def test_dates_are_scored_independently(spark):
    schema = "measurement_date date, avg_power_output_mw double"
    summary_df = create_df(
        spark, schema, [(DAY, 1.0), (DAY, 3.0), (DAY.replace(day=5), 5.0)]
    )
    assert values(score_days(summary_df), "fleet_avg_power_output_mw") == [
        (2,),
        (2,),
        (5,),
    ]
