"""Schemas of the intermediate tables used by both batch and streaming jobs."""

_TYPED_FIELDS = (
    "timestamp timestamp, turbine_id int, wind_speed double, wind_direction double, "
    "power_output double"
)
_RAW_MEASURE_FIELDS = (
    "raw_wind_speed string, raw_wind_direction string, raw_power_output string"
)

READINGS_SCHEMA = (
    f"{_TYPED_FIELDS}, {_RAW_MEASURE_FIELDS}, source_file string, measurement_date date"
)

QUARANTINE_SCHEMA = (
    f"{_TYPED_FIELDS}, raw_timestamp string, raw_turbine_id string, {_RAW_MEASURE_FIELDS}, "
    "source_file string, rejection_reason string"
)

PACKED_POWER_SCHEMA = (
    "turbine_id int, measurement_date date, "
    "readings array<struct<slot: int, power_output: double, power_output_was_outlier: boolean>>, "
    "power_output_tally bigint"
)

_SCORE_TYPES = {
    "measurement_date": "date",
    "window_start": "timestamp",
    "window_end": "timestamp",
    "turbine_id": "int",
    "records_expected": "bigint",
    "records_observed": "bigint",
    "data_completeness_ratio": "double",
    "power_measurements_available": "bigint",
    "power_measurements_imputed": "bigint",
    "power_outliers_cleaned": "bigint",
    "min_power_output_mw": "double",
    "max_power_output_mw": "double",
    "avg_power_output_mw": "double",
    "power_output_stddev_mw": "double",
    "fleet_avg_power_output_mw": "double",
    "fleet_stddev_power_output_mw": "double",
    "anomaly_z_score": "double",
    "lower_anomaly_bound_mw": "double",
    "upper_anomaly_bound_mw": "double",
    "is_anomaly": "boolean",
    "anomaly_direction": "string",
}
SCORES_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _SCORE_TYPES.items()
)

# The subset of score columns needed to explain an anomaly classification.
VERDICT_COLUMNS = [
    "measurement_date",
    "turbine_id",
    "records_observed",
    "power_measurements_imputed",
    "power_outliers_cleaned",
    "avg_power_output_mw",
    "fleet_avg_power_output_mw",
    "anomaly_z_score",
    "is_anomaly",
    "anomaly_direction",
]
