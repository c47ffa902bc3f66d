"""Tests that configuration is validated before any data is read."""

from __future__ import annotations

import math
from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from windrow import Feed, JobConfig, Measure, Period, cli
from windrow.runtime import new_temp_path, shared_folder, tune_shuffle_partitions


@pytest.mark.parametrize(
    "setting", ["max_wind_speed_mps", "rated_power_mw", "anomaly_threshold"]
)
@pytest.mark.parametrize("value", [0, -0.5, math.nan])
def test_limits_and_threshold_must_be_positive(setting, value):
    with pytest.raises(ValueError, match=setting):
        JobConfig(**{setting: value})


@pytest.mark.parametrize(
    ("start", "end"),
    [("01/03/2024", None), (None, "2024-02-30"), ("2024-03-09", "2024-03-08")],
)
def test_dates_must_be_iso_and_in_order(start, end):
    with pytest.raises(ValueError):
        JobConfig(start_date=start, end_date=end)


@pytest.mark.parametrize(
    "spelling", ["2024-02-27", "20240227", "2024-W09-2", date(2024, 2, 27)]
)
def test_parses_iso_date_formats_and_treats_empty_string_as_none(spelling):
    assert JobConfig(start_date=spelling, end_date="").period == Period(
        date(2024, 2, 27), None
    )


def test_feed_rejects_unsafe_identifiers_and_uneven_steps():
    with pytest.raises(ValueError, match="measure"):
        Measure("power; --", upper=1)
    with pytest.raises(ValueError, match="entity"):
        Feed((), entity="turbine id")
    with pytest.raises(ValueError, match="step"):
        Feed((), step=timedelta(minutes=7))


def test_cli_parses_options_into_job_config():
    options, config = cli.parse(
        "--input a b/*.csv --rated-power-mw 6 --end-date 20240402".split()
    )
    assert (options.input, options.database) == (["a", "b/*.csv"], "wind_energy")
    assert config == JobConfig(rated_power_mw=6, end_date="20240402")


@pytest.mark.parametrize(
    "bad", ["--database a.b", "--anomaly-threshold 0", "--keep-other-dates"]
)
def test_cli_exits_on_invalid_options(bad):
    with pytest.raises(SystemExit, match="2"):
        cli.parse(f"--input a.csv {bad}".split())


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_temp_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_temp_path(spark, "x") != new_temp_path(spark, "x")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shuffle_partitions_scale_with_input_unless_explicitly_set(spark):
    session = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(conf_key) == spark.conf.get(conf_key)
    session.conf.unset(conf_key)
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(conf_key) == "8192"
