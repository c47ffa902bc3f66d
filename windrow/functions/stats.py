"""Medians of small arrays, spreads and scores."""

from __future__ import annotations

from windrow.functions.expressions import double

# The relative error that summing a day's values can leave.
_ROUNDING_TOLERANCE = 1e-14


def lower_median(values: str, count: str) -> str:
    """The value at position ceil(n/2) of an array with `count` non-null elements; null if none."""
    return f"get(sort_array({values}, false), int(({count}) DIV 2))"


def spread(value: str) -> str:
    """Aggregate: the sample standard deviation, exactly 0 when all values are equal.

    Merged partial variances, and means summed in another order, differ in their last bits. A
    z-score would blow that noise up into anomalies.
    """
    differ = f"max({value}) - min({value}) > {double(_ROUNDING_TOLERANCE)} * abs(max({value}))"
    return f"(stddev_samp({value}) * int({differ}))"


def z_score(value: str, centre: str, deviation: str) -> str:
    """Distance from the centre in deviations; null unless the deviation is above 0."""
    return f"CASE WHEN {deviation} > 0 THEN ({value} - {centre}) / ({deviation}) END"


def classify_score(score: str, threshold: float) -> str:
    """HIGH or LOW for a score strictly beyond the threshold; NORMAL otherwise, also for null."""
    limit = double(threshold)
    return (
        f"CASE WHEN {score} > {limit} THEN 'HIGH' WHEN {score} < -{limit} THEN 'LOW' "
        "ELSE 'NORMAL' END"
    )


def zero_below(value: str, floor: float) -> str:
    """The value, or 0 where it is too small to be more than rounding noise."""
    return f"CASE WHEN {value} < {double(floor)} THEN 0D ELSE {value} END"


def clamp(value: str, lower: float, upper: float) -> str:
    """The value held within a range. Null becomes the lower end."""
    return f"least(greatest({value}, {double(lower)}), {double(upper)})"


def is_finite(value: str) -> str:
    """False for infinities and for NaN, which sorts above them; null for null."""
    return f"(abs({value}) < double('inf'))"


def positive_or_null(value: str) -> str:
    """The value where it is a finite number above 0, and null elsewhere."""
    return f"CASE WHEN {value} > 0 AND {is_finite(value)} THEN {value} END"
