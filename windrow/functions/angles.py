"""Circular statistics for directions.

Angles are averaged as unit vectors, so that 350 and 10 degrees give north, not south. A "vector
sum" is a struct of the summed east and north components and the number of angles. Vector sums are
additive, so they can be aggregated map-side and rolled up without the original readings.
"""

from __future__ import annotations

from windrow.functions.expressions import double, struct

# Below this mean resultant length the vectors cancel out, and the angle would be rounding noise.
_MIN_RESULTANT_LENGTH = 1e-9

SECTOR_DEGREES = 30


def east(angle: str) -> str:
    """Return the east component of the unit vector at a compass angle."""
    return f"sin(radians({angle}))"


def north(angle: str) -> str:
    """Return the north component of the unit vector at a compass angle."""
    return f"cos(radians({angle}))"


def vector_sum(angle: str) -> str:
    """Aggregate a group's non-null angles, in degrees, into a vector sum."""
    return struct(
        east=f"sum({east(angle)})", north=f"sum({north(angle)})", n=f"count({angle})"
    )


def merge_vector_sums(vector: str) -> str:
    """Aggregate a group's partial vector sums into one."""
    return struct(
        **{field: f"sum({vector}.{field})" for field in ("east", "north", "n")}
    )


def remove_angle(vector: str, angle: str) -> str:
    """Subtract one angle's contribution from a vector sum."""
    return struct(
        east=f"{vector}.east - {east(angle)}",
        north=f"{vector}.north - {north(angle)}",
        n=f"{vector}.n - 1",
    )


def mean_resultant_length(vector: str) -> str:
    """Return the mean vector's length: 1 if all angles are equal, 0 if they cancel, null if empty."""
    return (
        f"try_divide(sqrt(pow({vector}.east, 2) + pow({vector}.north, 2)), {vector}.n)"
    )


def mean_angle(vector: str) -> str:
    """Return the circular mean in [0, 360), or null if the angles cancel or there are none."""
    return f"(({_raw_angle(vector)} + 360) % 360)"


def signed_mean_angle(vector: str) -> str:
    """Like `mean_angle`, but in the range (-180, 180]."""
    return f"(180 - (540 - {_raw_angle(vector)}) % 360)"


def _raw_angle(vector: str) -> str:
    return (
        f"CASE WHEN {mean_resultant_length(vector)} >= {double(_MIN_RESULTANT_LENGTH)} "
        f"THEN degrees(atan2({vector}.east, {vector}.north)) END"
    )


def sector_centre(degrees: str) -> str:
    """Return the centre of a direction's 30-degree sector. Sectors include their lower bound."""
    shifted = f"pmod(floor({degrees}) + {SECTOR_DEGREES // 2}, 360)"
    return f"int({shifted} DIV {SECTOR_DEGREES} * {SECTOR_DEGREES})"
