"""The US EPA Air Quality Index (AQI) as native Spark expressions.

A concentration is converted to the unit of its breakpoints, clamped to their range, truncated to
their precision and linearly interpolated within its segment. The AQI of a reading is the maximum
of these sub-indices.

Truncation can turn a floating-point rounding error into a whole index point, so all arithmetic uses
doubles and the order of operations matters. The breakpoints are defined for 8 and 24-hour averages;
on single readings the result is an hourly proxy, not the official index.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PollutantScale:
    """AQI parameters for one pollutant. ``segments`` correspond to ``INDEX_BANDS`` by position."""

    unit: str
    molar_mass: float | None
    decimals: int
    averaging_hours: int
    segments: tuple[tuple[float, float], ...]

    @property
    def top(self) -> float:
        return self.segments[-1][1]


# The EPA index bands and, per pollutant, its unit, molar mass (g/mol), precision, averaging period and
# concentration breakpoints. Ozone has no segment for the last band. Ties go to the pollutant listed first.
INDEX_BANDS = ((0, 50), (51, 100), (101, 150), (151, 200), (201, 300), (301, 500))
POLLUTANT_SCALES = {
    "co": PollutantScale(
        "ppm",
        28.01,
        1,
        8,
        ((0, 4.4), (4.5, 9.4), (9.5, 12.4), (12.5, 15.4), (15.5, 30.4), (30.5, 50.4)),
    ),
    "no2": PollutantScale(
        "ppb",
        46.0055,
        0,
        1,
        ((0, 53), (54, 100), (101, 360), (361, 649), (650, 1249), (1250, 2049)),
    ),
    "o3": PollutantScale(
        "ppb", 48.00, 0, 8, ((0, 54), (55, 70), (71, 85), (86, 105), (106, 200))
    ),
    "so2": PollutantScale(
        "ppb",
        64.066,
        0,
        1,
        ((0, 35), (36, 75), (76, 185), (186, 304), (305, 604), (605, 1004)),
    ),
    "pm2_5": PollutantScale(
        "ug/m3",
        None,
        1,
        24,
        (
            (0, 9.0),
            (9.1, 35.4),
            (35.5, 55.4),
            (55.5, 125.4),
            (125.5, 225.4),
            (225.5, 325.4),
        ),
    ),
    "pm10": PollutantScale(
        "ug/m3",
        None,
        0,
        24,
        ((0, 54), (55, 154), (155, 254), (255, 354), (355, 424), (425, 604)),
    ),
}

# Molar volume of a gas in L/mol at 25 degrees Celsius and 1 atm.
MOLAR_VOLUME = 24.45


def convert_units(pollutant: str, column: str | None = None) -> Column:
    """Convert ``column`` (default: the pollutant's column) from ug/m3 to the breakpoint unit; NaN becomes null."""
    scale = POLLUTANT_SCALES[pollutant]
    value_sql = f"nanvl({column or pollutant}, NULL)"
    if scale.molar_mass:
        value_sql += f" * {MOLAR_VOLUME}D / {scale.molar_mass}D"
    if scale.unit == "ppm":
        value_sql += " / 1000D"
    return F.expr(value_sql)


def truncated(pollutant: str, column: str) -> Column:
    """Clamp a unit-converted column to the breakpoint range and truncate it to the breakpoint precision."""
    scale = POLLUTANT_SCALES[pollutant]
    factor = 10**scale.decimals
    clamped_sql = f"CASE WHEN {column} < 0D THEN 0D WHEN {column} > {scale.top}D THEN {scale.top}D ELSE {column} END"
    return F.expr(
        f"floor({clamped_sql} * {factor}D) / {factor}D"
        if scale.decimals
        else f"double(floor({clamped_sql}))"
    )


def compute_sub_index(pollutant: str, column: str) -> Column:
    """Compute the AQI sub-index of a truncated column, rounded half to even."""
    # Coalesce nulls once so the branches need no null checks. Those would make the generated method for
    # six pollutants too large for the JVM to compile.
    value_sql = f"coalesce({column}, -1D)"
    when_clauses = " ".join(
        f"WHEN {value_sql} <= {bp_hi}D THEN {(aqi_hi - aqi_lo) / (bp_hi - bp_lo)!r}D * ({value_sql} - {bp_lo}D) + {aqi_lo}D"
        for (bp_lo, bp_hi), (aqi_lo, aqi_hi) in zip(
            POLLUTANT_SCALES[pollutant].segments, INDEX_BANDS
        )
    )
    return F.expr(
        f"floor(rint(CASE WHEN {value_sql} < 0D THEN NULL {when_clauses} END))"
    )


def has_aqi_pollutant() -> Column:
    """Return true for rows where at least one AQI pollutant is neither null nor NaN."""
    return F.expr(
        " OR ".join(
            f"nanvl({pollutant}, NULL) IS NOT NULL" for pollutant in POLLUTANT_SCALES
        )
    )
