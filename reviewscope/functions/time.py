"""Calendar years of review times (Unix seconds)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The calendar repeats every 400 years. Times far beyond what a timestamp holds are moved by whole
# blocks of 100 such cycles, and the years added back; times within 40,000 years of 1970 stay put.
_BLOCK_SECONDS = 100 * 12_622_780_800
_BLOCK_YEARS = 100 * 400


def review_year(time_col: Column | str, tz: str = "UTC") -> Column:
    """Year of a Unix-seconds time as wall-clock time in ``tz`` (NULL stays NULL, as does a year
    beyond INT).

    The time is turned into a zone-free TIMESTAMP_NTZ of UTC wall-clock time, so the result never
    depends on ``spark.sql.session.timeZone``. For another zone the wall-clock time is converted
    with that zone's daylight-saving rules, so a review in the last hour of a UTC year can fall
    in the next Europe/Rome year.
    """
    seconds = F.col(time_col) if isinstance(time_col, str) else time_col
    seconds = seconds.cast("bigint")
    rest = seconds % _BLOCK_SECONDS  # keeps the sign, so times near 1970 are their own rest
    blocks = ((seconds - rest) / _BLOCK_SECONDS).cast("bigint")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = F.timestamp_add("SECOND", rest, epoch)
    if tz.upper() in ("UTC", "Z", "GMT"):
        local = utc_wall
    else:
        local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    year = F.year(local) + blocks * _BLOCK_YEARS
    return F.when(year.between(-(1 << 31), (1 << 31) - 1), year.cast("int"))
