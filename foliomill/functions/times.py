"""Timestamp labels for naming outputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_time_label(timestamp: Column | str, extended: bool = False) -> Column:
    """Format a timestamp as unpadded UTC ``month_day_hour_minute``, e.g. ``3_4_9_5``.

    ``extended`` appends the second and microsecond. The session time zone has no effect.
    """
    micros = F.unix_micros(timestamp)
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    if not extended:
        return F.date_format(utc_timestamp, "M_d_H_m")
    return F.concat(
        F.date_format(utc_timestamp, "M_d_H_m_s_"),
        F.pmod(micros, 1_000_000).cast("string"),
    )
