"""Request dates as numbers. The clock of the log has no time zone, so no session setting plays a part."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_second(c: Column) -> Column:
    """Seconds since 1970 of 'yyyy-MM-dd HH:mm:ss' text that names a real time, else NULL; every day has 24 hours."""
    day = F.substring(c, 1, 10).try_cast("date")
    hour, minute, second = (F.substring(c, at, 2).try_cast("int") for at in (12, 15, 18))
    real = F.coalesce(c.rlike(DATE_TIME), F.lit(False)) & (hour < 24) & (minute < 60) & (second < 60)
    return F.when(real, F.unix_date(day).cast("long") * 86400 + hour * 3600 + minute * 60 + second)
