"""Date and time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Till register times are local wall-clock texts in this exact layout.
LOCAL_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_LOCAL_TS_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}\.\d{3})$"
_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"


def parse_local_ts(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text to timestamp_ntz; NULL when empty or unreadable."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _LOCAL_TS_PATTERN, i)

    return F.when(
        text.rlike(_LOCAL_TS_PATTERN),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
            part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(8,6)"),
        ),
    )


def parse_iso_date(text: Column) -> Column:
    """Strict ``yyyy-MM-dd`` text to date; NULL otherwise (also for impossible days)."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(ts.cast("date"), "month")


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with an offset (``Z``, ``+01:00`` …) to an instant; NULL when unreadable."""
    return text.try_cast("timestamp")
