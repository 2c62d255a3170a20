"""UTC date expressions, computed from the Unix epoch to be independent of the session time zone."""

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS int))"


def utc_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its UTC month."""
    return f"trunc({utc_day(timestamp)}, 'month')"


def utc_hour(timestamp: str) -> str:
    return f"(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) div 3600)"


def month_label(date: str) -> str:
    """Format a date as `yyyy-MM`."""
    return f"substring_index(CAST({date} AS string), '-', 2)"


def year_label(date: str) -> str:
    """Format a date as `yyyy`."""
    return f"substring_index(CAST({date} AS string), '-', 1)"


def calendar_months_between(start: str, end: str) -> str:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


ORDER_DAY = utc_day("order_ts")
ORDER_MONTH = utc_month("order_ts")
