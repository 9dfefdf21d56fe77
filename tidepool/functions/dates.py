"""Date text parsing and calendar periods as Spark column expressions.

All parsers return null for text they cannot read (``try_to_timestamp``), so a
bad value can be routed to a quarantine table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP-date text such as 'Tue, 01 Jan 2013 00:00:00 GMT'. Spark rejects the
# weekday pattern when parsing, so the weekday and comma are cut off first.
HTTP_DATE_SHAPE = r"^[A-Za-z]{3}, \d{2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [A-Za-z]+$"
HTTP_DATE_FORMAT = "dd MMM yyyy HH:mm:ss z"
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_FORMAT = "yyyy-MM-dd"
# Month-abbreviation text such as 'Jan 5 2006'.
MONTH_DAY_YEAR_SHAPE = r"^[A-Za-z]{3} \d{1,2} \d{4}$"
MONTH_DAY_YEAR_FORMAT = "MMM d yyyy"
# Colon-separated month text such as 'Jan:1:1970'.
MONTH_COLON_FORMAT = "MMM:d:yyyy"


def parse_http_date(text: Column) -> Column:
    """Timestamp of HTTP-date text (zone taken from the text); weekday unchecked."""
    return F.when(
        text.rlike(HTTP_DATE_SHAPE),
        F.try_to_timestamp(F.substring(text, 6, 64), F.lit(HTTP_DATE_FORMAT)),
    )


def parse_iso_date(text: Column) -> Column:
    """Midnight timestamp of 'YYYY-MM-DD' text."""
    return F.when(
        text.rlike(ISO_DATE_SHAPE), F.try_to_timestamp(text, F.lit(ISO_DATE_FORMAT))
    )


def parse_sale_date(text: Column) -> Column:
    """Trimmed HTTP date or ISO date, as a UTC timestamp; null otherwise."""
    t = F.trim(text)
    return F.coalesce(parse_http_date(t), parse_iso_date(t))


def parse_day(text: Column) -> Column:
    """Trimmed ISO date or 'MMM d yyyy' text, as a date; null otherwise."""
    t = F.trim(text)
    return F.coalesce(
        F.to_date(parse_iso_date(t)),
        F.when(
            t.rlike(MONTH_DAY_YEAR_SHAPE),
            F.to_date(F.try_to_timestamp(t, F.lit(MONTH_DAY_YEAR_FORMAT))),
        ),
    )


def parse_with_format(text: Column, fmt: str) -> Column:
    """Timestamp of text in one explicit pattern, null when it does not match."""
    return F.try_to_timestamp(text, F.lit(fmt))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name, Monday to Sunday."""
    return F.date_format(ts, "EEEE")


def month_end(ts: Column) -> Column:
    """Label of the calendar month holding ``ts``: its last day."""
    return F.last_day(F.to_date(ts))


def year_end(ts: Column) -> Column:
    """Label of the calendar year holding ``ts``: 31 December."""
    return F.make_date(F.year(ts), F.lit(12), F.lit(31))
