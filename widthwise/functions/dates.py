"""Strict date parsing and export formatting, independent of ANSI mode and the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from widthwise.functions.text import literal, quoted
from widthwise.layout import Mode

# yyyy-MM-dd in ASCII digits. Only legacy loads accept the year 0000.
DATE_PATTERNS = {
    Mode.DOCUMENTED: r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    Mode.AS_CODED: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse_date_sql(value: str, mode: Mode = Mode.DOCUMENTED) -> str:
    """Return SQL that parses a yyyy-MM-dd string to a date, or null if it is invalid.

    The regex check rejects the lenient formats that a cast accepts, and avoids the exception
    overhead of a failed cast for most invalid values.
    """
    return f"IF({value} RLIKE {literal(DATE_PATTERNS[mode])}, try_cast({value} AS DATE), NULL)"


def parse_date(column: str, mode: Mode = Mode.DOCUMENTED) -> Column:
    return expr(parse_date_sql(quoted(column), mode))


def format_for_export_sql(value: str, data_type: DataType) -> str:
    """Return SQL that formats dates and timestamps like 2020-05-17T13:04:05.678Z; other types are unchanged.

    ``date_format`` converts through the session time zone, which shifts times that fall in a
    daylight-saving gap, so the string is built from casts that don't depend on the time zone.
    """
    if isinstance(data_type, DateType):
        return f"concat(string({value}), 'T00:00:00.000Z')"
    if isinstance(data_type, TimestampType):
        epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        value = f"timestampadd(MICROSECOND, unix_micros({value}), {epoch})"
    elif not isinstance(data_type, TimestampNTZType):
        return value
    seconds = f"replace(substring_index(string({value}), '.', 1), ' ', 'T')"
    millis = f"rpad(split_part(string({value}), '.', 2), 3, '0')"
    return f"concat({seconds}, '.', {millis}, 'Z')"


def explode_months(start_date: str, end_date: str) -> Column:
    """Generate a row with the first day of each month from ``start_date``'s to ``end_date``'s, inclusive."""
    month_diff = f"(year({end_date}) - year({start_date})) * 12 + month({end_date}) - month({start_date})"
    months = f"transform(sequence(0, {month_diff}), n -> add_months(trunc({start_date}, 'month'), n))"
    return expr(f"explode({months})")
