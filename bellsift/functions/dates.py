"""Market time conversion and source date parsing, all independent of the Spark session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    expr,
    format_string,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    regexp_extract,
    regexp_replace,
    replace,
    second,
    timestamp_add,
    unix_micros,
    when,
    year,
)

from bellsift.functions import ColumnOrName, as_column

# The market's time zone does not observe daylight saving time.
MARKET_UTC_OFFSET = timedelta(hours=7)

# Maps the exchange's month names to the numbers shown in reports. September has no leading zero.
MONTH_NUMBERS = {
    "Januari": "01",
    "Februari": "02",
    "Maret": "03",
    "April": "04",
    "Mei": "05",
    "Juni": "06",
    "Juli": "07",
    "Agustus": "08",
    "September": "9",
    "Oktober": "10",
    "November": "11",
    "Desember": "12",
}

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_DAY_FIRST_DATE = rf"\A([0-9]{{1,2}})-([0-9]{{1,2}})-({_YEAR})\z"
_BRACKETED_DATE = r"\[([0-9]{4}-[0-9]{2}-[0-9]{2})\]"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def holds(self, day: ColumnOrName = "run_date") -> Column:
        """Return a predicate for this range that Spark can push down to the scan."""
        in_range = lit(True)
        if self.first:
            in_range &= as_column(day) >= self.first
        if self.last:
            in_range &= as_column(day) <= self.last
        return in_range


def to_market_time(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to market local time, as a timestamp without time zone."""
    local_epoch = expr("timestamp_ntz'1970-01-01 00:00:00'") + make_dt_interval(
        secs=lit(int(MARKET_UTC_OFFSET.total_seconds()))
    )
    return timestamp_add("MICROSECOND", unix_micros(timestamp), local_epoch)


def to_market_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a date in the market's time zone."""
    return to_market_time(timestamp).cast("date")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's month in market time as a date picker label, e.g. `Sep 2025`."""
    return date_format(to_market_date(timestamp), "MMM yyyy")


def file_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in market time for use in file names, e.g. `20250930_192215`.

    Avoids `date_format`, which converts through the session time zone and would shift times that
    fall in that zone's daylight saving gap.
    """
    market_time = to_market_time(timestamp)
    fields = [
        extract(market_time) for extract in (year, month, F.day, hour, minute, second)
    ]
    return when(
        market_time.isNotNull(), format_string("%04d%02d%02d_%02d%02d%02d", *fields)
    )


def to_numeric_date_text(localized_date: ColumnOrName) -> Column:
    """`05 September 2025` as the reports print it, `05-9-2025`. Unknown words stay as they are."""
    text = as_column(localized_date)
    for old, new in {**MONTH_NUMBERS, " ": "-"}.items():
        text = replace(text, lit(old), lit(new))
    return text


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date such as `2025-09-05`, returning null for other formats and invalid dates."""
    cell = as_column(text)
    return when(cell.rlike(_ISO_DATE), cell.try_cast("date"))


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse a day-first date such as `05-9-2025`, returning null for other formats and invalid dates."""
    cell = as_column(text)
    year_first = regexp_replace(cell, _DAY_FIRST_DATE, "$3-$2-$1")
    return when(cell.rlike(_DAY_FIRST_DATE), year_first.try_cast("date"))


def extract_bracketed_date(text: ColumnOrName) -> Column:
    """Extract the first bracketed date, e.g. `[2025-09-05]`; null if there is none or the first is invalid."""
    return parse_iso_date(regexp_extract(text, _BRACKETED_DATE, 1))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `micros_between`."""
    return duration // timedelta(microseconds=1)
