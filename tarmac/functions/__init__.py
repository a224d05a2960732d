"""Column expressions shared by the reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clock value is text that starts with digits:digits:digits; anything after
# the seconds (".5", " local") is ignored.  Hours and minutes are not range
# checked, so "24:00:00" and "25:61:00" are accepted as written.
CLOCK_PREFIX = r"^\d+:\d+:\d+"
LONG_NUMBER = r"\d{10}"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
MS_PER_SECOND = 1000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when a text value is neither NULL nor the empty string."""
    c = col(c)
    return c.isNotNull() & (c != "")


def absent(c: str | Column) -> Column:
    """True when a text value is NULL or the empty string."""
    c = col(c)
    return c.isNull() | (c == "")


def year_token(c: str | Column = "flight_date") -> Column:
    """Text before the first '-', or the whole text when there is none.

    No date validation: '1996-xx' gives '1996', '01/02/1996' gives itself and
    '--' gives ''.
    """
    return F.substring_index(col(c), "-", 1)


def year_matches(year: str, c: str | Column = "flight_date") -> Column:
    """Year-token equality, plus a redundant prefix test.

    The token is a prefix of the date text, so ``startswith`` never changes
    the answer; it is there because Parquet can evaluate it against row-group
    statistics, which the computed token cannot.
    """
    c = col(c)
    return c.startswith(str(year)) & (year_token(c) == str(year))


def clock_ms(c: str | Column) -> Column:
    """Milliseconds since midnight of a lenient HH:mm:ss clock text.

    '24:00:00' -> 86400000, '8:5:0' -> 29100000, '08:05:00.5' -> 29100000.
    '', NULL, '08:05', ' 08:05:00' and values beyond 64 bits give NULL.
    """
    # The matched prefix is exactly "h:m:s" (or '' when the text does not match);
    # substring_index cuts it without converting the value to a Java string.
    prefix = F.regexp_extract(col(c), CLOCK_PREFIX, 0)
    h = F.substring_index(prefix, ":", 1).try_cast("bigint")
    m = F.substring_index(F.substring_index(prefix, ":", 2), ":", -1).try_cast("bigint")
    s = F.substring_index(prefix, ":", -1).try_cast("bigint")
    seconds = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)
    return F.try_multiply(seconds, F.lit(MS_PER_SECOND))


def clock_parses(c: str | Column) -> Column:
    """True when ``clock_ms`` of the value is not NULL.

    A single regular-expression test, much cheaper than the parse itself;
    filters use it so that Catalyst does not evaluate the parse twice (once
    in the pushed-down filter and once in the projection).  Only text with a
    number of ten digits or more may exceed 64 bits and is parsed in full.
    """
    c = col(c)
    return F.coalesce(c.rlike(CLOCK_PREFIX) & (~c.rlike(LONG_NUMBER) | clock_ms(c).isNotNull()), F.lit(False))


def clocks_parse(*cs: str | Column) -> Column:
    """True when every given clock column parses."""
    cond = F.lit(True)
    for c in cs:
        cond = cond & clock_parses(c)
    return cond


def clock_hour(c: str | Column) -> Column:
    """First number of a lenient clock text, modulo 24 ('24:00:00' is hour 0, '08:75:00' is hour 8)."""
    first = F.substring_index(col(c), ":", 1).try_cast("bigint")
    return F.when(clock_parses(c), (first % 24).cast("int"))


def is_iso_date(c: str | Column = "flight_date") -> Column:
    """True for text of exactly the form YYYY-MM-DD naming a real date."""
    c = col(c)
    # Once the shape is fixed, the string-to-date cast (a hand-written parser,
    # cheaper than a pattern-based formatter) only has to reject days such as
    # 2017-02-30.
    return F.coalesce(c.rlike(ISO_DATE) & c.try_cast("date").isNotNull(), F.lit(False))


def flight_day(c: str | Column = "flight_date") -> Column:
    """The date of an ISO flight_date, NULL for any other shape."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def departure_delay_ms() -> Column:
    return F.try_subtract(clock_ms("actual_departure"), clock_ms("scheduled_departure"))


def arrival_delay_ms() -> Column:
    return F.try_subtract(clock_ms("actual_arrival"), clock_ms("scheduled_arrival"))


def total_delay_ms() -> Column:
    """Signed departure plus arrival delay, with no midnight correction.

    NULL when any of the four clocks does not parse.
    """
    return F.try_add(departure_delay_ms(), arrival_delay_ms())


def completed() -> Column:
    """Both actual clock columns are filled in (the flight departed and arrived)."""
    return present("actual_departure") & present("actual_arrival")


def truncated_mean(total: str | Column, count: str | Column) -> Column:
    """Integer mean truncated toward zero (``total div count``), exact in 64 bits."""
    return F.call_function("div", col(total), col(count))


def aircraft_label(manufacturer: str | Column = "manufacturer", model: str | Column = "model") -> Column:
    """Manufacturer, one space, model - the space stays when either is empty."""
    return F.concat(col(manufacturer), F.lit(" "), col(model))


def bracket_list(items: str | Column) -> Column:
    """Render an array of strings as '[a,b,c]' with no escaping."""
    return F.concat(F.lit("["), F.array_join(col(items), ","), F.lit("]"))
