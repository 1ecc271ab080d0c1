"""Reading the free-text post time.

The post table stores ``date_time`` as text in several forms. These expressions recognise
each form by a whole-value pattern, validate the calendar date and time, and build the
instant in UTC independently of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# English three-letter day names, Monday first.
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

_DATE = r"(\d{4})-(\d{2})-(\d{2})"
_TIME = r"(\d{2}):(\d{2}):([0-5]\d)"
SQL_FORM = rf"^{_DATE} {_TIME}(\.\d{{1,6}})?\z"
ISO_FORM = rf"^{_DATE}T{_TIME}(\.\d{{1,6}})?Z?\z"
DATE_FORM = rf"^{_DATE}\z"
CLASSIC_FORM = rf"^({'|'.join(DAYS)}) ({'|'.join(MONTHS)}) (\d{{2}}) {_TIME} \+0000 (\d{{4}})\z"
DAY_PREFIX = rf"(?s)^{_DATE}([ T].*)?\z"


def _int(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).cast("int")


def _month_number(name: Column) -> Column:
    months = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return months[name]


def _utc(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    return F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))


def _seconds(whole: Column, fraction: Column) -> Column:
    return F.concat(whole, F.coalesce(fraction, F.lit(""))).cast("decimal(16,6)")


def time_format(dt: Column) -> Column:
    """Name of the form ``dt`` is written in: sql, iso, date or classic; NULL for none."""
    return (
        F.when(dt.rlike(SQL_FORM), F.lit("sql"))
        .when(dt.rlike(ISO_FORM), F.lit("iso"))
        .when(dt.rlike(DATE_FORM), F.lit("date"))
        .when(dt.rlike(CLASSIC_FORM), F.lit("classic"))
    )


def parse_post_time(dt: Column) -> Column:
    """The instant (UTC) written in ``dt`` in any recognised form; NULL when invalid."""
    frac_sql = F.nullif(F.regexp_extract(dt, SQL_FORM, 7), F.lit(""))
    frac_iso = F.nullif(F.regexp_extract(dt, ISO_FORM, 7), F.lit(""))
    sql = _utc(
        _int(dt, SQL_FORM, 1), _int(dt, SQL_FORM, 2), _int(dt, SQL_FORM, 3),
        _int(dt, SQL_FORM, 4), _int(dt, SQL_FORM, 5), _seconds(F.regexp_extract(dt, SQL_FORM, 6), frac_sql),
    )
    iso = _utc(
        _int(dt, ISO_FORM, 1), _int(dt, ISO_FORM, 2), _int(dt, ISO_FORM, 3),
        _int(dt, ISO_FORM, 4), _int(dt, ISO_FORM, 5), _seconds(F.regexp_extract(dt, ISO_FORM, 6), frac_iso),
    )
    date = _utc(
        _int(dt, DATE_FORM, 1), _int(dt, DATE_FORM, 2), _int(dt, DATE_FORM, 3),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )
    classic = _utc(
        _int(dt, CLASSIC_FORM, 7), _month_number(F.regexp_extract(dt, CLASSIC_FORM, 2)), _int(dt, CLASSIC_FORM, 3),
        _int(dt, CLASSIC_FORM, 4), _int(dt, CLASSIC_FORM, 5), F.regexp_extract(dt, CLASSIC_FORM, 6).cast("decimal(16,6)"),
    )
    fmt = time_format(dt)
    return (
        F.when(fmt == "sql", sql)
        .when(fmt == "iso", iso)
        .when(fmt == "date", date)
        .when(fmt == "classic", classic)
    )


def plain_sql_time(dt: Column) -> Column:
    """The instant (UTC) of a ``YYYY-MM-DD HH:MM:SS`` value with no fraction; NULL otherwise."""
    return F.when(dt.rlike(rf"^{_DATE} {_TIME}\z"), F.concat(dt, F.lit("Z")).try_cast("timestamp"))


def post_day(dt: Column) -> Column:
    """Calendar day of a post.

    A value that starts with a valid ``YYYY-MM-DD`` followed by nothing, a space or ``T``
    gives that date; the ``Www Mmm DD HH:MM:SS +0000 YYYY`` form gives its date; anything
    else gives NULL.
    """
    prefix = F.try_to_date(F.regexp_extract(dt, r"^(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    classic = F.try_to_date(
        F.concat_ws(
            "-",
            F.regexp_extract(dt, CLASSIC_FORM, 7),
            F.lpad(_month_number(F.regexp_extract(dt, CLASSIC_FORM, 2)).cast("string"), 2, "0"),
            F.regexp_extract(dt, CLASSIC_FORM, 3),
        ),
        "yyyy-MM-dd",
    )
    return F.when(dt.rlike(DAY_PREFIX), prefix).when(dt.rlike(CLASSIC_FORM), classic)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with fractions, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
