"""Calendar parts, partition folders and ISO-8601 text of instants.

All functions return Column expressions, so they stay inside whole-stage
code generation. Instants (``timestamp``) are assumed to come from a UTC
session (see ``silverline.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from silverline.session import MADRID

# Calendar part names, in folder order.
PARTS = ("year", "month", "day", "hour", "minute")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts, tz: str = MADRID) -> Column:
    """Local wall-clock time (``timestamp_ntz``) of an instant in zone ``tz``.

    Accepts a ``timestamp`` instant or a ``timestamp_ntz`` read as UTC.
    Daylight saving is applied: in the autumn change two UTC hours map onto
    the same local hour 02, and in spring local hour 02 never occurs.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts).cast("timestamp_ntz"))


def time_parts(ts, tz: str = MADRID, parts=PARTS, cast: str = "int") -> dict[str, Column]:
    """Calendar parts of an instant in ``tz`` as named Column expressions."""
    local = wall_clock(ts, tz) if tz != "UTC" else _col(ts).cast("timestamp_ntz")
    fns = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "hour": F.hour,
        "minute": F.minute,
    }
    return {p: fns[p](local).cast(cast) for p in parts}


def stamp_arrival(df, ts, tz: str = MADRID):
    """Add ``year, month, day, hour, minute`` (bigint) of ``ts`` in ``tz``.

    A null arrival time takes the current time. Existing columns with these
    names, in any letter case, are replaced.
    """
    arrival = F.coalesce(_col(ts).cast("timestamp"), F.current_timestamp())
    parts = time_parts(arrival, tz, cast="bigint")
    drop = [c for c in df.columns if c.lower() in PARTS]
    return df.drop(*drop).withColumns(parts)


def ingest_folder(ts, tz: str = MADRID) -> Column:
    """``year=YYYY/month=MM/day=DD/hour=HH/minute=mm/`` in local time."""
    p = time_parts(ts, tz)
    return F.format_string(
        "year=%04d/month=%02d/day=%02d/hour=%02d/minute=%02d/",
        p["year"], p["month"], p["day"], p["hour"], p["minute"],
    )


def hourly_folder(ts) -> Column:
    """``year=YYYY/month=MM/day=DD/hour=HH/`` in UTC."""
    p = time_parts(ts, "UTC", parts=PARTS[:4])
    return F.format_string("year=%04d/month=%02d/day=%02d/hour=%02d/", p["year"], p["month"], p["day"], p["hour"])


def hour_partition(ts) -> dict[str, Column]:
    """UTC hour partition values: ``year`` int, zero-padded text for the rest."""
    p = time_parts(ts, "UTC", parts=PARTS[:4])
    return {
        "year": p["year"],
        "month": F.lpad(p["month"].cast("string"), 2, "0"),
        "day": F.lpad(p["day"].cast("string"), 2, "0"),
        "hour": F.lpad(p["hour"].cast("string"), 2, "0"),
    }


def iso_utc(ts) -> Column:
    """ISO-8601 text ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` of an instant.

    The dot and six-digit fraction are left out when the fraction is zero,
    as Python's ``datetime.isoformat`` does.
    """
    c = _col(ts).cast("timestamp")
    whole = F.pmod(F.unix_micros(c), F.lit(1_000_000)) == 0
    return F.concat(
        F.when(whole, F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
            F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        ),
        F.lit("+00:00"),
    )


# ISO-8601 forms accepted for recorded version times: 'T' or a space, an
# optional fraction of up to six digits, and 'Z' or a +HH:MM / -HH:MM offset.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"


def parse_iso(text) -> Column:
    """The instant an ISO-8601 text denotes, or null when it is not such a form."""
    t = _col(text)
    normal = F.regexp_replace(F.regexp_replace(t, " ", "T"), "Z$", "+00:00")
    return F.when(t.rlike(ISO_PATTERN), F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))
