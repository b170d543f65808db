"""Column expressions: display names, race start times, lineage, scores.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A time of day written HH:MM:SS, 00:00:00 to 23:59:59.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname, exactly as stored; NULL if either is NULL.

    ``concat`` (not ``concat_ws``) is what gives NULL for a missing part.
    """
    return F.concat(F.col(forename) if isinstance(forename, str) else forename,
                    F.lit(" "),
                    F.col(surname) if isinstance(surname, str) else surname)


def compose_timestamp(date: Column | str, time: Column | str) -> Column:
    """A date and an ``HH:MM:SS`` text read together as a UTC wall-clock time.

    NULL when either is NULL or the text is not a valid time of day, instead of
    the error a strict parse would raise; the row itself stays.  The time zone
    is fixed in the expression, so the session time zone does not matter.
    """
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    parts = F.split(t, ":")
    stamp = F.try_make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d),
        parts.getItem(0).cast("int"), parts.getItem(1).cast("int"),
        parts.getItem(2).cast("int"), F.lit("UTC"),
    )
    return F.when(t.rlike(TIME_OF_DAY), stamp)


def position_score(position: Column | str, cutoff: int = 10) -> Column:
    """Era-neutral score of a finishing place: ``cutoff + 1 - position``."""
    p = F.col(position) if isinstance(position, str) else position
    return (F.lit(cutoff + 1) - p).cast("int")


def stamp_audit_time(df: DataFrame, name: str = "ingestion_date") -> DataFrame:
    """Add the load time; ``current_timestamp`` is one value for the whole query."""
    return df.withColumn(name, F.current_timestamp())


def stamp_lineage(df: DataFrame, data_source: str, file_date: str | None) -> DataFrame:
    """Add constant ``data_source`` and ``file_date`` columns.

    With ``file_date=None`` the rows keep the ``file_date`` they carry, which
    is how a delivery log (many deliveries in one table) is conformed.
    """
    stamped = df.withColumn("data_source", F.lit(data_source))
    if file_date is not None:
        stamped = stamped.withColumn("file_date", F.lit(file_date))
    return stamped
