"""The eight raw datasets: where each lies in a delivery, how it is read, and
how it is conformed into its processed table.

One declarative spec per dataset replaces eight hand-written load scripts.  Raw
schemas are always declared, never inferred; ids are 64-bit.  A conformed table
has snake-case names, drops ``url`` (except races) and ``statusId``, and carries
``data_source``, ``file_date`` and ``ingestion_date`` lineage columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.columns import (
    compose_timestamp,
    full_name,
    stamp_audit_time,
    stamp_lineage,
)

Source = str | Callable[[], Column]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LONG, INT, STR, DBL, FLT, DATE = (
    T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.FloatType(), T.DateType(),
)

CIRCUITS_SCHEMA = _schema(
    ("circuitId", LONG), ("circuitRef", STR), ("name", STR), ("location", STR),
    ("country", STR), ("lat", DBL), ("lng", DBL), ("alt", DBL), ("url", STR),
)
RACES_SCHEMA = _schema(
    ("raceId", LONG), ("year", INT), ("round", INT), ("circuitId", LONG), ("name", STR),
    ("date", DATE), ("time", STR), ("url", STR),
)
CONSTRUCTORS_SCHEMA = _schema(
    ("constructorId", LONG), ("constructorRef", STR), ("name", STR), ("nationality", STR),
    ("url", STR),
)
DRIVERS_SCHEMA = _schema(
    ("driverId", LONG), ("driverRef", STR), ("number", INT), ("code", STR),
    ("name", _schema(("forename", STR), ("surname", STR))),
    ("dob", DATE), ("nationality", STR), ("url", STR),
)
RESULTS_SCHEMA = _schema(
    ("resultId", LONG), ("raceId", LONG), ("driverId", LONG), ("constructorId", LONG),
    ("number", INT), ("grid", INT), ("position", INT), ("positionText", STR),
    ("positionOrder", INT), ("points", FLT), ("laps", INT), ("time", STR),
    ("milliseconds", INT), ("fastestLap", INT), ("rank", INT), ("fastestLapTime", STR),
    ("fastestLapSpeed", FLT), ("statusId", STR),
)
PIT_STOPS_SCHEMA = _schema(
    ("raceId", LONG), ("driverId", LONG), ("stop", STR), ("lap", INT), ("time", STR),
    ("duration", STR), ("milliseconds", INT),
)
LAP_TIMES_SCHEMA = _schema(
    ("raceId", LONG), ("driverId", LONG), ("lap", INT), ("position", INT), ("time", STR),
    ("milliseconds", INT),
)
QUALIFYING_SCHEMA = _schema(
    ("qualifyId", LONG), ("raceId", LONG), ("driverId", LONG), ("constructorId", LONG),
    ("number", INT), ("position", INT), ("q1", STR), ("q2", STR), ("q3", STR),
)

# CSV is read with RFC 4180 quoting (a quote inside a quoted field is doubled),
# so backslashes, such as the two-character "\N" placeholder, stay literal text.
_CSV = {"escape": '"', "mode": "PERMISSIVE"}
_JSON = {"mode": "PERMISSIVE"}
LINEAGE = ("data_source", "file_date", "ingestion_date")


@dataclass(frozen=True)
class Dataset:
    """How one raw dataset is read from a delivery and conformed.

    ``columns`` lists the processed columns in order, each with its raw source:
    a raw column name, or a function building the column from raw names.
    ``partition_by`` is the processed partition column; incremental datasets
    replace one whole race (partition) at a time, snapshots the whole table.
    """

    name: str
    path: str
    fmt: str
    schema: T.StructType
    options: dict = field(default_factory=dict)
    columns: tuple[tuple[str, Source], ...] = ()
    partition_by: str | None = None
    incremental: bool = False

    @property
    def output_columns(self) -> list[str]:
        return [name for name, _ in self.columns] + list(LINEAGE)

    def delivery_path(self, raw_root: str, file_date: str) -> str:
        return f"{raw_root.rstrip('/')}/{file_date}/{self.path}"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Scan raw files by the declared schema (binding CSV fields by position)."""
        return (spark.read.format(self.fmt).schema(self.schema)
                .options(**self.options).load(path))

    def conform(self, raw: DataFrame, data_source: str = "", file_date: str | None = None) -> DataFrame:
        """Rename, derive and stamp lineage; Catalyst collapses it to one projection.

        ``file_date=None`` keeps each row's own ``file_date`` (delivery log input).
        """
        exprs = [(src() if callable(src) else F.col(src)).alias(name) for name, src in self.columns]
        if file_date is None:
            exprs.append(F.col("file_date").cast("string").alias("file_date"))
        stamped = stamp_audit_time(stamp_lineage(raw.select(*exprs), data_source, file_date))
        return stamped.select(*self.output_columns)


CIRCUITS = Dataset(
    "circuits", "circuits.csv", "csv", CIRCUITS_SCHEMA, {"header": "true", **_CSV},
    columns=(
        ("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
        ("location", "location"), ("country", "country"), ("latitude", "lat"),
        ("longitude", "lng"), ("altitude", "alt"),
    ),
)
RACES = Dataset(
    "races", "races.csv", "csv", RACES_SCHEMA, {"header": "true", **_CSV},
    columns=(
        ("race_id", "raceId"), ("round", "round"), ("circuit_id", "circuitId"), ("name", "name"),
        ("date", "date"), ("time", "time"), ("url", "url"),
        ("race_timestamp", lambda: compose_timestamp("date", "time")), ("race_year", "year"),
    ),
    partition_by="race_year",
)
CONSTRUCTORS = Dataset(
    "constructors", "constructors.json", "json", CONSTRUCTORS_SCHEMA, dict(_JSON),
    columns=(
        ("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
        ("name", "name"), ("nationality", "nationality"),
    ),
)
DRIVERS = Dataset(
    "drivers", "drivers.json", "json", DRIVERS_SCHEMA, dict(_JSON),
    columns=(
        ("driver_id", "driverId"), ("driver_ref", "driverRef"), ("number", "number"),
        ("code", "code"), ("name", lambda: full_name("name.forename", "name.surname")),
        ("dob", "dob"), ("nationality", "nationality"),
    ),
)
RESULTS = Dataset(
    "results", "results.json", "json", RESULTS_SCHEMA, dict(_JSON),
    columns=(
        ("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
        ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
        ("position", "position"), ("position_text", "positionText"),
        ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
        ("time", "time"), ("milliseconds", "milliseconds"), ("fastest_lap", "fastestLap"),
        ("rank", "rank"), ("fastest_lap_time", "fastestLapTime"),
        ("fastest_lap_speed", "fastestLapSpeed"),
    ),
    partition_by="race_id", incremental=True,
)
PIT_STOPS = Dataset(
    "pit_stops", "pit_stops.json", "json", PIT_STOPS_SCHEMA, {"multiLine": "true", **_JSON},
    columns=(
        ("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"), ("lap", "lap"),
        ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds"),
    ),
    partition_by="race_id", incremental=True,
)
LAP_TIMES = Dataset(
    "lap_times", "lap_times", "csv", LAP_TIMES_SCHEMA, {"header": "false", **_CSV},
    columns=(
        ("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"),
        ("position", "position"), ("time", "time"), ("milliseconds", "milliseconds"),
    ),
    partition_by="race_id", incremental=True,
)
QUALIFYING = Dataset(
    "qualifying", "qualifying", "json", QUALIFYING_SCHEMA, {"multiLine": "true", **_JSON},
    columns=(
        ("qualifying_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
        ("constructor_id", "constructorId"), ("number", "number"), ("position", "position"),
        ("q1", "q1"), ("q2", "q2"), ("q3", "q3"),
    ),
    partition_by="race_id", incremental=True,
)

DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}
DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
