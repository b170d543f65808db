"""Where the lake lives, and scoped session settings for its jobs.

A lake has two layers, each a catalog database with an absolute location:
``processed`` holds the conformed raw datasets and ``presentation`` the derived
tables.  Every job takes a :class:`Lake` and reads or writes tables by name.
"""

from __future__ import annotations

import contextlib
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession

PROCESSED_TABLES = (
    "circuits",
    "races",
    "constructors",
    "drivers",
    "results",
    "pit_stops",
    "lap_times",
    "qualifying",
)
PRESENTATION_TABLES = (
    "race_results",
    "driver_standings",
    "constructor_standings",
    "calculated_race_results",
)


#: Most tasks that Spark lists a table's folders with.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def shared_work_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, for written tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private temporary folder, registered as its
    checkpoint directory; any other session without it is refused, since a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


#: Jobs that :func:`run_together` submits at a time.
JOBS_AT_ONCE = 8

_settings_lock = threading.Lock()
#: Values that open blocks hold for a setting, after the one it had before the first of them.
_held_settings: dict[tuple[int, str], list[tuple[object, str | None]]] = {}


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for the duration of a block, then restore them.

    Session settings are shared by every thread of the session.  Where blocks of several
    threads overlap, the value of the latest one still open holds for all of them, and the
    last one to end restores the setting.
    """
    block = object()
    with _settings_lock:
        for key, value in settings.items():
            held = _held_settings.setdefault((id(spark), key), [(None, spark.conf.get(key, None))])
            held.append((block, value))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                held = [entry for entry in _held_settings.pop((id(spark), key)) if entry[0] is not block]
                value = held[-1][1]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
                if len(held) > 1:
                    _held_settings[id(spark), key] = held


def run_together(job: Callable, items: Iterable) -> list:
    """Run ``job`` for every item, several at a time; returns the results in order.

    Small jobs take longer to plan and commit than to compute, and the cluster idles
    meanwhile.  Jobs must not depend on each other.  The first error is raised once the
    jobs under way have ended.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return list(pool.map(job, items))


@dataclass(frozen=True)
class Lake:
    """Names and locations of the two layers.

    ``root`` must be an absolute URI or path; the layers live in
    ``<root>/processed`` and ``<root>/presentation``.
    """

    root: str
    processed: str = "processed"
    presentation: str = "presentation"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "lake") -> "Lake":
        """A lake in a new folder with database names no other lake uses."""
        tag = uuid.uuid4().hex[:10]
        lake = cls(
            root=fresh_folder(spark, name),
            processed=f"{name}_processed_{tag}",
            presentation=f"{name}_presentation_{tag}",
        )
        lake.create(spark)
        return lake

    def location(self, layer: str) -> str:
        return f"{self.root}/{'processed' if layer == self.processed else 'presentation'}"

    def table(self, name: str) -> str:
        """Qualified name of a table of either layer."""
        if name in PROCESSED_TABLES:
            return f"{self.processed}.{name}"
        return f"{self.presentation}.{name}"

    def create(self, spark: SparkSession) -> None:
        """Create both databases at their absolute locations if missing.

        Fact tables have a folder for each race.  Unless the session says otherwise, Spark
        starts up to 10,000 tasks to list them, which takes longer than the listing; the
        session gets a few tasks for each core instead.  It keeps this setting, because
        tables are listed when they are read, after the jobs that wrote them.
        """
        if spark.conf.get(LISTING_TASKS) == "10000":
            spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
        for db in (self.processed, self.presentation):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.location(db)}'")

    def reset(self, spark: SparkSession) -> None:
        """Drop both databases with their tables and create them empty."""
        for db in (self.processed, self.presentation):
            spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
        self.create(spark)
