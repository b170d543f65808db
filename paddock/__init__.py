"""paddock: a Spark-native lakehouse for motor-racing data.

Dated deliveries of eight raw datasets (CSV and JSON) are conformed into typed,
lineage-stamped Parquet tables; fact tables are replaced one race at a time, and
presentation tables (race results, season standings, scored finishes) are
recomputed only for the races and seasons a delivery touches.  Reports rank
drivers and teams by dominance and summarise laps, pit stops and qualifying.

Layout:

* ``sources``   -- raw-file scanners, tables declared over raw files, and the
                   delivery log (every delivery of a dataset in one table).
* ``sinks``     -- table writers, including partition replacement.
* ``functions`` -- column expressions (names, timestamps, lineage, scores).
* ``operators`` -- filters, joins, aggregates and rankings over DataFrames.
* ``plans``     -- the jobs: ingestion, presentation, analysis, audits.
* ``streaming`` -- continuous application of result deliveries.
"""

__version__ = "0.1.0"
