"""Column expressions shared by the jobs; all are built-in Spark functions."""

from paddock.functions.columns import (
    compose_timestamp,
    full_name,
    position_score,
    stamp_audit_time,
    stamp_lineage,
)

__all__ = [
    "compose_timestamp",
    "full_name",
    "position_score",
    "stamp_audit_time",
    "stamp_lineage",
]
