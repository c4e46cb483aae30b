"""Track a snapshot's high watermark for each input table to support incremental processing."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.sources.snapshots import Snapshot

_INITIAL_PROGRESS = {"until": None, "rows": 0}


class PendingBatch(NamedTuple):
    """The input `tables` filtered to new rows, and the `progress` to save after processing them.

    `is_backdated` flags late-arriving data: a table has more rows at or before its watermark
    than have been processed.
    """

    tables: dict[str, DataFrame]
    row_count: int
    progress: dict[str, dict]
    is_backdated: bool


def get_pending_batch(
    snapshot: Snapshot | None, tables: Mapping[str, DataFrame]
) -> PendingBatch:
    """Return the rows of each table that were delivered after its watermark in `snapshot`.

    A table may contain all deliveries or only recent ones. Only the timestamp is read from rows
    already processed. Rows with a null timestamp are treated as the oldest.
    """
    new_tables = {}
    progress = {}
    row_count = 0
    is_backdated = False
    for name, table in tables.items():
        checkpoint = snapshot.notes["progress"][name] if snapshot else _INITIAL_PROGRESS
        delivered_at = F.col("delivered_at")
        if checkpoint["until"]:
            is_new = delivered_at > F.lit(checkpoint["until"]).cast("timestamp_ntz")
        else:
            is_new = delivered_at.isNotNull() if checkpoint["rows"] else F.lit(True)
        # Collect the timestamp as a string to avoid time zone conversion.
        latest = F.max(F.when(is_new, delivered_at)).cast("string")
        watermark, new_count, total_count = table.agg(
            latest, F.count_if(is_new), F.count("*")
        ).first()
        new_tables[name] = table.filter(is_new)
        progress[name] = {
            "until": watermark or checkpoint["until"],
            "rows": checkpoint["rows"] + new_count,
        }
        row_count += new_count
        is_backdated |= total_count - new_count > checkpoint["rows"]
    return PendingBatch(new_tables, row_count, progress, is_backdated)


def is_watermark_before(snapshot: Snapshot, cutoff: date) -> bool:
    """Check whether every watermark in `snapshot` is earlier than `cutoff`."""
    watermarks = [
        checkpoint["until"] or "" for checkpoint in snapshot.notes["progress"].values()
    ]
    return max(watermarks) < cutoff.isoformat()
