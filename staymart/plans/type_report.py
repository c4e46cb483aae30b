"""Incrementally refresh the listing type report without rereading old monthly rows.

The store holds append-only tables of each delivery's totals and listing row counts per listing,
plus the report's additive aggregates. Distinct counts are additive across disjoint sets of
listings, so a delivery is applied by adding the new aggregates of the affected listings and
retracting their previous ones.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.numbers import round_decimal
from staymart.operators.frames import union_by_name
from staymart.operators.rollup import unordered_rollup
from staymart.plans import reports
from staymart.plans.progress import get_pending_batch
from staymart.sources.scratch import materialize
from staymart.sources.snapshots import Snapshot, SnapshotStore

log = logging.getLogger(__name__)

REPORT_TABLE = "report"

_GROUP_KEYS = ("level", "country_name", "listing_type")
_SUM_COLUMNS = ("occupancy_count", "occupancy_sum", "listing_count")


def refresh(
    store: SnapshotStore,
    base_snapshot: Snapshot | None,
    monthly: DataFrame,
    listings: DataFrame,
) -> Snapshot:
    """Apply new deliveries to `base_snapshot` and commit, or return it as is if there are none.

    A late-arriving listing is joined to its earlier monthly rows. If backdated rows were added to
    deliveries already processed, the report is fully recomputed from the input tables.
    """
    pending = get_pending_batch(
        base_snapshot, {"monthly": monthly, "listings": listings}
    )
    if pending.is_backdated:
        log.warning("earlier deliveries have gained rows, so the report starts over")
        return refresh(store, None, monthly, listings)
    if base_snapshot and not pending.row_count:
        return base_snapshot
    draft = store.begin(base_snapshot)
    appended = [
        draft.append(
            "totals", reports.occupancy_totals(pending.tables["monthly"], "listing_id")
        ),
        draft.append(
            "copies",
            reports.count_listing_copies(pending.tables["listings"], "listing_type"),
        ),
    ]
    if base_snapshot:
        affected_ids = materialize(
            union_by_name(table.select("listing_id") for table in appended).distinct()
        )
        current, previous = (
            _aggregate_report(*_read_listing_state(affected_ids, snapshot))
            for snapshot in (draft, base_snapshot)
        )
        retractions = previous.withColumns(
            {name: -F.col(name) for name in _SUM_COLUMNS}
        )
        grouped = union_by_name(
            [base_snapshot.table("cells"), current, retractions]
        ).groupBy(*_GROUP_KEYS)
        aggregates = grouped.agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    else:
        aggregates = _aggregate_report(*appended)
    draft.write(REPORT_TABLE, _format_report(draft.write("cells", aggregates)))
    return draft.commit(progress=pending.progress)


def _read_listing_state(listing_ids: DataFrame, snapshot: Snapshot) -> list[DataFrame]:
    tables = map(snapshot.table, ("totals", "copies"))
    return [table.join(listing_ids, "listing_id", "left_semi") for table in tables]


def _aggregate_report(totals: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Compute the report's additive aggregates. `level` is the number of rolled-up keys."""
    return unordered_rollup(
        reports.weight_totals_by_copies(totals, copy_counts),
        [reports.COUNTRY, reports.LISTING_TYPE],
        level=F.bit_count(F.grouping_id()),
        occupancy_count=F.sum("occupancy_count"),
        occupancy_sum=F.sum("occupancy_sum"),
        listing_count=F.count_distinct("listing_id"),
    )


def _format_report(aggregates: DataFrame) -> DataFrame:
    avg_occupancy = round_decimal(F.try_divide("occupancy_sum", "occupancy_count"), 2)
    order_by = (
        F.col("level") == 2,
        "country_name",
        "level",
        F.asc_nulls_last("listing_type"),
    )
    return aggregates.orderBy(*order_by).select(
        *_GROUP_KEYS[1:], avg_occupancy.alias("avg_occupancy"), "listing_count"
    )
