"""Incrementally load deliveries into a published warehouse, preserving existing files and IDs."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.functions.nulls import all_not_null
from staymart.operators.frames import union_by_name, union_with_label
from staymart.operators.running import number_rows
from staymart.plans.progress import get_pending_batch
from staymart.plans.staging import Staging
from staymart.plans.warehouse import Warehouse, build_dimensions
from staymart.session import run_concurrently
from staymart.sources.scratch import materialize
from staymart.sources.snapshots import Snapshot, SnapshotStore

# The (surrogate key, natural key) columns of each dimension with generated IDs.
_DIMENSION_KEYS = {
    "dim_country": ("country_id", "country_name"),
    "dim_date": ("date_id", "date_actual"),
}
# Keys of the insert-only fact tables, where the first row loaded for a key is never updated.
_INSERT_ONLY_KEYS = {
    "fact_weather": ["country_id", "month"],
    "fact_tourism": ["country_id", "year"],
}
_REFERENCING_TABLES = {
    "listing_rows": "dim_listing",
    "monthly_rows": "fact_monthly",
    "tourism_rows": "fact_tourism",
    "weather_rows": "fact_weather",
}


def append_delivery(store: SnapshotStore, staging: Staging) -> Snapshot:
    """Atomically append new staged rows to the store's warehouse.

    New rows are rental rows delivered after the last loaded delivery, and tourism and weather rows
    with new keys. New countries and months get the next IDs in sort order. Nothing is published
    if there are no new rows, so the load is idempotent. An empty store gets an initial load.
    """
    snapshot = store.latest()
    if snapshot and "progress" not in snapshot.notes:
        raise ValueError(
            f"{store.root} holds a full load, which doesn't record its deliveries"
        )
    pending = get_pending_batch(
        snapshot, {"listings": staging.listings, "monthly": staging.monthly}
    )
    if pending.is_backdated:
        raise ValueError(
            "deliveries that are loaded already have gained rows: load anew"
        )
    delivery = staging._replace(**pending.tables)
    if snapshot:
        new_rows = _get_new_rows(Warehouse.read(snapshot), delivery)
        if not pending.row_count and all(
            new_rows[name].isEmpty() for name in _INSERT_ONLY_KEYS
        ):
            return snapshot
    else:
        new_rows = Warehouse.build(delivery).tables()
    draft = store.begin(snapshot)
    run_concurrently(
        store.spark, *[partial(draft.append, *entry) for entry in new_rows.items()]
    )
    max_ids = {name: draft.table(name).count() for name in _DIMENSION_KEYS}
    return draft.commit(
        progress=pending.progress, loads=[*draft.notes.get("loads", []), max_ids]
    )


def count_member_references(snapshot: Snapshot) -> DataFrame:
    """Count the rows referencing each country and month, and identify the load that added it."""
    tables = Warehouse.read(snapshot).tables()
    month = F.date_format("date_actual", "yyyy-MM")
    member_names = {"dim_country": F.col("country_name"), "dim_date": month}
    counts = [
        F.count_if(F.col("use") == label).alias(label) for label in _REFERENCING_TABLES
    ]

    def count_references(dimension: str) -> DataFrame:
        key = _DIMENSION_KEYS[dimension][0]
        references = {
            label: tables[t].select(key)
            for label, t in _REFERENCING_TABLES.items()
            if key in tables[t].columns
        }
        members = tables[dimension].select(key, member_names[dimension].alias("member"))
        max_ids = F.lit([load[dimension] for load in snapshot.notes["loads"]])
        return (
            union_with_label(references | {"member": members}, "use")
            .filter(all_not_null(key))
            .groupBy(F.col(key).alias("member_id"))
            .agg(F.max("member").alias("member"), *counts)
            .withColumn(
                "load_no",
                F.size(F.filter(max_ids, lambda n: n < F.col("member_id"))) + 1,
            )
            .select("member_id", "member", "load_no", *_REFERENCING_TABLES)
        )

    return union_with_label(
        {name.removeprefix("dim_"): count_references(name) for name in _DIMENSION_KEYS},
        "dimension",
    )


def _get_new_rows(published: Warehouse, delivery: Staging) -> dict[str, DataFrame]:
    """Return the rows to append to each table."""
    existing, new_rows = published.tables(), {}
    for (name, (key, natural_key)), incoming in zip(
        _DIMENSION_KEYS.items(), build_dimensions(delivery)
    ):
        new_members = number_rows(
            _exclude_existing(incoming, existing[name], [natural_key]), [key], "number"
        )
        next_id = (F.col("number") + existing[name].count()).cast("int")
        new_rows[name] = new_members.withColumn(key, next_id).drop("number")
    keyed = Warehouse.keyed_by(
        delivery,
        *[union_by_name([existing[name], new_rows[name]]) for name in _DIMENSION_KEYS],
    )
    for name, key in _INSERT_ONLY_KEYS.items():
        new_rows[name] = materialize(
            _exclude_existing(keyed.tables()[name], existing[name], key)
        )
    return keyed.tables() | new_rows


def _exclude_existing(
    incoming: DataFrame, existing: DataFrame, join_keys: list[str]
) -> DataFrame:
    join_condition = reduce(
        and_, [incoming[key].eqNullSafe(existing[key]) for key in join_keys]
    )
    return incoming.join(existing, join_condition, "left_anti")
