"""Enforce declared types and key constraints during a load, quarantining invalid rows.

A row's `outcome` is the first match among `missing_value`, `overflow`, `orphan`, `repeated_key`
(an earlier valid row has the same key) and `loaded`. Each row is written once, to either the
loaded or the quarantined partition of its table. The `quarantine` table combines the quarantined
partitions and stores each original row as JSON in the `staged` column.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymart.functions.months import month_number, valid_month_or_null
from staymart.functions.nulls import all_not_null
from staymart.operators import constraints
from staymart.operators.dedupe import flag_first
from staymart.operators.frames import union_by_name
from staymart.plans import warehouse
from staymart.plans.staging import Staging
from staymart.plans.warehouse import TABLE_COLUMNS, COLUMN_RENAMES
from staymart.schemas import DECLARED_TYPES
from staymart.session import run_concurrently
from staymart.sources.scratch import materialize
from staymart.sources.snapshots import Draft, Snapshot, SnapshotStore

LOADED = "loaded"

_LEDGER_SCHEMA = (
    "table_name string, outcome string, delivered_at timestamp_ntz, row_no bigint"
)
_COUNTRY_TYPE = DECLARED_TYPES["dim_country"]["country_name"]


def enforce_listing_types(listings: DataFrame) -> DataFrame:
    """Cast the size-constrained listing columns to their declared types and add `violations`."""
    types = DECLARED_TYPES["dim_listing"]
    constrained = listings.withColumnsRenamed(COLUMN_RENAMES).select(
        "listing_id", *types
    )
    return constraints.enforce_types(constrained, types)


def load_monthly(
    store: SnapshotStore, monthly: DataFrame, listings: DataFrame
) -> Snapshot:
    """Publish `fact_monthly` (with declared types, without dimension ids) and its `quarantine`."""
    listing_ids = materialize(listings.select("listing_id").distinct())
    validated = _validate_monthly(monthly, listing_ids, F.lit(False))
    draft = store.begin()
    loaded_path, quarantine_path = _write(draft, "fact_monthly", validated)
    draft.register(
        "fact_monthly", validated.drop("outcome", "staged").schema, [loaded_path]
    )
    quarantine_df = validated.select("listing_id", "date", "outcome", "staged")
    draft.register("quarantine", quarantine_df.schema, [quarantine_path])
    return draft.commit()


def count_outcomes(loaded: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count rows and listings per date and outcome in the output of `load_monthly`."""
    row_count = F.count("*")
    # Loaded rows are unique per listing and date, so the large table needs no distinct count.
    accepted = loaded.groupBy("date").agg(F.lit(LOADED), row_count, row_count)
    rejected = quarantine.groupBy("date", "outcome").agg(
        row_count, F.count_distinct("listing_id")
    )
    return accepted.union(rejected).toDF(
        "date", "outcome", "row_count", "listing_count"
    )


def load_warehouse(store: SnapshotStore, staging: Staging) -> Snapshot:
    """Publish the six warehouse tables with constraints enforced, plus `quarantine` and `ledger`.

    The ledger records each candidate row's table, outcome, and delivery time or row number.
    """
    draft, paths = store.begin(), {}

    def write(name: str, df: DataFrame) -> DataFrame:
        output_columns = {
            *TABLE_COLUMNS[name],
            "outcome",
            "staged",
            "delivered_at",
            "row_no",
        }
        paths[name] = _write(
            draft, name, df.select([c for c in df.columns if c in output_columns])
        )
        draft.register(name, df.select(*TABLE_COLUMNS[name]).schema, paths[name][:1])
        return draft.table(name)

    country_candidates, date_candidates = _validate_dimension_members(staging)
    countries = write("dim_country", country_candidates)
    dates = write("dim_date", date_candidates)
    is_too_long = constraints.overflow_conditions({"country": _COUNTRY_TYPE})["country"]

    def load(name: str, df: DataFrame, required: list[str], key: list[str], order: str):
        validated = _validate_rows(
            df, name, ~all_not_null(*required, *key), is_too_long, key, order
        )
        return write(name, warehouse.with_country_id(validated, countries))

    def load_rentals() -> None:
        required = ["country", "city", "listing_type", "room_type"]
        listings = load(
            "dim_listing", staging.listings, required, ["listing_id"], "delivered_at"
        )
        validated = _validate_monthly(
            staging.monthly, listings.select("listing_id"), is_too_long
        )
        with_country = warehouse.with_country_id(validated, countries)
        write("fact_monthly", warehouse.with_date_id(with_country, dates))

    month_columns = {
        "month": month_number(F.col("month")),
        "month_name": F.col("month"),
    }
    weather = staging.weather.withColumns(month_columns)
    run_concurrently(
        store.spark,
        load_rentals,
        lambda: load("fact_weather", weather, [], ["country", "month"], "row_no"),
        lambda: load(
            "fact_tourism", staging.tourism, [], ["country", "year"], "row_no"
        ),
    )
    loaded_paths, quarantine_paths = zip(*paths.values())
    draft.register(
        "quarantine",
        StructType.fromDDL(f"{_LEDGER_SCHEMA}, staged string"),
        quarantine_paths,
    )
    draft.register(
        "ledger", StructType.fromDDL(_LEDGER_SCHEMA), loaded_paths + quarantine_paths
    )
    return draft.commit()


def summarize_ledger(ledger: DataFrame) -> DataFrame:
    """Count the `load_warehouse` rows per table and outcome, with two reconciliation metrics."""
    return ledger.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.sum("row_no").alias("row_no_sum"),
    )


def _validate_rows(
    staged: DataFrame,
    table: str,
    is_incomplete: Column,
    extra_overflow: Column,
    key: Sequence[str],
    order: str,
    parent_keys: DataFrame | None = None,
) -> DataFrame:
    """Cast rows to the table's declared types, adding `outcome` and, if rejected, `staged`."""
    types = DECLARED_TYPES[table]
    renamed = staged.withColumnsRenamed(COLUMN_RENAMES)
    overflows = reduce(
        or_, constraints.overflow_conditions(types).values(), extra_overflow
    )
    violation = F.when(is_incomplete, "missing_value").when(overflows, "overflow")
    flagged = flag_first(
        renamed.withColumn("defect", violation), [*key, "defect"], [order], "is_first"
    )
    outcome = F.when(F.col("defect").isNotNull(), F.col("defect"))
    if parent_keys is not None:
        flagged = flagged.join(
            parent_keys.withColumn("has_parent", F.lit(True)), key[0], "left"
        )
        outcome = outcome.when(F.col("has_parent").isNull(), "orphan")
    outcome = outcome.when(F.col("is_first"), LOADED).otherwise("repeated_key")
    classified = flagged.select(*renamed.columns, outcome.alias("outcome"))
    staged_json = F.when(F.col("outcome") != LOADED, _as_json(*renamed.columns))
    return constraints.enforce_types(
        classified.withColumn("staged", staged_json), types
    ).drop("violations")


def _validate_monthly(
    monthly: DataFrame, listing_ids: DataFrame, extra_overflow: Column
) -> DataFrame:
    is_incomplete = (
        F.col("country").isNull() | valid_month_or_null(F.col("date")).isNull()
    )
    key = ["listing_id", "date"]
    order = "delivered_at"
    return _validate_rows(
        monthly, "fact_monthly", is_incomplete, extra_overflow, key, order, listing_ids
    )


def _validate_dimension_members(staging: Staging) -> list[DataFrame]:
    """Validate the country and date dimension members, assigning ids only to valid ones."""
    is_date, name = F.col("is_date"), F.col("name")
    is_too_long = constraints.overflow_conditions({"name": _COUNTRY_TYPE})["name"]
    is_missing = is_date & valid_month_or_null(name).isNull()
    outcome = F.when(is_missing, "missing_value").when(is_too_long, "overflow")
    members = materialize(
        warehouse.extract_dimension_members(staging).withColumn("outcome", outcome)
    )
    rejected = members.filter(all_not_null("outcome")).withColumn(
        "staged", _as_json("name")
    )
    dimensions = warehouse.assign_dimension_ids(
        members.filter(~all_not_null("outcome"))
    )
    return [
        union_by_name(
            [valid.withColumn("outcome", F.lit(LOADED)), rejected.filter(in_dimension)]
        )
        for valid, in_dimension in zip(dimensions, (~is_date, is_date))
    ]


def _as_json(*columns: str) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _write(draft: Draft, name: str, validated: DataFrame) -> list[str]:
    """Write rows partitioned by status and return the loaded and quarantined partition paths."""
    status = F.when(F.col("outcome") == LOADED, LOADED).otherwise("quarantined")
    rows = validated.withColumns({"table_name": F.lit(name), "status": status})
    return draft.divide(name, rows, "status", [LOADED, "quarantined"])
