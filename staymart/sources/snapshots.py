"""Publish multiple tables atomically as versioned snapshots.

Each snapshot is written to a new version directory, with the manifest written last. Readers use
the latest directory with a manifest, so they never see a partial or failed write, and a restart
needs no cleanup. A manifest may reference directories from earlier versions, which allows appending
to a table without copying it. Earlier versions are retained for readers that still use them.
Each location supports only one writer at a time.
"""

import copy
import json
import logging
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymart.operators.frames import union_by_name
from staymart.session import run_concurrently
from staymart.sources import filesystem
from staymart.sources.tables import MissingTableError, write_table

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v[0-9]{10}")


@dataclass(frozen=True)
class Snapshot:
    """An immutable published version, unaffected by later commits."""

    spark: SparkSession
    root: str
    version: str
    manifest: dict

    @property
    def notes(self) -> dict:
        """Custom metadata committed with the tables."""
        return self.manifest.get("notes", {})

    def table(self, name: str) -> DataFrame:
        """Read a table as of this version."""
        entry = self.manifest["tables"][name]
        schema = StructType.fromJson(entry["schema"])
        folders = [filesystem.join(self.root, folder) for folder in self._folders(name)]
        # Each partitioned directory must be read with its own `basePath`.
        paths_by_base = defaultdict(
            list, {f: [f] for f in folders if entry.get("partition_by")}
        )
        for partition, version in entry.get("partitions", {}).items():
            base_path = filesystem.join(self.root, version, name)
            paths_by_base[base_path].append(filesystem.join(base_path, partition))
        dfs = [
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            for base_path, paths in paths_by_base.items()
        ]
        df = (
            union_by_name(dfs)
            if dfs
            else self.spark.read.schema(schema).parquet(*folders)
        )
        return df.select(schema.names)

    def _folders(self, name: str) -> list[str]:
        return self.manifest["tables"][name].get("folders", [f"{self.version}/{name}"])


class Draft(Snapshot):
    """An uncommitted version, visible only to its writer until `commit`."""

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table, optionally partitioned by `partition_by`, and read it back."""
        folder = self._store(name, df, partition_by)
        self.register(name, df.schema, [folder], partition_by=partition_by)
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table without rewriting existing data, and read back the new rows."""
        entry = self.manifest["tables"].get(name)
        existing_folders = self._folders(name) if entry else []
        appended_df = self.write(name, df, entry and entry.get("partition_by"))
        self.manifest["tables"][name]["folders"][:0] = existing_folders
        return appended_df

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        folder = self._store(name, df, partition_by)
        entries = filesystem.list_names(self.spark, filesystem.join(self.root, folder))
        new_partitions = {entry: self.version for entry in entries if "=" in entry}
        existing_partitions = (
            self.manifest["tables"].get(name, {}).get("partitions", {})
        )
        self.register(
            name, df.schema, [folder], partitions=existing_partitions | new_partitions
        )

    def divide(
        self, name: str, df: DataFrame, partition_by: str, values: Sequence[str]
    ) -> list[str]:
        """Write `df` partitioned in one pass and return each value's directory, for `register`."""
        df.write.parquet(
            filesystem.join(self.root, self.version, name), partitionBy=partition_by
        )
        folders = [f"{self.version}/{name}/{partition_by}={value}" for value in values]
        for path in (filesystem.join(self.root, folder) for folder in folders):
            if not filesystem.exists(self.spark, path):
                filesystem.create_folder(self.spark, path)
        return folders

    def register(
        self, name: str, schema: StructType, folders: Sequence[str], **layout
    ) -> None:
        """Record a table's schema and `folders` (relative to the root) in the manifest."""
        entry = {"schema": schema.jsonValue(), "folders": list(folders), **layout}
        self.manifest["tables"][name] = entry

    def commit(self, **notes: object) -> Snapshot:
        """Publish all tables atomically by writing the manifest."""
        manifest = self.manifest | {"notes": self.notes | notes}
        path = filesystem.join(self.root, self.version, _MANIFEST)
        filesystem.create_text(self.spark, f"{path}.draft", json.dumps(manifest))
        filesystem.rename(self.spark, f"{path}.draft", path)
        log.info("published %s at %s", self.version, self.root)
        return Snapshot(self.spark, self.root, self.version, manifest)

    def _store(self, name: str, df: DataFrame, partition_by: str | None) -> str:
        folder = f"{self.version}/{name}"
        try:
            write_table(df, filesystem.join(self.root, folder), partition_by)
        except Exception:
            log.error("writing %s failed, so %s stays unpublished", name, self.version)
            raise
        log.info("wrote %s", name)
        return folder


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned snapshots stored under one root directory."""

    spark: SparkSession
    root: str

    def history(self) -> Iterator[Snapshot]:
        """Yield committed snapshots, newest first."""
        for version in reversed(self._versions()):
            path = filesystem.join(self.root, version, _MANIFEST)
            if filesystem.exists(self.spark, path):
                manifest = json.loads(filesystem.read_text(self.spark, path))
                yield Snapshot(self.spark, self.root, version, manifest)

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        return next(self.history(), None)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, raising `MissingTableError` if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise MissingTableError(f"nothing has been published at {self.root}")
        return snapshot

    def begin(self, base: Snapshot | None = None, after: str | None = None) -> Draft:
        """Start a draft of the next version, inheriting the tables and notes of `base` if given.

        Pass a recent version as `after` to avoid listing all versions.
        """
        version = self._next_version(after)
        # If two writers pick the same version, the second fails to create this marker.
        filesystem.create_text(
            self.spark, filesystem.join(self.root, version, "_started"), ""
        )
        manifest = copy.deepcopy(base.manifest) if base else {"tables": {}}
        for name, entry in manifest["tables"].items():
            entry.setdefault("folders", [f"{base.version}/{name}"])
        return Draft(self.spark, self.root, version, manifest)

    def publish(
        self,
        *steps: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
        **notes: object,
    ) -> Snapshot:
        """Run `steps` in order, writing each step's tables concurrently, then commit atomically.

        `partition_by` maps the name of each partitioned table to its partition column.
        """
        draft = self.begin()
        partition_cols = partition_by or {}
        for tables in steps:
            writes = [
                partial(draft.write, n, df, partition_cols.get(n))
                for n, df in tables.items()
            ]
            run_concurrently(self.spark, *writes)
        return draft.commit(**notes)

    def publish_partitions(
        self, name: str, df: DataFrame, partition_by: str
    ) -> Snapshot:
        """Publish a new version based on the latest, overwriting the partitions present in `df`."""
        draft = self.begin(self.latest())
        draft.replace_partitions(name, df, partition_by)
        return draft.commit()

    def _next_version(self, after: str | None) -> str:
        last_version = after or max(self._versions(), default="v0")
        names = (f"v{number:010d}" for number in count(int(last_version[1:]) + 1))
        candidates = ((name, filesystem.join(self.root, name)) for name in names)
        return next(
            name for name, path in candidates if not filesystem.exists(self.spark, path)
        )

    def _versions(self) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch, filesystem.list_names(self.spark, self.root)
            )
        )
