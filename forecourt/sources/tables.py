"""Merge-on-read keyed tables that add upsert support to plain Parquet.

A table is a full snapshot plus the change sets written since. An upsert writes only its own
rows, so its cost depends on the batch size rather than the table size. Compaction merges the
changes into a snapshot that is bucketed by key: joins and uniqueness checks on the key then
avoid shuffling the stored rows, and shuffle only the other side.

Every write goes to a new directory and stays invisible until a small, numbered version file
references it. Readers therefore see either the old version or the new one, and a failed write
leaves the table intact. Files are never overwritten or deleted. A table supports one writer at
a time.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import accumulate
from posixpath import basename
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.joins import bitmap_anti_join_sql
from forecourt.operators.sizing import prepare_join_side
from forecourt.schemas import BIGINT, BOOLEAN, build_schema
from forecourt.session import observe_metrics
from forecourt.sources import bucketed
from forecourt.sources.catalogue import Namespace
from forecourt.sources.storage import Folder

DELETED = "_deleted"
_SEQUENCE = "_sequence"

MAX_CHANGE_SETS = 16
# Change sets are compacted into the snapshot once they reach this fraction of its size.
SNAPSHOT_REWRITE_RATIO = 0.1
# A change set of up to this many rows is validated without a shuffle.
_MAX_SINGLE_TASK_ROWS = 200_000
# Above this limit, changed keys may not be broadcast, and a plain join would shuffle the snapshot.
_MAX_DIRECT_JOIN_ROWS = 200_000

CommitMetadata = Mapping[str, str | int | None]
WriteOperation = Literal["replace", "upsert", "compact"]


class ConstraintError(ValueError):
    """An entire write was rejected because of a null in a required column or a duplicate key."""


@dataclass(frozen=True)
class Snapshot:
    """A data directory with one row per key, and its bucket count if it is bucketed."""

    path: str
    buckets: int | None = None


@dataclass(frozen=True)
class ChangeSet:
    """A data directory with the rows that one upsert wrote or deleted."""

    path: str
    n_rows: int


def count_change_rows(change_sets: Iterable[ChangeSet]) -> int:
    """Return the total row count of the change sets."""
    return sum(change_set.n_rows for change_set in change_sets)


@dataclass(frozen=True)
class Version:
    """A table version: its data directories, write operation and commit metadata (`notes`).

    `sequence` orders row changes. Unlike `number`, it is not reset in a branch.
    """

    number: int = 0
    write: WriteOperation = "replace"
    snapshot: Snapshot | None = None
    change_sets: Sequence[ChangeSet] = ()
    notes: CommitMetadata = field(default_factory=dict)
    sequence: int = 0

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Parse the contents of a version file."""
        manifest = json.loads(text)
        snapshot = manifest["snapshot"] and Snapshot(**manifest["snapshot"])
        change_sets = [
            ChangeSet(**change_set) for change_set in manifest["change_sets"]
        ]
        return cls(**{**manifest, "snapshot": snapshot, "change_sets": change_sets})

    @property
    def paths(self) -> list[str]:
        """The version's data directories, oldest first."""
        return [part.path for part in (self.snapshot, *self.change_sets) if part]

    def followed_by(
        self,
        write: WriteOperation,
        snapshot: Snapshot,
        change_sets: Sequence[ChangeSet] = (),
    ) -> "Version":
        """Return the next version. Commit metadata carries over until a writer overwrites it."""
        return Version(
            self.number + 1, write, snapshot, change_sets, self.notes, self.sequence + 1
        )

    def noting(self, notes: CommitMetadata | None) -> "Version":
        """Return a copy of this version with `notes` merged into its commit metadata."""
        return replace(self, notes={**self.notes, **(notes or {})})


class KeyedTable:
    """A versioned Parquet table with one row per key.

    `internal` lists bookkeeping columns used by jobs: they are hidden from readers by default and
    optional for writers. If `required` columns are declared, every write is validated against
    not-null and unique-key constraints; otherwise writes are not validated. Once `namespace` exists
    in the catalogue, every commit points the view named by the `view` template at the new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        internal: Sequence[str] = (),
        required: Sequence[str] = (),
        namespace: Namespace | None = None,
        view: str = "",
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema.toNullable()
        self.keys = list(keys)
        self.internal = list(internal)
        self.required = list(required)
        self.namespace, self._view = namespace, view
        self._known = Version()

    def version(self) -> Version:
        """Return the latest published version, or version 0 if the table doesn't exist."""
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        number, step = self._known.number, 1
        while step:
            if self.folder.holds(_get_version_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._known.number:
            self._known = self._version_numbered(number)
        return self._known

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.version().number > 0

    def read(self, number: int | None = None, internal: bool = False) -> DataFrame:
        """Read a version, by default the latest. Later writes don't affect the DataFrame."""
        rows = self._rows(self._version_numbered(number))
        return rows if internal or not self.internal else rows.drop(*self.internal)

    def rows_with(
        self,
        keys_df: DataFrame,
        number: int | None = None,
        within: Column | str = "true",
    ) -> DataFrame:
        """Return a version's rows whose key is in `keys_df`, including internal columns.

        `keys_df` has all or some of the key columns. Unlike a join to `read`, this filters out
        other rows at scan time, before changes are merged. `within` is a predicate that all the
        keys satisfy, which is pushed down to the scans for data skipping.
        """
        version = self._version_numbered(number)
        matched_df = (
            self._snapshot(version)
            .filter(within)
            .join(keys_df, keys_df.columns, "left_semi")
        )
        if not version.change_sets:
            return matched_df
        changes = self._changes(version.change_sets).filter(within)
        changes = changes.join(keys_df, keys_df.columns, "left_semi")
        history = changes.unionByName(matched_df, allowMissingColumns=True)
        return (
            self._last_states(history)
            .filter(f"{DELETED} IS NOT TRUE")
            .drop(DELETED, _SEQUENCE)
        )

    def sizes(self, numbers: Iterable[int]) -> list[int]:
        """Return the row count of each version. Consecutive upserts are counted in one pass."""
        versions, row_counts = [
            self._version_numbered(number) for number in numbers
        ], {}
        for version in sorted(versions, key=lambda version: -version.number):
            if tuple(version.paths) not in row_counts:
                row_counts |= self._sizes_up_to(version)
        return [row_counts[tuple(version.paths)] for version in versions]

    def upserts_between(
        self, from_version: int, to_version: int
    ) -> list[ChangeSet] | None:
        """Return the change sets between two versions, or `None` if the range has a replacement."""
        versions = [
            self._version_numbered(number)
            for number in range(from_version + 1, to_version + 1)
        ]
        if any(version.write == "replace" for version in versions):
            return None
        return [
            version.change_sets[-1] for version in versions if version.write == "upsert"
        ]

    def net_changes(self, change_sets: Sequence[ChangeSet]) -> DataFrame:
        """Return the latest row per key in the change sets, with its `DELETED` flag."""
        changes = self._changes(change_sets)
        return self._last_states(changes) if len(change_sets) > 1 else changes

    def changed_keys(self, change_sets: Sequence[ChangeSet]) -> DataFrame:
        """Return the keys in the change sets, for a semi or anti join. May contain duplicates."""
        return prepare_join_side(
            self._changes(change_sets).selectExpr(*self.keys),
            count_change_rows(change_sets),
        )

    @property
    def view(self) -> str:
        """The qualified name of the view that exposes the latest version to any session."""
        return self._view.format(self.namespace.name)

    def publish_view(self) -> None:
        """Point `view` at the latest version, if the table's namespace exists in the catalogue."""
        if self.namespace and self.namespace.exists():
            latest = self.version()
            self.namespace.point(self.view, self._view_query(latest))
            # Retain the previous version's catalogue entries, as a reader may be resolving them.
            previous, expired = (
                self._version_numbered(max(latest.number - n, 0)) for n in (1, 2)
            )
            for path in set(expired.paths) - {*previous.paths, *latest.paths}:
                self.namespace.forget(path)

    def create_if_absent(self) -> None:
        """Publish an empty table if the table doesn't exist."""
        if not self.exists():
            self.publish(Version(number=1))

    def adopt(self, parquet_path: str, verify: bool = True) -> None:
        """Publish existing Parquet data as the table's contents, without copying it.

        Validation can be skipped for a copy of a table that already enforced the constraints.
        """
        snapshot = Snapshot(Folder(self.spark, parquet_path).uri)
        version = self.version().followed_by("replace", snapshot)
        self.publish(self._verified(version) if verify else version)

    def branch_from(self, other: "KeyedTable", kept_notes: Sequence[str] = ()) -> None:
        """Create this table as a shallow clone of the latest version of `other`."""
        source_version = other.version()
        notes = {
            name: value
            for name, value in source_version.notes.items()
            if name in kept_notes
        }
        self.publish(replace(source_version, number=1, write="replace", notes=notes))

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Replace the table's contents with `rows`, which must be unique by key."""
        self.publish(self.stage_replacement(rows).noting(notes))

    def upsert(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Insert new keys and update existing ones. `rows` must be unique by key.

        A row whose optional `DELETED` column is true deletes its key instead.
        """
        self.publish(self.stage(rows).noting(notes))

    def stage_replacement(self, rows: DataFrame) -> Version:
        """Stage a replacement, which is invisible to readers until `publish` commits it."""
        current = self.version()
        snapshot = Snapshot(self._write(self._conformed(rows)))
        return self._verified(current.followed_by("replace", snapshot))

    def stage(self, rows: DataFrame) -> Version:
        """Stage an upsert, which is invisible to readers until `publish` commits it."""
        current = self.version()
        is_deleted = f"{DELETED} IS TRUE" if DELETED in rows.columns else "false"
        if current.snapshot is None:
            return self.stage_replacement(rows.filter(f"NOT ({is_deleted})"))
        changes = self._conformed(
            rows,
            f"{is_deleted} AS {DELETED}",
            f"{current.sequence + 1}L AS {_SEQUENCE}",
        )
        change_sets = [*current.change_sets, self._write_changes(changes)]
        return self._verified(
            current.followed_by("upsert", current.snapshot, change_sets)
        )

    def breaches(self, rows: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
        """Count constraint violations per batch.

        Returns `n_rows`, `null_rows` (rows with a null in a key or required column) and
        `repeated_keys` (duplicated non-null keys).
        """
        has_null_required, has_null_key = (
            " OR ".join(f"{name} IS NULL" for name in column_names)
            for column_names in ([*self.keys, *self.required], self.keys)
        )
        key_counts_df = rows.groupBy(*batch_cols, *self.keys).agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({has_null_required}) AS null_rows"),
        )
        return key_counts_df.groupBy(*batch_cols).agg(
            F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
            F.expr("coalesce(sum(null_rows), 0) AS null_rows"),
            F.expr(f"count_if(n_rows > 1 AND NOT ({has_null_key})) AS repeated_keys"),
        )

    def staged_rows(self, version: Version) -> DataFrame:
        """Return the rows written when `version` was staged, including internal columns."""
        return self._scan(self.schema, version.paths[-1:])

    def publish(self, version: Version) -> None:
        """Commit `version`. Raises `FileExistsError` if another writer committed first."""
        self.folder.create_text(
            _get_version_path(version.number), json.dumps(asdict(version))
        )
        self._known = version
        self.publish_view()

    def fold_changes(self) -> None:
        """Compact the change sets once there are at least `MAX_CHANGE_SETS`.

        They are merged into one change set, or into the snapshot if they are large relative to it.
        """
        version = self.version()
        if len(version.change_sets) < MAX_CHANGE_SETS:
            return
        snapshot_path, *change_set_paths = version.paths
        if self._size_of(change_set_paths) >= SNAPSHOT_REWRITE_RATIO * self._size_of(
            [snapshot_path]
        ):
            self.compact()
        else:
            merged_change_set = self._write_changes(
                self.net_changes(version.change_sets)
            )
            self.publish(
                version.followed_by("compact", version.snapshot, [merged_change_set])
            )

    def compact(self) -> None:
        """Rewrite the table as a single bucketed snapshot, unless it already is one."""
        current = self.version()
        if current.snapshot and (current.change_sets or not current.snapshot.buckets):
            path = self._new_path()
            n_buckets = bucketed.write(
                self._rows(current), path, self.keys, self.size_in_bytes()
            )
            self.publish(current.followed_by("compact", Snapshot(path, n_buckets)))

    def size_in_bytes(self) -> int:
        """Return the total size of the latest version's data files."""
        return self._size_of(self.version().paths)

    def unused_folders(self, min_retained_version: int) -> list[str]:
        """List the table's own data directories unreferenced from `min_retained_version` onward.

        This includes those of in-progress writes, so call it only while no job is running.
        """
        latest = self.version().number
        retained_versions = map(
            self._version_numbered,
            range(max(min(min_retained_version, latest), 0), latest + 1),
        )
        # Compare base names, as the table may have been written via another path to its directory.
        referenced_names = {
            basename(path) for version in retained_versions for path in version.paths
        }
        return [
            path
            for path in self.folder.entries_of("data")
            if basename(path) not in referenced_names
        ]

    def _size_of(self, paths: Iterable[str]) -> int:
        return sum(Folder(self.spark, path).size_in_bytes() for path in paths)

    def _sizes_up_to(self, version: Version) -> dict[tuple[str, ...], int]:
        """Return row counts for `version` and the versions it builds on, keyed by their paths.

        If its change sets contain deletes, only `version` itself is counted.
        """
        paths = tuple(version.paths)
        change_sets = version.change_sets
        if not change_sets or not self._changes(change_sets).filter(DELETED).isEmpty():
            return {paths: self._rows(version).count()}
        dfs = [
            self._snapshot(version),
            *(self._changes([change_set]) for change_set in change_sets),
        ]
        key_dfs = (
            df.selectExpr(*self.keys, f"{step} AS _step") for step, df in enumerate(dfs)
        )
        step_counts = (
            reduce(DataFrame.union, key_dfs)
            .groupBy(*self.keys)
            .agg(
                F.expr("min(nullif(_step, 0)) AS _first"),
                F.expr("count_if(_step = 0) AS _held"),
            )
            .groupBy("_first")
            .agg(F.sum("_held"), F.count("*"))
            .collect()
        )
        inserts_by_step = {
            step: n_keys - n_existing for step, n_existing, n_keys in step_counts
        }
        inserts_by_step[0] = sum(n_existing for _, n_existing, _ in step_counts)
        row_counts = accumulate(
            inserts_by_step.get(step, 0) for step in range(len(paths))
        )
        return {paths[:end]: n_rows for end, n_rows in enumerate(row_counts, 1)}

    def _verified(self, staged: Version) -> Version:
        if self.required:
            rows = self.staged_rows(staged)
            is_small = (
                staged.change_sets
                and staged.change_sets[-1].n_rows <= _MAX_SINGLE_TASK_ROWS
            )
            (violations,) = self.breaches(
                rows.coalesce(1) if is_small else rows
            ).collect()
            if violations.null_rows or violations.repeated_keys:
                raise ConstraintError(
                    f"{self.folder.uri} refuses {violations.null_rows} rows with a null in a required"
                    f" column and {violations.repeated_keys} repeated keys."
                )
        return staged

    def _view_query(self, version: Version) -> str:
        """Build the SQL equivalent of `read` over the catalogue's tables."""
        public_schema = StructType(
            [f for f in self.schema if f.name not in self.internal]
        )
        if (snapshot := version.snapshot) is None:
            return _build_empty_query(public_schema)
        columns = ", ".join(public_schema.fieldNames())
        keys = ", ".join(self.keys)
        bucketing_sql = (
            bucketed.bucketing_clause(self.keys, snapshot.buckets)
            if snapshot.buckets
            else ""
        )
        snapshot_sql = f"SELECT {columns} FROM {self.namespace.table_over(snapshot.path, public_schema, bucketing_sql)}"
        if not version.change_sets:
            return snapshot_sql
        change_schema = build_schema(
            public_schema, **{DELETED: BOOLEAN, _SEQUENCE: BIGINT}
        )
        tables = (
            self.namespace.table_over(change_set.path, change_schema)
            for change_set in version.change_sets
        )
        changes_sql = " UNION ALL ".join(f"TABLE {table}" for table in tables)
        unchanged_sql = f"{snapshot_sql} ANTI JOIN ({changes_sql}) USING ({keys})"
        if _needs_prefilter(version):
            n_rows = count_change_rows(version.change_sets)
            unchanged_sql = bitmap_anti_join_sql(
                f"({snapshot_sql})", f"({changes_sql})", self.keys, n_rows
            )
        if len(version.change_sets) == 1:
            return f"{unchanged_sql} UNION ALL SELECT {columns} FROM ({changes_sql}) WHERE NOT {DELETED}"
        next_sequence = (
            f"lead({_SEQUENCE}) OVER (PARTITION BY {keys} ORDER BY {_SEQUENCE})"
        )
        return f"""{unchanged_sql}
            UNION ALL SELECT {columns} FROM (SELECT *, {next_sequence} AS _next FROM ({changes_sql}))
            WHERE _next IS NULL AND NOT {DELETED}"""

    def _version_numbered(self, number: int | None) -> Version:
        if number is None:
            return self.version()
        if number == self._known.number:
            return self._known
        if number == 0:
            return Version()
        return Version.from_json(self.folder.read_text(_get_version_path(number)))

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.sql(_build_empty_query(schema))
        return self.spark.read.schema(schema).parquet(*paths)

    def _changes(self, change_sets: Sequence[ChangeSet]) -> DataFrame:
        schema = build_schema(self.schema, **{DELETED: BOOLEAN, _SEQUENCE: BIGINT})
        return self._scan(schema, [change_set.path for change_set in change_sets])

    def _last_states(self, history: DataFrame) -> DataFrame:
        # A key has at most one row per version, which bounds the window partition size.
        next_sequence = F.lead(_SEQUENCE).over(
            Window.partitionBy(*self.keys).orderBy(_SEQUENCE)
        )
        return (
            history.withColumn("_next", next_sequence)
            .filter("_next IS NULL")
            .drop("_next")
        )

    def _snapshot(self, version: Version) -> DataFrame:
        snapshot = version.snapshot
        if snapshot and snapshot.buckets:
            return bucketed.read(
                self.spark, snapshot.path, self.schema, self.keys, snapshot.buckets
            )
        return self._scan(self.schema, version.paths[:1])

    def _rows(self, version: Version) -> DataFrame:
        snapshot_df = self._snapshot(version)
        change_sets = version.change_sets
        if not change_sets:
            return snapshot_df
        column_names = self.schema.fieldNames()
        if _needs_prefilter(version):
            query = bitmap_anti_join_sql(
                "{stored}", "{changes}", self.keys, count_change_rows(change_sets)
            )
            unchanged_df = self.spark.sql(
                query, stored=snapshot_df, changes=self._changes(change_sets)
            )
        else:
            unchanged_df = snapshot_df.join(
                self.changed_keys(change_sets), self.keys, "left_anti"
            )
        upserted_df = self.net_changes(change_sets).filter(f"NOT {DELETED}")
        return unchanged_df.selectExpr(*column_names).union(
            upserted_df.selectExpr(*column_names)
        )

    def _conformed(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast `rows` to the table schema by name, drop other columns and add `extra_exprs`."""
        missing_internal_cols = set(self.internal) - set(rows.columns)
        casts = [
            f"CAST({'NULL' if f.name in missing_internal_cols else f.name} AS {f.dataType.simpleString()})"
            f" AS {f.name}"
            for f in self.schema
        ]
        return rows.selectExpr(*casts, *extra_exprs)

    def _new_path(self) -> str:
        return f"{self.folder.uri}/data/{uuid.uuid4().hex}"

    def _write(self, rows: DataFrame) -> str:
        path = self._new_path()
        rows.write.parquet(path)
        return path

    def _write_changes(self, changes: DataFrame) -> ChangeSet:
        observed_df, observation = observe_metrics(changes, n_rows="count(*)")
        return ChangeSet(self._write(observed_df), observation.get["n_rows"])


def _needs_prefilter(version: Version) -> bool:
    return (
        not version.snapshot.buckets
        and count_change_rows(version.change_sets) > _MAX_DIRECT_JOIN_ROWS
    )


def _build_empty_query(schema: StructType) -> str:
    """Build a query that the optimizer recognizes as empty and can eliminate from joins."""
    nulls = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
    return f"SELECT {', '.join(nulls)} WHERE false"


def _get_version_path(number: int) -> str:
    return f"versions/{number:012d}.json"
