"""Parquet-backed table types for job output. Each assumes a single writer at a time."""

from __future__ import annotations

import json
from collections import Counter, deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirflow.functions.expressions import derive, column_list, summarize
from weirflow.functions.sizes import row_bytes
from weirflow.functions.times import utc_date
from weirflow.operators.ranking import latest_row
from weirflow.session import BUCKET_BYTES, TABLE_BUCKETS, setting
from weirflow.sources.folders import Folder
from weirflow.sources.tables import create_small_dataframe
from weirflow.workspace import checkpoint, unique_shared_path

# Number of keyed table versions to retain for readers that started before the latest commit.
RETAINED_VERSIONS = 100


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, prefix: str
) -> Folder:
    """Return a job's output folder: ``out_dir`` if given, otherwise a unique folder in shared storage."""
    return Folder(spark, out_dir or unique_shared_path(spark, prefix))


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores a full snapshot on every write. Readers see the latest committed version."""

    folder: Folder

    def version(self) -> int | None:
        latest = self.folder.latest_version()
        return latest[0] if latest else None

    def read(self, initial: DataFrame | None = None) -> DataFrame:
        """Read the latest version, falling back to ``initial`` if none has been committed."""
        latest = self.folder.latest_version()
        if latest:
            reader = self.folder.spark.read
            return (
                reader if initial is None else reader.schema(initial.schema)
            ).parquet(latest[1].path)
        if initial is None:
            raise FileNotFoundError(f"No complete table in {self.folder.path}")
        return initial

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as a new version and return it as read back from storage."""
        with self.folder.new_version(version) as target:
            df.write.parquet(target.path)
        return self.folder.spark.read.schema(df.schema).parquet(target.path)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        initial: DataFrame | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Upsert whole rows by key and return the updated table as read back from storage."""
        existing_df = self.read(df.limit(0) if initial is None else initial)
        return self.write(
            existing_df.join(df, list(keys), "left_anti").unionByName(df), version
        )


class KeyedTable:
    """A copy-on-write table that is updated by key. Each write rewrites only the affected partitions.

    Rows are partitioned by a hash bucket of ``bucket_by`` (default: the keys) and, with ``daily``, by the UTC date of
    ``ts``. The bucket count of the table, or of a date, doubles whenever a write would exceed the bucket size limit.
    That write rewrites all of those buckets, so the cost of later small writes does not grow with the table.

    Each version has a manifest of its partition paths, so commits are atomic. A writer deletes the partitions it
    wrote once its last ``kept_versions`` versions no longer reference them.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        *,
        bucket_by: Sequence[str] | None = None,
        daily: bool = False,
        kept_versions: int = RETAINED_VERSIONS,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._bucket_by = column_list(bucket_by or keys)
        self._daily = daily
        self._written: dict[str, set[str]] = {}
        self._needed: deque[set[str]] = deque(maxlen=max(kept_versions, 1))

    def version(self) -> int | None:
        latest = self.folder.latest_version()
        return latest[0] if latest else None

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first write."""
        return self._read(self._manifest()["partitions"].values())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        manifest = self._manifest()
        affected_parts = self._bytes_by_part(df, manifest)
        return self._read(
            [
                path
                for part, path in manifest["partitions"].items()
                if part in affected_parts
            ]
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert whole rows by key."""
        self.merge(
            df,
            lambda old_df, new_df: old_df.join(
                new_df, self.keys, "left_anti"
            ).unionByName(new_df),
            version,
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Replace the partitions affected by ``df`` with ``merge_fn(their existing rows, df)``.

        ``df`` is evaluated more than once, so checkpoint it if it is expensive to compute.
        """
        schema = StructType.fromDDL(self.schema)
        df, manifest = (
            df.select(*(df[field.name].cast(field.dataType) for field in schema)),
            self._manifest(),
        )
        incoming_bytes = self._bytes_by_part(df, manifest)
        existing = manifest["partitions"]
        resized = self._grown_buckets(incoming_bytes, manifest)
        manifest["grown"] |= resized
        replaced = {
            part: path
            for part, path in existing.items()
            if part in incoming_bytes or _parse_partition_date(part) in resized
        }
        merged_df = derive(
            merge_fn(self._read(replaced.values()), df).select(*schema.names),
            part=self._part(manifest),
        )
        with self.folder.new_version(version) as target:
            merged_df.hint("rebalance", "part").write.partitionBy("part").parquet(
                target.path
            )
            version_name = target.path.rpartition("/")[2]
            written = {
                part: f"{version_name}/{part}"
                for part in target.names()
                if part.startswith("part=")
            }
            partitions = {
                part: path for part, path in existing.items() if part not in replaced
            } | written
            target.write_text(
                "_partitions.json", json.dumps(manifest | {"partitions": partitions})
            )
        self._written[version_name] = set(written.values())
        self._needed.append({version_name, *partitions.values()})
        self._expire()

    def _manifest(self) -> dict:
        """Load the manifest: initial ``buckets`` count, per-date overrides in ``grown``, and ``partitions`` paths."""
        latest = self.folder.latest_version()
        defaults = {
            "buckets": setting(self.folder.spark, TABLE_BUCKETS),
            "grown": {},
            "partitions": {},
        }
        return (
            defaults | json.loads(latest[1].read_text("_partitions.json"))
            if latest
            else defaults
        )

    def _part(self, manifest: dict) -> str:
        date_expr = f"string({utc_date('ts')})" if self._daily else "''"
        num_buckets = manifest["buckets"]
        if when_clauses := " ".join(
            f"WHEN '{date}' THEN {count}" for date, count in manifest["grown"].items()
        ):
            num_buckets = f"CASE {date_expr} {when_clauses} ELSE {num_buckets} END"
        bucket_expr = f"string(pmod(xxhash64({self._bucket_by}), {num_buckets}))"
        return (
            f"concat({date_expr}, '-', {bucket_expr})" if self._daily else bucket_expr
        )

    def _bytes_by_part(self, df: DataFrame, manifest: dict) -> dict[str, int]:
        """Estimate the size of ``df`` in bytes per target partition."""
        with_part_df = derive(df, _part=f"'part=' || {self._part(manifest)}")
        return dict(
            summarize(with_part_df, ["_part"], _bytes=f"sum({row_bytes(df.schema)})")
            .dropna()
            .collect()
        )

    def _grown_buckets(
        self, incoming_bytes: dict[str, int], manifest: dict
    ) -> dict[str, int]:
        """Return the new bucket count for each date that the incoming data would push over the size limit."""
        bytes_by_date = Counter()
        resized = {}
        max_bucket_bytes = setting(self.folder.spark, BUCKET_BYTES)
        for part, size in incoming_bytes.items():
            bytes_by_date[_parse_partition_date(part)] += size
        for part, path in manifest["partitions"].items():
            if _parse_partition_date(part) in bytes_by_date:
                bytes_by_date[_parse_partition_date(part)] += (
                    self.folder / path
                ).size()
        for date, size in bytes_by_date.items():
            num_buckets = manifest["grown"].get(date, manifest["buckets"])
            while size > num_buckets * max_bucket_bytes:
                num_buckets = resized[date] = 2 * num_buckets
        return resized

    def _read(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            *((self.folder / path).path for path in paths)
        )

    def _expire(self) -> None:
        referenced = set().union(*self._needed)
        for version_name, paths in list(self._written.items()):
            for path in paths - referenced:
                (self.folder / path).remove()
            paths &= referenced
            if not paths and version_name not in referenced:
                (self.folder / version_name).remove()
                del self._written[version_name]


def _parse_partition_date(part: str) -> str:
    """Return the date in a partition name, or an empty string if the table is not partitioned by date."""
    return part.removeprefix("part=").rpartition("-")[0]


class ChangeLog:
    """A merge-on-read table for streaming jobs. Each commit appends only the changed rows, regardless of table size.

    ``fold`` reduces log rows to the current rows, by default keeping the latest row per key. It must give the same
    result on a partially compacted log. Each commit is compacted with the preceding segments that are at most twice
    its size, which keeps both the file count and write amplification low.

    A current row that matches the ``is_deleted`` predicate is a tombstone for its key and is hidden from readers.

    A writer deletes the segments it wrote ``kept_versions`` commits after compaction supersedes them.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame] | None = None,
        kept_versions: int = RETAINED_VERSIONS,
        is_deleted: str = "false",
    ) -> None:
        self.folder = folder
        self.keys = list(keys)
        self._kept_versions = kept_versions
        self._is_deleted = is_deleted
        self._fields = StructType.fromDDL(f"{schema}, change_no BIGINT")
        self._fold = fold or partial(latest_row, keys=self.keys, order=["change_no"])
        self._written: set[str] = set()
        self._folded_away: deque[set[str]] = deque()

    def version(self) -> int | None:
        latest = self.folder.latest_version()
        return latest[0] if latest else None

    def read(self, of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``of``."""
        log_df = self._read(self._sizes())
        filtered_df = (
            log_df
            if of is None
            else log_df.join(of.select(self.keys).distinct(), self.keys, "left_semi")
        )
        return (
            self._fold(filtered_df)
            .where(f"NOT ({self._is_deleted})")
            .select(self._fields.names[:-1])
        )

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` to the log atomically. This is a no-op if ``df`` is empty and no ``version`` is given."""
        row_counts, df = self._sizes(), checkpoint(df)
        num_rows, to_compact = df.count(), set()
        if version is None:
            if not num_rows:
                return
            version = self.version() + 1 if row_counts else 0
        for segment in sorted(row_counts, reverse=True):
            if row_counts[segment] > 2 * num_rows:
                break
            num_rows += row_counts.pop(segment)
            to_compact.add(segment)

        versioned_df = df.withColumn("change_no", F.lit(version))
        changes_df = versioned_df.select(
            *(versioned_df[field.name].cast(field.dataType) for field in self._fields)
        )
        if to_compact:
            changes_df = self._fold(
                self._read(to_compact).unionByName(changes_df)
            ).select(self._fields.names)
        with self.folder.new_version(version) as target:
            changes_df.write.parquet(target.path)
            segment = target.path.rpartition("/")[2]
            target.write_text(
                "_sizes.json",
                json.dumps(
                    row_counts
                    | {
                        segment: (
                            self._read([segment]).count() if to_compact else num_rows
                        )
                    }
                ),
            )
        self._written.add(segment)
        self._folded_away.append(to_compact & self._written)
        self._written -= to_compact
        if len(self._folded_away) > self._kept_versions:
            for expired in self._folded_away.popleft():
                (self.folder / expired).remove()

    def _sizes(self) -> dict[str, int]:
        """Return the row count of each active log segment, keyed by folder name."""
        latest = self.folder.latest_version()
        return json.loads(latest[1].read_text("_sizes.json")) if latest else {}

    def _read(self, segments: Collection[str]) -> DataFrame:
        if not segments:
            return create_small_dataframe(self.folder.spark, [], self._fields.toDDL())
        return self.folder.spark.read.schema(self._fields).parquet(
            *((self.folder / name).path for name in segments)
        )


@dataclass(frozen=True)
class DatePartitionedLog:
    """An append-only table partitioned by ``log_date``, the UTC date of ``ts``."""

    folder: Folder
    schema: str
    # Rows are sorted by these columns within each file to enable data skipping with Parquet statistics.
    sort_by: tuple[str, ...] = ("ts",)

    def read(self) -> DataFrame:
        self.folder.create()
        return self._reader().parquet(self.folder.path)

    def append(self, df: DataFrame) -> None:
        """Append rows. Rebalancing avoids small files while still splitting a large date across many tasks."""
        dated_df = derive(self._own_columns(df), log_date=utc_date("ts")).hint(
            "rebalance", "log_date"
        )
        sorted_df = dated_df.sortWithinPartitions("log_date", *self.sort_by)
        sorted_df.write.mode("append").partitionBy("log_date").parquet(self.folder.path)

    def append_once(self, df: DataFrame, id_col: str) -> None:
        """Append only rows whose ``id_col`` value is not yet in the log, so reruns and retries are idempotent.

        Only the date partitions present in ``df`` are listed, and only files whose ID range overlaps that of ``df``
        are read. ``df`` is evaluated twice, so checkpoint it if it is expensive to compute.
        """
        dated_df = derive(df, _name=f"'log_date=' || {utc_date('ts')}")
        bounds = (
            summarize(
                dated_df, ["_name"], lowest=f"min({id_col})", highest=f"max({id_col})"
            )
            .dropna()
            .collect()
        )
        if partitions := {row[0] for row in bounds}.intersection(self.folder.names()):
            paths = [(self.folder / part).path for part in sorted(partitions)]
            existing_ids_df = (
                self._reader()
                .option("basePath", self.folder.path)
                .parquet(*paths)
                .select(id_col)
            )
            in_id_range = F.col(id_col).between(
                min(row.lowest for row in bounds), max(row.highest for row in bounds)
            )
            df = df.join(existing_ids_df.where(in_id_range), id_col, "left_anti")
        self.append(df)

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.schema(f"{self.schema}, log_date DATE")

    def _own_columns(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*StructType.fromDDL(self.schema).names)
