"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory that it is reading, and a failed overwrite leaves the directory empty.
Every write therefore goes to a new directory and is committed by a small manifest file listing the table's
data paths. Until the manifest exists, readers see the previous version. Committed data is never overwritten
or deleted, and reads are always plain Parquet scans. Concurrent writers are not supported.
"""

import dataclasses
import json
import math
import urllib.parse
import uuid
from collections.abc import Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ticketlake import schemas
from ticketlake.functions.columns import quote
from ticketlake.operators.constraints import ConstraintError, find_key_violations
from ticketlake.operators.joins import prefilter_by_keys
from ticketlake.operators.merge import upsert_sorted
from ticketlake.operators.skew import get_advisory_partition_bytes
from ticketlake.scratch import observe_metrics
from ticketlake.sinks.files import FileSystemClient

# Approximate maximum file size for a merged table. Each file holds one key range.
_RANGE_BYTES = 128 << 20
# A single task sorts each range, so also cap its approximate uncompressed size, regardless of compression ratio.
_UNPACKED_RANGE_BYTES = 128 << 20
# Maximum number of splits per range when cores would otherwise be idle.
_RANGE_SPLITS = 8
_ACCEPTED = "accepted"


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """Manifest of one table version. ``rows`` lists data paths; ``batches`` maps log directories to batch counts."""

    number: int
    schema: dict
    keys: list[str]
    rows: list[str]
    batches: dict[str, int]
    notes: dict[str, Any]

    @property
    def paths(self) -> list[str]:
        return [
            *self.rows,
            *[
                f"{log_dir}/batch={i}"
                for log_dir, count in self.batches.items()
                for i in range(count)
            ],
        ]


class Table:
    """A versioned Parquet table at ``path``. Metadata passed as ``notes`` is committed atomically with the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystemClient(spark, path)
        self.path = self._files.qualified(path)
        self._known: TableVersion | None = None

    def exists(self) -> bool:
        return self._known is not None or self._files.exists(self._pointer(0))

    def create_if_absent(
        self, schema: StructType, keys: Sequence[str] = (), initial: str | None = None
    ) -> Self:
        """Create the table if it does not exist. An existing table keeps its rows and schema.

        A new table is empty or references the Parquet data at ``initial``, which is neither copied nor modified.
        """
        if not self.exists():
            data_paths = [self._files.qualified(initial)] if initial else []
            self._point_to(
                TableVersion(
                    0, schema.jsonValue(), list(keys), data_paths, batches={}, notes={}
                )
            )
        return self

    def version(self, number: int | None = None) -> TableVersion:
        """Return the requested table version, defaulting to the latest."""
        if number is not None:
            return TableVersion(
                **json.loads(self._files.read_text(self._pointer(number)))
            )
        if self._known is None or self._files.exists(
            self._pointer(self._known.number + 1)
        ):
            manifest_name = self._files.last_name(f"{self.path}/_versions/*.json")
            if manifest_name is None:
                raise FileNotFoundError(f"there is no table at {self.path}")
            self._known = self.version(int(manifest_name.removesuffix(".json")))
        return self._known

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.version().schema)

    def is_new(self) -> bool:
        """Return whether the table has no data paths yet."""
        return not self.version().paths

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the given or latest version. Later writes do not affect the returned DataFrame."""
        return self._scan((version or self.version()).paths, self.schema)

    def replace(self, df: DataFrame, check_keys: bool = False, **notes: Any) -> int:
        """Replace all rows and return the new count. With ``check_keys``, duplicate or null keys abort the commit."""
        data_dir, row_count = self._write(self._fitted(df))
        if (
            check_keys
            and not find_key_violations(
                self._scan([data_dir], self.schema), self.version().keys
            ).isEmpty()
        ):
            raise ConstraintError(
                f"repeated or null keys; {self.path} was left as it is"
            )
        self.publish([data_dir], **notes)
        return row_count

    def redefine(self, df: DataFrame, **notes: Any) -> None:
        """Replace both the table's schema and its rows."""
        data_dir, _ = self._write(df)
        self._advance(notes, schema=df.schema.jsonValue(), rows=[data_dir], batches={})

    def append(self, df: DataFrame, **notes: Any) -> int:
        """Append rows and return their count. For a keyed table, the caller must ensure the keys are new.

        Rows are written as the next batch in a log directory, so the manifest does not grow. Another log
        is started only if an interrupted write has left uncommitted data at that batch path.
        """
        batches = self.version().batches
        reusable_logs = (
            path
            for path in reversed(batches)
            if not self._files.exists(f"{path}/batch={batches[path]}")
        )
        log_dir = next(reusable_logs, self._new_folder())
        batch_dir, row_count = self._write(
            self._fitted(df), f"{log_dir}/batch={batches.get(log_dir, 0)}"
        )
        if row_count:
            self._advance(
                notes, batches=batches | {log_dir: batches.get(log_dir, 0) + 1}
            )
        else:
            self._files.remove(batch_dir)
        return row_count

    def merge(self, rows: DataFrame, deleted: DataFrame | None = None) -> int:
        """Delete the keys in ``deleted``, then upsert ``rows``. Return the number of upserted rows.

        Only the key ranges containing an affected key are rewritten, along with any undersized files.
        The merge is idempotent.
        """
        keys = self.version().keys
        staging_dir, row_count = self._write(self._fitted(rows))
        staged_bytes = self._files.size(staging_dir)
        if row_count and self.is_new() and staged_bytes <= _RANGE_BYTES:
            self.publish([staging_dir])
            return row_count

        batch = self._scan([staging_dir], self.schema)
        changed_keys = (
            batch.select(*keys)
            if deleted is None
            else batch.select(*keys).union(deleted.select(*keys))
        )
        if row_count or deleted is not None and not self.is_new():
            rewrite_paths, rewrite_bytes, unchanged_paths = self._files_holding(
                changed_keys
            )
            notes, num_ranges = {}, None
            if (total_bytes := rewrite_bytes + staged_bytes) > _RANGE_BYTES:
                notes["range_bytes"] = self._range_bytes(
                    [*rewrite_paths, staging_dir], total_bytes
                )
                num_ranges = self._range_count(total_bytes, notes["range_bytes"])
            if row_count or rewrite_paths:
                merged = upsert_sorted(
                    self._scan(rewrite_paths, self.schema),
                    batch,
                    keys,
                    deleted,
                    num_ranges,
                )
                self.publish([*unchanged_paths, self._write(merged)[0]], **notes)
        self._files.remove(staging_dir)
        return row_count

    def stage(self, df: DataFrame, reason_col: str) -> tuple[list[str], DataFrame]:
        """Write ``df`` in one pass, partitioned by ``reason_col``, without committing.

        Return the directories of accepted rows (null reason) for :meth:`publish`, and the rejected rows.
        """
        staging_dir = self._new_folder()
        self._fitted(df, reason_col).fillna(_ACCEPTED, [reason_col]).write.partitionBy(
            reason_col
        ).parquet(staging_dir)
        accepted_dir = f"{staging_dir}/{reason_col}={_ACCEPTED}"
        staged = self._scan(
            [staging_dir], schemas.struct(self.schema, **{reason_col: schemas.TEXT})
        )
        return (
            [accepted_dir] if self._files.exists(accepted_dir) else []
        ), staged.filter(F.col(reason_col) != _ACCEPTED)

    def publish(self, folders: Sequence[str], **notes: Any) -> None:
        """Commit a new table version consisting of the staged ``folders``."""
        self._advance(notes, rows=list(folders), batches={})

    def compact(self) -> None:
        """Rewrite the table as a single directory of plain Parquet that external tools can read."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """List the data paths under the table directory that the current version does not reference.

        They are safe to delete only once no reader or writer is using them.
        """
        version = self.version()
        active_paths = {*version.rows, *version.batches}
        active_parents = {path.rpartition("/")[0] for path in active_paths}
        candidates = []
        for data_dir in (
            f"{self.path}/{name}" for name in self._files.names(f"{self.path}/data-*")
        ):
            children = (
                self._files.names(f"{data_dir}/[^_.]*")
                if data_dir in active_parents
                else []
            )
            candidates += [f"{data_dir}/{child}" for child in children] or [data_dir]
        return [path for path in candidates if path not in active_paths]

    def _range_bytes(self, paths: Sequence[str], total_bytes: int) -> int:
        """Estimate the target Parquet bytes per key range from the compression ratio of the data in ``paths``."""
        fixed_width_types = (
            NumericType,
            BooleanType,
            DateType,
            TimestampType,
            TimestampNTZType,
        )
        varlen_cols = [
            quote(field.name)
            for field in self.schema
            if not isinstance(field.dataType, fixed_width_types)
        ]
        size_exprs = [
            f"{8 * len(self.schema)}L",
            *[f"coalesce(octet_length(STRING({c})), 0)" for c in varlen_cols],
        ]
        uncompressed_bytes = (
            self._scan(paths, self.schema)
            .selectExpr(f"sum({' + '.join(size_exprs)})")
            .first()[0]
            or 1
        )
        # AQE does not resize a shuffle with an explicit partition count, so apply the advisory size here.
        max_partition_bytes = min(
            get_advisory_partition_bytes(self.spark), _UNPACKED_RANGE_BYTES
        )
        return min(
            math.ceil(total_bytes * max_partition_bytes / uncompressed_bytes),
            _RANGE_BYTES,
        )

    def _range_count(self, total_bytes: int, range_bytes: int) -> int:
        """Return the number of range partitions for ``total_bytes`` of Parquet, splitting further to use idle cores."""
        min_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            total_bytes * _RANGE_SPLITS // _RANGE_BYTES,
        )
        return max(math.ceil(total_bytes / range_bytes), min_partitions)

    def _files_holding(self, changes: DataFrame) -> tuple[list[str], int, list[str]]:
        """Return the paths to rewrite for the keys in ``changes``, their total bytes, and the unchanged paths.

        Only key columns are read.
        """
        version = self.version()
        if (
            len(version.paths) == 1
            and (size := self._files.size(version.paths[0])) <= _RANGE_BYTES
        ):
            return version.paths, size, []
        key = F.struct(*version.keys).alias("key")
        stored = self.read().select(key, "_metadata.file_path", "_metadata.file_size")
        matched = prefilter_by_keys(stored, changes.select(key), ["key"]).join(
            changes.select(key), "key", "left_semi"
        )
        flagged = stored.withColumn("is_hit", F.lit(False)).union(
            matched.withColumn("is_hit", F.lit(True))
        )
        min_range_bytes = min(
            version.notes.get("range_bytes", _RANGE_BYTES),
            _RANGE_BYTES // _RANGE_SPLITS,
        )
        needs_rewrite = F.expr(f"any(is_hit) OR file_size < {min_range_bytes // 2}")
        # Safe to collect: one row per file, comparable in size to the manifest.
        files = flagged.groupBy("file_path", "file_size").agg(needs_rewrite).collect()
        rewrite_sizes = {
            urllib.parse.unquote(path): size for path, size, rewrite in files if rewrite
        }
        unchanged_paths = [
            urllib.parse.unquote(path) for path, _, rewrite in files if not rewrite
        ]
        return list(rewrite_sizes), sum(rewrite_sizes.values()), unchanged_paths

    def _fitted(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Validate ``df`` against the table schema and return it in table column order, followed by ``extra_cols``.

        Mismatched columns or types would corrupt the table, so they raise ``ConstraintError``.
        """
        expected = {field.name: field.dataType.simpleString() for field in self.schema}
        actual = {name: dtype for name, dtype in df.dtypes if name not in extra_cols}
        if actual != expected:
            mismatched_cols = sorted(
                {name for name, _ in actual.items() ^ expected.items()}
            )
            raise ConstraintError(
                f"{self.path} differs from the rows in {', '.join(mismatched_cols)}"
            )
        return (
            df
            if df.columns == [*expected, *extra_cols]
            else df.select(*expected, *extra_cols)
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, df: DataFrame, path: str | None = None) -> tuple[str, int]:
        path = path or self._new_folder()
        observed_df, observation = observe_metrics(df, "count(*) AS rows")
        observed_df.write.parquet(path)
        return path, observation.get["rows"]

    def _new_folder(self) -> str:
        return f"{self.path}/data-{uuid.uuid4().hex}"

    def _advance(self, notes: dict[str, Any], **fields: Any) -> None:
        current = self.version()
        self._point_to(
            dataclasses.replace(
                current,
                number=current.number + 1,
                notes=current.notes | notes,
                **fields,
            )
        )

    def _point_to(self, version: TableVersion) -> None:
        self._files.write_new(
            self._pointer(version.number), json.dumps(dataclasses.asdict(version))
        )
        self._known = version

    def _pointer(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}.json"
