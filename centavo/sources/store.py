"""A file-based table with atomic commits that are idempotent per run id.

Each write goes to a new subfolder that readers ignore until a versioned manifest lists it. Writing the manifest is
the commit, so a job can fail at any point and be restarted safely. Files are never overwritten or deleted.
"""

import bisect
import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession

from centavo.functions.sql import aliased_columns, is_in
from centavo.sources import files
from centavo.sources.formats import read_files, write_files
from centavo.sources.tables import create_local_df

# Identifies a data file regardless of mount point. Adopted files that share this path are just rewritten together.
_RELATIVE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2)"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this store was opened, so this write was based on stale rows."""


@dataclass(frozen=True)
class Part:
    """The files written by one run. ``folder`` is relative to the store, unless registered with ``Store.adopt``."""

    run_id: str
    folder: str
    rows: int | None
    # True if this part replaced existing rows instead of appending to them.
    is_rewrite: bool = False


def new_run_id() -> str:
    """Generate a unique id for a run that does not need idempotent retries."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def new_part_folder() -> str:
    """Generate a unique subfolder name for a new part."""
    return f"part={uuid.uuid4()}"


class Store:
    """A snapshot of the rows committed when the store was opened, plus this instance's own commits."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        format_name: str = "parquet_snappy",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._format_name = format_name
        self._partition_by = partition_by
        self._version = self._latest_version()
        manifest = (
            files.read_json(spark, self._manifest_path(self._version))
            if self._version
            else {}
        )
        self.parts = [Part(**part) for part in manifest.get("parts", ())]
        # Files in the listed parts whose rows were rewritten by a later part.
        self._superseded: list[str] = manifest.get("superseded", [])

    @property
    def exists(self) -> bool:
        """Whether the store has at least one commit. Files left by an interrupted write do not count."""
        return self._version > 0

    def part_of(self, run_id: str) -> Part | None:
        """Return the part committed by ``run_id``, even if it was later replaced, or None if there is none."""
        if active_part := next(
            (part for part in self.parts if part.run_id == run_id), None
        ):
            return active_part
        receipt_path = self._receipt_path(run_id)
        return (
            Part(**files.read_json(self.spark, receipt_path))
            if files.exists(self.spark, receipt_path)
            else None
        )

    def read(
        self, parts: Sequence[Part] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read the current committed rows, or all rows originally written to ``parts``. Missing columns are null."""
        folders = [
            self._location(part)
            for part in (self.parts if parts is None else parts)
            if part.rows != 0
        ]
        df = self._read_folders(folders, schema)
        return self._still_current(df) if folders and parts is None else df

    def write(self, df: DataFrame, run_id: str) -> Part:
        """Stage ``df`` as an uncommitted part. If the run has already committed, return its existing part."""
        if self._partition_by:
            # Rebalance to write few files per partition. Adaptive query execution splits oversized partitions.
            df = df.hint("rebalance", *self._partition_by)
        return self.part_of(run_id) or self._write_part(df, run_id)

    def commit(self, part: Part, *, replace: bool = False) -> Part:
        """Commit a staged part, appending to the existing rows or replacing them if ``replace`` is set."""
        if committed_part := self.part_of(part.run_id):
            return committed_part
        if not replace:
            return self._publish([*self.parts, part], self._superseded)
        # Record replaced runs in receipt files, so retries stay idempotent without unbounded manifest growth.
        for replaced_part in self.parts:
            if not files.exists(
                self.spark, receipt_path := self._receipt_path(replaced_part.run_id)
            ):
                files.create_json(self.spark, receipt_path, asdict(replaced_part))
        return self._publish(
            [Part(part.run_id, part.folder, part.rows, is_rewrite=True)], []
        )

    def append(self, df: DataFrame, run_id: str | None = None) -> Part:
        """Append ``df`` to the store and commit."""
        return self.commit(self.write(df, run_id or new_run_id()))

    def replace(self, df: DataFrame, run_id: str | None = None) -> Part:
        """Replace the store's contents with ``df``, which may be derived from the current contents."""
        return self.commit(self.write(df, run_id or new_run_id()), replace=True)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        run_id: str | None = None,
        schema: str | None = None,
    ) -> Part:
        """Rewrite only the files that contain a key in ``keys_df``, applying ``transform`` to all their rows.

        Affected files are found by scanning just the key columns. Only their names are collected to the driver.
        """
        run_id = run_id or new_run_id()
        if committed_part := self.part_of(run_id):
            return committed_part
        existing_df = self.read(schema=schema)
        affected_files = []
        if any(part.rows != 0 for part in self.parts):
            matched_df = existing_df.selectExpr(
                *keys_df.columns, f"{_RELATIVE_PATH_EXPR} AS file"
            ).join(keys_df.distinct(), keys_df.columns)
            affected_files = sorted(
                name for (name,) in matched_df.select("file").distinct().collect()
            )
            existing_df = existing_df.filter(is_in(_RELATIVE_PATH_EXPR, affected_files))
        staged_part = self.write(transform(existing_df), run_id)
        part = Part(
            run_id,
            staged_part.folder,
            staged_part.rows,
            is_rewrite=bool(affected_files),
        )
        return self._publish([*self.parts, part], self._superseded + affected_files)

    def adopt(self, path: str) -> Part:
        """Register existing files as a part without copying them. The files must never be modified."""
        files.require_path(self.spark, path, "snapshot")
        location = files.absolute(self.spark, path)
        return self.commit(Part(f"adopt {location}", location, None))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced or interrupted writes. Safe to delete while no job is using the store."""
        part_folders = {
            name
            for name in files.names_in(self.spark, self.path)
            if name.startswith("part=")
        }
        return sorted(
            f"{self.path}/{name}"
            for name in part_folders - {part.folder for part in self.parts}
        )

    def _write_part(self, df: DataFrame, run_id: str) -> Part:
        folder = new_part_folder()
        observation = Observation()
        observed_df = df.observe(observation, *aliased_columns(rows="count(*)"))
        write_files(
            observed_df, f"{self.path}/{folder}", self._format_name, self._partition_by
        )
        return Part(run_id, folder, observation.get["rows"])

    def _publish(self, parts: list[Part], superseded: list[str]) -> Part:
        manifest = {"parts": list(map(asdict, parts)), "superseded": superseded}
        try:
            files.create_json(
                self.spark, self._manifest_path(self._version + 1), manifest
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} changed during run {parts[-1].run_id}; start it again"
            ) from exc
        self._version, self.parts, self._superseded = (
            self._version + 1,
            parts,
            superseded,
        )
        return parts[-1]

    def _read_folders(
        self, folders: list[str], schema: str | None, **options: str
    ) -> DataFrame:
        schema = schema or self.schema
        if not folders:
            return create_local_df(self.spark, [], schema)
        if self._partition_by:
            return read_files(
                self.spark,
                folders,
                self._format_name,
                schema=schema,
                basePath=self.path,
            ).drop("part")
        return read_files(
            self.spark, folders, self._format_name, schema=schema, **options
        )

    def _still_current(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(f"NOT {is_in(_RELATIVE_PATH_EXPR, self._superseded)}")
            if self._superseded
            else df
        )

    def _latest_version(self) -> int:
        """Find the latest manifest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _receipt_path(self, run_id: str) -> str:
        return (
            f"{self.path}/_receipts/{hashlib.sha256(run_id.encode()).hexdigest()}.json"
        )

    def _location(self, part: Part) -> str:
        return (
            f"{self.path}/{part.folder}"
            if part.folder.startswith("part=")
            else part.folder
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"
