"""Readers that load upload folders with one row per file, regardless of file name or size.

``received_at`` is the file's modification time. The file id is a hash of its path, modification time and length, so
new content under an existing name counts as a new file. Subfolders are ignored.
"""

import functools
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from centavo.functions.times import from_epoch_seconds
from centavo.sources import files
from centavo.sources.tables import create_local_df
from centavo.sources.workspace import new_folder

_FILE_ENTRY_SCHEMA = "path string, modified_ms bigint, length bigint"


def read_csv_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``upload_id, received_at, file_name, content``."""
    return UploadListing(spark, path).read().withColumnRenamed("file_id", "upload_id")


def read_json_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``file_id, received_at, file_name, body``. ``body`` is null for invalid UTF-8."""
    return (
        UploadListing(spark, path)
        .read()
        .selectExpr("* EXCEPT (content)", "try_validate_utf8(string(content)) AS body")
    )


class UploadListing:
    """A point-in-time listing of the files at a path, which may be a file, a folder or a glob.

    Spark's reader skips empty files and hidden files, whose names start with a dot or an underscore. These uploads
    still need a report, so they are the only ones looked up individually.
    """

    def __init__(self, spark: SparkSession, path: str):
        files.require_path(spark, path, "input")
        self._spark = spark
        self._scan = spark.read.format("binaryFile").load(str(path))
        skipped_df = files.input_files_df(self._scan).subtract(
            self._scan.selectExpr("input_file_name()")
        )
        self._unscanned = [
            files.entry(spark, unquote(uri)) for (uri,) in skipped_df.collect()
        ] + files.list_hidden_files(spark, path)

    def listing(self) -> DataFrame:
        """Return each file's ``file_id`` and ``modified_ms`` without reading its content."""
        scanned_df = self._scan.selectExpr(
            "path", "unix_millis(modificationTime) AS modified_ms", "length"
        )
        return _with_file_id(scanned_df.union(self._entries(self._unscanned))).select(
            "file_id", "modified_ms"
        )

    def read(self, modified_ms_range: range = range(-(2**52), 2**52)) -> DataFrame:
        """Read the files as ``file_id, received_at, file_name, content``, optionally filtered by modification time."""
        min_timestamp, max_timestamp = (
            f"timestamp_millis({epoch_ms}L)"
            for epoch_ms in (modified_ms_range[0], modified_ms_range[-1])
        )
        scanned_df = self._scan.filter(
            f"modificationTime >= {min_timestamp} AND modificationTime <= {max_timestamp}"
        )
        unscanned_entries = [
            entry for entry in self._unscanned if entry.modified_ms in modified_ms_range
        ]
        dfs = [
            scanned_df.selectExpr(
                "path",
                "unix_millis(modificationTime) AS modified_ms",
                "length",
                "content",
            ),
            self._entries(
                [entry for entry in unscanned_entries if not entry.length]
            ).selectExpr("*", "X'' AS content"),
        ]
        if hidden_entries := [entry for entry in unscanned_entries if entry.length]:
            dfs.append(self._read_hidden(hidden_entries))
        return _with_file_id(functools.reduce(DataFrame.union, dfs)).selectExpr(
            "file_id",
            f"{from_epoch_seconds('modified_ms / 1000.0')} AS received_at",
            "substring_index(path, '/', -1) AS file_name",
            "content",
        )

    def _entries(self, entries: list[files.FileEntry]) -> DataFrame:
        return create_local_df(
            self._spark, [entry._asdict() for entry in entries], _FILE_ENTRY_SCHEMA
        )

    def _read_hidden(self, entries: list[files.FileEntry]) -> DataFrame:
        """Read hidden files by copying them to the shared folder under names that Spark does not skip."""
        folder = new_folder(self._spark, "hidden-uploads")
        for index, entry in enumerate(entries):
            files.copy(self._spark, entry.path, f"{folder}/{index}")
        copies_df = self._spark.read.format("binaryFile").load(folder)
        indexed_entries = [
            entry._asdict() | {"copy": str(index)}
            for index, entry in enumerate(entries)
        ]
        metadata_df = create_local_df(
            self._spark, indexed_entries, f"{_FILE_ENTRY_SCHEMA}, copy string"
        )
        return metadata_df.join(
            copies_df.selectExpr("_metadata.file_name AS copy", "content"), "copy"
        ).drop("copy")


def _with_file_id(entries_df: DataFrame) -> DataFrame:
    return entries_df.selectExpr("*", "xxhash64(path, modified_ms, length) AS file_id")
