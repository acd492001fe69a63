"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

_HIDDEN_NAMES = "[._]*"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, role: str) -> None:
    """Raise ``FileNotFoundError`` if nothing matches ``path``, which may be a glob."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"the {role} does not exist: {path}")


def absolute(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


class FileEntry(NamedTuple):
    """A file's path, modification time in epoch milliseconds and size in bytes."""

    path: str
    modified_ms: int
    length: int


def _to_file_entry(status) -> FileEntry:
    return FileEntry(
        status.getPath().toString(), status.getModificationTime(), status.getLen()
    )


def entry(spark: SparkSession, path: str) -> FileEntry:
    """Return the metadata for a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return _to_file_entry(fs.getFileStatus(hadoop_path))


def list_hidden_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """List hidden files (ignored by Spark's readers) that match ``path`` or are directly in a matching directory."""
    (fs, path_glob), (_, child_glob) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, f"{path}/{_HIDDEN_NAMES}")
    hidden_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
        _HIDDEN_NAMES
    )
    matches = [
        *(fs.globStatus(path_glob, hidden_filter) or ()),
        *(fs.globStatus(child_glob) or ()),
    ]
    return [
        _to_file_entry(file)
        for file in matches
        if file.isFile() and not _is_partition_like_name(file.getPath().getName())
    ]


def _is_partition_like_name(name: str) -> bool:
    """Return whether ``name`` looks like a ``_key=value`` partition, which Spark does not treat as hidden."""
    return name.startswith("_") and "=" in name


def input_files_df(df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``df`` as a DataFrame, built in the JVM without passing them through Python."""
    jvm, spark = df.sparkSession._jvm, df.sparkSession
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    return DataFrame(
        spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF(),
        spark,
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path on any file system."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def data_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of a Spark output directory, excluding the ``_SUCCESS`` marker."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    marker = hadoop_path.suffix("/_SUCCESS")
    marker_bytes = fs.getFileStatus(marker).getLen() if fs.exists(marker) else 0
    return fs.getContentSummary(hadoop_path).getLength() - marker_bytes


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a small JSON document to a new file. Raise ``FileExistsError`` rather than overwrite."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(document, indent=1, default=str).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"refusing to replace {path}")


def stream_options(max_bytes_per_batch: int | None = None) -> dict[str, str]:
    """Return file stream source options. By default, Spark ignores files over a week older than the latest one."""
    rate_limit = (
        {"maxBytesPerTrigger": str(max_bytes_per_batch)} if max_bytes_per_batch else {}
    )
    return {"maxFileAge": "36500d", **rate_limit}
