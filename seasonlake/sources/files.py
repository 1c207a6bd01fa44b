"""Read-only path utilities for any Hadoop-compatible file system."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves identically in every session."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Storage errors propagate instead of being treated as a missing path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory, excluding marker and hidden files.

    A file path returns that file's entry, and a missing path returns an empty list.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    listing = (
        FileEntry(status.getPath().toString(), status.isDirectory())
        for status in fs.listStatus(hadoop_path)
    )
    return [entry for entry in listing if not entry.name.startswith(("_", "."))]


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or Spark output directory in epoch milliseconds, or 0 if missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    candidate_paths = (hadoop_path, hadoop_path.suffix("/_SUCCESS"))
    mtimes = (
        fs.getFileStatus(p).getModificationTime()
        for p in candidate_paths
        if fs.exists(p)
    )
    return max(mtimes, default=0)
