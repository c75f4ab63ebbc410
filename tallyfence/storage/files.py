"""File utilities built on the Hadoop FileSystem API, so they work on any URI Spark can read."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join ``names`` onto a directory path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def unique_child_path(folder: str, label: str) -> str:
    """Return a unique path under ``folder``."""
    return join_path(folder, f"{label}-{uuid.uuid4().hex}")


def has_filesystem_access(spark: SparkSession) -> bool:
    """Return whether the session has the JVM access this module needs, as classic sessions do."""
    return getattr(spark, "_jvm", None) is not None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant, comparing fully qualified paths."""
    qualified_path, qualified_folder = (
        join_path(fs.makeQualified(hadoop_path).toString(), "")
        for fs, hadoop_path in (_resolve(spark, path), _resolve(spark, folder))
    )
    return qualified_path.startswith(qualified_folder)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` leading bytes of the first data file at a file, directory or glob."""
    fs, hadoop_path = _resolve(spark, path)
    for match in fs.globStatus(hadoop_path) or []:
        status = _first_data_file(fs, match)
        if status is not None:
            with closing(fs.open(status.getPath())) as stream:
                return bytes(stream.readNBytes(size))
    raise FileNotFoundError(f"No data files at {path}")


def _first_data_file(system: JavaObject, status: JavaObject) -> JavaObject | None:
    if status.isFile():
        return status if status.getLen() else None
    entries = system.listStatusIterator(status.getPath())
    while entries.hasNext():
        entry = entries.next()
        is_hidden = entry.getPath().getName().startswith(("_", "."))
        data_file = None if is_hidden else _first_data_file(system, entry)
        if data_file is not None:
            return data_file
    return None


class ManagedFolder:
    """A new, uniquely named directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = unique_child_path(parent, label)
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._system.deleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
