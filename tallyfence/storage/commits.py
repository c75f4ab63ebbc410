"""Atomic commits for Parquet tables.

A commit is a new numbered directory containing one or more tables. It becomes visible only once its
marker file exists, so readers never see partial output from an interrupted writer. Stored files are
never modified or renamed. Assumes a single writer at a time.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfence.storage import files
from tallyfence.storage.parquet import COMPRESSION, empty_table, read_parquet

_MARKER = "_COMMITTED"
_VALUES = "values.json"


class Commit:
    """An in-progress commit."""

    def __init__(self, spark: SparkSession, folder: files.ManagedFolder) -> None:
        self._spark = spark
        self.folder = folder

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to the commit and return a DataFrame backed by the written files."""
        path = files.join_path(self.folder.path, name)
        df.write.parquet(path, compression=COMPRESSION)
        return read_parquet(self._spark, path, df.schema)

    def write_values(self, values: dict[str, float]) -> None:
        """Write a small set of numeric metadata to the commit as JSON."""
        files.write_text(
            self._spark, files.join_path(self.folder.path, _VALUES), json.dumps(values)
        )


class CommitFolder:
    """A directory of versioned commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Start a commit that is published only if the ``with`` block exits without an error."""
        commits = self.finished()
        version = (
            int(commits[-1].rpartition("/")[2].partition("-")[0]) + 1 if commits else 0
        )
        folder = files.ManagedFolder(self.spark, self.path, f"{version:09d}")
        yield Commit(self.spark, folder)
        files.write_text(self.spark, files.join_path(folder.path, _MARKER), "")

    def finished(self, containing: str | None = None) -> list[str]:
        """List completed commit paths, oldest first, optionally only those containing an entry."""
        commits = self._folders_with(_MARKER)
        return sorted(
            commits & self._folders_with(containing) if containing else commits
        )

    def require(self, containing: str | None = None) -> str:
        """Return the latest :meth:`finished` commit path, or raise if there is none."""
        commits = self.finished(containing)
        if not commits:
            raise FileNotFoundError(f"Nothing has been stored at {self.path} yet")
        return commits[-1]

    def read_latest(self, name: str, schema: StructType) -> DataFrame:
        """Read a table's latest committed version, or return an empty DataFrame if none exists."""
        return self._read(self.finished(name)[-1:], name, schema)

    def read_from(self, commit: str, name: str, schema: StructType) -> DataFrame:
        """Read a table from a specific :meth:`finished` commit."""
        return self._read([commit], name, schema)

    def read_all(self, name: str, schema: StructType, since: str = "") -> DataFrame:
        """Read a table's rows from all commits, or from commit path ``since`` onwards."""
        return self._read(
            [path for path in self.finished(name) if path >= since], name, schema
        )

    def read_values(self) -> dict[str, float]:
        """Read the most recently committed numeric metadata."""
        return json.loads(
            files.read_text(self.spark, files.join_path(self.require(_VALUES), _VALUES))
        )

    def _folders_with(self, entry: str) -> set[str]:
        entries = files.glob(self.spark, files.join_path(self.path, "*", entry))
        return {path.rpartition("/")[0] for path in entries}

    def _read(self, commits: list[str], name: str, schema: StructType) -> DataFrame:
        if not commits:
            return empty_table(self.spark, schema)
        paths = [files.join_path(commit, name) for commit in commits]
        return self.spark.read.schema(schema).parquet(*paths)
