"""A versioned table store on any Hadoop-compatible file system.

Each write of a table goes to a new folder ``<root>/<table>/<version>``; a
small catalog table ``<root>/_catalog`` records which version is current.
Publishing adds the catalog rows of all tables of one job as a single file,
so readers see either every new table or none of them; the file has a folder of
its own, so jobs can publish to one store at the same time.  Because a
write never targets a folder that already exists, a job can read a table and
store its changed version in the same run without destroying its input, and
a rerun after a stop simply publishes a fresh, identical version.

A version can also add to the one before: then its folder holds the new rows only,
and the table is read from both.  A store removes outdated copies that it wrote itself.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

_CATALOG = "_catalog"
_CATALOG_SCHEMA = "table_name string, version string, path string, committed_at timestamp, adds_to string"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, read by column, and of a size that Spark knows."""
    path = f"{checkpoint_root(df.sparkSession)}/starforge/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class TableStore:
    """Named tables with versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: dict[str, list[str]] = {}  # folders that this object wrote, by table

    # -- writing ---------------------------------------------------------
    def _new_version(self) -> str:
        stamp = datetime.datetime.now(datetime.UTC).strftime("%Y%m%dT%H%M%S%f")
        return f"v{stamp}-{uuid.uuid4().hex[:8]}"

    def write_version(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet published version of ``name``."""
        path = f"{self.root}/{name}/{self._new_version()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._own.setdefault(name, []).append(path)
        return path

    def commit(self, written: dict[str, str], adding: bool = False) -> None:
        """Make the given versions current, all in one catalog file; if ``adding``, each holds what its table gains."""
        if not written:
            return
        now = datetime.datetime.now(datetime.UTC).replace(tzinfo=None)
        before = {name: self.current_path(name) if adding else None for name in written}
        rows = [(name, path.rsplit("/", 1)[1], path, now, before[name]) for name, path in written.items()]
        (self.spark.createDataFrame(rows, _CATALOG_SCHEMA)
         .coalesce(1).write.parquet(f"{self.root}/{_CATALOG}/{self._new_version()}"))

    def publish(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write every table (in the given order, parents first) and commit them together."""
        written = {name: self.write_version(name, df) for name, df in tables.items()}
        self.commit(written)
        return written

    def append(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Add rows to the tables, all together; stored rows are neither read nor written again."""
        written = {name: self.write_version(name, df) for name, df in tables.items()}
        self.commit(written, adding=True)
        return written

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as ``name`` and return the version just written, whatever others publish meanwhile."""
        return self.spark.read.parquet(self.publish({name: df})[name])

    # -- reading ---------------------------------------------------------
    def _catalog(self) -> DataFrame | None:
        try:
            return (self.spark.read.schema(_CATALOG_SCHEMA).option("recursiveFileLookup", "true")
                    .parquet(f"{self.root}/{_CATALOG}"))
        except AnalysisException:
            return None

    def current_path(self, name: str) -> str | None:
        """Folder of the current version of ``name``, or None if never published."""
        catalog = self._catalog()
        if catalog is None:
            return None
        latest = (catalog.filter(F.col("table_name") == name)
                  .orderBy(F.col("version").desc())
                  .select("path").limit(1).collect())
        return latest[0]["path"] if latest else None

    def current_paths(self, name: str) -> list[str]:
        """The folders that hold the current rows of ``name``, newest first; none if never published."""
        found = {row["path"]: row["adds_to"] for row in self.versions(name).select("path", "adds_to").collect()}
        path, paths = next(iter(found), None), []
        while path is not None:
            paths.append(path)
            path = found.get(path)
        return paths

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current version of ``name``."""
        paths = self.current_paths(name)
        if not paths:
            raise KeyError(f"table {name!r} has no published version under {self.root}")
        return self.spark.read.parquet(*paths)

    def versions(self, name: str) -> DataFrame:
        """All published versions of ``name``, newest first."""
        catalog = self._catalog()
        if catalog is None:
            return self.spark.createDataFrame([], _CATALOG_SCHEMA)
        return (catalog.filter(F.col("table_name") == name)
                .orderBy(F.col("version").desc()))

    # -- removing --------------------------------------------------------
    def _path(self, name: str) -> tuple:
        """A folder with the file system that it is on, whichever that is."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def remove_outdated(self, names: list[str]) -> list[str]:
        """Remove copies of the tables that this object wrote and later ones replaced; returns their folders.

        Current rows stay readable throughout.  Copies that other jobs wrote stay as well, even of the same table.
        """
        removed = []
        for name in names:
            current = self.current_paths(name)
            for written in [path for path in self._own.get(name, []) if path not in current]:
                files, path = self._path(written)
                files.delete(path, True)
                self._own[name].remove(written)
                removed.append(written)
        return removed

    def copies(self, name: str) -> int:
        """How many folders of ``name``, current or not, are in storage."""
        files, path = self._path(f"{self.root}/{name}")
        return len(files.listStatus(path)) if files.exists(path) else 0
