"""Tables that a crash cannot damage: every write is a new version.

A write puts its files in a folder of its own. Only when they are complete is a
small file moved into place that lists the folders the new version consists of.
Readers follow the newest such list, so a write that is killed leaves the version
before it in place, and a reader keeps the files it started with. Earlier versions
can be read and restored. Nothing is deleted here; what old versions no longer
share with the newest can be removed by whoever runs the store.

One job at a time writes to a table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

PARTITION_COLUMN = "part"


class VersionedTable:
    """A Parquet table at ``location``, whole or split into partitions with a text value each."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._read_text = lambda path: jvm.org.apache.commons.io.IOUtils.toString(self._fs.open(path), "UTF-8")

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return [status.getPath().getName() for status in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def versions(self) -> list[int]:
        """The numbers of all complete versions, ascending."""
        names = self._names(f"{self.location}/_versions")
        return sorted(int(name.removesuffix(".json")) for name in names if name[0].isdigit())

    def folders(self, version: int | None = None) -> dict[str, str]:
        """The folder of every partition in ``version``, by default the newest. A table without partitions has one per write."""
        version = version or max(self.versions(), default=0)
        return json.loads(self._read_text(self._path(self._list_of(version)))) if version else {}

    def _list_of(self, version: int) -> str:
        return f"{self.location}/_versions/{version:012d}.json"

    def _publish(self, folders: dict[str, str]) -> int:
        version = max(self.versions(), default=0) + 1
        unfinished = self._path(f"{self.location}/_versions/.{uuid.uuid4().hex}")
        out = self._fs.create(unfinished)
        out.write(json.dumps(folders, sort_keys=True).encode())
        out.close()
        finished = self._path(self._list_of(version))
        if self._fs.exists(finished) or not self._fs.rename(unfinished, finished):
            raise RuntimeError(f"another job wrote version {version} of {self.location}")
        return version

    def read(self, schema=None, version: int | None = None, partitions: Iterable[str] | None = None) -> DataFrame:
        """Rows of a version, by default the newest, and only of ``partitions`` if given. An empty table needs a schema."""
        folders = self.folders(version)
        wanted = sorted(folders.values() if partitions is None else {folders[p] for p in partitions if p in folders})
        if not wanted:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.location)
        if schema is not None:
            fields = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            reader = reader.schema(f"{fields}, load string, {PARTITION_COLUMN} string")
        return reader.parquet(*[f"{self.location}/{folder}" for folder in wanted]).drop("load", PARTITION_COLUMN)

    def write(
        self, df: DataFrame, by: Column | None = None, sort_by: tuple[str, ...] = (), replaces: Iterable[str] | None = None
    ) -> int:
        """Write ``df`` as a new version and return its number.

        With ``by`` it is split into partitions of equal values. ``replaces`` names the
        partitions it takes the place of, whether or not it has rows for them; all others
        stay. Without it the whole table is replaced. ``df`` may read the table itself.
        """
        load = f"load={uuid.uuid4().hex}"
        target = f"{self.location}/{load}"
        if by is None:
            df.write.parquet(target)
            written = {load: load}
        else:
            # By range of partition and sort keys, a large partition is spread over many tasks.
            split = df.withColumn(PARTITION_COLUMN, by).repartitionByRange(PARTITION_COLUMN, *sort_by)
            split.sortWithinPartitions(PARTITION_COLUMN, *sort_by).write.partitionBy(PARTITION_COLUMN).parquet(target)
            names = [name for name in self._names(target) if name.startswith(f"{PARTITION_COLUMN}=")]
            written = {name.split("=", 1)[1]: f"{load}/{name}" for name in names}
        kept = {} if replaces is None else {p: folder for p, folder in self.folders().items() if p not in set(replaces)}
        return self._publish(kept | written)

    def append(self, df: DataFrame) -> int:
        """Add rows to a table without partitions."""
        return self.write(df, replaces=())

    def restore(self, version: int) -> int:
        """Make the rows of an earlier version current again, as a new version."""
        return self._publish(self.folders(version))
