"""A folder of stored tables: bars, options, indicators, actions, documents, logs.

Every table is versioned (see ``versions``), so a job that is killed leaves what was
stored before. A merge reads and rewrites only the partitions its batch touches, and
replaying a batch leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.session import new_work_dir
from marketframe.sinks.files import partition_value
from marketframe.sinks.merge import merge_counts, merge_into
from marketframe.sinks.versions import VersionedTable


def partitions_of(df: DataFrame, by: str, column: str) -> list[str]:
    """The months or days that occur in ``column``: one value each, however many rows there are."""
    return [row[0] for row in df.select(partition_value(df, by, column)).distinct().collect()]


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def exists(self, name: str) -> bool:
        return bool(self.table(name).versions())

    # Bars, partitioned by month of date.
    def write_monthly(self, name: str, bars: DataFrame, months: list[str] | None = None) -> None:
        """Bar rows of any columns; with ``months``, in place of only these."""
        self.table(name).write(bars, partition_value(bars, "month", "date"), ("ticker", "date"), months)

    def write_bars(self, bars: DataFrame, months: list[str] | None = None) -> None:
        self.write_monthly("bars", bars.select(*schemas.BARS.columns), months)

    def read_bars(self, months: list[str] | None = None, version: int | None = None) -> DataFrame:
        return self.table("bars").read(schemas.BARS.ddl, version, months)

    def upsert_bars(self, batch: DataFrame, as_of_lit) -> DataFrame:
        """Merge a one-row-per-key batch into the months it touches.

        Returns the batch counts (rows, inserted, updated).
        """
        months = partitions_of(batch, "month", "date")
        target = self.read_bars(months)
        counts = merge_counts(target, batch, ["ticker", "date"]).collect()
        merged = merge_into(
            target,
            batch,
            ["ticker", "date"],
            ["open", "high", "low", "close", "volume"],
            on_update={"updated_at": as_of_lit},
            on_insert={"created_at": as_of_lit, "updated_at": F.lit(None), "adjusted_for_splits": F.lit(False)},
        )
        self.write_bars(merged, months)
        return self.spark.createDataFrame(counts)

    # Options, partitioned by day of snapshot.
    def replace_snapshots(self, options: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Store ``options`` in place of all rows of exactly these ``snapshots``.

        Other snapshots of the same days stay, and other days are not read. Returns the
        tickers that had or have quotes in the snapshots.

        The table ``option_snapshots`` lists which ticker has quotes at which time, so
        that a ticker's latest snapshot is found without a scan of the options.
        """
        days = partitions_of(snapshots, "day", "snapshot_ts")
        options = options.select(*schemas.OPTIONS.columns)
        replaced = snapshots.select("snapshot_ts").distinct()
        held = self.read_options(days)
        merged = held.join(replaced, "snapshot_ts", "left_anti").select(*options.columns).unionByName(options)
        self.table("options").write(merged, partition_value(merged, "day", "snapshot_ts"), ("ticker", "expiration"), days)
        listed = self.table("option_snapshots")
        before = listed.read(schemas.OPTION_SNAPSHOTS, partitions=days).join(replaced, "snapshot_ts", "left_semi")
        now = self.read_options(days).select("ticker", "snapshot_ts").distinct()
        listed.write(now, partition_value(now, "day", "snapshot_ts"), ("ticker",), days)
        return before.unionByName(now.join(replaced, "snapshot_ts", "left_semi").select(*before.columns)).select("ticker").distinct()

    def read_options(self, days: list[str] | None = None) -> DataFrame:
        return self.table("options").read(schemas.OPTIONS.ddl, partitions=days)

    def latest_options(self, tickers: DataFrame) -> DataFrame:
        """The quotes of each of these tickers' latest snapshot; only the days that hold one are read."""
        listed = self.table("option_snapshots").read(schemas.OPTION_SNAPSHOTS).join(tickers, "ticker", "left_semi")
        latest = listed.groupBy("ticker").agg(F.max("snapshot_ts").alias("snapshot_ts"))
        return self.read_options(partitions_of(latest, "day", "snapshot_ts")).join(latest, ["ticker", "snapshot_ts"], "left_semi")

    # Whole tables.
    def write(self, name: str, df: DataFrame) -> None:
        self.table(name).write(df)

    def read(self, name: str, schema=None) -> DataFrame:
        return self.table(name).read(schema)

    def append(self, name: str, df: DataFrame) -> None:
        self.table(name).append(df)

    def merge(self, name: str, batch: DataFrame, ddl: str, key: list[str], update_cols: list[str]) -> None:
        """Upsert a one-row-per-key batch: matches replace ``update_cols``, other stored rows stay."""
        self.write(name, merge_into(self.read(name, ddl), batch, key, update_cols))

    def replace_keys(self, name: str, df: DataFrame, key: list[str], keys: DataFrame | None = None) -> None:
        """Last write wins per key: rows of ``df`` replace stored rows with the same key, and with one of ``keys`` if given."""
        if self.exists(name):
            gone = df.select(*key) if keys is None else df.select(*key).unionByName(keys.select(*key))
            df = self.read(name, df.schema).join(gone.distinct(), key, "left_anti").select(*df.columns).unionByName(df)
        self.write(name, df)

    def log_validation(self, runs: DataFrame) -> None:
        """Record validation results, one row per job and run; a run that is repeated replaces its row."""
        self.replace_keys("quality_log", runs.select(*[F.col(c).cast(t).alias(c) for c, t in schemas.QUALITY_LOG.items()]), ["dag_id", "run_id"])


def new_store(spark: SparkSession, purpose: str = "store") -> Store:
    return Store(spark, new_work_dir(spark, purpose))
