"""Price reports over a folder of landed tables.

Every function takes the session and the folder that holds the landed tables
and returns a lazy DataFrame; the stored bar table is derived from the bar
landings inside the same plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import defaults
from marketframe.operators import bars as bar_ops
from marketframe.operators import prices as ops
from marketframe.operators import universe as universe_ops
from marketframe.schemas import BARS
from marketframe.session import new_work_dir
from marketframe.sinks.files import PARTITION_COLUMN, write_partitioned
from marketframe.sources.tables import read_landed, table_path

_STORED_BARS: dict[tuple, str] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """Size, number of files and time of change of what lies at ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()


def _stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily bar table by month, derived from every bar landing.

    Every report over stored bars shares it, so it is built once per session
    and set of landed files, written to the checkpoint folder partitioned by
    month, and read back from there. Landing new files changes the fingerprint
    and rebuilds it.
    """
    path = table_path(root, "bar_landings")
    key = (spark.sparkContext.applicationId, path, _fingerprint(spark, path))
    location = _STORED_BARS.get(key)
    if location is None:
        location = new_work_dir(spark, "stored-bars")
        write_partitioned(bar_ops.current_bars(read_landed(spark, root, "bar_landings")), location, "month", "date", ("ticker", "date"))
        _STORED_BARS[key] = location
    return spark.read.schema(f"{BARS.ddl}, {PARTITION_COLUMN} string").parquet(location)


def stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily bar table."""
    return _stored_bars(spark, root).drop(PARTITION_COLUMN)


def latest_month(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars of the last month that has any; the other months' files are not read."""
    bars = _stored_bars(spark, root)
    last = bars.agg(F.max(PARTITION_COLUMN)).collect()[0][0]
    return bars.filter(F.col(PARTITION_COLUMN) == last).drop(PARTITION_COLUMN)


def top_movers(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    return ops.top_movers(latest_month(spark, root), k)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_prices(stored_bars(spark, root))


def latest_session(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_session(latest_month(spark, root))


def day_change(spark: SparkSession, root: str) -> DataFrame:
    return ops.day_change(stored_bars(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_returns(stored_bars(spark, root))


def return_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.return_stats(ops.daily_returns(stored_bars(spark, root)))


def last_n_bars(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return ops.last_n_bars(stored_bars(spark, root), n)


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every universe ticker, plus one ticker that is never listed."""
    universe = universe_ops.build_universe(read_landed(spark, root, "ticker_lists")).select("ticker")
    return universe.unionByName(spark.createDataFrame([("NOSUCH",)], "ticker string"))


def latest_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    return ops.latest_price_lookup(stored_bars(spark, root), lookup_requests(spark, root))


def price_history(
    spark: SparkSession, root: str, as_of: dt.datetime = defaults.AS_OF, days: int = 30, tickers=None
) -> DataFrame:
    wanted = None
    if tickers is not None:
        wanted = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    return ops.price_history(stored_bars(spark, root), as_of, days, wanted)


def coverage(spark: SparkSession, root: str) -> DataFrame:
    return ops.coverage(stored_bars(spark, root))


def distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_tickers(stored_bars(spark, root))


def fallback_bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.fallback_bars(read_landed(spark, root, "bar_landings"))


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.normalize_bars(read_landed(spark, root, "bar_landings"))


def drop_incomplete_bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.drop_incomplete_bars(normalize_bars(spark, root))
