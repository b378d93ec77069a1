"""Daily health and SLA metrics, and their rolling roll-ups.

Every per-date bar statistic is computed in one aggregation over the stored
bars (one pass, partial aggregation before the shuffle on date). A date's bars
are one per ticker, so per-date groups are bounded by the number of tickers.
Rolling windows over dates are expressed by exploding each row to the end
dates whose window it falls in and joining on date, never by a range join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe import defaults
from marketframe.functions.columns import at_time, seconds_between
from marketframe.operators.common import attach_scalars


def _pct(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def bar_day_stats(bars: DataFrame, metric_time: str = defaults.METRIC_TIME_OF_DAY) -> DataFrame:
    """All per-date bar statistics in one aggregation (dates with bars only)."""
    positive = (F.col("open") > 0) & (F.col("high") > 0) & (F.col("low") > 0) & (F.col("close") > 0)
    ohlc = (F.col("high") >= F.col("open")) & (F.col("high") >= F.col("close")) & (F.col("high") >= F.col("low"))
    vol_pos = F.when(F.col("volume") > 0, F.col("volume"))
    move = F.when(
        F.col("open") > 0, (F.abs(F.col("close") - F.col("open")) / F.col("open")).cast("double") * F.lit(100.0)
    )
    agg = bars.groupBy("date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("ticker").alias("tickers_collected"),
        F.count_if(positive).alias("_positive"),
        F.count_if(ohlc).alias("_ohlc"),
        F.count_if(F.col("volume") >= 0).alias("_vol_ok"),
        F.max("created_at").alias("_newest"),
        F.avg(vol_pos).alias("_avg_volume"),
        F.percentile(vol_pos.cast("double"), 0.5).alias("_median_volume"),
        F.min(vol_pos).alias("min_volume"),
        F.max(vol_pos).alias("max_volume"),
        F.avg(move).alias("_avg_move"),
        F.max(move).alias("_max_move"),
        F.count_if(move > defaults.LARGE_MOVE_PCT).alias("large_movers_count"),
    )
    minutes = seconds_between(at_time("date", metric_time), "_newest") / F.lit(60.0)
    return agg.select(
        "date",
        "tickers_collected",
        _pct(F.col("_positive"), F.col("_n")).alias("price_validity_rate"),
        _pct(F.col("_ohlc"), F.col("_n")).alias("ohlc_logic_rate"),
        _pct(F.col("_vol_ok"), F.col("_n")).alias("volume_validity_rate"),
        minutes.alias("data_freshness_minutes"),
        F.coalesce(F.col("_avg_volume").cast("double"), F.lit(0.0)).alias("avg_volume"),
        F.coalesce(F.col("_median_volume"), F.lit(0.0)).alias("median_volume"),
        "min_volume",
        "max_volume",
        F.coalesce(F.col("_avg_move"), F.lit(0.0)).alias("avg_price_change_pct"),
        F.coalesce(F.col("_max_move"), F.lit(0.0)).alias("max_price_change_pct"),
        "large_movers_count",
    )


def collection_rate(dates: DataFrame, stats: DataFrame, active: DataFrame) -> DataFrame:
    expected = active.agg(F.count(F.lit(1)).alias("tickers_expected"))
    per_date = dates.select("date").join(stats.select("date", "tickers_collected"), "date", "left")
    out = attach_scalars(per_date, expected).withColumn(
        "tickers_collected", F.coalesce("tickers_collected", F.lit(0)).cast("bigint")
    )
    return out.select(
        "date",
        "tickers_expected",
        "tickers_collected",
        (F.col("tickers_expected") - F.col("tickers_collected")).alias("tickers_missing"),
        F.coalesce(_pct(F.col("tickers_collected"), F.col("tickers_expected")), F.lit(0.0)).alias("collection_rate"),
    )


def validity_rates(dates: DataFrame, stats: DataFrame) -> DataFrame:
    return stats.join(dates.select("date"), "date", "left_semi").select(
        "date", "price_validity_rate", "ohlc_logic_rate", "volume_validity_rate"
    )


def data_freshness(dates: DataFrame, stats: DataFrame) -> DataFrame:
    return stats.join(dates.select("date"), "date", "left_semi").select(
        "date",
        "data_freshness_minutes",
        (F.col("data_freshness_minutes") < defaults.FRESHNESS_SLA_MINUTES).alias("sla_freshness_met"),
    )


def volume_stats(dates: DataFrame, stats: DataFrame) -> DataFrame:
    joined = dates.select("date").join(stats, "date", "left")
    return joined.select(
        "date",
        F.coalesce("avg_volume", F.lit(0.0)).alias("avg_volume"),
        F.coalesce("median_volume", F.lit(0.0)).alias("median_volume"),
        "min_volume",
        "max_volume",
    )


def price_movement_stats(dates: DataFrame, stats: DataFrame) -> DataFrame:
    joined = dates.select("date").join(stats, "date", "left")
    return joined.select(
        "date",
        F.coalesce("avg_price_change_pct", F.lit(0.0)).alias("avg_price_change_pct"),
        F.coalesce("max_price_change_pct", F.lit(0.0)).alias("max_price_change_pct"),
        F.coalesce("large_movers_count", F.lit(0)).cast("bigint").alias("large_movers_count"),
    )


def unique_runs(runs: DataFrame) -> DataFrame:
    """Quality-log rows with a repeated run id counted once."""
    return runs.distinct()


def validation_stats(runs: DataFrame) -> DataFrame:
    """Per log date: runs, pass rate (NULL is not a pass), warnings and errors."""
    per_day = unique_runs(runs).groupBy(F.to_date("validation_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("validation_success")).alias("_passed"),
        F.sum("warning_count").alias("total_validation_warnings"),
        F.coalesce(F.sum("error_count"), F.lit(0)).alias("total_validation_errors"),
    )
    return per_day.select(
        "date",
        "runs",
        _pct(F.col("_passed"), F.col("runs")).alias("validation_pass_rate"),
        F.col("total_validation_warnings").cast("bigint").alias("total_validation_warnings"),
        F.col("total_validation_errors").cast("bigint").alias("total_validation_errors"),
    )


def health_and_sla(rates: DataFrame) -> DataFrame:
    """Health score and SLA checks from per-date rates (absent rates count as 0)."""
    score = (
        F.coalesce("collection_rate", F.lit(0.0))
        + F.coalesce("validation_pass_rate", F.lit(0.0))
        + F.coalesce("price_validity_rate", F.lit(0.0))
        + F.coalesce("ohlc_logic_rate", F.lit(0.0))
    ) / F.lit(4.0)
    checks = [
        F.coalesce(F.col("collection_rate") >= defaults.COLLECTION_SLA_PCT, F.lit(False)),
        F.coalesce(F.col("validation_pass_rate") >= defaults.VALIDATION_SLA_PCT, F.lit(False)),
        F.coalesce(F.col("data_freshness_minutes"), F.lit(defaults.ABSENT_FRESHNESS_MINUTES))
        < defaults.FRESHNESS_SLA_MINUTES,
    ]
    passed = sum((c.cast("int") for c in checks[1:]), checks[0].cast("int"))
    return rates.select(
        "date",
        score.alias("overall_health_score"),
        passed.cast("int").alias("sla_checks_passed"),
        F.lit(len(checks)).cast("int").alias("sla_checks_total"),
        (passed.cast("double") / F.lit(float(len(checks))) * F.lit(100.0)).alias("sla_compliance_rate"),
    )


DAILY_METRIC_COLUMNS = (
    "tickers_expected",
    "tickers_collected",
    "tickers_missing",
    "collection_rate",
    "price_validity_rate",
    "ohlc_logic_rate",
    "volume_validity_rate",
    "data_freshness_minutes",
    "sla_freshness_met",
    "avg_volume",
    "median_volume",
    "avg_price_change_pct",
    "max_price_change_pct",
    "large_movers_count",
    "validation_pass_rate",
    "total_validation_warnings",
    "overall_health_score",
    "sla_checks_passed",
    "sla_checks_total",
    "sla_compliance_rate",
)


def daily_metrics(dates: DataFrame, bars: DataFrame, active: DataFrame, runs: DataFrame) -> DataFrame:
    """One row of health metrics per requested date, even without bars or logs."""
    return daily_metrics_of(dates, bar_day_stats(bars), active, runs)


def daily_metrics_of(dates: DataFrame, stats: DataFrame, active: DataFrame, runs: DataFrame) -> DataFrame:
    """Daily metrics from per-date bar statistics, which may have been stored."""
    collection = collection_rate(dates, stats, active)
    validation = validation_stats(runs).select("date", "validation_pass_rate", "total_validation_warnings")
    wide = (
        collection.join(stats.drop("tickers_collected", "min_volume", "max_volume"), "date", "left")
        .join(validation, "date", "left")
        .select(
            "date",
            "tickers_expected",
            "tickers_collected",
            "tickers_missing",
            "collection_rate",
            "price_validity_rate",
            "ohlc_logic_rate",
            "volume_validity_rate",
            "data_freshness_minutes",
            (F.col("data_freshness_minutes") < defaults.FRESHNESS_SLA_MINUTES).alias("sla_freshness_met"),
            F.coalesce("avg_volume", F.lit(0.0)).alias("avg_volume"),
            F.coalesce("median_volume", F.lit(0.0)).alias("median_volume"),
            F.coalesce("avg_price_change_pct", F.lit(0.0)).alias("avg_price_change_pct"),
            F.coalesce("max_price_change_pct", F.lit(0.0)).alias("max_price_change_pct"),
            F.coalesce("large_movers_count", F.lit(0)).cast("bigint").alias("large_movers_count"),
            "validation_pass_rate",
            "total_validation_warnings",
        )
    )
    health = health_and_sla(wide)
    return wide.join(health, "date").select("date", *DAILY_METRIC_COLUMNS)


def metrics_long(daily: DataFrame, columns=DAILY_METRIC_COLUMNS) -> DataFrame:
    """One row per present metric: booleans as 1/0, values as decimal(18,4)."""
    values = []
    for c in columns:
        v = F.col(c).cast("int") if daily.schema[c].dataType.typeName() == "boolean" else F.col(c)
        values.append(F.struct(F.lit(c).alias("metric_name"), v.try_cast("decimal(18,4)").alias("metric_value")))
    long = daily.select("date", F.inline(F.array(*values)))
    return long.where(F.col("metric_value").isNotNull()).select(
        "date", "metric_name", "metric_value", F.create_map().cast("map<string,string>").alias("metadata")
    )


def health_summary(daily: DataFrame, days: int = 7) -> DataFrame:
    """Rolling roll-up of daily metrics over the ``days`` dates ending at each date."""
    ends = daily.select(F.col("date").alias("period_end"))
    contrib = daily.select(
        "date",
        "collection_rate",
        "validation_pass_rate",
        "data_freshness_minutes",
        "overall_health_score",
        F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("period_end"),
    )
    rolled = contrib.join(ends, "period_end", "left_semi").groupBy("period_end").agg(
        F.coalesce(F.avg("collection_rate"), F.lit(0.0)).alias("avg_collection_rate"),
        F.coalesce(F.avg("validation_pass_rate"), F.lit(0.0)).alias("avg_validation_rate"),
        F.coalesce(F.avg("data_freshness_minutes"), F.lit(0.0)).alias("avg_freshness_minutes"),
        F.coalesce(F.avg("overall_health_score"), F.lit(0.0)).alias("avg_health_score"),
        F.count_distinct("date").alias("days_with_data"),
    )
    return rolled.select(
        "period_end",
        F.date_sub("period_end", days - 1).alias("period_start"),
        "avg_collection_rate",
        "avg_validation_rate",
        "avg_freshness_minutes",
        "avg_health_score",
        "days_with_data",
        F.least(F.col("days_with_data") / F.lit(float(days)) * F.lit(100.0), F.lit(100.0)).alias("reliability_pct"),
    )


def validation_failures(ends: DataFrame, runs: DataFrame, days: int = 7) -> DataFrame:
    """Failed runs and distinct active jobs in the ``days`` dates ending at each date."""
    contrib = unique_runs(runs).select(
        "dag_id",
        "validation_success",
        F.explode(
            F.sequence(F.to_date("validation_timestamp"), F.date_add(F.to_date("validation_timestamp"), days - 1))
        ).alias("period_end"),
    )
    rolled = contrib.groupBy("period_end").agg(
        F.count_if(F.col("validation_success") == F.lit(False)).alias("failed_validations"),
        F.count_distinct("dag_id").alias("active_dags"),
    )
    out = ends.select(F.col("date").alias("period_end")).join(rolled, "period_end", "left")
    return out.select(
        "period_end",
        F.coalesce("failed_validations", F.lit(0)).cast("bigint").alias("failed_validations"),
        F.coalesce("active_dags", F.lit(0)).cast("bigint").alias("active_dags"),
    )
