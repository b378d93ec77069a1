"""Data-quality suites that gate a load.

Each rule yields ``(batch, rule, severity, violations, total, passed)``. Range
bounds are inclusive and a NULL breaks only a not-null rule. Any failed error
rule fails the batch; warnings never do. All row rules of a suite are counted
in one aggregation per batch, so a suite costs one pass over the rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.columns import date_lit, nan_to_null

ERROR = "error"
WARNING = "warning"

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")
OPTION_COLUMNS = (
    "ticker",
    "expiration",
    "strike",
    "option_type",
    "bid",
    "ask",
    "last",
    "volume",
    "open_interest",
    "implied_volatility",
)
PRICES = ("open", "high", "low", "close")
# Types that each bar column may have; the first is what others are cast to.
BAR_TYPES = {"ticker": ("string",), "date": ("date",), **{c: ("double", "decimal") for c in PRICES}, "volume": ("bigint", "int")}
NOT_NULL = ("date", "open", "high", "low", "close", "volume")
MIN_PRICE = 0.01
MAX_PRICE = 100_000.0
LOW_VOLUME_FRACTION = 0.01
LOW_VOLUME_TOLERANCE = 0.10
EXTREME_MOVE_PCT = 50.0
TICKER_PATTERN = r"^[A-Z]{1,5}\z"
MIN_STRIKE = 0.01
MAX_IV = 5.0


def bar_row_rules(as_of_date: Column) -> list[tuple[str, Column]]:
    """Row-level error rules of the bar suite: (name, row breaks the rule)."""
    rules: list[tuple[str, Column]] = [(f"not_null_{c}", F.col(c).isNull()) for c in NOT_NULL]
    rules += [(f"price_range_{c}", ~F.col(c).between(MIN_PRICE, MAX_PRICE)) for c in PRICES]
    rules += [
        ("high_lt_open", F.col("high") < F.col("open")),
        ("high_lt_close", F.col("high") < F.col("close")),
        ("high_lt_low", F.col("high") < F.col("low")),
        ("low_gt_open", F.col("low") > F.col("open")),
        ("low_gt_close", F.col("low") > F.col("close")),
        ("volume_negative", F.col("volume") < 0),
        ("future_dates", F.col("date") > as_of_date),
    ]
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in rules]


def extreme_move() -> Column:
    """|close - open| / open * 100 > 50; a move away from a zero open counts too."""
    move = F.try_divide(F.abs(F.col("close") - F.col("open")), F.col("open")) * 100
    zero_open = (F.col("open") == 0) & (F.col("close") != 0)
    return F.coalesce((move > EXTREME_MOVE_PCT) | zero_open, zero_open, F.lit(False))


def missing_columns(df: DataFrame, required: Sequence[str]) -> int:
    present = set(df.columns)
    return sum(1 for c in required if c not in present)


def wrong_types(df: DataFrame, expected: dict[str, tuple[str, ...]]) -> int:
    """How many of the columns are there in another type than one of those expected."""
    return sum(1 for c, kind in df.dtypes if c in expected and not kind.startswith(expected[c]))


def typed(df: DataFrame, expected: dict[str, tuple[str, ...]]) -> DataFrame:
    """All expected columns; absent ones are NULL, wrongly typed ones are cast where their values allow it."""
    types = dict(df.dtypes)
    odd = {c: kinds[0] for c, kinds in expected.items() if not types.get(c, "").startswith(kinds)}
    return df.withColumns({c: F.col(c).try_cast(kind) if c in types else F.lit(None).cast(kind) for c, kind in odd.items()})


def median(rows: DataFrame, batch_col: str, column: str) -> DataFrame:
    """Exact median of a column per batch, between the middle values of an even number.

    Counted per distinct value and summed up in order, so a large batch spills
    to disk instead of filling a task's memory.
    """
    in_order = Window.partitionBy(batch_col).orderBy(column)
    counts = rows.filter(F.col(column).isNotNull()).groupBy(batch_col, column).count()
    counts = counts.withColumns({"_upto": F.sum("count").over(in_order), "_all": F.sum("count").over(Window.partitionBy(batch_col))})
    middle = [F.min(F.when(2 * F.col("_upto") >= F.col("_all") + plus, F.col(column))) for plus in (0, 1)]
    return counts.groupBy(batch_col).agg(((middle[0] + middle[1]) / 2).alias("_median"))


def _unpivot(wide: DataFrame, ids: Sequence[str], rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Wide per-batch counts to one row per rule: (rule, severity, violations)."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity"), F.col(name).cast("bigint").alias("violations"))
                for name, sev in rules
            ]
        )
    )
    return wide.select(*ids, "total", stacked.alias("_r")).select(*ids, "_r.*", "total")


def bar_validation(batches: DataFrame, batch_col: str = "run_id") -> DataFrame:
    """The bar suite on every batch: one row per (batch, rule).

    ``batches`` holds bar rows (``normalize_bars`` columns) with the batch id and
    ``fetched_at``; a batch's as-of date is the date of its latest fetch.
    """
    required_missing, mistyped = missing_columns(batches, BAR_COLUMNS), wrong_types(batches, BAR_TYPES)
    batches = typed(batches, BAR_TYPES)
    per_batch = batches.groupBy(batch_col).agg(F.to_date(F.max("fetched_at")).alias("_as_of"))
    rows = batches.join(per_batch.join(median(batches, batch_col, "volume"), batch_col, "left"), batch_col)
    row_rules = bar_row_rules(F.col("_as_of"))
    warnings = [
        ("low_volume", F.coalesce(F.col("volume") < LOW_VOLUME_FRACTION * F.col("_median"), F.lit(False))),
        ("extreme_moves", extreme_move()),
        ("ticker_format", ~F.coalesce(F.col("ticker").rlike(TICKER_PATTERN), F.lit(False))),
    ]
    counts = rows.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(cond).alias(name) for name, cond in row_rules + warnings],
    )
    dup_keys = (
        batches.groupBy(batch_col, "ticker", "date").count().where(F.col("count") > 1)
        .groupBy(batch_col).agg(F.count_distinct("ticker").alias("duplicates"))
    )
    wide = (
        counts.join(dup_keys, batch_col, "left")
        .fillna(0, subset=["duplicates"])
        .withColumn("required_columns", F.lit(required_missing))
        .withColumn("types", F.lit(mistyped))
    )
    rules = (
        [("required_columns", ERROR)]
        + [(name, ERROR) for name, _ in row_rules]
        + [("types", WARNING), ("low_volume", WARNING), ("duplicates", WARNING), ("extreme_moves", WARNING), ("ticker_format", WARNING)]
    )
    long = _unpivot(wide, [batch_col], rules)
    passed = F.when(
        F.col("rule") == "low_volume", F.col("violations") <= LOW_VOLUME_TOLERANCE * F.col("total")
    ).otherwise(F.col("violations") == 0)
    return long.withColumn("passed", passed)


def bar_rule_violations(batches: DataFrame, batch_col: str = "run_id") -> DataFrame:
    """Landed rows that break at least one row-level error rule, with the rules."""
    as_of = batches.groupBy(batch_col).agg(F.to_date(F.max("fetched_at")).alias("_as_of"))
    rows = batches.join(as_of, batch_col)
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in bar_row_rules(F.col("_as_of"))]))
    return (
        rows.select("ticker", "date", batch_col, "fetched_at", F.sort_array(reasons).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def approx_low_volume_check(batches: DataFrame, batch_col: str = "run_id", accuracy: int = 10_000) -> DataFrame:
    """Low-volume warning per batch from an approximate median.

    ``percentile_approx`` keeps a bounded sketch per batch and merges partial
    sketches, so a batch of any size is handled; with ``accuracy`` 10,000 the
    rank error stays far below 1% of the batch.
    """
    med = batches.groupBy(batch_col).agg(
        F.percentile_approx(F.col("volume").cast("double"), 0.5, accuracy).alias("approx_median")
    )
    rows = batches.join(med, batch_col)
    out = rows.groupBy(batch_col, "approx_median").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("volume") < LOW_VOLUME_FRACTION * F.col("approx_median")).alias("low_volume_rows"),
    )
    return out.select(
        batch_col,
        "total",
        "approx_median",
        "low_volume_rows",
        (F.col("low_volume_rows") > LOW_VOLUME_TOLERANCE * F.col("total")).alias("warn"),
    )


def option_validation(batches: DataFrame, all_batches: DataFrame, batch_col: str = "snapshot_ts") -> DataFrame:
    """The option suite per snapshot, each rule once. Empty batches report total 0."""
    required_missing = missing_columns(batches, OPTION_COLUMNS)
    errors = [
        ("option_type", ~F.coalesce(F.col("option_type").isin("call", "put"), F.lit(False))),
        ("strike", F.coalesce(F.col("strike") < MIN_STRIKE, F.lit(False))),
        ("spread", F.coalesce((F.col("ask") - F.col("bid")) < 0, F.lit(False))),
        ("expired", F.coalesce(F.col("expiration") < F.to_date(F.col(batch_col)), F.lit(False))),
    ]
    warnings = [("implied_volatility", F.coalesce(~F.col("implied_volatility").between(0.0, MAX_IV), F.lit(False)))]
    counts = batches.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(cond).alias(name) for name, cond in errors + warnings],
    )
    wide = all_batches.select(batch_col).distinct().join(counts, batch_col, "left").fillna(0).withColumn(
        "required_columns", F.lit(required_missing)
    )
    rules = [("required_columns", ERROR)] + [(n, ERROR) for n, _ in errors] + [(n, WARNING) for n, _ in warnings]
    return _unpivot(wide, [batch_col], rules).withColumn("passed", F.col("violations") == 0)


def indicator_validation(observations: DataFrame, as_of: dt.date, required=("DFF", "T10Y2Y", "UNRATE"), stale_days: int = 90) -> DataFrame:
    """Warnings for required series without data and for stale series.

    ``observations`` holds stored indicator rows with non-NULL values. The list
    of codes is as long as the number of series, never the number of rows.
    """
    latest = observations.groupBy("indicator_code").agg(F.max("date").alias("_latest"))
    stale = latest.where(F.datediff(date_lit(as_of), F.col("_latest")) > stale_days).agg(
        F.sort_array(F.collect_list("indicator_code")).alias("codes")
    )
    present = latest.select("indicator_code")
    wanted = F.array(*[F.lit(c) for c in sorted(required)])
    missing = present.agg(
        F.array_except(wanted, F.collect_set("indicator_code")).alias("codes")
    ).select(F.sort_array(F.coalesce("codes", wanted)).alias("codes"))
    rows = missing.select(F.lit("required_indicators").alias("rule"), "codes").unionByName(
        stale.select(F.lit("staleness").alias("rule"), "codes")
    )
    return rows.select(
        "rule",
        F.lit(WARNING).alias("severity"),
        F.size("codes").cast("bigint").alias("violations"),
        "codes",
        (F.size("codes") == 0).alias("passed"),
    )


def validation_verdict(results: DataFrame, batch_col: str = "run_id") -> DataFrame:
    """Fold rule results into one verdict per batch.

    ``success`` holds when no error rule failed; ``errors`` and ``warnings`` are
    the sorted names of failed rules. The list length is bounded by the suite.
    """
    failed = ~F.col("passed")
    return results.groupBy(batch_col).agg(
        (~F.max(failed & (F.col("severity") == ERROR))).alias("validation_success"),
        F.sort_array(F.collect_list(F.when(failed & (F.col("severity") == ERROR), F.col("rule")))).alias("errors"),
        F.sort_array(F.collect_list(F.when(failed & (F.col("severity") == WARNING), F.col("rule")))).alias("warnings"),
    ).withColumns(
        {"error_count": F.size("errors").cast("int"), "warning_count": F.size("warnings").cast("int")}
    )


def validation_report(verdicts: DataFrame, data_type: str, batch_col: str = "run_id") -> DataFrame:
    """Readable multi-line report per batch: header, status, errors, warnings."""
    status = F.when(F.col("validation_success"), F.lit("PASSED")).otherwise(F.lit("FAILED"))
    lines = F.concat(
        F.array(
            F.format_string(f"Validation report: {data_type} run %s", F.col(batch_col).cast("string")),
            F.concat(F.lit("Status: "), status),
            F.format_string("Errors (%d):", F.size("errors")),
        ),
        F.transform("errors", lambda r: F.concat(F.lit("  - error: "), r)),
        F.array(F.format_string("Warnings (%d):", F.size("warnings"))),
        F.transform("warnings", lambda r: F.concat(F.lit("  - warning: "), r)),
    )
    return verdicts.select(batch_col, status.alias("status"), F.array_join(lines, "\n").alias("report"))


def bar_batches(landings: DataFrame) -> DataFrame:
    """Landed rows as validation input: bar columns (NaN as NULL), run and fetch time."""
    return landings.select(
        "ticker", "date", *[nan_to_null(c).alias(c) for c in PRICES], "volume", "run_id", "fetched_at"
    )
