"""Schemas of the landed feeds and of the stored tables.

Landed tables are read with a declared schema, so a scan never has to merge
parquet footers to discover it. Stored tables carry their key and the column
types the load casts to.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
SPREAD = T.DecimalType(13, 4)
IV = T.DecimalType(8, 6)
RATIO = T.DecimalType(10, 6)
INDICATOR_VALUE = T.DecimalType(18, 6)
METRIC_VALUE = T.DecimalType(18, 4)

_QUOTE = T.StructType(
    [
        T.StructField("contract", T.StringType()),
        T.StructField("strike", T.DoubleType()),
        T.StructField("bid", T.DoubleType()),
        T.StructField("ask", T.DoubleType()),
        T.StructField("lastPrice", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("openInterest", T.DoubleType()),
        T.StructField("impliedVolatility", T.DoubleType()),
    ]
)


LANDED = {
    "bar_landings": (
        "ticker string, date date, open double, high double, low double, close double, volume bigint, "
        "vendor string, run_id bigint, fetched_at timestamp_ntz"
    ),
    "bar_archive": (
        "ticker string, date date, open double, high double, low double, close double, volume bigint, "
        "delivery_id bigint, delivered_at timestamp_ntz"
    ),
    "bar_payloads": (
        "payload_id bigint, ticker string, requested_at timestamp_ntz, payload string"
    ),
    "option_chains": T.StructType(
        [
            T.StructField("chain_id", T.LongType()),
            T.StructField("ticker", T.StringType()),
            T.StructField("expiration", T.StringType()),
            T.StructField("snapshot_ts", T.TimestampNTZType()),
            T.StructField("calls", T.ArrayType(_QUOTE)),
            T.StructField("puts", T.ArrayType(_QUOTE)),
        ]
    ),
    "corporate_actions": (
        "ticker string, action_type string, ex_date date, amount double, split_ratio double, "
        "payment_date date, currency string, fetched_at timestamp_ntz"
    ),
    "indicator_payloads": (
        "payload_id bigint, source string, series_code string, fetched_at timestamp_ntz, payload string"
    ),
    "trading_calendar": (
        "cal_date date, is_trading_day boolean, market string, holiday_name string, early_close string, "
        "notes string"
    ),
    "ticker_lists": (
        "ticker string, list_name string, is_active boolean, added_on date"
    ),
    "validation_runs": (
        "run_id bigint, dag_id string, validation_timestamp timestamp_ntz, validation_success boolean, "
        "error_count int, warning_count int"
    ),
    "api_calls": (
        "call_id bigint, identifier string, endpoint string, called_at timestamp_ntz, "
        "received_at timestamp_ntz, status_code int"
    ),
    "index_pages": (
        "page_id bigint, url string, fetched_at timestamp_ntz, html string"
    ),
}


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its columns, key, defaults and length limits."""

    name: str
    ddl: str
    key: tuple[str, ...]
    defaults: dict = field(default_factory=dict)
    max_length: dict = field(default_factory=dict)
    partition_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """Column name to Spark SQL type, in table order."""
        pairs = (part.split(" ", 1) for part in self.ddl.split(", "))
        return {name: type_.strip() for name, type_ in pairs}

    @property
    def columns(self) -> list[str]:
        return list(self.types)


BARS = TableSpec(
    "bars",
    (
        "ticker string, date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), "
        "close decimal(12,4), volume bigint, adjusted_for_splits boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    ("ticker", "date"),
    defaults={"adjusted_for_splits": False},
    max_length={"ticker": 10},
    partition_by="month",
)

OPTIONS = TableSpec(
    "options",
    (
        "ticker string, expiration date, strike decimal(12,4), option_type string, snapshot_ts timestamp_ntz, "
        "bid decimal(12,4), ask decimal(12,4), last decimal(12,4), volume int, open_interest int, "
        "implied_volatility decimal(8,6), created_at timestamp_ntz"
    ),
    ("ticker", "expiration", "strike", "option_type", "snapshot_ts"),
    max_length={"ticker": 10, "option_type": 4},
    partition_by="day",
)

INDICATORS = TableSpec(
    "indicators",
    (
        "indicator_code string, date date, value decimal(18,6), created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    ("indicator_code", "date"),
    max_length={"indicator_code": 20},
)

DIVIDENDS = TableSpec(
    "dividends",
    (
        "ticker string, ex_date date, payment_date date, amount decimal(12,4), currency string, "
        "dividend_type string"
    ),
    ("ticker", "ex_date"),
    defaults={"currency": "USD"},
    max_length={"ticker": 10, "currency": 3, "dividend_type": 20},
)

SPLITS = TableSpec(
    "splits",
    ("ticker string, ex_date date, split_ratio decimal(10,6)"),
    ("ticker", "ex_date"),
    max_length={"ticker": 10},
)

METRICS = TableSpec(
    "metrics",
    (
        "date date, metric_name string, metric_value decimal(18,4), metadata map<string,string>"
    ),
    ("date", "metric_name"),
    max_length={"metric_name": 50},
)

CALENDAR = TableSpec(
    "calendar",
    LANDED["trading_calendar"],
    ("cal_date",),
    defaults={"market": "NYSE"},
    max_length={"market": 10, "holiday_name": 100},
)

# Validation results of every job; a job's runs are numbered, dated or named by time, so their ids are text.
QUALITY_LOG = {
    "dag_id": "string",
    "run_id": "string",
    "validation_timestamp": "timestamp_ntz",
    "validation_success": "boolean",
    "error_count": "int",
    "warning_count": "int",
}

# Which ticker has stored option quotes at which snapshot time.
OPTION_SNAPSHOTS = "ticker string, snapshot_ts timestamp_ntz"
