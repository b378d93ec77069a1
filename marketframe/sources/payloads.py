"""JSON bar payloads: classify each vendor response, then parse the good ones.

A payload is one vendor response for one ticker. Parsing runs on the executors
with ``from_json``; a bad payload only affects its own row, so one failing
ticker never fails the batch. Non-ok payloads are kept with their status for a
quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.columns import to_decimal

SERIES_KEY = "Time Series (Daily)"
# Field names of one daily entry, in the vendor's spelling.
FIELDS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close", "volume": "5. volume"}
THROTTLE_TEXT = "thank you for using"

STATUS_OK = "ok"

# Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column) -> Column:
    """The fields of a text that is one JSON object and nothing else; null for any other text.

    The reader stops after the first value, so the text is read as the only
    entry of an array, which text after the object makes invalid.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", STRICT)
    return F.when(F.size(values) == 1, values[0])


def _valid_date_key(k: Column) -> Column:
    return k.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(k, "yyyy-MM-dd").isNotNull()


def is_number(v: Column) -> Column:
    return v.isNotNull() & F.trim(v).try_cast("decimal(38,4)").isNotNull()


def is_integer(v: Column) -> Column:
    return v.isNotNull() & F.trim(v).rlike(r"^[+-]?\d+$") & F.trim(v).try_cast("bigint").isNotNull()


def _entry_is_bad(e: Column) -> Column:
    v = e["value"]
    bad = ~_valid_date_key(e["key"]) | v.isNull()
    for name, field in FIELDS.items():
        value = v[field]
        bad = bad | (~is_integer(value) if name == "volume" else ~is_number(value))
    return F.coalesce(bad, F.lit(True))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Status of every payload, with its parsed series kept for parsing.

    Output columns: ``payload_id, ticker, requested_at, status, days, series``.
    Status is the first that applies: empty, unexpected (not a JSON object),
    error, throttled, unexpected (no series), bad_field, ok.
    """
    top = json_object(F.col("payload"))
    staged = payloads.dropDuplicates(["payload_id"]).select(
        "payload_id", "ticker", "requested_at", "payload", top.alias("_top")
    )
    # Entries are parsed one by one, so that one that is no object is a bad field, not a bad payload.
    entries = F.from_json(F.col("_top")[SERIES_KEY], "map<string,string>")
    series = F.transform_values(entries, lambda day, entry: F.from_json(entry, "map<string,string>"))
    staged = staged.withColumn("series", series)
    note = F.lower(F.col("_top")["Note"])
    status = (
        F.when(F.col("payload").rlike(r"^\s*$") | (F.size("_top") == 0), F.lit("empty"))
        .when(F.col("_top").isNull(), F.lit("unexpected"))
        .when(F.map_contains_key("_top", "Error Message"), F.lit("error"))
        .when(F.map_contains_key("_top", "Note") & F.coalesce(note.contains(THROTTLE_TEXT), F.lit(False)), F.lit("throttled"))
        .when(~F.map_contains_key("_top", SERIES_KEY) | F.col("series").isNull(), F.lit("unexpected"))
        .when(F.exists(F.map_entries("series"), _entry_is_bad), F.lit("bad_field"))
        .otherwise(F.lit(STATUS_OK))
    )
    classified = staged.withColumn("status", status)
    days = F.when(F.col("status").isin(STATUS_OK, "bad_field"), F.size("series").cast("int"))
    return classified.select("payload_id", "ticker", "requested_at", "status", days.alias("days"), "series")


def quarantine(classified: DataFrame) -> DataFrame:
    """Payloads that did not parse cleanly, with their status."""
    return classified.where(F.col("status") != STATUS_OK).select("payload_id", "ticker", "requested_at", "status")


def parse_daily_bars(classified: DataFrame) -> DataFrame:
    """One typed bar per date entry of every ok payload."""
    ok = classified.where(F.col("status") == STATUS_OK)
    entries = ok.select("payload_id", "ticker", "requested_at", F.explode("series").alias("_date", "_fields"))
    return entries.select(
        "payload_id",
        "ticker",
        F.to_date("_date", "yyyy-MM-dd").alias("date"),
        *[to_decimal(F.trim(F.col("_fields")[FIELDS[c]])).alias(c) for c in ("open", "high", "low", "close")],
        F.trim(F.col("_fields")[FIELDS["volume"]]).try_cast("bigint").alias("volume"),
        "requested_at",
    )
