"""Whether landed feeds deliver their required columns, in the expected types.

Feeds are read as they came, without a declared schema, so that an absent
column is a finding and not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.sources.payloads import FIELDS, SERIES_KEY, is_integer, is_number, json_object

# Expected type of each tabular column; None where any will do.
BARS = {"ticker": "string", "date": None, "open": "double", "high": "double", "low": "double", "close": "double", "volume": "bigint"}
# Where the columns of an option quote come from in the vendor's chain elements.
QUOTE_FIELDS = {
    "strike": "strike", "bid": "bid", "ask": "ask", "last": "lastPrice", "volume": "volume",
    "open_interest": "openInterest", "implied_volatility": "impliedVolatility",
}


def _report(totals: DataFrame, feed: str, columns: dict[str, tuple[F.Column, F.Column]]) -> DataFrame:
    """One row per column from a one-row table with ``total``; each column has its missing and wrongly typed counts."""
    rows = [
        F.struct(F.lit(name).alias("column_name"), missing.cast("bigint").alias("missing"), wrong.cast("bigint").alias("wrong_type"))
        for name, (missing, wrong) in columns.items()
    ]
    found = totals.select("total", F.inline(F.array(*rows)))
    return found.select(F.lit(feed).alias("feed"), "column_name", "total", "missing", "wrong_type", (F.col("missing") == 0).alias("passed"))


def check_bars(landings: DataFrame) -> DataFrame:
    types, total, none = dict(landings.dtypes), F.col("total"), F.lit(0)
    columns = {
        name: (none if name in types else total, total if name in types and expected not in (None, types[name]) else none)
        for name, expected in BARS.items()
    }
    return _report(landings.agg(F.count("*").alias("total")), "bars", columns)


def check_options(chains: DataFrame) -> DataFrame:
    """Counts chain elements; a field that only one side lacks is missing from that side's elements."""
    sides = {side: chains.schema[side].dataType for side in ("calls", "puts") if side in chains.columns}
    fields = {side: kind.elementType.fieldNames() for side, kind in sides.items() if isinstance(kind.elementType, T.StructType)}
    sizes = [F.coalesce(F.sum(F.when(F.col(side).isNotNull(), F.size(side))), F.lit(0)).alias(side) for side in sides]
    unique = chains.dropDuplicates(["chain_id"]) if "chain_id" in chains.columns else chains
    totals = unique.agg(F.count("*").alias("chains"), *sizes)
    totals = totals.withColumn("total", sum((F.col(side) for side in sides), F.lit(0).cast("bigint")))
    none = F.lit(0)
    columns = {name: (none if name in chains.columns else F.col("total"), none) for name in ("ticker", "expiration")}
    columns["option_type"] = (none, none)
    for name, source in QUOTE_FIELDS.items():
        columns[name] = (sum((F.col(side) for side in sides if source not in fields.get(side, ())), none), none)
    return _report(totals, "options", columns)


def check_json(payloads: DataFrame) -> DataFrame:
    """Counts date entries; one that is no object lacks every field."""
    series = F.from_json(json_object(F.col("payload"))[SERIES_KEY], "map<string,string>")
    texts = payloads.dropDuplicates(["payload_id"]).select(F.explode(series).alias("day", "text"))
    entries = texts.select(F.from_json("text", "map<string,string>").alias("entry"))
    counts = []
    for name, field in FIELDS.items():
        has = F.coalesce(F.map_contains_key("entry", field), F.lit(False))
        fits = (is_integer if name == "volume" else is_number)(F.col("entry")[field])
        counts += [F.count_if(~has).alias(f"{name}_missing"), F.count_if(has & ~F.coalesce(fits, F.lit(False))).alias(f"{name}_wrong")]
    columns = {field: (F.col(f"{name}_missing"), F.col(f"{name}_wrong")) for name, field in FIELDS.items()}
    return _report(entries.agg(F.count("*").alias("total"), *counts), "json", columns)
