"""Default parameters of the jobs.

No job reads the wall clock: every notion of "now" is an explicit ``as_of``
argument. The defaults below describe the span the landed feeds cover and the
thresholds the daily jobs have always used.
"""

from __future__ import annotations

import datetime as dt

# Span of sessions covered by the landed feeds.
FIRST_SESSION = dt.date(2022, 1, 3)
LAST_SESSION = dt.date(2024, 12, 31)
# Calendar questions look at whole years around the sessions.
CALENDAR_FIRST = dt.date(2022, 1, 1)
CALENDAR_LAST = dt.date(2024, 12, 31)
FLAGS_LAST = dt.date(2025, 1, 31)

# End of the last session day; the default "now" of every job.
AS_OF = dt.datetime(2024, 12, 31, 23, 59, 59)

# Vendor names: the primary bar vendor wins over the fallback one.
PRIMARY_VENDOR = "vendor_a"
FALLBACK_VENDOR = "vendor_b"

# Thresholds of the daily health metrics.
FRESHNESS_SLA_MINUTES = 15.0
COLLECTION_SLA_PCT = 99.0
VALIDATION_SLA_PCT = 99.5
ABSENT_FRESHNESS_MINUTES = 999.0
LARGE_MOVE_PCT = 5.0
METRIC_TIME_OF_DAY = "21:45:00"

# Serving documents: lifetimes in seconds.
PRICE_TTL_SECONDS = 900
OPTIONS_TTL_SECONDS = 900
STATS_TTL_SECONDS = 300
VALIDATION_TTL_SECONDS = 86_400

# Corporate actions are re-fetched with this look-back.
ACTION_LOOKBACK_DAYS = 365

# Request quota of a vendor API key.
QUOTA_WINDOW_SECONDS = 3600
QUOTA_LIMIT = 1000

# Indicator series the economic job needs, and their staleness limit.
REQUIRED_INDICATORS = ("DFF", "T10Y2Y", "UNRATE")
STALE_AFTER_DAYS = 90
# Indicators that prices are compared with.
MARKET_INDICATORS = (*REQUIRED_INDICATORS, "CPIAUVSL", "GDP", "VIX", "VVIX")

# Index pages: (table index, header text) of the member column.
CONSTITUENT_COLUMNS = ((0, "Symbol"), (4, "Ticker"))

# Option snapshots keep this many nearest expirations per ticker.
NEAREST_EXPIRATIONS = 3

# Requests that the bar vendor allows per minute.
REQUESTS_PER_MINUTE = 5
