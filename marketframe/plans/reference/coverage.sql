WITH clean AS (
    SELECT replace(upper(trim(ticker)), '.', '-') AS ticker, date,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume, vendor, run_id, fetched_at
    FROM bar_landings
),
competing AS (
    SELECT *, bool_or(vendor = 'vendor_a') OVER (PARTITION BY ticker, date) AS has_a
    FROM clean
    WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
      AND close IS NOT NULL AND volume IS NOT NULL AND date <= CAST(fetched_at AS DATE)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, date
                                 ORDER BY fetched_at DESC, run_id DESC, close DESC, volume DESC) AS rn,
           min(fetched_at) OVER (PARTITION BY ticker, date) AS first_fetch
    FROM competing
    WHERE (has_a AND vendor = 'vendor_a') OR (NOT has_a AND vendor = 'vendor_b')
),
bars AS (
    SELECT ticker, date,
           CAST(open AS DECIMAL(12,4)) AS open, CAST(high AS DECIMAL(12,4)) AS high,
           CAST(low AS DECIMAL(12,4)) AS low, CAST(close AS DECIMAL(12,4)) AS close,
           volume, false AS adjusted_for_splits, first_fetch AS created_at,
           CASE WHEN fetched_at > first_fetch THEN fetched_at END AS updated_at
    FROM ranked WHERE rn = 1
)
SELECT min(date) AS earliest_date, max(date) AS latest_date, count(DISTINCT ticker) AS num_tickers, count(*) AS num_bars FROM bars
