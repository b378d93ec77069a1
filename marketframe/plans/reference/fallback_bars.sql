WITH clean AS (
    SELECT replace(upper(trim(ticker)), '.', '-') AS ticker, date, vendor
    FROM bar_landings
    WHERE date IS NOT NULL AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL
      AND date <= CAST(fetched_at AS DATE)
),
per_key AS (
    SELECT ticker, date,
           count(*) FILTER (WHERE vendor = 'vendor_a') AS a_rows,
           count(*) FILTER (WHERE vendor = 'vendor_b') AS b_rows
    FROM clean GROUP BY ticker, date
)
SELECT ticker, date,
       CASE WHEN a_rows > 0 THEN 'vendor_a' ELSE 'vendor_b' END AS vendor,
       CASE WHEN a_rows > 0 THEN a_rows ELSE b_rows END AS landings,
       a_rows = 0 AS primary_missing
FROM per_key WHERE a_rows > 0 OR b_rows > 0
