SELECT CAST(d AS DATE) AS date,
       (isodow(d) <= 5 AND coalesce(c.is_trading_day, true)) AS is_trading_day,
       c.holiday_name
FROM generate_series(DATE '2022-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS s(d)
LEFT JOIN trading_calendar c ON c.cal_date = CAST(d AS DATE)
