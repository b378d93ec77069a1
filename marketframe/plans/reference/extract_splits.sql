SELECT replace(upper(trim(ticker)), '.', '-') AS ticker, ex_date, split_ratio, fetched_at
FROM corporate_actions
WHERE lower(trim(action_type)) = 'split' AND split_ratio > 0
