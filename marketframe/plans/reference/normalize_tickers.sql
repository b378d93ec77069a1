SELECT DISTINCT ticker, replace(ticker, '.', '-') AS normalized FROM ticker_lists
