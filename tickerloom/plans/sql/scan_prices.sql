SELECT * FROM stock_prices WHERE symbol IN (SELECT symbol FROM watchlists)
