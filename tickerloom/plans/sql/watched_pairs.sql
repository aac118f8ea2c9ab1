SELECT DISTINCT a.watchlist_id, a.symbol AS symbol_a, b.symbol AS symbol_b
FROM watchlists a JOIN watchlists b ON a.watchlist_id = b.watchlist_id AND a.symbol < b.symbol
