"""DDL schemas for all input tables."""

from tickerloom.columns import TREE_NODES_SCHEMA

SCHEMAS = {
    "stock_prices": (
        "symbol string, date string, open double, high double, low double, close double, volume bigint, "
        "source_rank int, ingest_seq bigint, loaded_at timestamp_ntz"
    ),
    "feed_responses": (
        "response_id bigint, source string, symbol string, fetched_at timestamp_ntz, status int, body string"
    ),
    "watchlists": "watchlist_id bigint, symbol string",
    "holdings": "portfolio_id bigint, symbol string, weight double",
    "return_estimates": "symbol string, mu double",
    "covariance_estimates": "portfolio_id bigint, symbol_a string, symbol_b string, cov double",
    "headlines": "headline_id bigint, symbol string, date date, received_at timestamp_ntz, text string",
    "sentiment_replies": "reply_id bigint, symbol string, date date, replied_at timestamp_ntz, body string",
    "saved_trees": f"symbol string, tree_id bigint, trained_through date, nodes {TREE_NODES_SCHEMA}",
    "lexicon": "word string, score int",
    "forest_grid": "param_id bigint, n_estimators int, max_depth int, min_samples_split int, min_samples_leaf int",
}
