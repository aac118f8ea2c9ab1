"""Column groups shared across the library."""

from uuid import uuid4

BAR_KEY = ["symbol", "date"]
POSITION_KEY = ["portfolio_id", "symbol"]
PAIR_KEY = ["symbol_a", "symbol_b"]

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]
BAR_COLUMNS = [*BAR_KEY, *BAR_VALUE_COLUMNS]
LINEAGE_COLUMNS = ["source_rank", "ingest_seq"]

MODEL_INPUTS = [
    "sma_20",
    "ema_20",
    "volatility",
    "sma_50",
    "rsi",
    "macd",
    "macd_signal",
]
INDICATOR_COLUMNS = ["ret", *MODEL_INPUTS]
FEATURE_VALUE_COLUMNS = (*BAR_VALUE_COLUMNS, *INDICATOR_COLUMNS)

# Schema of a serialized tree. The root is the first node, and leaf nodes have only a value.
TREE_NODES_SCHEMA = "array<struct<feature: string, threshold: double, left_child: int, right_child: int, value: double, gain: double>>"


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"
