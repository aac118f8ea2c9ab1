"""Jobs that analyze correlations between assets and between indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.values import parse_iso_date
from tickerloom.operators import clusters, correlation, factors, market, pair_search
from tickerloom.operators.correlation import MIN_SHARED_DAYS, STRONG_CORRELATION
from tickerloom.plans.inputs import read_features, read_positions, read_returns
from tickerloom.sources.folders import read_input


def feature_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation matrix of all thirteen price and indicator columns, pooled across symbols."""
    return market.column_correlations(read_features(spark, input_dir))


def asset_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns within each watchlist."""
    watchlists = read_input(spark, input_dir, "watchlists")
    return correlation.watchlist_correlations(
        watchlists, read_returns(spark, input_dir)
    )


def rolling_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 60-day rolling correlation of each watchlist pair at every month end."""
    watchlists = read_input(spark, input_dir, "watchlists")
    return correlation.monthly_correlations(watchlists, read_returns(spark, input_dir))


def hidden_correlations(
    spark: SparkSession,
    input_dir: str,
    threshold: float = STRONG_CORRELATION,
    min_days: int = MIN_SHARED_DAYS,
) -> DataFrame:
    """Find all asset pairs in the market whose returns have a strong positive or negative correlation."""
    return correlation.find_strong_pairs(
        read_returns(spark, input_dir), threshold, min_days
    )


def approx_hidden_correlations(
    spark: SparkSession,
    input_dir: str,
    threshold: float = STRONG_CORRELATION,
    min_days: int = MIN_SHARED_DAYS,
) -> DataFrame:
    """Approximate ``hidden_correlations`` for markets too large for an all-pairs comparison. May miss a few pairs."""
    return pair_search.find_approx_strong_pairs(
        read_returns(spark, input_dir), threshold, min_days
    )


def nearest_peers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each asset's top five peers in the market by return correlation."""
    return correlation.find_closest_peers(read_returns(spark, input_dir))


def market_beta(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each asset's beta, alpha and correlation against the market's median daily return."""
    return market.compute_betas(read_returns(spark, input_dir))


def correlation_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster all priced symbols into connected components, using strong positive correlations as edges."""
    dated_prices = read_input(spark, input_dir, "stock_prices").filter(
        parse_iso_date("date").isNotNull()
    )
    edges = clusters.find_linked_symbols(read_returns(spark, input_dir))
    return clusters.cluster_members(dated_prices.select("symbol").distinct(), edges)


def cluster_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each portfolio's concentration, treating strongly correlated holdings as a single position."""
    edges = clusters.find_linked_symbols(read_returns(spark, input_dir))
    return clusters.concentration_by_cluster(read_positions(spark, input_dir), edges)


def return_factors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the top three common factors of asset returns and each asset's factor loadings."""
    return factors.factor_loadings(read_returns(spark, input_dir))
