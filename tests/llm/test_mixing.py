import numpy as np
import pandas as pd
import pytest

from tests.helpers import to_pandas
from tests.llm.corpora import DOCUMENT_SCHEMA, table, write_corpus
from tickerloom.llm import mixing, queries
from tickerloom.llm.mixing import Margin, TargetsNotMetError, fit_mixture, rake


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a skewed corpus with a dominant, mostly English source, a tiny source and some null languages."""
    rng, size = np.random.default_rng(0), 30_000
    source = rng.choice(["hot", "b", "c", "tiny"], size, p=[0.6, 0.2, 0.19, 0.01])
    lang = np.where(
        rng.random(size) < np.where(source == "hot", 0.8, 0.4), "en", "de"
    ).astype(object)
    lang[::20] = None
    columns = dict(
        source=source,
        lang=lang,
        topic=rng.integers(0, 3, size),
        n_tokens=rng.integers(0, 200, size),
    )
    return spark.createDataFrame(pd.DataFrame(dict(doc_id=range(size), **columns)))


def run_mixture_sampling(df, mixture):
    result = to_pandas(mixture.with_draws(df).withColumnRenamed("probability", "p"))
    return result.assign(
        expected=result["p"] * result["n_tokens"],
        taken=result["sampled"] * result["n_tokens"],
    )


def test_margins_match_targets_in_expectation_and_approximately_in_sample(skewed):
    sources = {"hot": 2, "b": 1, "c": 1, "tiny": 0, "absent": 1}
    margins = [
        Margin("source", sources),
        Margin("lang", {"en": 1, "de": 1}),
        Margin("topic", {"0": 2, "1": 1, "2": 1}),
    ]
    mixture = fit_mixture(skewed, margins, budget=0.3)
    result = run_mixture_sampling(skewed, mixture).fillna({"lang": "none"})
    total = result["n_tokens"].sum()
    null_share = np.average(result["lang"] == "none", weights=result["n_tokens"])
    targets = dict(
        source=[0.25, 0.25, 0.5, 0],
        lang=[(1 - null_share) / 2] * 2 + [null_share],
        topic=[0.5, 0.25, 0.25],
    )
    for column, shares in targets.items():
        actual = result.groupby(column)[["expected", "taken"]].sum() / (0.3 * total)
        assert actual["expected"].tolist() == pytest.approx(shares, abs=1e-6)
        assert actual["taken"].tolist() == pytest.approx(shares, abs=0.02)
    assert mixture.error < 1e-6 and result["p"].between(0, 1).all()
    repartitioned = run_mixture_sampling(skewed.repartition(7), mixture).sort_values(
        "doc_id"
    )
    assert repartitioned["sampled"].tolist() == result["sampled"].tolist()


def test_undersized_source_is_fully_sampled_and_budget_is_met(skewed):
    result = run_mixture_sampling(
        skewed, fit_mixture(skewed, [Margin("source", exponent=0)], budget=0.4)
    )
    totals = result.groupby("source")["expected"].sum()
    assert result.query("source == 'tiny'")["p"].min() == pytest.approx(1)
    assert totals["hot"] == pytest.approx(
        totals["b"]
    ) and totals.sum() == pytest.approx(0.4 * result["n_tokens"].sum())


def test_values_outside_top_n_keep_original_share(skewed):
    result = run_mixture_sampling(
        skewed,
        fit_mixture(skewed, [Margin("source", exponent=0, n_values=2)], budget=0.2),
    )
    assert result.query("source in ('c', 'tiny')")["p"].to_numpy() == pytest.approx(0.2)


@pytest.mark.parametrize("n_sources", [1_000, 260_000])
def test_sources_get_equal_shares_regardless_of_cardinality(
    spark, monkeypatch, n_sources
):
    """The larger case is raked in Spark, and its hot source is salted despite an unhashable map column."""
    monkeypatch.setattr(mixing, "_BROADCAST_FACTORS", 10_000)
    source_expr = f"if(id < {n_sources}, id, 0) as source"
    constant_exprs = (
        "'en' as lang",
        "'general' as topic",
        "10 as n_tokens",
        "map('k', 1) as extra",
    )
    df = spark.range(n_sources * 3 // 2).selectExpr(
        "id as doc_id", source_expr, *constant_exprs
    )
    result = fit_mixture(
        df, queries.MIXTURE_MARGINS, queries.MIXTURE_BUDGET
    ).with_draws(df)
    assert result.columns == [*df.columns, "probability", "sampled"]
    source_totals = result.groupBy("source").sum("probability").toArrow()[1].to_numpy()
    assert len(source_totals) == n_sources and np.allclose(source_totals, 0.75)


@pytest.mark.filterwarnings("ignore:The mixture misses")
def test_distributed_raking_matches_in_memory_raking(skewed):
    """Both implementations apply the same updates, so they agree even before convergence."""
    margins = [
        Margin("topic", exponent=0.9),
        Margin("lang", {"en": 3, "de": 1, "fr": 1}),
        Margin("source", exponent=0),
    ]
    local = fit_mixture(skewed, margins, 0.5, sweeps=3)
    distributed = fit_mixture(skewed, margins, 0.5, grid_cells=0, sweeps=3)
    expected, actual = (
        run_mixture_sampling(skewed, mixture).sort_values("doc_id")
        for mixture in (local, distributed)
    )
    assert (
        np.allclose(actual["p"], expected["p"], rtol=1e-9)
        and actual["sampled"].tolist() == expected["sampled"].tolist()
    )
    assert distributed.error == pytest.approx(local.error)


def test_raking_preserves_odds_ratios_and_reports_conflicting_targets():
    tokens = np.array([[400.0, 100], [200, 300]])
    factors, error = rake(tokens, [np.array([50, 50]), np.array([30, 70])])
    raked = tokens * np.outer(*factors)
    assert error < 1e-8 and raked[0, 0] * raked[1, 1] / (
        raked[0, 1] * raked[1, 0]
    ) == pytest.approx(6)
    factors, error = rake(
        np.diag([500.0, 500]), [np.array([50, 50]), np.array([30, 70])]
    )
    assert error == pytest.approx(0.2) and np.isfinite(factors).all()


def test_probabilities_match_per_document_raking(skewed):
    shares = {
        "source": {"hot": 0.4, "b": 0.3, "c": 0.28, "tiny": 0.02},
        "lang": {"en": 0.3, "de": 0.7},
    }
    df = skewed.dropna()
    result = run_mixture_sampling(
        df, fit_mixture(df, [Margin(*margin) for margin in shares.items()], budget=0.1)
    )
    weights = result["n_tokens"].astype(float)
    for column, target_shares in 200 * list(shares.items()):
        targets = 0.1 * result["n_tokens"].sum() * result[column].map(target_shares)
        weights *= targets / weights.groupby(result[column]).transform("sum")
    assert result["expected"].to_numpy() == pytest.approx(weights.to_numpy())


def test_uses_provided_topics_and_warns_on_conflicting_targets(spark, tmp_path):
    rows = [
        (n, "some words", ["en", "de", "fr", "es"][n % 4], f"s{n % 4}", n % 3)
        for n in range(120)
    ]
    with pytest.warns(TargetsNotMetError, match="25.0%"):
        result = to_pandas(
            queries.source_mixture(
                spark, write_corpus(tmp_path, table(rows, DOCUMENT_SCHEMA)), "n_chars"
            )
        )
    assert (result["topic"] == result["doc_id"] % 3).all() and result[
        "target_error"
    ].to_numpy() == pytest.approx(0.25)
