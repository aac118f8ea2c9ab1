"""Covariance matrices with so many members that none of them can be gathered in one task.

A matrix stays a table with one row per member, and is multiplied with a few vectors strip by strip. Whatever
has one value per member is worked on in a task per portfolio. All portfolios advance in the same jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators import spectrum
from tickerloom.operators.arrow import (
    Columns,
    map_cogroups,
    map_groups,
    repartition_by_keys,
)
from tickerloom.runtime import materialize, materialize_parquet

PORTFOLIO_KEY = ["portfolio_id"]
MEMBER_KEY = ["portfolio_id", "place"]

_STRIP_KEY = ["portfolio_id", "strip"]
_CELLS_PER_STRIP = 2_000_000


def build_matrix_rows(pairs: DataFrame) -> DataFrame:
    """Per member: its ``symbol``, ``mu``, ``place`` in symbol order, ``strip``, row of ``cells``, and ``diagonal``.

    ``pairs`` has the ``cov`` of every ``symbol_a <= symbol_b`` of each portfolio, and the ``mu`` of ``symbol_a``.
    """

    def as_row(cells: pa.Table) -> Columns:
        cells = cells.sort_by("other")
        place = cells["other"].index(cells["symbol"][0]).as_py()
        own = {
            "place": place,
            "mu": cells["mu"][place],
            "diagonal": cells["cov"][place],
        }
        return own | {
            "strip": place * len(cells) // _CELLS_PER_STRIP,
            "cells": cells["cov"].to_numpy()[None],
        }

    key = ["portfolio_id", "symbol"]
    off_diagonal = F.col("symbol_a") != F.col("symbol_b")
    upper = pairs.select("portfolio_id", "symbol_a", "symbol_b", "cov", "mu")
    lower = pairs.filter(off_diagonal).select(
        "portfolio_id", "symbol_b", "symbol_a", "cov", "mu"
    )
    both = repartition_by_keys(upper.union(lower).toDF(*key, "other", "cov", "mu"), key)
    schema = "place int, mu double, diagonal double, strip int, cells array<double>"
    return materialize(map_groups(both, key, as_row, schema))


def multiply_matrices(
    matrices: DataFrame,
    vectors: DataFrame,
    multiply: Callable[[np.ndarray, pa.Table], np.ndarray],
) -> DataFrame:
    """Each member's ``image``: its row of ``multiply(rows of a strip, the portfolio's vectors by place)``."""

    def run(strip: pa.Table, members: pa.Table) -> Columns:
        image = multiply(stack_arrays(strip["cells"]), members.sort_by("place"))
        return {name: strip[name] for name in MEMBER_KEY} | {"image": image}

    active = matrices.join(
        vectors.select(PORTFOLIO_KEY).distinct(), PORTFOLIO_KEY, "left_semi"
    )
    copies = vectors.join(matrices.select(_STRIP_KEY).distinct(), PORTFOLIO_KEY)
    sides = repartition_by_keys(
        active.select(*_STRIP_KEY, "place", "cells"), _STRIP_KEY
    ), repartition_by_keys(copies, _STRIP_KEY)
    return map_cogroups(
        *sides, _STRIP_KEY, run, "portfolio_id bigint, place int, image array<double>"
    )


def apply_per_portfolio(
    members: DataFrame, routine: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``routine`` on each portfolio's members in the order of their places. What it does not return is kept."""

    def run(rows: pa.Table) -> Columns:
        rows = rows.sort_by("place")
        return dict(zip(rows.column_names, rows.columns)) | routine(rows)

    return map_groups(
        repartition_by_keys(members, PORTFOLIO_KEY),
        PORTFOLIO_KEY,
        run,
        f"place int, {schema}",
    )


def iterate_until_done(
    state: DataFrame, advance: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``advance`` to the rows that are not ``done`` until all are. Every step is stored."""
    finished = []
    while True:
        state = materialize_parquet(state)
        finished.append(state.filter("done"))
        if state.filter(~F.col("done")).isEmpty():
            return reduce(DataFrame.unionByName, finished)
        state = advance(state.filter(~F.col("done")))


def compute_extreme_eigenvalues(matrices: DataFrame) -> DataFrame:
    """Each portfolio's ``min_eigenvalue`` and ``max_eigenvalue``, with one product per step of the search."""
    ends = [0, -1]
    schema = """block array<double>, basis array<double>, images array<double>, passes int, done boolean,
        min_eigenvalue double, max_eigenvalue double"""

    def start(members: pa.Table) -> Columns:
        return spectrum.init_lanczos(len(members), len(ends))._asdict() | {
            "done": False
        }

    def step(members: pa.Table) -> Columns:
        block, basis, images, image = (
            stack_arrays(members[name])
            for name in ("block", "basis", "images", "image")
        )
        search = spectrum.LanczosState(
            block, basis, images, members["passes"][0].as_py()
        )
        found = spectrum.advance_lanczos(search, image, ends)
        if isinstance(found, spectrum.LanczosState):
            return found._asdict()
        figures = dict(zip(["min_eigenvalue", "max_eigenvalue"], found.values))
        return figures | dict.fromkeys(spectrum.LanczosState._fields) | {"done": True}

    def advance(state: DataFrame) -> DataFrame:
        images = multiply_matrices(
            matrices,
            state.select(*MEMBER_KEY, "block"),
            lambda rows, members: rows @ stack_arrays(members["block"]),
        )
        return apply_per_portfolio(state.join(images, MEMBER_KEY), step, schema)

    found = iterate_until_done(
        apply_per_portfolio(matrices.select(MEMBER_KEY), start, schema), advance
    )
    return found.select("portfolio_id", "min_eigenvalue", "max_eigenvalue").distinct()


def stack_arrays(arrays: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    return pc.list_flatten(arrays).to_numpy().reshape(len(arrays), len(arrays[0]))
