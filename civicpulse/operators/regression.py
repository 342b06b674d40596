"""Least squares with several predictors, from covariances that Spark gathers in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.stats import f_upper_tail

NEARLY_ZERO = 1e-11


def residual_share(correlations: np.ndarray) -> float | None:
    """Share of the first variable's variance that the others leave unexplained.

    None if they don't determine the fit: one is a linear combination of the others or constant.
    """
    if not np.isfinite(correlations).all():
        return None
    predictors, effect = correlations[1:, 1:], correlations[1:, 0]
    if np.linalg.eigvalsh(predictors)[0] < NEARLY_ZERO:
        return None
    return float(1 - effect @ np.linalg.solve(predictors, effect))


def nested_f_tests(rows: DataFrame, by: list[str], outcome: str, base: list[str], added: list[str], width: str) -> DataFrame:
    """Whether further predictors improve a fit: (*by, n, f_stat, p_value) for each group of ``rows``.

    ``outcome`` is fitted on a constant and the first ``width`` columns of ``base``, then also on as many
    of ``added``; ``width`` is a grouping column.  Rows where one of these is null must be left out before.
    The statistics are null without a residual degree of freedom, if the second fit leaves no residual,
    or if a predictor is a linear combination of the others.  Only one row of covariances per group
    leaves the aggregation.
    """
    columns = [outcome, *base, *added]
    pairs = [(i, k) for i in range(len(columns)) for k in range(i, len(columns))]
    sums = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.array(*[F.covar_pop(F.col(columns[i]).cast("double"), F.col(columns[k]).cast("double")) for i, k in pairs]).alias("_covariances"))
    most = len(base)

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for n, p, values in zip(batch["n"], batch[width], batch["_covariances"], strict=True):
                whole = np.full((len(columns), len(columns)), np.nan)
                for (i, k), v in zip(pairs, values, strict=True):
                    whole[i, k] = whole[k, i] = np.nan if v is None else v
                used = [0, *range(1, p + 1), *range(most + 1, most + p + 1)]
                own = whole[np.ix_(used, used)]
                spread = np.sqrt(np.where(np.diag(own) > 0, np.diag(own), np.nan))
                own = own / np.outer(spread, spread)
                left, freedom = (residual_share(own[: p + 1, : p + 1]), residual_share(own)), n - 2 * p - 1
                if freedom < 1 or None in left or left[1] < NEARLY_ZERO:
                    found.append((None, None))
                else:
                    f = max(0.0, (left[0] - left[1]) / p / (left[1] / freedom))
                    found.append((f, f_upper_tail(f, p, freedom)))
            tests = pd.DataFrame(found, columns=["f_stat", "p_value"], index=batch.index, dtype=float)
            yield pd.concat([batch[[*by, "n"]], tests], axis=1)

    fields = ", ".join(f"`{c}` {sums.schema[c].dataType.simpleString()}" for c in [*by, "n"])
    tested = sums.mapInPandas(test, f"{fields}, f_stat double, p_value double")
    return tested.select(*by, "n", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("f_stat", "p_value")])
