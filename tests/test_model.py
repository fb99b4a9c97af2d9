"""Adoption propensity: held-out lines only, probabilities in [0, 1], useful ranking."""

from __future__ import annotations

import pandas as pd
import pytest

from comparing import data_dir, duck
from outcome_mart import jobs
from outcome_mart.plans import sql_statements as sql


def auc(labels, scores) -> float:
    """Area under the ROC curve from ranks (ties share their average rank)."""
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n1, n0 = int(pos.sum()), int((~pos).sum())
    return float((ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_auc(spark, scale):
    source = data_dir(scale)
    scored = jobs.adoption_propensity_model(spark, source).toPandas()
    truth = duck(source).sql(
        f"WITH {sql.CELLS_CTE} SELECT src_line, (outcome_type = 'Adoption')::INT AS y "
        "FROM cells WHERE outcome_type IS NOT NULL AND src_line % 5 = 0"
    ).df()
    assert sorted(scored.src_line) == sorted(truth.src_line)
    assert scored.p_adoption.between(0, 1).all()
    merged = truth.merge(scored, on="src_line")
    assert auc(merged.y.to_numpy(), merged.p_adoption.to_numpy()) >= 0.70
