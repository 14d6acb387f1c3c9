import random

import numpy as np
import pytest

from clickyield.jobs.calibration import calibrate, fit_calibration
from tests.support import make_df, rows


def reference_isotonic_fit(points: list[tuple[float, int]]) -> dict[float, float]:
    """Fit isotonic regression using the max-min formula over each score interval's mean target."""
    scores, groups = np.unique([score for score, _ in points], return_inverse=True)
    visits = np.bincount(groups)
    conversions = np.bincount(groups, [target for _, target in points])
    fit = np.zeros(len(scores))
    for start in range(len(scores)):
        means = conversions[start:].cumsum() / visits[start:].cumsum()
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(means[::-1])[::-1])
    return dict(zip(scores.tolist(), fit.tolist()))


def test_tied_scores_across_partitions_match_reference_isotonic_fit(
    spark, as_on_a_cluster
):
    rng = random.Random(5)
    scores = [0.5] * 700 + [rng.randrange(200) / 200 for _ in range(1400)]
    points = [(score, int(rng.random() < score**2)) for score in scores]
    scored_df = make_df(spark, "probability double, target int", points)
    calibrated_df = fit_calibration(scored_df).transform(scored_df)
    actual = dict(rows(calibrated_df, "probability", "calibrated_probability"))
    assert actual == pytest.approx(reference_isotonic_fit(points), abs=1e-9)
