"""Test that stored tree models score perturbations of a row without materializing them."""

import numpy as np

from loanloom.models.stored import LeafModel


def test_perturbation_scores_match_materialized_rows():
    rng = np.random.default_rng(1)
    features = list("abcdefg")

    def make_random_condition():
        return features[rng.integers(6)], float(rng.integers(5)), bool(rng.integers(2))

    model = LeafModel.of(
        [
            (rng.normal() / 9, [make_random_condition() for _ in range(n % 4)])
            for n in range(300)
        ],
        features,
    )
    rows, background_rows = (
        rng.choice([0, 1, 2.5, 4, np.nan, np.inf, -np.inf], (size, 7))
        for size in (11, 40)
    )
    keep_mask = rng.random(background_rows.shape) < 0.5
    expected = [
        model.probability(np.where(keep_mask, row, background_rows)) for row in rows
    ]
    np.testing.assert_array_equal(
        model.varied_probability(rows, keep_mask, background_rows), expected
    )
