"""Survival functions (upper-tail probabilities) used by the drift tests."""

from loanloom.functions.sql import balanced_sum


def kolmogorov_tail(t: str) -> str:
    """Compute P(K > t) for the limiting Kolmogorov distribution.

    The alternating series converges quickly above 1 and the equivalent theta-function series below 1.
    Five terms of either reach double precision.
    """
    alternating = balanced_sum(
        [
            f"{2 * (-1) ** (k - 1)}D * exp({-2 * k * k}D * {t} * {t})"
            for k in range(1, 6)
        ]
    )
    theta = balanced_sum(
        [f"exp(-pow({2 * k - 1}D * pi() / {t}, 2) / 8)" for k in range(1, 6)]
    )
    return (
        f"CASE WHEN {t} < 0.1D THEN 1D WHEN {t} < 1D THEN 1D - sqrt(2 * pi()) / {t} * {theta}"
        f" ELSE {alternating} END"
    )


def _erfc_sqrt(x: str) -> str:
    """Compute erfc(sqrt(x)) using a power series for x < 4 and Laplace's continued fraction otherwise."""
    series = (
        f"aggregate(sequence(40, 1, -1), 1D, (rest, n) -> 1D + rest * {x} / (n + 0.5D))"
    )
    continued_fraction = f"aggregate(sequence(80, 1, -1), sqrt({x}), (rest, n) -> sqrt({x}) + 0.5D * n / rest)"
    return (
        f"if({x} < 4D, 1D - 2 * sqrt({x} / pi()) * exp(-{x}) * {series},"
        f" exp(-{x}) / sqrt(pi()) / {continued_fraction})"
    )


def chi_square_tail(statistic: str, dof: str) -> str:
    """Compute P(X > statistic) for a chi-square distribution with integer degrees of freedom `dof`.

    With x = statistic / 2, each increase of `dof` by 2 adds x^a exp(-x) / Gamma(a + 1) to the tail.
    Terms are computed in log space to avoid overflow for large statistics.
    """
    x = f"({statistic} / 2D)"
    is_odd = f"({dof} % 2 = 1)"
    initial = (
        f"named_struct('tail', if({is_odd}, {_erfc_sqrt(x)}, 0D),"
        f" 'log_term', if({is_odd}, ln(2 * sqrt({x} / pi())), 0D) - {x})"
    )
    steps = f"if({dof} < 2, array(), sequence({dof} % 2 + 2, {dof}, 2))"
    merge = f"named_struct('tail', s.tail + exp(s.log_term), 'log_term', s.log_term + ln({statistic} / d))"
    return f"if({statistic} <= 0D, 1D, aggregate({steps}, {initial}, (s, d) -> {merge}, s -> least(s.tail, 1D)))"
