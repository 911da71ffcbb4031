"""SQL expressions for zero-safe arithmetic and date truncation."""


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide `numerator` by `denominator`, returning 0 if the denominator is 0."""
    return f"if(({denominator}) = 0, 0D, ({numerator}) / ({denominator}))"


def percent_of(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`, or 0 if `total` is 0."""
    return ratio_or_zero(f"100 * ({part})", total)


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1D / (1D + exp(-({log_odds}))))"


def week_start(timestamp: str) -> str:
    """Truncate a timestamp to the Monday of its week, regardless of the session time zone."""
    return f"trunc(date({timestamp}), 'week')"
