"""Lending policy that maps approval probabilities to risk levels and recommendations."""

# (minimum approval probability, risk level) pairs.
RISK_LEVELS = (
    (0.8, "Bajo"),
    (0.6, "Medio-Bajo"),
    (0.4, "Medio"),
    (0.2, "Medio-Alto"),
    (0.0, "Alto"),
)

# (minimum approval probability, recommendation) pairs for approved and rejected requests.
APPROVAL_BANDS = (
    (0.8, "approve_standard"),
    (0.6, "approve_after_review"),
    (0.0, "approve_with_collateral"),
)
REJECTION_BANDS = ((0.3, "reject_moderate_risk"), (0.0, "reject_high_risk"))


def _band_case_expr(prob: str, bands: tuple[tuple[float, str], ...]) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN {prob} >= {threshold}D THEN '{label}'" for threshold, label in bands
        )
        + " END"
    )


def risk_level(approval_prob: str) -> str:
    """Map an approval probability to a risk level. If the model predicts bad loans, pass 1 - P(bad)."""
    return _band_case_expr(approval_prob, RISK_LEVELS)


def recommendation(approved: str, approval_prob: str) -> str:
    """Return the recommended action for an approved or rejected request."""
    return f"if({approved}, {_band_case_expr(approval_prob, APPROVAL_BANDS)}, {_band_case_expr(approval_prob, REJECTION_BANDS)})"
