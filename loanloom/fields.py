"""Field definitions and validation rules for loan applications and decision requests."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FieldRule:
    """Validation rule for a numeric field. Bounds are inclusive; `low_excluded` makes the lower one exclusive."""

    name: str
    low: float
    high: float | None = None
    whole: bool = False
    low_excluded: bool = False


ID_COL = "application_id"
RAW_LABEL_COL = "kredit"
LABEL_COL = "target_bad"
NOISE_COL = "mixed_type_col"
SEED = 42

# The 20 applicant features in column order: 17 categorical (integer-coded) and 3 continuous.
FEATURE_RULES = (
    FieldRule("laufkont", 1, 4, whole=True),  # current account
    FieldRule("laufzeit", 4, 72),  # term in months
    FieldRule("moral", 0, 4, whole=True),  # credit history
    FieldRule("verw", 0, 10, whole=True),  # purpose
    FieldRule("hoehe", 250),  # amount
    FieldRule("sparkont", 1, 5, whole=True),  # savings
    FieldRule("beszeit", 1, 5, whole=True),  # employment duration
    FieldRule("rate", 1, 4, whole=True),  # instalment class
    FieldRule("famges", 1, 4, whole=True),  # family status
    FieldRule("buerge", 1, 3, whole=True),  # guarantor
    FieldRule("wohnzeit", 1, 4, whole=True),  # time at address
    FieldRule("verm", 1, 4, whole=True),  # assets
    FieldRule("lebensalter", 18, 75),  # age
    FieldRule("weitkred", 1, 3, whole=True),  # other loans
    FieldRule("wohn", 1, 3, whole=True),  # housing
    FieldRule("bishkred", 1, 4, whole=True),  # previous loans
    FieldRule("beruf", 1, 4, whole=True),  # occupation
    FieldRule("pers", 1, 2, whole=True),  # dependants
    FieldRule("telef", 1, 2, whole=True),  # telephone
    FieldRule("gastarb", 1, 2, whole=True),  # foreign worker
)

# The raw label is 1 for a good loan and 0 for a bad one; `target_bad` inverts it.
RAW_LABEL_RULE = FieldRule(RAW_LABEL_COL, 0, 1, whole=True)
APPLICATION_RULES = (*FEATURE_RULES, RAW_LABEL_RULE)

# The nine required fields of a decision request.
REQUEST_RULES = (
    FieldRule("age", 18, 100, whole=True),
    FieldRule("gender", 0, 1, whole=True),
    FieldRule("income", 0, low_excluded=True),
    FieldRule("employment_type", 0, 5, whole=True),
    FieldRule("credit_history", 0, 4, whole=True),
    FieldRule("loan_amount", 0, low_excluded=True),
    FieldRule("loan_term", 1, 360, whole=True),
    FieldRule("existing_loans", 0, whole=True),
    FieldRule("debt_to_income_ratio", 0, 1),
)

FEATURES = tuple(rule.name for rule in FEATURE_RULES)
CATEGORICAL_FEATURES = tuple(rule.name for rule in FEATURE_RULES if rule.whole)
AMOUNT_COL = "hoehe"
CONTINUOUS_FEATURES = (AMOUNT_COL, "laufzeit", "lebensalter")
REQUIRED_COLUMNS = (*FEATURES, RAW_LABEL_COL)
REQUEST_FIELDS = tuple(rule.name for rule in REQUEST_RULES)


@dataclass(frozen=True)
class Fields:
    """Lender-specific overrides of the standard applicant fields and label.

    `changes` maps a field name to `FieldRule` attribute overrides, such as {"laufzeit": {"high": 84}}.
    A new name adds a field (categorical if `whole` is set), and None removes one. `label` is the
    raw 0/1 label column, and `bad_value` is the value that marks a bad loan.
    """

    changes: Mapping[str, Mapping | None] = field(default_factory=dict)
    label: str = RAW_LABEL_COL
    bad_value: int = 0
    amount: str = AMOUNT_COL

    @property
    def rules(self) -> list[FieldRule]:
        """The validation rules for all features, in column order."""
        defaults = {rule.name: vars(rule) for rule in FEATURE_RULES}
        enabled = {
            name: attrs
            for name, attrs in (defaults | dict(self.changes)).items()
            if attrs is not None
        }
        return [
            FieldRule(**defaults.get(name, {"name": name}) | dict(attrs))
            for name, attrs in enabled.items()
        ]

    @property
    def label_rule(self) -> FieldRule:
        """The validation rule for the raw label."""
        return FieldRule(self.label, 0, 1, whole=True)

    @property
    def features(self) -> list[str]:
        """The names of all features."""
        return [rule.name for rule in self.rules]

    @property
    def codes(self) -> list[str]:
        """The names of the categorical (integer-coded) features."""
        return [rule.name for rule in self.rules if rule.whole]

    @property
    def continuous(self) -> list[str]:
        """The names of the continuous features, with the amount column first."""
        return sorted(
            (rule.name for rule in self.rules if not rule.whole),
            key=lambda name: name != self.amount,
        )


STANDARD_FIELDS = Fields()
