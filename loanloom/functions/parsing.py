"""SQL expressions that parse raw strings into numbers, validated values and labels."""

from loanloom.fields import FieldRule
from loanloom.functions.sql import force_codegen_split

# A decimal number with optional surrounding whitespace. A cast alone would also accept '1.0d', 'inf' and hex.
_DECIMAL_PATTERN = r"\A[ \t\r\n]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t\r\n]*+\z"
_DIGIT_MAP_SQL = "map('1', 1D, '2', 2D, '3', 3D, '4', 4D, '0', 0D, '5', 5D)"
_MAX_LOOKUP_CODES = 12


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return rf"if(octet_length({text}) = 1 AND {text} > ' ', {text}, btrim({text}, ' \t\r\n'))"


def finite_or_null(value: str) -> str:
    """Cast to double, mapping NaN and infinities to null and negative zero to 0."""
    # Modulo infinity preserves finite values and yields NaN otherwise, evaluating `value` only once.
    return f"nanvl(double({value}) % double('inf') + 0D, NULL)"


def number(text: str) -> str:
    """Parse `text` as a finite decimal number, returning null if it is invalid."""
    # Fast path: most values are single-digit codes, which need no regex match.
    return f"coalesce({_DIGIT_MAP_SQL}[{text}], if({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(text)}, NULL))"


def is_allowed(rule: FieldRule, value: str) -> str:
    """Check whether `value` satisfies `rule`. Null input yields null."""
    checks = [f"{value} {'>' if rule.low_excluded else '>='} {rule.low}D"]
    if rule.high is not None:
        checks.append(f"{value} <= {rule.high}D")
    if rule.whole:
        checks.append(f"{value} = rint({value})")
    return f"({' AND '.join(checks)})"


def valid_or_null(rule: FieldRule, value: str) -> str:
    """Return `value` if it satisfies `rule`, otherwise null. Bounded integer fields are cast to int."""
    typed_value = f"int({value})" if rule.whole and rule.high is not None else value
    return f"CASE WHEN {is_allowed(rule, value)} THEN {typed_value} END"


def parse_valid_value(rule: FieldRule, text: str) -> str:
    """Parse and validate `text` like `number` plus `valid_or_null`, using a map lookup for common code formats."""
    if not rule.whole or rule.high is None or rule.high - rule.low > _MAX_LOOKUP_CODES:
        return valid_or_null(rule, number(text))
    codes = range(rule.low, rule.high + 1)
    string_entries = ", ".join(
        f"'{code}{suffix}', {code}" for suffix in ("", ".0") for code in codes
    )
    numeric_entries = ", ".join(f"{code}D, {code}" for code in codes)
    parsed = f"if({text} RLIKE r'{_DECIMAL_PATTERN}', double({text}), NULL)"
    return force_codegen_split(
        f"coalesce(map({string_entries})[{text}], map({numeric_entries})[{parsed}])"
    )


def format_decimal(value: str) -> str:
    """Format a double as its shortest decimal string without an exponent, such as 3, 2.5 or -1."""
    return f"format_number({value}, concat('0.', repeat('#', 340)))"
