"""Deterministic pseudorandom values, generated by hashing a seed, a salt and a row key.

Unlike `rand()`, the values do not depend on row order or partitioning, so they are stable across
task retries and reruns. Different salts give independent values.
"""

from loanloom.functions.sql import literal


def random_bits(seed: int, salt: str, key: str) -> str:
    """Generate a pseudorandom signed 64-bit integer."""
    return f"xxhash64({int(seed)}L, {literal(salt)}, {key})"


def uniform(seed: int, salt: str, key: str) -> str:
    """Generate a pseudorandom double in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(seed, salt, key)}, 11) / {2**53}D)"


def random_index(seed: int, salt: str, key: str, size: int) -> str:
    """Generate a pseudorandom integer in [0, `size`)."""
    return f"pmod({random_bits(seed, salt, key)}, {size}L)"
