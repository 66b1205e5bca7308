"""Deterministic, hash-based pseudorandom values."""

from collections.abc import Iterable

from arrears.functions.sql import literal

SEED = 42


def draw(keys: Iterable[str], salt: str, seed: int = SEED) -> str:
    """Hash the row's key, the salt and the seed to a uniformly distributed bigint.

    Unlike ``rand()``, the result is stable across repartitioning and task retries. Different salts
    give independent values. Distinct values of a single integer key never collide, because the
    hash permutes the 64-bit integers; other keys collide with probability 2^-64 per pair.
    """
    return f"xxhash64({literal(f'{salt}:{seed}')}, {', '.join(keys)})"
