"""Seeded hash functions for deterministic key sampling.

MD5 is used for portability: other systems can reproduce the hashes and sample the same keys.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.columns import as_column

DEFAULT_SEED = 42

# Above this bucket count, modulo bias would distribute a 32-bit hash unevenly.
_MAX_BUCKETS = 1_000_000


def exact_fraction(fraction: float) -> Decimal:
    """Validate a fraction and convert it to an exact Decimal, since 0.29 * 100 < 29 in floating point."""
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    return Decimal(str(fraction)).normalize()


def validate_fractions(fractions: float | Sequence[float]) -> list[float]:
    """Validate one or more sampling fractions and return them as a list."""
    values = fractions if isinstance(fractions, Sequence) else [fractions]
    return [float(exact_fraction(fraction)) for fraction in values]


def hash_sort_key(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Build a pseudorandom sort key: the key's digest, followed by the key itself as a tiebreaker."""
    return F.concat(_seeded_md5(key, seed), as_column(key).cast("string"))


def hash_bucket(key: Column | str, n_buckets: int, seed: int = DEFAULT_SEED) -> Column:
    """Return the first 32 bits of the key's digest modulo `n_buckets`, or null for a null key."""
    return (
        F.conv(F.substring(_seeded_md5(key, seed), 1, 8), 16, 10).cast("long")
        % n_buckets
    )


def in_hash_sample(
    key: Column | str, fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether the key is sampled: 0.02 selects 2 of 100 buckets, and 0.005 selects 5 of 1000."""
    decimal_fraction = exact_fraction(fraction)
    n_buckets = 10 ** -decimal_fraction.as_tuple().exponent
    if n_buckets > _MAX_BUCKETS:
        raise ValueError(f"fraction must have at most six decimals, got {fraction}")
    return hash_bucket(key, n_buckets, seed) < int(decimal_fraction * n_buckets)


def _seeded_md5(key: Column | str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
