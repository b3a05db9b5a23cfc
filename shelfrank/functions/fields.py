"""Column expressions for parsing numbers from exported text and deriving hash keys from field values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def whole_number(text: Column | str) -> Column:
    """Parse a star rating, flag or vote count as an integer.

    Case and surrounding spaces are ignored. ``true`` is 1, ``false`` is 0, a decimal with up to nine integer digits is
    truncated, and anything else is null. Only validated numeric strings are cast, so this never raises.
    """

    def matches(pattern: str) -> Column:
        return F.regexp_like(text, F.lit(rf"\A *(?i:{pattern}) *\z"))

    return (
        F.when(
            matches(r"-?[0-9]{1,9}(\.[0-9]+)?"),
            F.substring_index(F.trim(text), ".", 1).cast("int"),
        )
        .when(matches("true"), 1)
        .when(matches("false"), 0)
    )


def content_id(*columns: str) -> Column:
    """Return the SHA-256 hash of the given string columns as 64 hexadecimal digits.

    Values are length-prefixed and nulls are encoded with a sentinel, so rows share an id only if they match in every
    column.
    """
    hash_inputs = ", ".join(
        f"coalesce(concat(octet_length(`{name}`), ':', `{name}`), '-')"
        for name in columns
    )
    return F.expr(f"sha2(concat({hash_inputs}), 256)")


def fingerprint(*columns: str) -> tuple[Column, Column]:
    """Return a 128-bit hash of the given columns as two longs. It is several times cheaper than :func:`content_id`.

    The probability of any collision among a trillion distinct rows is about one in 10^15.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    return F.expr(f"xxhash64(1, {hash_inputs})"), F.expr(f"xxhash64(2, {hash_inputs})")


def random_key(*columns: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudo-random 64-bit integer determined only by the column values and the seed.

    Unlike ``rand``, it is stable across repartitioning and task retries.
    """
    return F.xxhash64(F.lit(seed), *columns)


def random_fraction(*columns: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a :func:`random_key` scaled to the interval [0, 1)."""
    return F.shiftrightunsigned(random_key(*columns, seed=seed), 11) / 2.0**53
