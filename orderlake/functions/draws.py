"""Deterministic pseudorandom values derived from a seed, a salt and a row key.

Unlike ``rand``, the results are stable across repartitioning and task retries. Different salts
produce independent values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_DOUBLE_BITS = 53


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudorandom bits."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def random_int(
    upper_bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return pmod(random_bits(seed, salt, *key_cols), lit(upper_bound))


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    bits = shiftrightunsigned(random_bits(seed, salt, *key_cols), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_choice(
    values: Sequence[str], seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Pick one of the values uniformly at random."""
    return get(
        lit(list(values)), random_int(len(values), seed, salt, *key_cols).cast("int")
    )


def random_uuid(seed: int, row_id: Column | str) -> Column:
    """Generate a lowercase version 4 UUID that is unique for each 64-bit ``row_id``.

    xxhash64 is collision-free on 64-bit integers, and the UUID includes every digit of one hash.
    """

    def random_hex(salt: str) -> Column:
        return lpad(F.hex(random_bits(seed, salt, row_id)), 16, "0")

    unique_hex = random_hex("uuid")
    filler_hex = random_hex("uuid filler")
    groups = [
        substring(unique_hex, 1, 8),
        substring(unique_hex, 9, 4),
        concat(lit("4"), substring(filler_hex, 1, 3)),
        concat(
            random_choice("89AB", seed, "uuid variant", row_id),
            substring(filler_hex, 4, 3),
        ),
        concat(substring(unique_hex, 13, 4), substring(filler_hex, 7, 8)),
    ]
    return lower(concat_ws("-", *groups))
