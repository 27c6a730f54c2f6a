"""Keyed permutation of mixed-radix digit strings, implemented as a Spark expression.

Uses an alternating Feistel network whose halves are the digits at even and odd positions. Each
round adds a keyed hash of one half to the other, digit by digit, as in Bellare, Rogaway and Spies,
"The FFX mode of operation for format-preserving encryption" (2010).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply the keyed permutation or its inverse to ``digits``, keeping each below its radix."""

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, index), 256)
            offset = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
            shifted = F.pmod(
                digit - offset if inverse else digit + offset, radices[index]
            ).cast("int")
            return F.when(index % 2 == round_index % 2, shifted).otherwise(digit)

        fixed_half = F.filter(
            state, lambda _, index: index % 2 != round_index % 2
        ).cast("array<string>")
        return bind(
            F.sha2(F.concat_ws("|", key, F.size(state), round_index, fixed_half), 256),
            lambda seed: F.transform(
                state, lambda digit, index: shift_digit(seed, digit, index)
            ),
        )

    return F.aggregate(
        F.lit(sorted(range(ROUNDS), reverse=inverse)), digits, apply_round
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
