"""Keyed permutations of mixed-radix numbers, as Spark expressions.

This is an alternating Feistel network (Bellare, Ristenpart, Rogaway and Stegers 2009). Each round
adds a keyed SHA-256 of the symbols at even positions to those at odd positions, or vice versa,
modulo each symbol's radix. Every round is invertible, so distinct inputs never collide.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 10


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def split_chars(text: Column) -> Column:
    """Split a non-empty string into an array of characters."""
    return F.split(text, "")


@dataclass(frozen=True)
class FeistelCipher:
    """Format-preserving permutation determined by a key and a `tweak`, such as the value type."""

    key: Column
    tweak: str

    def permute(self, symbols: Column, radices: Column) -> Column:
        """Encrypt an array of numbers, each below its radix, to an array with the same radices."""

        def apply_round(state: Column, round_number: Column, radices: Column) -> Column:
            def mix_digest(digest: Column) -> Column:
                def update_symbol(value: Column, index: Column) -> Column:
                    shifted = value + F.shiftrightunsigned(F.xxhash64(digest, index), 2)
                    is_active = (index + round_number) % 2 == 0
                    return F.when(is_active, shifted % radices[index]).otherwise(value)

                return F.transform(state, update_symbol)

            fixed_half = F.filter(
                state, lambda _, index: (index + round_number) % 2 == 1
            )
            hash_inputs = [
                part.cast("string") for part in (round_number, radices, fixed_half)
            ]
            return bind_once(
                F.sha2(
                    F.concat_ws("|", self.key, F.lit(self.tweak), *hash_inputs), 256
                ),
                mix_digest,
            )

        rounds = F.sequence(F.lit(1), F.lit(STEPS))
        initial = symbols.cast("array<long>")
        return bind_once(
            radices,
            lambda r: F.aggregate(
                rounds, initial, lambda acc, n: apply_round(acc, n, r)
            ),
        )

    def permute_text(
        self, text: Column, alphabet_fn: Callable[[Column, Column], Column]
    ) -> Column:
        """Replace each character with one from `alphabet_fn(char, index)`, which must contain it."""

        def permute_chars(chars: Column, alphabets: Column) -> Column:
            symbols = F.zip_with(
                alphabets, chars, lambda alphabet, c: F.instr(alphabet, c) - 1
            )
            permuted = self.permute(symbols, F.transform(alphabets, F.length))
            output_chars = F.zip_with(
                alphabets, permuted, lambda alphabet, n: F.substring(alphabet, n + 1, 1)
            )
            return F.array_join(output_chars, "")

        def bind_alphabets(chars: Column) -> Column:
            return bind_once(
                F.transform(chars, alphabet_fn),
                lambda alphabets: permute_chars(chars, alphabets),
            )

        return bind_once(split_chars(text), bind_alphabets)
