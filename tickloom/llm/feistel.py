"""A Feistel network in Spark SQL: a keyed permutation of the integers in ``[0, a * b)``.

The input is split into one half below ``a`` and one below ``b``. Alternating rounds offset each
half by an HMAC of the other (Black and Rogaway, 2002). The network covers the domain exactly, so no
cycle walking is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

ROUNDS = 10


def let(body: str, **bindings: str) -> str:
    """Bind SQL expressions to names within ``body``, evaluating each once and in order."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


class Field(NamedTuple):
    """An integer component of a value, in the range ``[low, low + size)``."""

    value: str
    low: str | int
    size: str | int


@dataclass(frozen=True)
class Feistel:
    """Builds SQL permutations from a secret key, or their inverses if ``inverse`` is set."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def _keyed_hash(self, message: str) -> str:
        """Return SQL for the first 60 bits of the message's HMAC-SHA-256."""
        key = self.key if len(self.key) <= 64 else hashlib.sha256(self.key).digest()
        padded_key = key.ljust(64, b"\0")
        inner, outer = (
            bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
        )
        digest = f"sha2(X'{outer}' || unhex(sha2(X'{inner}' || binary({message}), 256)), 256)"
        return f"bigint(conv(left({digest}, 15), 16, 10))"

    def permute(self, number: str, a: str | int, b: str | int, tweak: str) -> str:
        """Permute a number in ``[0, a * b)``. Each ``tweak`` gives an independent permutation."""

        def update_half(half: str, other_half: str, modulus: str) -> str:
            shift = self._keyed_hash(
                f"concat_ws('|', _tweak, _a, _b, _round, _halves.{other_half})"
            )
            return f"pmod(_halves.{half} {'-' if self.inverse else '+'} {shift}, {modulus}) AS {half}"

        even_round = f"({update_half('high', 'low', '_a')}, _halves.low AS low)"
        odd_round = f"(_halves.high AS high, {update_half('low', 'high', '_b')})"
        rounds = (
            f"sequence({ROUNDS - 1}, 0)"
            if self.inverse
            else f"sequence(0, {ROUNDS - 1})"
        )
        network = (
            f"aggregate({rounds}, (_number DIV _b AS high, _number % _b AS low),"
            f" (_halves, _round) -> IF(_round % 2 = 0, {even_round}, {odd_round}),"
            " _halves -> _halves.high * _b + _halves.low)"
        )
        return let(
            network,
            _number=f"bigint({number})",
            _a=f"bigint({a})",
            _b=f"bigint({b})",
            _tweak=tweak,
        )

    def permute_numeral(self, numeral: str, radix: int, tweak: str) -> str:
        """Permute a numeral into a lowercase numeral of the same length and radix.

        The value must fit in 63 bits.
        """
        n_high = "length(_numeral) DIV 2"
        a, b = (
            f"pow({radix}, {n_digits})"
            for n_digits in (n_high, f"length(_numeral) - {n_high}")
        )
        permuted = self.permute(f"conv(_numeral, {radix}, 10)", a, b, tweak)
        return let(
            f"lpad(lower(conv({permuted}, 10, {radix})), length(_numeral), '0')",
            _numeral=numeral,
        )

    def permute_fields(self, fields: Sequence[Field], template: str, tweak: str) -> str:
        """Permute the fields as one mixed-radix number and render them with ``format_string``."""

        def domain_size(subset: Sequence[Field]) -> str:
            return f"({' * '.join(['1L', *(str(spec.size) for spec in subset)])})"

        weighted_fields = [
            (*spec, domain_size(fields[i + 1 :])) for i, spec in enumerate(fields)
        ]
        encoded = " + ".join(
            f"(bigint({value}) - {low}) * {weight}"
            for value, low, _, weight in weighted_fields
        )
        decoded = ", ".join(
            f"_image DIV {weight} % {size} + {low}"
            for _, low, size, weight in weighted_fields
        )
        permuted = self.permute(
            encoded, domain_size(fields[:2]), domain_size(fields[2:]), tweak
        )
        return let(f"format_string('{template}', {decoded})", _image=permuted)
