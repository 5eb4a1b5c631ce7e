"""Keyed permutations of any range of integers: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt, prod

FEISTEL_ROUNDS = 10
SYMBOLS_PER_BLOCK = 256


@dataclass(frozen=True)
class Permutation:
    """A family of permutations derived from a secret ``key``. Set ``direction`` to -1 for their inverses."""

    key: bytes
    direction: int = 1

    def of_number(self, number: int, size: int, domain: str) -> int:
        """Permute ``number`` within ``range(size)``. Each ``domain`` has its own permutation.

        The Feistel network defines a secret cyclic order of the range, and each number maps to its
        successor. The permutation therefore has no fixed points unless ``size`` is 1.
        """
        modulus = isqrt(size - 1) + 1
        byte_width = modulus.bit_length() // 8 + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{domain}:{size:x}:".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(bytes([round_index]) + half.to_bytes(byte_width))
            return int.from_bytes(hasher.digest(byte_width + 8))

        def encrypt(value: int) -> int:
            left, right = divmod(value, modulus)
            for round_index in range(FEISTEL_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
            return left * modulus + right

        def decrypt(value: int) -> int:
            left, right = divmod(value, modulus)
            for round_index in reversed(range(FEISTEL_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            return left * modulus + right

        def cycle_walk(cipher, value: int) -> int:
            value = cipher(value)
            while value >= size:
                value = cipher(value)
            return value

        return cycle_walk(
            decrypt, (cycle_walk(encrypt, number) + self.direction) % size
        )

    def of_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], domain: str
    ) -> list:
        """Apply a format-preserving permutation to a sequence, keeping each symbol within its own alphabet.

        Long sequences are processed block by block in linear time. Each block is tweaked by the previous ciphertext block.
        """
        permuted, tweak = [], ""
        for start in range(0, len(symbols), SYMBOLS_PER_BLOCK):
            block = slice(start, start + SYMBOLS_PER_BLOCK)
            permuted += self._of_block(symbols[block], alphabets[block], domain + tweak)
            tweak = repr(list((permuted if self.direction > 0 else symbols)[block]))
        return permuted

    def _of_block(
        self, symbols: Sequence, alphabets: Sequence[Sequence], domain: str
    ) -> list:
        number = 0
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.of_number(number, prod(map(len, alphabets)), domain)
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]
