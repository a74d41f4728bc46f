"""Nine-digit tokens for nine-digit identifiers: a keyed one-to-one mapping that its key turns back.

This is FF1 of NIST SP 800-38G with AES-128, radix 10 and an empty tweak.  The
number is cut into four and five digits, and ten times one part is shifted by a
keyed function of the other.  A whole Arrow batch is encrypted at once, as
arrays.  The key travels inside the function and stands in no plan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def _doubled(x: np.ndarray) -> np.ndarray:
    """Bytes times two in the field that AES calculates in."""
    return (x << 1) ^ np.where(x & 0x80, 0x1B, 0).astype(np.uint8)


def _substitution() -> np.ndarray:
    """The AES substitution: each byte's inverse in the field, then a fixed mix of its bits."""
    powers = [1]
    for _ in range(254):  # three generates all bytes but zero
        last = np.uint8(powers[-1])
        powers.append(int(last ^ _doubled(last)))
    inverse = np.zeros(256, np.uint8)
    inverse[powers] = [powers[-i % 255] for i in range(255)]
    mixed = inverse.copy()
    for turn in range(1, 5):
        mixed ^= (inverse << turn) | (inverse >> (8 - turn))
    return mixed ^ 0x63


SUBSTITUTION = _substitution()

#: Where each byte of a block comes from when AES shifts its rows.
SHIFTED = np.array([(4 * (column + row) + row) % 16 for column in range(4) for row in range(4)])


def round_keys(key: bytes) -> np.ndarray:
    """The eleven keys that AES-128 makes from one of 16 bytes."""
    if len(key) != 16:
        raise ValueError("the key must have 16 bytes")
    words, constant = [*np.frombuffer(key, np.uint8).reshape(4, 4)], np.uint8(1)
    while len(words) < 44:
        word = words[-1]
        if len(words) % 4 == 0:
            word = SUBSTITUTION[np.roll(word, -1)]
            word[0] ^= constant
            constant = _doubled(constant)
        words.append(words[-4] ^ word)
    return np.array(words).reshape(11, 16)


def encrypt_blocks(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """AES-128 of each row of 16 bytes."""
    blocks = blocks ^ keys[0]
    for number, key in enumerate(keys[1:], 1):
        blocks = SUBSTITUTION[blocks][:, SHIFTED]
        if number < 10:
            columns = blocks.reshape(-1, 4, 4)
            following = np.roll(columns, -1, axis=2)
            all_four = np.bitwise_xor.reduce(columns, axis=2, keepdims=True)
            blocks = (columns ^ all_four ^ _doubled(columns ^ following)).reshape(-1, 16)
        blocks = blocks ^ key
    return blocks


def permuted(numbers: np.ndarray, key: bytes, *, back: bool = False) -> np.ndarray:
    """Numbers below 10^9 mapped one to one onto each other, or ``back``."""
    keys = round_keys(key)
    # Version, method and rounds, radix, rounds, length of the first part, of the number and of the tweak.
    fixed = np.array([[1, 2, 1, 0, 0, 10, ROUNDS, 4, 0, 0, 0, 9, 0, 0, 0, 0]], np.uint8)
    start = encrypt_blocks(fixed, keys)
    left, right = np.divmod(numbers.astype(np.uint64), np.uint64(10**5))
    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        size = np.uint64(10 ** (5 if step % 2 else 4))
        known, shifted = (left, right) if back else (right, left)
        blocks = np.zeros((len(numbers), 16), np.uint8)
        blocks[:, 12] = step
        for place in range(3):
            blocks[:, 15 - place] = known >> np.uint64(8 * place) & np.uint64(255)
        drawn = encrypt_blocks(blocks ^ start, keys)[:, :8].copy().view(">u8").ravel().astype(np.uint64) % size
        if back:
            left, right = (shifted + size - drawn) % size, known
        else:
            left, right = known, (shifted + drawn) % size
    return left * np.uint64(10**5) + right


def _mapped(column: Column | str, key: bytes, back: bool) -> Column:
    round_keys(key)  # refuses a key of another length before any task runs

    @F.arrow_udf("string")
    def nine_digits(values: pa.Array) -> pa.Array:
        valid = pc.fill_null(pc.match_substring_regex(values, r"\A[0-9]{9}\z"), False)
        numbers = pc.cast(pc.if_else(valid, values, "0"), pa.int64()).to_numpy()
        tokens = pc.utf8_lpad(pc.cast(pa.array(permuted(numbers, key, back=back)), pa.string()), 9, "0")
        return pc.if_else(valid, tokens, pa.scalar(None, pa.string()))

    return nine_digits(column)


def nine_digit_token(tin: Column | str, key: bytes) -> Column:
    """The nine-digit token of each identifier, NULL for one that isn't nine ASCII digits.

    No two identifiers share a token.  ``key`` has 16 bytes.
    """
    return _mapped(tin, key, False)


def nine_digit_tin(token: Column | str, key: bytes) -> Column:
    """The identifier behind each token of :func:`nine_digit_token`, for holders of the key."""
    return _mapped(token, key, True)
