"""Nine-digit tokens against published examples, and back again."""

from __future__ import annotations

import numpy as np
import pytest

from idrelease.functions.nine_digits import encrypt_blocks, nine_digit_tin, nine_digit_token, permuted, round_keys

KEY = b"fixture-key-nine"  # public test key


def test_blocks_are_encrypted_as_in_the_aes_standard():
    key, block = bytes(range(16)), bytes(i * 17 for i in range(16))
    got = encrypt_blocks(np.frombuffer(block, np.uint8).reshape(1, 16), round_keys(key))
    assert got.tobytes().hex() == "69c4e0d86a7b0430d8cdb78070b4c55a"


def test_tokens_match_known_ones_and_turn_back(spark):
    known = {"000000001": "077758782", "012345678": "095258193", "222222222": "058635732"}
    odd = ["12345678", "1234567890", "12345678x", "", "１２３４５６７８９", "123456789\n", None]
    rows = spark.createDataFrame([(t,) for t in [*known, *odd]], "tin string")
    got = rows.select("tin", nine_digit_token("tin", KEY).alias("vtin"))
    assert {tuple(r) for r in got.collect()} == {*known.items(), *((t, None) for t in odd)}
    assert {tuple(r) for r in got.select("tin", nine_digit_tin("vtin", KEY)).collect()} == {(t, t) for t in known} | {(t, None) for t in odd}
    assert "fixture" not in got._jdf.queryExecution().toString()


def test_no_two_numbers_share_a_token():
    numbers = np.append(np.arange(200_000), np.arange(10**9 - 200_000, 10**9))
    tokens = permuted(numbers, KEY)
    assert len(np.unique(tokens)) == len(numbers) and tokens.max() < 10**9
    assert (permuted(tokens, KEY, back=True) == numbers).all()


def test_a_short_key_is_refused():
    with pytest.raises(ValueError, match="16 bytes"):
        nine_digit_token("tin", b"short")
