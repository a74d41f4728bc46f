"""Keyed tokens: known answers, agreement of both column forms, secrecy of the key."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from idrelease.functions.tokens import (
    fill_token,
    hmac_pads,
    hmac_tokenizer,
    token_value,
    tolerant_tokenizer,
)

# A public test key; it protects nothing.
KEY = b"fixture-key"

VALUES = [
    "000000001", "012345678", "222222222", "", " 123456789", "12-3456789",
    "１２３４５６７８９", "UNKNOWN", "000000000", "12345678 ", "é" * 70,
]


def test_rfc4231_case_2():
    ipad, opad = hmac_pads(b"Jefe")
    inner = hashlib.sha256(ipad + b"what do ya want for nothing?").digest()
    digest = hashlib.sha256(opad + inner).hexdigest()
    assert digest == "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"


def test_long_key_is_hashed_first():
    key = b"k" * 100
    ipad, opad = hmac_pads(key)
    inner = hashlib.sha256(ipad + b"abc").digest()
    assert hashlib.sha256(opad + inner).hexdigest() == hmac.new(key, b"abc", "sha256").hexdigest()


def test_known_vectors():
    assert token_value(KEY, "000000001") == "fac5770a1a5771030b00"
    assert token_value(KEY, "012345678") == "67e9f59a5aaecfe90cde"
    assert token_value(KEY, "222222222") == "c497bc4cc1bf0f3911dc"
    assert token_value(KEY, "000000001", modulus=1_000_000_007) == "00000000000917465059"
    assert token_value(KEY, "012345678", modulus=1_000_000_007) == "00000000000397552125"
    assert token_value(KEY, "222222222", modulus=1_000_000_007) == "00000000000725578643"
    assert token_value(KEY, None) is None


@pytest.mark.parametrize("modulus", [None, 1_000_000_007, 10007])
def test_native_and_arrow_forms_agree(spark, modulus):
    df = spark.createDataFrame([(v,) for v in VALUES] + [(None,)], "tin string")
    arrow = hmac_tokenizer(KEY, modulus=modulus)
    native = hmac_tokenizer(KEY, modulus=modulus, native=True)
    rows = df.select("tin", arrow(F.col("tin")).alias("a"), native(F.col("tin")).alias("n")).collect()
    for r in rows:
        assert r["a"] == r["n"] == token_value(KEY, r["tin"], modulus=modulus)


def test_arrow_plan_hides_the_key(spark):
    df = spark.createDataFrame([("000000001",)], "tin string")
    ipad, opad = hmac_pads(KEY)
    plan = df.select(hmac_tokenizer(KEY)(F.col("tin")))._jdf.queryExecution().toString()
    for secret in (KEY.decode(), ipad.hex(), opad.hex(), str(list(ipad[:8]))):
        assert secret not in plan
    native_plan = df.select(hmac_tokenizer(KEY, native=True)(F.col("tin")))._jdf.queryExecution()
    assert "sha2" in native_plan.toString()


def test_native_token_runs_without_python(spark):
    df = spark.createDataFrame([("000000001",)], "tin string")
    arrow = df.select(hmac_tokenizer(KEY)(F.col("tin")))._jdf.queryExecution()
    native = df.select(hmac_tokenizer(KEY, native=True)(F.col("tin")))._jdf.queryExecution()
    assert "ArrowEvalPython" in arrow.executedPlan().toString()
    physical = native.executedPlan().toString()
    assert "EvalPython" not in physical and "PythonUDF" not in physical


def test_bad_parameters():
    with pytest.raises(ValueError):
        hmac_tokenizer(b"")
    with pytest.raises(ValueError):
        hmac_tokenizer(KEY, width=5, modulus=10**9)
    with pytest.raises(TypeError):
        tolerant_tokenizer("not callable")


def test_tolerant_tokenizer_keeps_rows(spark):
    # Defined inside the test so that it travels to Python workers by value.
    def _fails_on_seven(tin: str) -> str:
        if tin.endswith("7"):
            raise RuntimeError("made-up failure for the test")
        return tin[::-1]

    df = spark.createDataFrame([("17",), ("18",), (None,), ("27",)], "tin string")
    out = df.select("tin", tolerant_tokenizer(_fails_on_seven)(F.col("tin")).alias("vtin"))
    got = {r["tin"]: r["vtin"] for r in out.collect()}
    assert got == {"17": None, "18": "81", None: None, "27": None}


def test_tolerant_tokenizer_never_calls_generator_on_null(spark):
    def refuse_null(v):
        if v is None:
            raise AssertionError("called on NULL")
        return "x"

    df = spark.createDataFrame([(None,), ("a",)], "tin string")
    rows = df.select(tolerant_tokenizer(refuse_null)(F.col("tin")).alias("v")).collect()
    assert sorted(r["v"] or "" for r in rows) == ["", "x"]


def test_generator_failing_everywhere_finishes(spark):
    def always(_):
        raise RuntimeError("made-up failure for the test")

    df = spark.createDataFrame([(str(i),) for i in range(50)], "tin string")
    rows = df.select(tolerant_tokenizer(always)(F.col("tin")).alias("v")).collect()
    assert len(rows) == 50 and all(r["v"] is None for r in rows)


def test_fill_token_keeps_shape(spark):
    df = spark.createDataFrame(
        [("1", "old", 12, 3), ("2", None, 15, 0), ("3", " " * 20, 11, 1)],
        "tin string, vtin string, cnt_bene_id bigint, cnt_clm_id bigint",
    )
    out = fill_token(df, hmac_tokenizer(KEY))
    assert out.columns == df.columns
    rows = sorted(out.collect())
    assert [r["vtin"] for r in rows] == [token_value(KEY, t) for t in ("1", "2", "3")]
    assert [(r["tin"], r["cnt_bene_id"], r["cnt_clm_id"]) for r in rows] == [
        ("1", 12, 3), ("2", 15, 0), ("3", 11, 1)
    ]
