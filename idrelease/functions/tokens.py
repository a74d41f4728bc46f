"""Keyed pseudonyms for identifiers.

The token of an identifier is the first ``width`` lowercase hex digits of
HMAC-SHA-256 (RFC 2104) keyed with a secret over the identifier's UTF-8 bytes.
With a modulus, the first 15 hex digits are read as an unsigned integer,
reduced modulo ``m`` and written in decimal, zero-padded to ``width``.  An
unkeyed hash would not do: nine-digit identifiers can all be enumerated.

Two column forms give identical tokens:

* the default Arrow (pandas) UDF keeps the key inside its closure, so the key
  never appears in a query plan or its logged text;
* ``native=True`` builds the HMAC from ``sha2`` expressions and stays in
  whole-stage codegen, but the padded keys then appear as literals in the
  plan, and one XOR recovers the key.  Use it only where plans are private.

A *tokenizer* is any function ``Column -> Column``.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Tokenizer = Callable[[Column], Column]

_BLOCK = 64


def _check(key: bytes, width: int, modulus: int | None) -> None:
    if not isinstance(key, (bytes, bytearray)) or not key:
        raise ValueError("the token key must be non-empty bytes")
    if modulus is None:
        if not 1 <= width <= 64:
            raise ValueError("a hex token has 1 to 64 digits")
    else:
        if modulus < 1:
            raise ValueError("the modulus must be positive")
        if len(str(modulus - 1)) > width:
            raise ValueError("the modulus has more digits than the token width")


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """Inner and outer padded keys of HMAC-SHA-256 (RFC 2104)."""
    k = hashlib.sha256(key).digest() if len(key) > _BLOCK else bytes(key)
    k = k.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def token_value(
    key: bytes, value: str | None, *, width: int = 20, modulus: int | None = None
) -> str | None:
    """Token of one identifier; NULL gives NULL."""
    if value is None:
        return None
    digest = hmac.digest(key, value.encode("utf-8"), "sha256").hex()
    if modulus is None:
        return digest[:width]
    return str(int(digest[:15], 16) % modulus).zfill(width)


def _native(key: bytes, width: int, modulus: int | None) -> Tokenizer:
    ipad, opad = hmac_pads(key)

    def tokenize(col: Column) -> Column:
        inner = F.sha2(F.concat(F.lit(ipad), F.encode(col, "UTF-8")), 256)
        digest = F.sha2(F.concat(F.lit(opad), F.unhex(inner)), 256)
        if modulus is None:
            return F.substring(digest, 1, width)
        number = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(20,0)")
        reduced = F.pmod(number, F.lit(modulus).cast("decimal(20,0)")).cast("decimal(20,0)")
        return F.lpad(reduced.cast("string"), width, "0")

    return tokenize


def _arrow(key: bytes, width: int, modulus: int | None) -> Tokenizer:
    secret = bytes(key)

    # The closure refers only to the standard library and pandas, so Python
    # workers need nothing of this package to run it.
    def tokens(values: pd.Series) -> pd.Series:
        import hmac as _hmac

        out = []
        for v in values:
            if v is None:
                out.append(None)
                continue
            digest = _hmac.digest(secret, v.encode("utf-8"), "sha256").hex()
            if modulus is None:
                out.append(digest[:width])
            else:
                out.append(str(int(digest[:15], 16) % modulus).zfill(width))
        return pd.Series(out, dtype=object)

    udf = F.pandas_udf(tokens, T.StringType())
    return lambda col: udf(col)


def hmac_tokenizer(
    key: bytes,
    *,
    width: int = 20,
    modulus: int | None = None,
    native: bool = False,
) -> Tokenizer:
    """Column function giving the keyed token of an identifier column."""
    _check(key, width, modulus)
    return (_native if native else _arrow)(bytes(key), width, modulus)


def tolerant_tokenizer(generator: Callable[[str], str | None]) -> Tokenizer:
    """Apply a per-value generator; a failure gives NULL for that row and the job goes on.

    NULL input gives NULL without calling the generator.  Failures are logged
    by count only, never with the values that failed.  The UDF is marked
    nondeterministic so that Catalyst evaluates it once per row even when its
    result is filtered on.
    """
    if not callable(generator):
        raise TypeError("the token generator must be callable")

    def apply(values: pd.Series) -> pd.Series:
        import logging as _logging

        out = []
        failed = 0
        for v in values:
            if v is None or (isinstance(v, float) and v != v):
                out.append(None)
                continue
            try:
                token = generator(v)
            except Exception:
                token = None
                failed += 1
            out.append(None if token is None else str(token))
        if failed:
            _logging.getLogger(__name__).warning(
                "token generator failed on %d of %d values", failed, len(out)
            )
        return pd.Series(out, dtype=object)

    udf = F.pandas_udf(apply, T.StringType()).asNondeterministic()
    return lambda col: udf(col)


def fill_token(
    df: DataFrame,
    tokenizer: Tokenizer,
    *,
    id_column: str = "tin",
    token_column: str = "vtin",
) -> DataFrame:
    """Replace ``token_column`` in place by the token of ``id_column``.

    Row count, column order and the other values are unchanged; when the frame
    has no token column yet it is added after the identifier.
    """
    token = tokenizer(F.col(id_column)).alias(token_column)
    if token_column in df.columns:
        return df.select(*[token if c == token_column else F.col(f"`{c}`") for c in df.columns])
    cols = []
    for c in df.columns:
        cols.append(F.col(f"`{c}`"))
        if c == id_column:
            cols.append(token)
    return df.select(*cols)
