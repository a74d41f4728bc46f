"""Resolution of web captures that a server answered with "not modified".

A crawl stores a page in full once and later only notes that it has not
changed.  Each such revisit is joined to the latest earlier full response for
the same canonical URL.  If their validators agree, the revisit stands for that
response, with its headers brought up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idrelease.llm.ordered import running
from idrelease.llm.urls import canonical_url

#: Headers that describe the stored body or one connection; a "not modified" answer can't change them.
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

NOT_MODIFIED = 304


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def _merged(old: Column, new: Column) -> Column:
    """The old headers, with those of the new ones that may change put in their place."""
    changed = F.filter(new, lambda h: ~h["name"].isin(*FIXED_HEADERS))
    names = F.transform(changed, lambda h: h["name"])
    return F.concat(F.filter(old, lambda h: ~F.array_contains(names, h["name"])), changed)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every capture with the full response that it stands for.

    ``captures`` has ``record_id`` (long), ``url``, ``fetched`` (timestamp),
    ``status`` (int) and ``headers``, an array of (name, value).  Each row of
    the result has ``record_id``, ``page`` (the canonical URL), ``fetched``,
    ``status``, ``outcome``, ``source_id`` and ``headers`` in lower case:

    * ``full``: a response of its own, which is its own source;
    * ``resolved``: the source is the latest earlier 200 response for the page;
    * ``changed``: that response has another ETag, or else another
      Last-Modified, so the revisit stands for a body that was never stored;
    * ``missing``: no earlier 200 response, or no URL or time to look by.

    ETags are compared as weak ones.  Where no validator is in both, the latest
    response is taken.  "Earlier" is by time, then record_id.  Null headers are
    none.  Rows repeated whole are each resolved.  No captures give no rows.
    """
    headers = F.transform(
        F.coalesce("headers", F.array().cast("array<struct<name:string,value:string>>")),
        lambda h: F.struct(F.lower(h["name"]).alias("name"), F.trim(h["value"]).alias("value")),
    )
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("page"), "fetched", "status", headers.alias("headers")
    )
    findable = F.col("page").isNotNull() & F.col("fetched").isNotNull()
    full = F.when(
        findable & (F.col("status") == 200),
        F.struct("fetched", "record_id", "headers"),
    )
    seen = running(
        rows.withColumn("response", full), ["page"], ["fetched", "record_id"], latest={"source": "response"}
    )

    def differs(name: str) -> Column:
        bare = lambda value: F.regexp_replace(value, "^W/", "")
        return bare(_header(F.col("headers"), name)) != bare(_header(F.col("source.headers"), name))

    stale = F.coalesce(differs("etag"), differs("last-modified"), F.lit(False))
    revisit = F.coalesce(F.col("status") == NOT_MODIFIED, F.lit(False))
    outcome = (
        F.when(~revisit, "full")
        .when(~findable | F.col("source").isNull(), "missing")
        .when(stale, "changed")
        .otherwise("resolved")
    )
    resolved = F.col("outcome") == "resolved"
    return seen.withColumn("outcome", outcome).select(
        "record_id",
        "page",
        "fetched",
        "status",
        "outcome",
        F.when(resolved, F.col("source.record_id")).when(~revisit, F.col("record_id")).alias("source_id"),
        F.when(resolved, _merged(F.col("source.headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
