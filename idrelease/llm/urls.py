"""URLs in forms that can be compared, with column functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of one page; null stays null.

    Scheme, user name, a leading "www.", default ports, the fragment and an
    empty last path are left out, and the host is in lower case.
    """
    bare = F.regexp_replace(F.trim(url), r"(?i)^([a-z][a-z0-9+.-]*:)?//|#.*$", "")
    host = F.regexp_extract(bare, r"^[^/?]*", 0)
    rest = F.substring(bare, F.length(host) + 1, F.length(bare))
    name = F.regexp_replace(F.lower(host), r"^.*@|^www\.|:(80|443)$", "")
    return F.concat(F.regexp_replace(name, r"^www\.", ""), F.when(rest == "", "/").otherwise(rest))


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without port and final dot; null or empty where there is none."""
    host = F.regexp_extract(F.trim(url), r"(?i)^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.regexp_replace(F.lower(host), r"\.$", "")


def parent_domains(host: Column) -> Column:
    """A host and every domain above it, longest first: a.b.org gives a.b.org, b.org and org."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
