"""Pseudonymised identifier release lists on Spark.

The library turns record-level claims tables into a release list of tax
identification numbers (TINs): it finds the identifier columns in a catalog,
stacks every matching table, counts distinct beneficiaries and claims per
identifier exactly, suppresses small groups and placeholder values, attaches
keyed pseudonyms and stores the results.  Every step is a plain
DataFrame-to-DataFrame function, so the whole job is one Catalyst plan until a
result is stored.

Threshold suppression is the only disclosure rule applied; the output is a
suppressed summary, not an anonymous data set.
"""

from idrelease.plans.spec import ReleaseSpec

__all__ = ["ReleaseSpec"]
