"""Lookup joins that stay balanced when one key holds a large share of the rows.

A left join of a large fact table to a table with one row per key (a
lookup: per-merchant history, per-customer totals) sends every fact row of a
key to one task, so a merchant with a third of all orders makes one task do
a third of the join.  :func:`salted_lookup` spreads those rows: each fact row
gets a salt from a hash of its own columns, and the lookup is copied once per
salt, so a key's fact rows go to ``buckets`` tasks while the lookup, which
has one row per key rather than per fact, grows only ``buckets`` times.

Fact rows with a NULL key match nothing in an equi-join; they skip the join
instead of all landing in the one task that NULL keys hash to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "__salt"


def salted_lookup(facts: DataFrame, lookup: DataFrame, keys: Sequence[str],
                  buckets: int = 32) -> DataFrame:
    """``facts`` left-joined to ``lookup`` on ``keys`` (one lookup row per key).

    Output: the columns of ``facts`` followed by the other columns of
    ``lookup``, NULL where no lookup row matches.  With ``buckets=1`` only the
    NULL-key split is applied.
    """
    keys = list(keys)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    unmatched = facts.where(has_null)
    keyed = facts.where(~has_null)
    extra = [c for c in lookup.columns if c not in keys]
    if buckets > 1:
        keyed = keyed.withColumn(_SALT, F.pmod(F.xxhash64(*facts.columns), F.lit(buckets)))
        copies = lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        joined = keyed.join(copies, keys + [_SALT], "left").drop(_SALT)
    else:
        joined = keyed.join(lookup, keys, "left")
    joined = joined.select(*facts.columns, *extra)
    return joined.unionByName(unmatched, allowMissingColumns=True)
