"""Left joins that stay even when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a buyer or product that
holds a third of all cart lines would make one task do a third of the work.
`spread_left_join` finds such keys in one pass over the key column, deals their
rows out over several salts and repeats only their few matches, then joins once.
The plan is the same at every size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

SHARE = 0.01
"""Part of all rows from which a key is spread; at most 1 / SHARE keys can reach it."""
SALTS = 64
"""Tasks that a spread key's rows are dealt out to."""


def frequent_keys(rows: DataFrame, key: str, share: float = SHARE) -> list:
    """Non-null keys that at least `share` of the rows have."""
    total = Observation()
    counts = rows.select(key).observe(total, F.count(F.lit(1)).alias("rows")).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    top = counts.where(F.col(key).isNotNull()).orderBy(F.desc("n"), key).limit(round(1 / share)).collect()
    if not top:
        return []
    least = share * total.get["rows"]
    return [r[key] for r in top if r.n >= least]


def spread_left_join(rows: DataFrame, matches: DataFrame, key: str, frequent: list | None = None) -> DataFrame:
    """`rows` left-joined to `matches` on `key`, with frequent keys spread over SALTS tasks.

    Rows without a key match nothing and are spread as well. `frequent` takes the
    keys if they are known, which saves the pass that looks for them.
    """
    if frequent is None:
        frequent = frequent_keys(rows, key)
    is_frequent = F.col(key).isin(frequent) if frequent else F.lit(False)
    salt = F.when(F.col(key).isNull() | is_frequent, F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(is_frequent, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    salted = matches.withColumn("_salt", F.explode(salts))
    return rows.withColumn("_salt", salt).join(salted, [key, "_salt"], "left").drop("_salt")
