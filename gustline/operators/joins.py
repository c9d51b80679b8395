"""Join helpers.

``null_safe_join`` matches keys with null equal to null (Spark still plans it
as an equi-join on coalesced keys). ``join_small`` broadcasts a side only
after checking its row count against a bound; above the bound the join stays
a shuffled join, where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

# Rows up to which a side may be broadcast. The sides broadcast here are
# narrow (place names, ids, coordinates, minute counters: about 100 bytes a
# row), so the bound keeps a broadcast near 20 MB. The side is counted before
# the hint is applied, so the broadcast size is proven, not assumed.
BROADCAST_ROW_LIMIT = 200_000


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; the result has the key
    columns once (taken from the left side, or the right for right-only
    rows of outer joins) followed by the other columns of both sides."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    j = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return j
    key_cols = [
        (F.coalesce(left[k], r[f"__r_{k}"]) if how in ("right", "full", "outer", "full_outer") else left[k]).alias(k)
        for k in keys
    ]
    others = [left[c] for c in left.columns if c not in keys] + [
        r[c] for c in right.columns if c not in keys
    ]
    return j.select(*key_cols, *others)


def small_enough(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most that
    many plus one)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if its size is within the bound."""
    return F.broadcast(df) if small_enough(df, max_rows) else df
