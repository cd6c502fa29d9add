"""Label-pair and label-map expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFLICT_POLICIES = ("max", "min", "error")


def sort_label_pairs(pairs: Column) -> Column:
    """Sort (global_id, activity) structs by global_id, then activity."""
    return F.sort_array(pairs)


def label_map(pairs: Column, on_conflict: str = "max") -> Column:
    """Sparse ``map<int,int>`` from sorted (global_id, activity) pairs.

    When one global_id carries several activities, ``"max"`` keeps the
    largest, ``"min"`` the smallest and ``"error"`` fails the job.  The
    session's duplicate-key policy is never relied on.
    """
    if on_conflict not in CONFLICT_POLICIES:
        raise ValueError(f"on_conflict must be one of {CONFLICT_POLICIES}, not {on_conflict!r}")
    p = sort_label_pairs(pairs)
    n = F.size(p)
    if on_conflict == "max":
        kept = F.filter(
            p, lambda x, i: (i + 1 >= n) | (F.get(p, i + 1)["global_id"] != x["global_id"])
        )
    elif on_conflict == "min":
        kept = F.filter(p, lambda x, i: (i == 0) | (F.get(p, i - 1)["global_id"] != x["global_id"]))
    else:
        distinct_ids = F.size(F.array_distinct(F.transform(p, lambda x: x["global_id"])))
        kept = F.when(distinct_ids == n, p).otherwise(F.raise_error(F.lit("conflicting labels for one assay")))
    return F.map_from_entries(
        F.transform(kept, lambda x: F.struct(x["global_id"].alias("key"), x["activity"].alias("value")))
    )
