"""Row-level comparison of two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_versions(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys added, removed or changed between two versions of a table.

    Null equals null. ``columns_changed`` lists the differing columns comma-separated in the
    given order, and is null unless the key is in both versions. One full outer join on the key.
    """
    a = old.select(
        key, *[F.col(c).alias(f"_old_{c}") for c in columns], F.lit(True).alias("_in_old")
    )
    b = new.select(
        key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_in_new")
    )
    joined = a.join(b, on=key, how="full_outer")
    differing = [
        F.when(~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}")), F.lit(c)) for c in columns
    ]
    names = F.concat_ws(",", *differing)
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(names != "", "changed")
    )
    return (
        joined.select(
            key,
            change.alias("change"),
            F.when(change == "changed", names).alias("columns_changed"),
        )
        .where(F.col("change").isNotNull())
    )
