"""Previous row within a group, safe for groups of any size.

A window ``lag`` gathers each group into one task. That is right for the
usual group (one aircraft's day: a handful of legs) but not for a hot group,
such as a placeholder tail number shared by a large share of a day's flights.

Groups above ``hot_rows`` rows therefore take another route: their rows are
range-partitioned by (group, order) so a hot group is spread over many tasks
in sorted order, each row gets its consecutive position in that global order
(position within its task plus the sizes of the tasks before it), and the
predecessor is found by an equi-join on position - 1, which shuffles evenly
because positions are unique. The result equals the window's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import bounded_broadcast, checkpointed

# Groups with more rows than this are split across tasks.
HOT_GROUP_ROWS = 200_000


def with_previous(df: DataFrame, group: list[str], order: list[str], carry: list[str],
                  prefix: str = "prev_", hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """``df`` plus ``<prefix><c>`` for each ``c`` in ``carry``: the value of the
    previous row of the same group by ``order`` (null for a group's first row).

    Group columns must be non-null.
    """
    out_cols = df.columns + [f"{prefix}{c}" for c in carry]
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    hot = checkpointed(sizes.where(F.col("_rows") > hot_rows).select(*group))
    w = Window.partitionBy(*group).orderBy(*order)
    if hot.isEmpty():
        return df.select("*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carry])

    hot_keys = bounded_broadcast(hot)
    normal = df.join(hot_keys, group, "left_anti").select(
        "*", *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carry]
    )

    keys = group + order
    ranged = checkpointed(
        df.join(hot_keys, group, "left_semi")
        .repartitionByRange(*keys)
        .withColumn("_part", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    )
    # One row per task: how many rows come before it in the global order.
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    indexed = local.join(bounded_broadcast(offsets), "_part").withColumn(
        "_idx", F.col("_off") + F.col("_pos")
    )
    shifted = indexed.select(
        (F.col("_idx") + 1).alias("_idx"),
        *[F.col(g).alias(f"_pg_{g}") for g in group],
        *[F.col(c).alias(f"_pv_{c}") for c in carry],
    )
    joined = indexed.join(shifted, "_idx", "left")
    same = None
    for g in group:
        cond = F.col(g) == F.col(f"_pg_{g}")
        same = cond if same is None else same & cond
    hot_rows_out = joined.select(
        *df.columns,
        *[F.when(same, F.col(f"_pv_{c}")).alias(f"{prefix}{c}") for c in carry],
    )
    return normal.select(*out_cols).unionByName(hot_rows_out.select(*out_cols))
