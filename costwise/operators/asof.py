"""The version of a setting that was in force at each row's own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costwise.session import freeze


def attach_in_force(rows: DataFrame, versions: DataFrame, by: Sequence[str], at: str, since: str,
                    column: str = "in_force") -> DataFrame:
    """Add to each row the latest of its key's versions that began at or before its time.

    ``column`` is a struct of the version's other columns, null where none had
    begun, and for rows without a time or a key.  A key has one version per
    ``since``.  Rows and versions are sorted together into ranges of (key, time),
    so one key's rows spread over many tasks; what is in force at the end of a
    range is carried into the ranges after it.
    """
    keys = [f"__key{n}" for n in range(len(by))]
    details = F.struct(*[c for c in versions.columns if c not in by])
    begun = versions.where(" and ".join(f"`{c}` is not null" for c in [*by, since])).select(
        *[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(since).cast(rows.schema[at].dataType).alias("__time"),
        details.alias("__version"))
    asked = rows.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(at).alias("__time"), F.struct("*").alias("__row"))
    order = ["__time", F.col("__row").isNotNull()]
    placed = freeze(asked.unionByName(begun, allowMissingColumns=True)
                    .repartitionByRange(*keys, *order).withColumn("__range", F.spark_partition_id()))

    so_far = Window.partitionBy("__range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by("__version", F.when(F.col("__version").isNotNull(), F.col("__time")))
    carried = (placed.groupBy("__range", *keys).agg(last.alias("__last"))
               .withColumn("__carried", F.last("__last", ignorenulls=True).over(earlier))
               .where("__carried is not null").drop("__last"))
    found = placed.withColumn("__own", F.last("__version", ignorenulls=True).over(so_far)).where("__row is not null")
    return (found.join(carried, ["__range", *keys], "left")
            .select("__row.*", F.when(F.col("__time").isNotNull(), F.coalesce("__own", "__carried")).alias(column)))
