"""Global positions over a total order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_global_index(df: DataFrame, order_cols: list[str], index_col: str) -> DataFrame:
    """Attach the 0-based position of each row in the order of ``order_cols``.

    The order must be total (the columns form a key). The data is range
    partitioned and sorted by Spark, each row gets its partition and in-partition
    position, and one small table of per-partition counts (one row per
    partition) turns those into global offsets. The sorted data is checkpointed
    first so both passes see the same partitions.
    """
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order_cols)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (ordered.join(F.broadcast(offsets.select("_part", "_offset")), part == F.col("_part"))
                   .withColumn(index_col, (F.col("_offset") + local))
                   .drop("_mid", "_part", "_offset"))
