"""Split a backlog of received rows into batches for incremental processing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_add, timestamp_diff

from tallyfence.operators import sketches

_SPLIT_ACCURACY = 100


def split_by_time(
    backlog: DataFrame, num_batches: int, time_column: str = "received_at"
) -> list[DataFrame]:
    """Split a backlog into ``num_batches`` batches of similar size, in chronological order.

    Rows with the same timestamp stay in the same batch, so the batches' time ranges never overlap.
    """
    if num_batches < 1:
        raise ValueError(f"Cannot split a backlog into {num_batches} deliveries")
    if num_batches == 1:
        return [backlog]
    epoch = lit("1970-01-01").cast(backlog.schema[time_column].dataType)
    offsets = backlog.select(
        timestamp_diff("MICROSECOND", epoch, time_column).cast("double").alias("age")
    )
    quantile_exprs = [
        sketches.estimate_quantile(i / num_batches, _SPLIT_ACCURACY)
        for i in range(1, num_batches)
    ]
    quantiles = (
        sketches.build_group_sketches(offsets, [], "age", _SPLIT_ACCURACY)
        .select(*quantile_exprs)
        .first()
    )
    cutoffs = [
        timestamp_add("MICROSECOND", lit(offset).cast("long"), epoch)
        for offset in quantiles
    ]
    is_after = [
        lit(True),
        *[(col(time_column) > cutoff).eqNullSafe(True) for cutoff in cutoffs],
        lit(False),
    ]
    return [
        backlog.filter(after_start & ~after_end)
        for after_start, after_end in zip(is_after, is_after[1:])
    ]
