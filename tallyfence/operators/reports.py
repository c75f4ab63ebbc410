"""Region reports, computed for any number of requested regions in one pass.

A request covers every spelling that equals it after upper-casing. The ledger is summarised first,
so only summaries meet the requests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, try_divide, upper

from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import Snapshot


def build_region_requests(spark: SparkSession, regions: Sequence[str]) -> DataFrame:
    """Build a DataFrame with one row per requested region."""
    region_names = lit(list(regions)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        explode(region_names).alias("requested_region")
    )


def flag_report(flag_totals: Snapshot, requests: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by requested region and flag.

    A region with no transactions gets a single row with a null flag.
    """
    return (
        _join_requests_to_summary(flag_totals, requests, "left")
        .groupBy("requested_region", "outlier_flag")
        .agg(
            coalesce(F.sum("num_trans"), lit(0)).alias("num_trans"),
            try_divide(F.sum("total_amt"), F.sum("num_amounts")).alias("avg_amt"),
            F.sum("total_amt").alias("total_amt"),
            F.min("min_amt").alias("min_amt"),
            F.max("max_amt").alias("max_amt"),
        )
    )


def monthly_report(monthly_summary: Snapshot, requests: DataFrame) -> DataFrame:
    """Return the monthly totals for every region spelling that matches a request."""
    matched = _join_requests_to_summary(monthly_summary, requests, "inner")
    return matched.select("requested_region", "region", "year_month", "total_amt")


def _join_requests_to_summary(
    summary: Snapshot, requests: DataFrame, how: str
) -> DataFrame:
    distinct_requests = requests.groupBy("requested_region").agg(
        upper("requested_region").alias("upper")
    )
    keyed_summary = summary.derive(summary.table.withColumn("upper", upper("region")))
    return join_group_summary(distinct_requests, keyed_summary, ["upper"], how)
