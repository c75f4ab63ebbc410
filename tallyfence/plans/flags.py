"""Queries that flag, list and summarize outliers."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence.functions.fences import DEFAULT_FENCE_FACTOR
from tallyfence.functions.ranks import DEF5, DISCRETE, LINEAR
from tallyfence.operators import outliers
from tallyfence.operators.outliers import OutlierRule
from tallyfence.operators.peeling import trim_outliers_iteratively
from tallyfence.operators.quantiles import APPROX
from tallyfence.operators.sensitivity import RECOMMENDED_ACCURACIES
from tallyfence.operators.transactions import clean_and_enrich, with_finite_amounts
from tallyfence.plans import sql
from tallyfence.plans.tables import (
    REGION,
    load_ledger_and_customers,
    load,
    load_regional_ledger,
    table_path,
)

_FLAGGED_DISCRETE = sql.flagged(sql.ENRICHED, DISCRETE)
_FLAGGED_LINEAR = sql.flagged(sql.ENRICHED, LINEAR)


def flag_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag enriched transactions using single-pass approximate quartiles, without exporting."""
    rule = OutlierRule(APPROX)
    stats = rule.fit(load_regional_ledger(spark, data_dir), REGION)
    return rule.apply(
        clean_and_enrich(*load_ledger_and_customers(spark, data_dir)), stats, REGION
    )


def flag_outliers_def5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each transaction as High, Low or Normal, exactly matching the legacy system."""
    df = _load_flagged_ledger(spark, data_dir, DEF5, "transaction_id")
    return df.select(
        "transaction_id", "amount", "region", "q1", "q3", "iqr", "outlier_flag"
    )


FLAG_OUTLIERS_DEF5_SQL = f"""
    SELECT transaction_id, amount, region, q1, q3, iqr, outlier_flag
    FROM {sql.flagged(sql.ENRICHED, DEF5)}"""


def approx_flag_changes(
    spark: SparkSession, data_dir: str, accuracy: int = min(RECOMMENDED_ACCURACIES)
) -> DataFrame:
    """Find transactions whose outlier flag differs between approximate and legacy quartiles."""
    ledger = load_regional_ledger(spark, data_dir, "transaction_id", reused=True)
    return outliers.find_approx_flag_changes(
        ledger, REGION, OutlierRule(DEF5, accuracy=accuracy)
    )


def events_iqr(
    spark: SparkSession,
    data_dir: str,
    group: str = "event_type",
    value: str = "value",
    quartile_rule: str = LINEAR,
    fence_factor: float = DEFAULT_FENCE_FACTOR,
) -> DataFrame:
    """Apply the IQR outlier rule to the events table, grouping by event type by default."""
    events = spark.read.parquet(table_path(data_dir, "events")).select(
        "event_id", group, value
    )
    return outliers.flag_outliers(
        events, [group], value, OutlierRule(quartile_rule, fence_factor)
    )


_EVENT_AMOUNTS = sql.finite(
    "(SELECT event_id, event_type, value AS amount FROM events)"
)
EVENTS_IQR_SQL = f"""
    SELECT event_id, event_type, amount AS value, q1, q3, iqr, outlier_flag
    FROM {sql.flagged(_EVENT_AMOUNTS, LINEAR, "event_type")}"""


def outlier_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per outlier flag, most frequent first."""
    return outliers.flag_counts(
        outliers.flag_totals(_load_flagged_ledger(spark, data_dir, LINEAR))
    )


OUTLIER_VALUE_COUNTS_SQL = f"""
    SELECT *, (row_number() OVER (ORDER BY num_trans DESC, outlier_flag))::INT AS row_no
    FROM (SELECT outlier_flag, count(*) AS num_trans FROM {_FLAGGED_LINEAR} GROUP BY ALL)"""


def region_flag_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count High, Low and Normal transactions per region."""
    return outliers.flag_crosstab(
        outliers.flag_totals(_load_flagged_ledger(spark, data_dir, LINEAR))
    )


REGION_FLAG_CROSSTAB_SQL = f"""
    SELECT region, count(*) FILTER (outlier_flag = 'High') AS num_high,
        count(*) FILTER (outlier_flag = 'Low') AS num_low,
        count(*) FILTER (outlier_flag = 'Normal') AS num_normal
    FROM {_FLAGGED_LINEAR} GROUP BY ALL"""


def region_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, total, min and max per flag for every region, requested or not."""
    return outliers.flag_totals(_load_flagged_ledger(spark, data_dir, DISCRETE))


REGION_OUTLIER_SUMMARY_SQL = f"""
    SELECT region, outlier_flag, count(*) AS num_trans, count(amount) AS num_amounts,
        avg(amount) AS avg_amt, sum(amount) AS total_amt,
        min(amount) AS min_amt, max(amount) AS max_amt
    FROM {_FLAGGED_DISCRETE} GROUP BY ALL"""


def flagged_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the sorted flagged output without exporting it."""
    preview_df = outliers.preview(
        _load_flagged_ledger(spark, data_dir, LINEAR, "transaction_id")
    )
    return preview_df.select(
        "row_no", "region", "amount", "transaction_id", "outlier_flag"
    )


FLAGGED_PREVIEW_SQL = f"""
    SELECT (row_number() OVER (ORDER BY region, amount DESC NULLS LAST, transaction_id))::INT
            AS row_no,
        region, amount, transaction_id, outlier_flag
    FROM {_FLAGGED_LINEAR} QUALIFY row_no <= 5"""


def top_outliers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most extreme High and ten most extreme Low transactions per region."""
    return outliers.top_outliers(
        _load_flagged_ledger(spark, data_dir, DISCRETE, "transaction_id")
    )


TOP_OUTLIERS_PER_REGION_SQL = f"""
    SELECT region, outlier_flag,
        (row_number() OVER (
            PARTITION BY region, outlier_flag
            ORDER BY if(outlier_flag = 'High', -amount, amount), transaction_id))::INT AS row_no,
        transaction_id, amount, if(outlier_flag = 'High', q3 + 1.5 * iqr, q1 - 1.5 * iqr) AS fence
    FROM {_FLAGGED_DISCRETE} WHERE outlier_flag <> 'Normal' QUALIFY row_no <= 10"""


def customer_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier transactions using per-customer IQR fences."""
    ledger = with_finite_amounts(load(spark, data_dir, "txns"))
    return outliers.customer_outliers(
        ledger.select("transaction_id", "customer_id", "amount")
    )


CUSTOMER_IQR_OUTLIERS_SQL = f"""
    SELECT transaction_id, customer_id, amount, q1, q3, outlier_flag
    FROM {sql.flagged(sql.finite(), DISCRETE, "customer_id")}
    WHERE customer_id IS NOT NULL AND outlier_flag <> 'Normal'"""


def customer_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and total amount of regional outliers by customer."""
    return outliers.outliers_by_customer(
        _load_flagged_ledger(spark, data_dir, DISCRETE, "customer_id")
    )


CUSTOMER_OUTLIER_SUMMARY_SQL = f"""
    SELECT customer_id, region, count(*) AS num_trans,
        count(*) FILTER (outlier_flag = 'High') AS num_high,
        count(*) FILTER (outlier_flag = 'Low') AS num_low,
        sum(amount) FILTER (outlier_flag = 'High') AS high_amt,
        sum(amount) FILTER (outlier_flag = 'Low') AS low_amt
    FROM {_FLAGGED_DISCRETE} GROUP BY ALL HAVING num_high + num_low > 0"""


def monthly_outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals and means with and without outliers."""
    return outliers.monthly_impact(
        _load_flagged_ledger(spark, data_dir, DISCRETE, "tran_date")
    )


MONTHLY_OUTLIER_IMPACT_SQL = f"""
    SELECT region, year_month, count(*) AS num_trans,
        count(*) FILTER (outlier_flag <> 'Normal') AS num_outliers,
        sum(amount) AS total_amt, avg(amount) AS avg_amt,
        sum(amount) FILTER (outlier_flag = 'Normal') AS normal_total_amt,
        avg(amount) FILTER (outlier_flag = 'Normal') AS normal_avg_amt
    FROM {_FLAGGED_DISCRETE} GROUP BY ALL"""


def iterative_outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outliers and recompute each region's fences until no rows are flagged."""
    return trim_outliers_iteratively(
        load_regional_ledger(spark, data_dir, reused=True), REGION
    )


ITERATIVE_OUTLIER_PEELING_SQL = f"""
    WITH RECURSIVE layers AS (
        SELECT region, 1 AS round_no, n, v FROM {sql.sorted_amounts(sql.ENRICHED)} WHERE n > 0
        UNION ALL
        SELECT region, round_no + 1, len(kept), kept
        FROM (
            SELECT *, list_filter(v, lambda amount: {sql.flag()} = 'Normal') AS kept
            FROM (
                SELECT *, {sql.quantile(DISCRETE, 25)} AS q1, {sql.quantile(DISCRETE, 75)} AS q3
                FROM layers))
        WHERE len(kept) < n)
    SELECT region, round_no, n AS num_amounts, q1, q3,
        len(list_filter(v, lambda amount: {sql.flag()} = 'High')) AS num_high,
        len(list_filter(v, lambda amount: {sql.flag()} = 'Low')) AS num_low
    FROM (
        SELECT *, {sql.quantile(DISCRETE, 25)} AS q1, {sql.quantile(DISCRETE, 75)} AS q3
        FROM layers)"""


def _load_flagged_ledger(
    spark: SparkSession, data_dir: str, rule: str, *columns: str
) -> DataFrame:
    ledger = load_regional_ledger(spark, data_dir, *columns, reused=True)
    return outliers.flag_outliers(ledger, REGION, rule=OutlierRule(rule))
