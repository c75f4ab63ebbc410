"""Quartiles, distribution statistics and sensitivity analyses for transaction amounts."""

from pyspark.sql import DataFrame, SparkSession

from tallyfence.functions.ranks import DEF5, DISCRETE, LINEAR
from tallyfence.operators import distributions, sensitivity
from tallyfence.operators.quantiles import APPROX, quartiles
from tallyfence.plans import sql
from tallyfence.plans.tables import REGION, load, load_regional_ledger


def region_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per region in one pass, with a rank error of at most 1 in 10,000."""
    return quartiles(load_regional_ledger(spark, data_dir), REGION, rule=APPROX)


def region_stats_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles per region using linear interpolation."""
    return quartiles(
        load_regional_ledger(spark, data_dir, reused=True), REGION, rule=LINEAR
    )


REGION_STATS_LINEAR_SQL = f"SELECT * FROM {sql.stats(sql.ENRICHED, LINEAR)}"


def region_stats_def5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles per region using the legacy system's definition."""
    return quartiles(
        load_regional_ledger(spark, data_dir, reused=True), REGION, rule=DEF5
    )


REGION_STATS_DEF5_SQL = f"SELECT * FROM {sql.stats(sql.ENRICHED, DEF5)}"


def global_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles over all amounts in the ledger."""
    return quartiles(load(spark, data_dir, "txns"), [], rule=DISCRETE)


GLOBAL_QUARTILES_SQL = f"""
    SELECT count(amount) AS num_amounts, quantile_disc(amount, 0.25) AS q1,
        quantile_disc(amount, 0.75) AS q3, q3 - q1 AS iqr
    FROM {sql.finite()}"""


def region_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile amounts per region: counts, mean, standard deviation, min/max, exact percentiles."""
    return distributions.amount_profile(
        load_regional_ledger(spark, data_dir, reused=True), REGION
    )


REGION_AMOUNT_PROFILE_SQL = f"""
    SELECT region, n AS num_amounts, num_rows - n AS num_missing, list_avg(v) AS avg_amt,
        list_stddev_samp(v) AS std_amt, v[1] AS min_amt,
        {sql.quantile(DEF5, 1)} AS p01, {sql.quantile(DEF5, 5)} AS p05,
        {sql.quantile(DEF5, 50)} AS p50, {sql.quantile(DEF5, 95)} AS p95,
        {sql.quantile(DEF5, 99)} AS p99, v[n] AS max_amt
    FROM {sql.sorted_amounts(sql.ENRICHED, "region, count(*) AS num_rows")}"""


def region_month_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per region and month to check if fences hold across months."""
    ledger = load_regional_ledger(spark, data_dir, "tran_date", reused=True)
    return distributions.monthly_box_stats(ledger, REGION)


REGION_MONTH_BOX_STATS_SQL = f"""
    WITH boxes AS (
        SELECT region, year_month, n, unnest(v) AS amount, {sql.quantile(DISCRETE, 25)} AS q1,
            {sql.quantile(DISCRETE, 50)} AS median_amt, {sql.quantile(DISCRETE, 75)} AS q3
        FROM {sql.sorted_amounts(sql.ENRICHED, "region, year_month")})
    SELECT region, year_month, n AS num_amounts,
        min(amount) FILTER (flag = 'Normal') AS low_whisker, q1, median_amt, q3,
        max(amount) FILTER (flag = 'Normal') AS high_whisker,
        count(*) FILTER (flag = 'High') AS num_high, count(*) FILTER (flag = 'Low') AS num_low
    FROM (SELECT *, {sql.flag()} AS flag FROM boxes) GROUP BY ALL"""


def trailing_region_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per region over a rolling 12-month window to track drift."""
    return distributions.trailing_quartiles(
        load_regional_ledger(spark, data_dir, "tran_date"), REGION
    )


def fence_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per region across a range of fence factors (IQR multipliers)."""
    return sensitivity.sweep_fence_factors(
        load_regional_ledger(spark, data_dir, reused=True), REGION
    )


FENCE_FACTOR_SWEEP_SQL = f"""
    WITH fences AS (
        SELECT region, k AS fence_factor, q1 - k * iqr AS low_fence, q3 + k * iqr AS high_fence
        FROM (
            SELECT *, unnest([1, 1.5, 2, 3, 5]::DOUBLE[]) AS k
            FROM {sql.stats(sql.ENRICHED, DISCRETE)} WHERE num_amounts > 0))
    SELECT region, fence_factor, low_fence, high_fence,
        count(*) FILTER (amount < low_fence) AS num_low,
        count(*) FILTER (amount > high_fence) AS num_high,
        (num_low + num_high) / count(amount) AS outlier_share
    FROM fences JOIN {sql.ENRICHED} USING (region)
    GROUP BY region, fence_factor, low_fence, high_fence"""


def quartile_definition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regional quartiles and flags under each quartile definition with the legacy one."""
    return sensitivity.compare_quartile_rules(
        load_regional_ledger(spark, data_dir, reused=True), REGION
    )


QUARTILE_DEFINITION_IMPACT_SQL = f"""
    WITH ledger AS {sql.ENRICHED},
    rules AS (
        SELECT 'discrete' AS quartile_rule, * FROM {sql.stats("ledger", DISCRETE)}
        UNION ALL SELECT 'def5', * FROM {sql.stats("ledger", DEF5)}
        UNION ALL SELECT 'linear', * FROM {sql.stats("ledger", LINEAR)}),
    flags AS (
        SELECT region, r.quartile_rule, r.q1, r.q3, {sql.flag(1e-7, "r.q1", "r.q3")} AS flag,
            {sql.flag(1e-7, "d.q1", "d.q3")} AS def5_flag
        FROM ledger JOIN rules r USING (region) JOIN rules d USING (region)
        WHERE d.quartile_rule = 'def5' AND d.num_amounts > 0)
    SELECT region, quartile_rule, q1, q3, count(*) FILTER (flag = 'High') AS num_high,
        count(*) FILTER (flag = 'Low') AS num_low,
        count(*) FILTER (flag <> def5_flag) AS num_changed
    FROM flags GROUP BY ALL"""


def quartile_accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the actual error of approximate quartiles at each recommended accuracy setting."""
    return sensitivity.audit_quartile_accuracy(
        load_regional_ledger(spark, data_dir, reused=True), REGION
    )
