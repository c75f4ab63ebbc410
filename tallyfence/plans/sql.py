"""Fragments of the DuckDB SQL that restates each query beside its code.

The SQL is written for plainness, not for scale. The tests run it as an independent check.
"""

MEASURES = """
    count(*) AS num_trans, sum(amount) AS total_amt, avg(amount) AS avg_amt,
    count(*) FILTER (amount < 0) AS num_negatives"""

TRANSACTION_COLUMNS = (
    "transaction_id, customer_id, tran_date, amount, payment_method, status"
)

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'

LEGACY_LEDGER = r"""(
    SELECT tran_no AS transaction_id, cust_no AS customer_id,
        CASE WHEN regexp_full_match(trim(tran_dt, ' '), '[0-9]{2}[A-Za-z]{3}[0-9]{4}')
                AND NOT ends_with(trim(tran_dt, ' '), '0000')
            THEN try_strptime(trim(tran_dt, ' '), '%d%b%Y')::DATE END AS tran_date,
        CASE WHEN regexp_full_match(trim(amt, ' '), '-?[0-9]+(\.[0-9]+)?')
                AND isfinite(TRY_CAST(amt AS DOUBLE))
            THEN TRY_CAST(amt AS DOUBLE) END AS amount,
        nullif(trim(pay_method, ' '), '') AS payment_method,
        nullif(trim(tran_status, ' '), '') AS status
    FROM legacy_txns)"""


def finite(source: str = "txns") -> str:
    """Transactions with non-finite amounts as null."""
    return f"(SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount) FROM {source})"


def cleaned(source: str = "txns") -> str:
    """Cleaned transactions."""
    return f"""(
        SELECT *,
            CASE WHEN status IN ('Completed', 'Refunded') THEN status ELSE 'Unknown' END
                AS status_clean,
            CASE WHEN amount < 0 THEN 1 ELSE 0 END AS negative_flag,
            strftime(tran_date, '%Y%m') AS year_month
        FROM {finite(source)})"""


def enriched(source: str = "txns", customers: str = "customers") -> str:
    """Cleaned transactions with their customers' details."""
    return f"""(
        SELECT t.*, coalesce(c.customer_name, 'Unknown_' || t.customer_id) AS customer_name,
            coalesce(c.region, 'Unknown') AS region, c.signup_date
        FROM {cleaned(source)} t LEFT JOIN {customers} c ON t.customer_id = c.customer_id)"""


def monthly(rows: str) -> str:
    """The monthly summary of enriched rows."""
    return f"(SELECT region, year_month, {MEASURES} FROM {rows} GROUP BY ALL)"


def sorted_amounts(rows: str, keys: str = "region") -> str:
    """Per group, the number ``n`` and the sorted list ``v`` of its amounts."""
    return f"""(
        SELECT {keys}, count(amount) AS n, list_sort(list(amount) FILTER (amount IS NOT NULL)) AS v
        FROM {rows} GROUP BY ALL)"""


def quantile(rule: str, percent: int) -> str:
    """An exact quantile, as an expression over :func:`sorted_amounts`."""
    rank = f"(n * {percent} + 99) // 100"
    return {
        "discrete": f"v[{rank}]",
        "def5": f"if(n * {percent} % 100 = 0, (v[{rank}] + v[{rank} + 1]) / 2, v[{rank}])",
        "linear": f"list_aggregate(v, 'quantile_cont', {percent / 100})",
    }[rule]


def stats(rows: str, rule: str, keys: str = "region") -> str:
    """Exact quartiles per group."""
    return f"""(
        SELECT {keys}, n AS num_amounts, {quantile(rule, 25)} AS q1, {quantile(rule, 75)} AS q3,
            q3 - q1 AS iqr
        FROM {sorted_amounts(rows, keys)})"""


def flag(tolerance: float = 0.0, q1: str = "q1", q3: str = "q3") -> str:
    """The outlier flag of ``amount``."""
    return f"""
        CASE WHEN amount > {q3} + 1.5 * ({q3} - {q1}) + {tolerance} THEN 'High'
            WHEN amount < {q1} - 1.5 * ({q3} - {q1}) - {tolerance} THEN 'Low' ELSE 'Normal' END"""


def flagged(
    rows: str, rule: str, key: str = "region", fitted_on: str | None = None
) -> str:
    """Rows with their group's quartiles and their outlier flag."""
    return f"""(
        SELECT r.*, q1, q3, iqr, {flag(1e-7 if rule == "linear" else 0.0)} AS outlier_flag
        FROM {rows} r LEFT JOIN {stats(fitted_on or rows, rule, key)} s
            ON r.{key} IS NOT DISTINCT FROM s.{key})"""


def csv_fields(lines: str, width: int) -> str:
    """Data lines with the list ``f`` of their unquoted fields, which is null if malformed."""
    record = ",".join([_CSV_FIELD] * width)
    raw = ", ".join(
        f"regexp_extract(line_text, '^{record}$', {n + 1})" for n in range(width)
    )
    unquoted = """nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')"""
    return f"""(
        SELECT *, CASE WHEN regexp_full_match(line_text, '{record}')
            THEN list_transform([{raw}], lambda x: {unquoted}) END AS f
        FROM {lines} WHERE line_no <> 1)"""


def csv_integer(text: str) -> str:
    """A CSV field as a bigint."""
    return f"if(regexp_full_match({text}, '-?[0-9]{{1,18}}'), TRY_CAST({text} AS BIGINT), NULL)"


def csv_amount(text: str) -> str:
    """A CSV field as a double."""
    fits = rf"regexp_full_match({text}, '-?[0-9]{{1,18}}(\.[0-9]+)?')"
    return f"if({fits}, TRY_CAST({text} AS DOUBLE), NULL)"


def csv_date(text: str) -> str:
    """A CSV field as a date."""
    fits = f"regexp_full_match({text}, '(?s)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?')"
    return f"if({fits} AND {text}[1:4] <> '0000', TRY_CAST({text}[1:10] AS DATE), NULL)"


PARSED_TRANSACTION_LINES = f"""(
    SELECT *, {csv_integer("f[1]")} AS transaction_id, {csv_integer("f[2]")} AS customer_id,
        {csv_date("f[3]")} AS tran_date, {csv_amount("f[4]")} AS amount,
        f[5] AS payment_method, f[6] AS status
    FROM {csv_fields("txn_csv_lines", 6)})"""

ACCEPTED_TRANSACTION_LINES = f"""(
    SELECT file_name, line_no, {TRANSACTION_COLUMNS}
    FROM {PARSED_TRANSACTION_LINES} WHERE transaction_id IS NOT NULL)"""

ACCEPTED_CUSTOMER_LINES = f"""(
    SELECT file_name, line_no, {csv_integer("f[1]")} AS customer_id, f[2] AS customer_name,
        f[3] AS region, {csv_date("f[4]")} AS signup_date
    FROM {csv_fields("customer_csv_lines", 4)} WHERE customer_id IS NOT NULL)"""

ENRICHED = enriched()
