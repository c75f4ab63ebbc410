"""Allow or block pages by rules on their host and path. Built-in functions only.

With its labels reversed, ``www.example.org`` becomes ``org.example.www.``, so that a domain and all
its subdomains share a prefix. One sorted sweep gives each page the stack of ruled domains that hold
its host, and a second finds the longest ruled path within each of them. Both are range joins, so
the rules may be as many as the pages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from tallyfence.llm.prefix_sweep import with_prefix_matches
from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import large_snapshot, store

ALLOW, BLOCK = "allow", "block"


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``host``, ``path``, the deciding ``rule`` and ``verdict``.

    The host follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z lower-cased, and
    the path runs on to a ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict``. A rule
    fits its host and all subdomains if the page's path starts with its own. The rule that is
    longest when written as host and path wins, then the one with the longer host, and then block.
    Without a fitting rule, ``rule`` is null and the verdict is the ``default``.

    A URL that is null or has no ``://`` has an empty host and path and fits no rule. URLs of any
    length are read whole, repeated rows each get a result row, and null ids are kept. A rule
    without a host or verdict is ignored, a null path is empty, and a verdict other than allow or
    block is an error. Either table may be empty, and other columns are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    rules = store(_normalize_rules(rules))
    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))
    path = regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))

    domains = rules.select(col("domain").alias("prefix"), col("domain").alias("value"))
    hosted = with_prefix_matches(
        parts.withColumn("key", _reverse_host(col("host"))), domains.distinct()
    )
    hosted = store(
        hosted.drop("key").withColumn("row_no", monotonically_increasing_id())
    )

    tries = hosted.withColumn("domain", explode_outer("stack")).drop("stack")
    paths = rules.select(_path_key().alias("prefix"), col("ranked").alias("value"))
    found = with_prefix_matches(tries.withColumn("key", _path_key()), paths)
    best = F.max(try_element_at("stack", lit(-1))).alias("best")
    decided = found.groupBy("row_no", *parts.columns).agg(best)
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return decided.select(*parts.columns, "best.rule", verdict)


def filter_pages(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """The pages, with all their columns, that :func:`judge_urls` allows."""
    blocked = evaluate_url_rules(pages, rules, default).filter(col("verdict") == BLOCK)
    urls = large_snapshot(blocked.select("url").distinct())
    rows = pages.select("url", struct("*").alias("row"))
    return join_group_summary(rows, urls, ["url"], "anti").select("row.*")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """One row per ``domain`` and ``path``, with a struct ``ranked`` whose maximum is the winner."""
    known = col("verdict").isin(ALLOW, BLOCK)
    complaint = raise_error(concat(lit("Unknown verdict in a URL rule: "), "verdict"))
    usable = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        when(known, col("verdict")).otherwise(complaint).alias("verdict"),
    )
    unique = usable.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rule = concat("host", "path")
    ranked = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return unique.select(
        _reverse_host(col("host")).alias("domain"), "path", ranked.alias("ranked")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reverse_host(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key() -> Column:
    """Domain and path, kept apart by a character that neither can hold."""
    return concat(coalesce("domain", lit("")), lit("?"), "path")
