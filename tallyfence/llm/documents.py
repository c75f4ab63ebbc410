"""Helpers for selecting document columns and applying operator decisions to the source rows.

A document table has an integer ``doc_id`` and a ``text``. Other columns may have any name, because
operators either drop them or pack them into a single struct. Documents are keyed by both id and
text, so different texts stay distinct even when their ids are null or duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, xxhash64

from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import large_snapshot

KEY = ("doc_id", "text_hash")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(_doc_id(), coalesce("text", lit("")).alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns and ``text``, handling nulls as in :func:`select_texts`."""
    return docs.select(*_key_columns(), coalesce("text", lit("")).alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns and pack all original columns into a ``row`` struct."""
    return docs.select(*_key_columns(), struct("*").alias("row"))


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one unmodified row for each document marked ``kept``.

    ``decisions`` must contain the ``KEY`` of every row in ``docs``.
    """
    counts = decisions.groupBy(*KEY, "kept").count()
    dropped_or_duplicated = counts.filter("not kept or count > 1").drop("count")
    flagged = large_snapshot(dropped_or_duplicated, repeated=count_if("kept"))
    result = join_group_summary(select_keyed_rows(docs), flagged, KEY, "anti")
    if flagged.metrics["repeated"]:
        duplicates = join_group_summary(
            select_keyed_rows(docs),
            flagged.derive(flagged.table.filter("kept")),
            KEY,
            "semi",
        )
        result = result.union(duplicates.dropDuplicates(list(KEY)))
    return result.select("row.*")


def _doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def _key_columns() -> list[Column]:
    return [_doc_id(), xxhash64("text").alias("text_hash")]
