"""Detect benchmark text in a training corpus with suffix arrays and drop contaminated documents.

Each task splits its documents into shards, builds a suffix array over a shard's words and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is broadcast in size-bounded blocks, with one scan of the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Positions
are zero-based word offsets.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    max_by,
    min_by,
    nvl,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyfence.llm import documents
from tallyfence.llm.arrays import split_batches
from tallyfence.llm.running_totals import with_total_before
from tallyfence.llm.shard_search import ItemBlock
from tallyfence.storage.scratch import large_snapshot, store

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 1024**2
BLOCK_BYTES = 32 * 1024**2

_ITEM_OVERHEAD_BYTES = 32
_SPANS = "array<struct<start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each document's overlap with the ``text`` of the benchmark items.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter.
    For each row of ``docs``, the result has ``doc_id``, ``text_hash``, ``n_words``, the word
    ``spans`` covered by matching windows, their total word count ``n_hit`` and the sorted
    ``item_ids`` of those windows. ``longest`` is the length of the longest exact match containing
    a window, and ``longest_start`` is its earliest offset.

    Null and empty texts in either input have no words, and long texts are never truncated.
    Duplicate documents each get a result row. Duplicate item ids are listed once, and null item
    ids are listed as null. An empty benchmark matches nothing, an empty corpus gives an empty
    result, and other columns are ignored. ``shard_bytes`` and ``block_bytes`` do not affect the
    result.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word")

    def search(block: ItemBlock, shard: pa.RecordBatch) -> pa.RecordBatch:
        keys = {"doc_id": shard["doc_id"], "text_hash": shard["text_hash"]}
        return pa.record_batch(keys | block.overlap(shard["text"], window_words))

    schema = (
        f"doc_id long, text_hash long, n_words long, spans {_SPANS}, "
        f"item_ids array<{_get_item_id_type(benchmark)}>, longest long, longest_start long"
    )
    scan_results = _scan_blocks(
        docs, benchmark, search, schema, shard_bytes, block_bytes
    )
    overlaps = (
        scan_results[0] if len(scan_results) == 1 else _merge_scan_results(scan_results)
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return overlaps.withColumns(
        {"n_hit": n_hit, "item_ids": sort_array(array_distinct("item_ids"))}
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` would find no matching window.

    All columns are preserved. The search runs as a filter, so documents are never joined or
    shuffled, regardless of how many are dropped.
    """

    def longest_match_length(items: Broadcast) -> Column:
        @arrow_udf("long")
        def longest_match_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            block = ItemBlock(items.value)
            for texts in batches:
                shards = split_batches(
                    [pa.record_batch({"text": texts})], "text", SHARD_BYTES
                )
                overlaps = [
                    block.overlap(shard["text"], window_words) for shard in shards
                ]
                yield pa.concat_arrays([columns["longest"] for columns in overlaps])

        return longest_match_udf("text")

    for block_id, items in enumerate(_broadcast_blocks(benchmark, block_bytes)):
        docs = (store(docs) if block_id else docs).filter(
            longest_match_length(items) == 0
        )
    return docs


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each benchmark item.

    The result has ``item_id``, ``item_start``, ``length``, ``doc_id`` and ``doc_start`` for matches
    of at least ``min_words``. Ties are broken by smallest document id, then earliest offset.
    """

    def search(block: ItemBlock, shard: pa.RecordBatch) -> pa.RecordBatch:
        return block.longest_matches(shard["doc_id"], shard["text"])

    match_fields = "item_start long, length long, doc_id long, doc_start long"
    schema = f"item_id {_get_item_id_type(benchmark)}, {match_fields}"
    scan_results = _scan_blocks(
        docs, benchmark, search, schema, shard_bytes, block_bytes
    )
    matches = reduce(DataFrame.union, scan_results).filter(col("length") >= min_words)
    sort_key = struct(-col("length"), col("doc_id").isNull(), "doc_id", "doc_start")
    best_match = min_by(struct("length", "doc_id", "doc_start"), sort_key).alias("best")
    suffix_keys = ["item_id", "item_start"]
    return matches.groupBy(*suffix_keys).agg(best_match).select(*suffix_keys, "best.*")


def _scan_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: Callable[[ItemBlock, pa.RecordBatch], pa.RecordBatch],
    schema: str,
    shard_bytes: int,
    block_bytes: int,
) -> list[DataFrame]:
    def scan(
        batches: Iterator[pa.RecordBatch], items: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        block = ItemBlock(items.value)
        return (
            search(block, shard)
            for shard in split_batches(batches, "text", shard_bytes)
        )

    texts = documents.select_keyed_texts(docs)
    blocks = _broadcast_blocks(benchmark, block_bytes)
    return [texts.mapInArrow(partial(scan, items=items), schema) for items in blocks]


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> list[Broadcast]:
    sc = benchmark.sparkSession.sparkContext
    return [sc.broadcast(block) for block in _iter_blocks(benchmark, block_bytes)]


def _iter_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect all benchmark items in blocks that exceed ``block_bytes`` by at most one item."""
    items = large_snapshot(
        benchmark.select("item_id", nvl("text", lit("")).alias("text"))
    )
    if items.num_bytes <= block_bytes:
        yield items.table.toArrow()
        return
    with_sizes = items.table.withColumn(
        "size", octet_length("text") + _ITEM_OVERHEAD_BYTES
    )
    with_offsets = with_total_before(
        with_sizes, "size", groups=[], order=["item_id", "text"]
    )
    with_blocks = store(
        with_offsets.withColumn("block", expr(f"total_before div {block_bytes}"))
    )
    for block_id in range(with_blocks.agg(F.max("block")).first()[0] + 1):
        yield with_blocks.filter(col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _merge_scan_results(scan_results: list[DataFrame]) -> DataFrame:
    sort_key = struct("longest", -col("longest_start"))
    merged = (
        reduce(DataFrame.union, scan_results)
        .groupBy(*documents.KEY, "n_words")
        .agg(
            _merge_spans(flatten(collect_set("spans"))).alias("spans"),
            flatten(collect_set("item_ids")).alias("item_ids"),
            F.max("longest").alias("longest"),
            max_by("longest_start", sort_key).alias("longest_start"),
            (count("*") / len(scan_results)).cast("int").alias("copies"),
        )
    )
    return merged.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _merge_spans(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended_last = last.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_last)
        return when(span.start <= last.end, merged).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(_SPANS), merge_span)


def _get_item_id_type(benchmark: DataFrame) -> str:
    return benchmark.select("item_id").dtypes[0][1]
