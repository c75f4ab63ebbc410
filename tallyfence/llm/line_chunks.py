"""Deduplicate line sequences using content-defined chunking. Built-in functions only.

A rolling hash over the hashes of consecutive lines scores every line break, and a new chunk starts
at each local minimum. A boundary depends only on nearby lines, so a passage is chunked the same way
regardless of its position. A chunk covers three breaks on average and includes the lines on both
sides of each, so it has at least two lines and overlaps the next chunk by one.

A repeated passage rarely aligns with these boundaries, so its first and last chunks would include
unrelated lines and fail to match. To avoid this, a chunk also ends where the set of documents
containing its breaks changes, and scores are not compared across that boundary. A window of more
than two lines still extends past it, and may miss a passage's leading or trailing lines.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyfence.llm import documents
from tallyfence.operators.joins import join_group_summary
from tallyfence.storage.scratch import Snapshot, large_snapshot, store

WINDOW_LINES = 2
MIN_PASSAGE_CHARS = 32

_LAST_ID = 2**63 - 1

# A document set is identified by the sum of its hashes, truncated to this width to avoid overflow.
_HOLDER_BITS = 28


def remove_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    min_chars: int = MIN_PASSAGE_CHARS,
    count_column: str | None = None,
    length_column: str | None = None,
) -> DataFrame:
    """Remove :func:`find_repeated_chunks` matches from ``text``, preserving all rows and columns.

    Adjacent or overlapping chunks merge into a passage, which is removed if it has at least
    ``min_chars`` characters and two non-blank lines. Shorter passages, such as headings or closing
    braces, repeat naturally and are kept.

    ``count_column`` adds, or replaces, a column with the number of lines that were removed.
    ``length_column`` names a character count column to update when a text is shortened.

    Null, empty and single-line texts are unchanged, regardless of length. A fully duplicated text
    becomes empty, but its row is kept. Rows with the same id and text count as one document and get
    the same result. Empty input returns an empty result.
    """
    passages = _merge_spans(
        find_repeated_chunks(docs, window_lines), _continues_passage
    )
    with_spans = join_group_summary(
        documents.select_keyed_rows(docs), passages, documents.KEY
    )

    text, spans = col("row.text"), col("spans")
    remaining = _evaluate_once(
        split(text, "\n"), lambda lines: _remove_passages(lines, spans, min_chars)
    )
    deduplicated = with_spans.withColumn("rest", when(spans.isNotNull(), remaining))
    n_removed = coalesce("rest.n_removed", lit(0)).cast("long")
    row = col("row").withField("text", coalesce("rest.text", text))
    if length_column:
        length = F.length("rest.text").cast(docs.schema[length_column].dataType)
        updated_length = when(n_removed > 0, length).otherwise(
            col("row")[length_column]
        )
        row = row.withField(f"`{length_column}`", updated_length)
    if count_column:
        row = row.withField(f"`{count_column}`", n_removed)
    return deduplicated.select(row.alias("row")).select("row.*")


def find_repeated_chunks(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``first_line`` and ``n_lines`` for each duplicate chunk.

    The occurrence with the smallest id, then the earliest line, is the original; null ids sort
    last. Hashes only select candidates. Equality is decided by grouping on the chunk text, with
    partial aggregation so that very frequent chunks do not cause skew.
    """
    candidates = store(find_candidate_chunks(docs, window_lines))
    position = struct(
        coalesce("doc_id", lit(_LAST_ID)).alias("id"), "text_hash", "first_line"
    )
    originals = large_snapshot(
        candidates.groupBy("chunk").agg(F.min(position).alias("original"))
    )
    joined = join_group_summary(
        candidates, originals, ["chunk"], "inner", null_safe=False, may_broadcast=False
    )
    duplicates = joined.filter(position > col("original"))
    return duplicates.select(*documents.KEY, "first_line", "n_lines").distinct()


def find_candidate_chunks(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return one row per candidate duplicate: a chunk whose line break hashes all repeat.

    The columns are ``doc_id``, ``text_hash``, ``first_line`` (0-based), ``n_lines`` and ``chunk``.
    """
    if not 1 <= window_lines <= 63:
        raise ValueError("The rolling hash covers 1 to 63 lines")
    texts = documents.select_keyed_texts(docs)
    breaks = store(
        texts.select(
            *documents.KEY, inline(_hash_line_breaks(col("text"), window_lines))
        )
    )
    doc_set_hash = F.sum(shiftright(xxhash64(*documents.KEY), 64 - _HOLDER_BITS)).alias(
        "holders"
    )
    counts = breaks.groupBy("break_hash").agg(doc_set_hash, count("*").alias("n"))
    repeated_hashes = large_snapshot(counts.filter(col("n") > 1).drop("n"))
    repeated_breaks = join_group_summary(
        breaks, repeated_hashes, ["break_hash"], "inner", null_safe=False
    ).drop("break_hash")

    def extract_chunks(lines: Column) -> Column:
        def with_text(span: Column) -> Column:
            return span.withField("chunk", array_join(_slice_lines(span, lines), "\n"))

        return transform("spans", with_text)

    with_spans = join_group_summary(
        texts, _merge_spans(repeated_breaks, _continues_chunk), documents.KEY, "inner"
    )
    return with_spans.select(
        *documents.KEY, inline(_evaluate_once(split("text", "\n"), extract_chunks))
    )


def _hash_line_breaks(text: Column, window_lines: int) -> Column:
    """Return each line break's two-line span, ``break_hash`` and local minimum flag ``is_low``."""

    def build_breaks(hashes: Column, scores: Column) -> Column:
        def build_break(line_hash: Column, index: Column) -> Column:
            return struct(
                index.alias("first_line"),
                lit(2).alias("n_lines"),
                _break_hash(line_hash, hashes[index + 1]).alias("break_hash"),
                (
                    scores[index + 1] < least(scores[index], get(scores, index + 2))
                ).alias("is_low"),
            )

        return transform(F.slice(hashes, 1, size(hashes) - 1), build_break)

    def score_breaks(hashes: Column) -> Column:
        scores = _rolling_hashes(hashes, window_lines)
        return _evaluate_once(
            scores, lambda evaluated_scores: build_breaks(hashes, evaluated_scores)
        )

    return _evaluate_once(
        transform(split(text, "\n"), lambda line: xxhash64(line)), score_breaks
    )


def _break_hash(prev_hash: Column, next_hash: Column) -> Column:
    return xxhash64(prev_hash, next_hash)


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """Compute a cyclic polynomial hash of the window around the break before each line."""

    def hash_window(_: Column, at: Column) -> Column:
        value = lit(0).cast("long")
        for offset in range(window_lines):
            line_hash = coalesce(get(hashes, at + offset - window_lines // 2), lit(0))
            shift = window_lines - offset
            rotated = shiftleft(line_hash, shift).bitwiseOR(
                shiftrightunsigned(line_hash, 64 - shift)
            )
            value = value.bitwiseXOR(rotated)
        return value

    return transform(hashes, hash_window)


def _continues_chunk(breaks: Column, at: Column) -> Column:
    def continues_run(index: Column) -> Column:
        prev = get(breaks, index - 1)
        curr = get(breaks, index)
        is_continuation = (curr.first_line == prev.first_line + 1) & (
            curr.holders == prev.holders
        )
        return coalesce(is_continuation, lit(False))

    return continues_run(at) & ~(get(breaks, at).is_low & continues_run(at + 1))


def _continues_passage(spans: Column, at: Column) -> Column:
    return coalesce(
        get(spans, at).first_line <= _span_end(get(spans, at - 1)), lit(False)
    )


def _merge_spans(
    spans: DataFrame, should_merge: Callable[[Column, Column], Column]
) -> Snapshot:
    """Sort ``spans`` per document and merge each into its predecessor if ``should_merge`` holds."""

    def combine_spans(first: Column, last: Column) -> Column:
        n_lines = _span_end(last) - first.first_line
        return struct(first.first_line.alias("first_line"), n_lines.alias("n_lines"))

    def merge_runs(ordered: Column) -> Column:
        run_starts = F.filter(ordered, lambda _, at: ~should_merge(ordered, at))
        run_ends = F.filter(ordered, lambda _, at: ~should_merge(ordered, at + 1))
        return zip_with(run_starts, run_ends, combine_spans)

    doc_spans = sort_array(collect_set(struct(*spans.drop(*documents.KEY).columns)))
    return large_snapshot(
        spans.groupBy(*documents.KEY).agg(
            _evaluate_once(doc_spans, merge_runs).alias("spans")
        )
    )


def _remove_passages(lines: Column, spans: Column, min_chars: int) -> Column:
    """Remove spans that meet the minimum size; return the remaining ``text`` and ``n_removed``."""

    def is_long_enough(span_lines: Column) -> Column:
        non_blank = F.filter(span_lines, lambda line: line.rlike(r"\S"))
        return (size(non_blank) > 1) & (
            F.length(array_join(span_lines, "\n")) >= min_chars
        )

    def drop_passages(passages: Column) -> Column:
        starts = array_prepend(transform(passages, _span_end), 0)
        stops = array_append(passages["first_line"], size(lines))
        retained_slices = zip_with(
            starts, stops, lambda at, stop: F.slice(lines, at + 1, stop - at)
        )
        text = array_join(flatten(retained_slices), "\n")
        n_removed = aggregate(passages["n_lines"], lit(0), lambda total, n: total + n)
        return struct(text.alias("text"), n_removed.alias("n_removed"))

    passages = F.filter(
        spans, lambda span: _evaluate_once(_slice_lines(span, lines), is_long_enough)
    )
    return _evaluate_once(passages, drop_passages)


def _slice_lines(span: Column, lines: Column) -> Column:
    return F.slice(lines, span.first_line + 1, span.n_lines)


def _span_end(span: Column) -> Column:
    return span.first_line + span.n_lines


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced inside a loop."""
    return transform(array(value), func)[0]
