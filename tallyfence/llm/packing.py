"""Pack documents into token sequences that each hold a target mixture of sources.

Each source is a queue of its documents' tokens, in a deterministic pseudorandom order. Deficit
round-robin interleaves the queues into one stream, which is split into sequences, so only the last
one needs padding. Texts are tokenized once and their ids are shuffled once, using salt buckets that
distribute the data evenly even with a single source.
"""

import math
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    grouping,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tallyfence.llm.arrays import (
    to_binary_array,
    split_batches,
    expand_ranges,
    lengths_to_offsets,
    to_utf8_buffers,
)
from tallyfence.llm.round_robin import DeficitRoundRobin
from tallyfence.llm.running_totals import with_total_before
from tallyfence.llm.tokens import build_encoder
from tallyfence.storage.scratch import store

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

_TOKENS_PER_LANE = 2**20
_MIN_LANES = 2**10
_MAX_LANES = 2**20
_BATCH_BYTES = 2 * 1024**2
_ID_BYTES = 4
_TOKENIZED_SCHEMA = "doc_id long, source string, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class Mixture:
    """The target share of tokens for each source in a window.

    ``shares`` sets explicit targets, which must sum to less than 1 unless every source is listed.
    Unlisted sources split the remainder in proportion to their size, so by default every window
    matches the corpus distribution. The ``max_queues`` largest unlisted sources each get a queue,
    and the rest share one with the null source. A window is ``window_sequences`` sequences; larger
    windows reduce document fragmentation.
    """

    shares: Mapping[str, float] | None = None
    window_sequences: int = 1
    max_queues: int = 64

    def __post_init__(self) -> None:
        if not all(0 < share < math.inf for share in (self.shares or {}).values()):
            raise ValueError(
                "Shares must be positive; filter out the sources that are not wanted"
            )
        if self.window_sequences < 1 or self.max_queues < 0:
            raise ValueError("Need window_sequences >= 1 and max_queues >= 0")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    mixture: Mixture = Mixture(),
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Pack documents and return one row per piece, with every token in exactly one piece.

    A document is the token ids of its ``text`` followed by ``end_id``. A piece has ``doc_id``,
    ``source``, ``doc_tokens``, its ``start`` in the document, its ``length``, its ``sequence_id``
    and ``offset`` in that sequence, and its ``ids`` as little-endian unsigned 32-bit integers. The
    tokenizer defaults to ``TOKENIZER_FILE`` in the directory given by the TOKENIZER_DIR environment
    variable.

    A null or empty text produces only ``end_id``, and a long one spans multiple sequences. Null ids
    and sources are preserved, duplicate rows are packed separately, empty input returns an empty
    result, and other columns are ignored. The result does not depend on the partitioning.
    """
    if sequence_length < 1:
        raise ValueError("A sequence holds at least one token")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    definition = path.read_text(encoding="utf-8")
    id_type = np.min_scalar_type(
        max(Tokenizer.from_str(definition).get_vocab_size(), end_id)
    )

    texts = docs.select(
        col("doc_id").cast("long"), col("source").cast("string"), "text"
    )
    tokenize = partial(_tokenize, definition=definition, end_id=end_id, id_type=id_type)
    tokenized = store(
        texts.toDF("doc_id", "source", "text").mapInArrow(tokenize, _TOKENIZED_SCHEMA)
    )
    queue, totals, weights = _assign_queues(tokenized, mixture)
    schedule = DeficitRoundRobin(
        totals, weights, mixture.window_sequences * sequence_length
    )

    queued = tokenized.withColumns(
        {"queue": queue, "draw": xxhash64("doc_id", "doc_tokens")}
    )
    num_buckets = min(max(sum(totals) // _TOKENS_PER_LANE, _MIN_LANES), _MAX_LANES)
    with_offsets = with_total_before(
        queued, "doc_tokens", ["queue"], ["draw", "source", "ids"], num_buckets
    )
    split_docs = partial(
        _split_documents,
        schedule=schedule,
        sequence_length=sequence_length,
        id_type=id_type,
    )
    return with_offsets.mapInArrow(split_docs, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Group pieces into ``sequence_id``, ``n_tokens``, ``piece_offsets`` and zero-padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        rpad(ids, _ID_BYTES * sequence_length, lit(b"\0")).alias("ids"),
    )


def _assign_queues(
    tokenized: DataFrame, mixture: Mixture
) -> tuple[Column, list[int], list[float]]:
    """Return a queue index column, and the token count and weight of each queue."""
    shares = dict(mixture.shares or {})
    token_counts = tokenized.rollup("source").agg(
        grouping("source"), F.sum("doc_tokens")
    )
    sizes = token_counts.toDF("source", "is_total", "tokens").filter(
        "is_total = 1 or source is not null"
    )
    has_share = coalesce(col("source").isin(list(shares)), lit(False))
    ranked = sizes.orderBy(desc("is_total"), has_share.desc(), desc("tokens"), "source")
    rows = ranked.limit(1 + len(shares) + mixture.max_queues).collect()

    totals = {row.source: row.tokens for row in rows[1:]}
    position = array_position(lit(list(totals)).cast("array<string>"), col("source"))
    queue = when(position > 0, position - 1).otherwise(len(totals))
    if rows and rows[0].tokens > sum(totals.values()):
        totals[None] = rows[0].tokens - sum(totals.values())

    unlisted_tokens = sum(
        tokens for source, tokens in totals.items() if source not in shares
    )
    remaining_share = 1 - math.fsum(shares.values())
    if unlisted_tokens and remaining_share < 1e-9:
        raise ValueError(
            "The shares leave no room for the sources that they do not name"
        )
    weights = [
        shares.get(source) or remaining_share * tokens / unlisted_tokens
        for source, tokens in totals.items()
    ]
    return queue, list(totals.values()), weights


def _tokenize(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        encode = encode or build_encoder(definition)
        ids, offsets = encode(batch["text"])
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        token_columns = {
            "doc_tokens": np.diff(offsets),
            "ids": to_binary_array(terminated_ids, offsets),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "source": batch["source"], **token_columns}
        )


def _split_documents(
    batches: Iterator[pa.RecordBatch],
    schedule: DeficitRoundRobin,
    sequence_length: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Split documents at round-robin turn boundaries, then at sequence boundaries."""
    for batch in split_batches(batches, "ids", _BATCH_BYTES):
        runs = (
            batch[name].to_numpy() for name in ("queue", "total_before", "doc_tokens")
        )
        slices = schedule.turns(*runs)
        ends = slices.position + slices.length
        first_sequence = slices.position // sequence_length
        slice_idx, sequence_id = expand_ranges(
            first_sequence, (ends - 1) // sequence_length - first_sequence + 1
        )
        begin = np.maximum(slices.position[slice_idx], sequence_id * sequence_length)
        length = (
            np.minimum(ends[slice_idx], (sequence_id + 1) * sequence_length) - begin
        )

        ids = to_utf8_buffers(batch["ids"])[0].view(id_type).astype(f"<u{_ID_BYTES}")
        doc_metadata = batch.select(["doc_id", "source", "doc_tokens"]).take(
            slices.run[slice_idx]
        )
        yield pa.record_batch(
            {
                **dict(zip(doc_metadata.column_names, doc_metadata.columns)),
                "start": slices.start[slice_idx] + begin - slices.position[slice_idx],
                "length": length,
                "sequence_id": sequence_id,
                "offset": begin % sequence_length,
                "ids": to_binary_array(ids, lengths_to_offsets(length)),
            }
        )
