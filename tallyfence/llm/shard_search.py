"""Search one shard of training texts for one block of benchmark items, inside a task."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfence.llm.arrays import (
    to_binary_array,
    expand_ranges,
    lengths_to_offsets,
    to_utf8_buffers,
)
from tallyfence.llm.suffix_array import Matches, SuffixArray

# Words consist of ASCII letters, lower-cased, digits and all non-ASCII characters. Other bytes are
# 0.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(256)
).lower()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and the number of words before each text and in all."""
    data, offsets = to_utf8_buffers(texts)
    folded = data.tobytes().translate(_NORMALIZATION_TABLE)
    inside = np.frombuffer(folded, np.uint8) != 0
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    lasts = np.flatnonzero(inside & ~joined[1:])
    letters = np.frombuffer(folded.translate(None, b"\0"), np.uint8)
    return to_binary_array(
        letters, lengths_to_offsets(lasts - starts + 1)
    ), np.searchsorted(starts, offsets)


class _EncodedTexts:
    """Texts as one array of word numbers, with a barrier after each text and for unknown words."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None = None) -> None:
        words, before = split_words(texts)
        self.vocabulary = words.unique() if vocabulary is None else vocabulary
        numbers = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        self.numbers = np.insert(numbers, before[1:], 0)
        self.lengths = np.diff(before)
        self.starts = before + np.arange(len(before))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text that holds each position, and the number of its words before that."""
        owners = np.searchsorted(self.starts, positions, "right") - 1
        return owners, positions - self.starts[owners]


class ItemBlock:
    """Benchmark items, ready to be looked up in the suffix array of any shard."""

    def __init__(self, items: pa.Table) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._items = _EncodedTexts(items["text"].combine_chunks())

    def overlap(self, texts: pa.Array, window: int) -> dict[str, pa.Array]:
        """Per text: its length, the spans that windows cover, their items and the longest match."""
        shard, index = self._index(texts)
        cover = np.zeros(len(shard.numbers) + 1, np.int32)
        longest, longest_start = np.zeros((2, len(texts)), np.int64)
        pairs = [np.empty(0, np.int64)]
        for found in index.search(self._items.numbers):
            items, _ = self._items.locate(found.suffixes)
            if found.length < window:
                whole = self._items.lengths[items] == found.length
                found = Matches(found.length, *(part[whole] for part in found[1:]))
                items = items[whole]
            ranges, owners, places = _find_occurrences(index, found)
            docs, starts = shard.locate(places)
            longest[docs], longest_start[docs] = found.length, starts
            np.minimum.at(longest_start, docs, starts)
            if found.length <= window:
                cover[places] += 1
                cover[places + found.length] -= 1
                pairs.append(_join_on_range(owners, docs, ranges, items))

        edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0, prepend=False))
        span_docs, starts = shard.locate(edges[::2])
        ends = starts + edges[1::2] - edges[::2]
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        pair_docs, pair_items = _unpack_pairs(np.unique(np.concatenate(pairs)))
        return {
            "n_words": pa.array(shard.lengths),
            "spans": _to_list_array(spans, span_docs, len(texts)),
            "item_ids": _to_list_array(
                self._ids.take(pair_items), pair_docs, len(texts)
            ),
            "longest": pa.array(longest),
            "longest_start": pa.array(longest_start, mask=longest == 0),
        }

    def longest_matches(self, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        """Per item suffix that occurs: its longest match in the shard, at its earliest place."""
        shard, index = self._index(texts)
        by_id = pc.sort_indices(doc_ids).to_numpy()
        id_ranks = np.argsort(by_id)
        lengths, earliest = np.zeros((2, len(self._items.numbers)), np.int64)
        for found in index.search(self._items.numbers):
            ranges, owners, places = _find_occurrences(index, found)
            docs, starts = shard.locate(places)
            firsts = np.flatnonzero(np.diff(owners, prepend=-1))
            first_places = np.minimum.reduceat(
                _pack_pairs(id_ranks[docs], starts), firsts
            )
            lengths[found.suffixes], earliest[found.suffixes] = (
                found.length,
                first_places[ranges],
            )

        suffixes = np.flatnonzero(lengths)
        items, item_starts = self._items.locate(suffixes)
        ranks, doc_starts = _unpack_pairs(earliest[suffixes])
        return pa.record_batch(
            {
                "item_id": self._ids.take(items),
                "item_start": item_starts,
                "length": lengths[suffixes],
                "doc_id": doc_ids.take(by_id[ranks]),
                "doc_start": doc_starts,
            }
        )

    def _index(self, texts: pa.Array) -> tuple[_EncodedTexts, SuffixArray]:
        shard = _EncodedTexts(texts, self._items.vocabulary)
        return shard, SuffixArray(shard.numbers, self._items.lengths.max(initial=0))


def _find_occurrences(
    index: SuffixArray, found: Matches
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each suffix's range, then each occurrence's range and position.

    Equal word sequences share a range and different ones have disjoint ranges, so there are no more
    occurrences than the shard has words, however repetitive the items are.
    """
    low, first, ranges = np.unique(found.low, return_index=True, return_inverse=True)
    owners, slots = expand_ranges(low, found.high[first] - low)
    return ranges, owners, index.order[slots]


def _join_on_range(
    doc_ranges: np.ndarray, docs: np.ndarray, item_ranges: np.ndarray, items: np.ndarray
) -> np.ndarray:
    doc_ranges, docs = _unpack_pairs(np.unique(_pack_pairs(doc_ranges, docs)))
    item_ranges, items = _unpack_pairs(np.unique(_pack_pairs(item_ranges, items)))
    first = np.searchsorted(doc_ranges, item_ranges)
    owners, members = expand_ranges(
        first, np.searchsorted(doc_ranges, item_ranges, "right") - first
    )
    return _pack_pairs(docs[members], items[owners])


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(pairs, 2**32)


def _to_list_array(values: pa.Array, owners: np.ndarray, size: int) -> pa.Array:
    offsets = np.searchsorted(owners, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
