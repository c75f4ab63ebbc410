"""Turn batches of texts into token ids, inside a task.

The ids are those of the ``tokenizers`` library without added special tokens. A byte-level BPE never
merges across the end of a word, so for such a tokenizer each distinct word is encoded only once.
Short, plain words go through ``tiktoken`` with the same vocabulary, which is several times faster.
"""

import json
import string
from collections.abc import Callable
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallyfence.llm.arrays import to_binary_array, lengths_to_offsets, to_utf8_buffers

# The split pattern of byte-level BPE tokenizers.
_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No word holds this, because a word ends before a space that follows a visible character.
_SEPARATOR = "<| |>"

# Words on which the two libraries cannot disagree by their versions of Unicode, and that are short
# enough for the quadratic merge of the faster one.
_PLAIN_WORD = r"\A[\x00-\x{52F}\x{2010}-\x{2027}]{1,64}\z"
_MAX_REMEMBERED_BYTES = 32 * 1024**2

# A function from texts to the ids of all of them end to end, and the offsets between the texts.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def build_encoder(definition: str) -> Encoder:
    """The encoder for the JSON text of a tokenizer file. Null texts are empty."""

    @cache
    def tokenizer() -> Tokenizer:
        loaded = Tokenizer.from_str(definition)
        loaded.no_truncation()
        loaded.no_padding()
        return loaded

    def encode_each(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.fill_null("").to_pylist()
        ids = [
            tokenizer().encode(text, add_special_tokens=False).ids for text in strings
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    parts = json.loads(definition)
    return (
        _WordEncoder(parts, encode_each).encode
        if _is_byte_level_bpe(parts)
        else encode_each
    )


def _is_byte_level_bpe(parts: dict) -> bool:
    """Whether text is split by ``_PATTERN`` alone, and merged in the order of the ids."""
    model = parts["model"]
    splitter = parts["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model.get("type") != "BPE"
        or any(map(model.get, options))
        or parts["normalizer"]
    ):
        return False
    if splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]:
        return False
    for token in parts["added_tokens"]:
        cuts = _find_word_starts(*to_utf8_buffers(pa.array([token["content"]])))
        if len(cuts) > 2 or token["lstrip"] or token["rstrip"] or token["single_word"]:
            return False
    ids = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
    return splitter.get("use_regex", True) and all(a < b for a, b in pairwise(ids))


class _WordEncoder:
    """Encodes texts word by word, and remembers a bounded number of words."""

    def __init__(self, parts: dict, encode_other: Encoder) -> None:
        self._encode_other = encode_other
        self._special = [token["content"] for token in parts["added_tokens"]]
        self._separator_id = max(parts["model"]["vocab"].values()) + 1
        # The vocabulary spells the bytes that are not visible characters as code points from 256.
        hidden = [*range(33), *range(127, 161), 173]
        to_byte = {256 + place: byte for place, byte in enumerate(hidden)}
        ranks = {
            token.translate(to_byte).encode("latin-1"): rank
            for token, rank in parts["model"]["vocab"].items()
            if token not in self._special
        }
        self._quick = tiktoken.Encoding(
            "words",
            pat_str=_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: self._separator_id},
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts end to end, and the offsets between the texts."""
        data, offsets = to_utf8_buffers(texts)
        starts = _find_word_starts(data, offsets)
        words = to_binary_array(data, starts).dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.string())).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(starts, offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        places = np.full(len(words), -1)
        wanted = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places[wanted[wanted >= 0]] = np.flatnonzero(wanted >= 0)
        new = np.flatnonzero(places < 0)
        plain = self._are_plain(words.take(new))
        for chosen, encode in (
            (new[plain], self._encode_plain),
            (new[~plain], self._encode_other),
        ):
            ids, offsets = encode(words.take(chosen))
            places[chosen] = len(self._words) + np.arange(len(chosen))
            self._words = pa.concat_arrays([self._words, words.take(chosen)])
            self._ids = pa.concat_arrays(
                [self._ids, pa.LargeListArray.from_arrays(offsets, ids)]
            )
        return self._ids.take(places)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        plain = pc.match_substring_regex(words, _PLAIN_WORD)
        for special in self._special:
            plain = pc.and_not(plain, pc.match_substring(words, special))
        return plain.to_numpy(zero_copy_only=False)

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        joined = _SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        ids = self._quick.encode_to_numpy(joined, allowed_special="all")
        ends = np.flatnonzero(ids == self._separator_id)
        return np.delete(ids, ends), lengths_to_offsets(np.diff(ends, prepend=-1) - 1)


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The offsets, and other places where ``_PATTERN`` is sure to start a new piece.

    These are white space after a visible character, and a full stop or comma after a letter.
    """
    is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
    blanks = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    marks = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    last, lead = data[blanks - 1], data[blanks - 2]
    after_visible = (last > 0x20) & (last < 0x7F) | (lead >= 0xC3) & (lead <= 0xDF)
    starts = np.zeros(len(data) + 1, bool)
    for places in (offsets, blanks[after_visible], marks[is_letter[data[marks - 1]]]):
        starts[places] = True
    return np.flatnonzero(starts)
