"""Encode full texts as token ids using a `tokenizers` vocabulary file."""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from recenso.llm.batches import lengths_to_offsets, iter_text_chunks, flatten_text_bytes

END_ID = 2
ID_BYTES = 4
CACHE_BYTES = 48 * 2**20
WORDS_PER_CALL = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# A plain word is a space followed by letters. The sentinel is not one, so it can delimit plain words.
_PLAIN_WORD = r"^ \pL+$"
_SENTINEL = " 0"
# Covers every kind of word boundary, to detect vocabularies whose tokens span one.
_BOUNDARY_PROBE = (
    "One of the  two,\n\nin the\tend: it's 12 345 é ñ.\n x \r\n(y) ;\nz, etc. or a.m.  "
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of the named vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a word.

    A word starts at a space or newline after visible ASCII, a space before a visible character,
    or a comma or period after a letter.
    """
    starts = np.zeros(len(data) + 1, bool)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(",")) | (data == ord("."))
    is_visible = data > 0x20
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    starts[1:-1] = (is_space[1:] & is_visible[:-1] & (data[:-1] < 0x7F)) | (
        is_punct[1:] & is_letter[:-1]
    )
    starts[:-2] |= (
        (data[:-1] == ord(" "))
        & is_visible[1:]
        & ~np.isin(data[1:], _UNICODE_SPACE_LEAD_BYTES, kind="sort")
    )
    return starts


def _iter_word_batches(words: pa.Array) -> Iterator[pa.Array]:
    return (
        words[start : start + WORDS_PER_CALL]
        for start in range(0, len(words), WORDS_PER_CALL)
    )


class Encoder:
    """Tokenizer wrapper that produces the same token ids but caches them per distinct word.

    Per-word encoding is only valid if tokens never span word boundaries. Other vocabularies fall
    back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._mark_ids = self._tokenizer.encode(_SENTINEL, add_special_tokens=False).ids
        self._by_word = True
        expected_ids = self._tokenizer.encode(
            _BOUNDARY_PROBE, add_special_tokens=False
        ).ids
        self._by_word = (
            self.encode(pa.array([_BOUNDARY_PROBE]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        data, text_offsets = flatten_text_bytes(texts)
        starts = (
            _find_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = (
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(False)
            & self._by_word
        )
        plain = words.take(misses[is_plain])
        other = words.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        new_ids = [
            *map(self._ask_as_one_text, _iter_word_batches(plain)),
            *map(self._ask, _iter_word_batches(other)),
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, plain, other]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _ask_as_one_text(self, words: pa.Array) -> pa.Array:
        """Encode the words as one sentinel-delimited string, which is twice as fast as `_ask`.

        Falls back to `_ask` unless each sentinel encodes to exactly one token.
        """
        text = _SENTINEL.join(words.to_pylist()) + _SENTINEL
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        sentinels = np.flatnonzero(np.isin(ids, self._mark_ids))
        if len(self._mark_ids) != 1 or len(sentinels) != len(words):
            return self._ask(words)
        return pa.LargeListArray.from_arrays(
            np.append(0, sentinels - np.arange(len(sentinels))),
            np.delete(ids, sentinels),
        )

    def _ask(self, words: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))), flat_ids
        )


def make_token_encoder(
    spark: SparkSession, vocabulary_path: str, end_id: int = END_ID
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Return an executor-side function that packs each text's token ids, then `end_id`, as little-endian uint32 bytes.

    No special tokens are added, so an empty text encodes to just `end_id`. The vocabulary file
    only needs to exist on the driver.
    """
    # Workers reuse a broadcast value across tasks, which also preserves the encoder's cache.
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(vocabulary_path).read_text(encoding="utf-8")}
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for texts in iter_text_chunks(batches):
            ids, offsets = broadcast.value["encoder"].encode(texts)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            offsets = ID_BYTES * (offsets + np.arange(len(offsets)))
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            yield pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
                pa.binary()
            )

    return encode_batches
