"""Document-level quality signals that distinguish prose from spam, menus and noise in any alphabetic language."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa

from recenso.llm.batches import to_bytes_list

# ASCII character classes whose relative frequencies are used as signals.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()<>[]{}",
    "separators": "/\\|_~",
    "symbols": "#$%&*+=@^`",
    "line_breaks": "\n",
}
SIGNALS = (
    *CHARACTER_CLASSES,
    "brevity",
    "word_length",
    "short_words",
    "top_word",
    "echoed_words",
    "repeated_triples",
    "repeated_lines",
    "unfinished_lines",
)

_CLASS_MEMBERSHIP = np.array(
    [
        [chr(byte) in members for byte in range(256)]
        for members in CHARACTER_CLASSES.values()
    ],
    float,
)
_SENTENCE_ENDS = tuple(end.encode() for end in ".!?\"'”»。")


def _compute_signals(text: bytes) -> list[float]:
    """Compute the signals for one text, taking the square root of ratios to stabilise their variance."""
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    num_bytes = max(len(text), 1)
    num_words = max(len(words), 1)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    ratios = (
        np.count_nonzero(word_lengths <= 3) / num_words,
        (max(Counter(words).values(), default=1) - 1) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        (max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:]))))
        / num_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / num_bytes,
        # Good prose may be truncated anywhere, so the last line doesn't need terminal punctuation.
        sum(len(line) for line in lines[:-1] if not line.endswith(_SENTENCE_ENDS))
        / num_bytes,
    )
    char_ratios = (
        _CLASS_MEMBERSHIP
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / num_bytes
    )
    return [
        *np.sqrt(char_ratios),
        1 / math.sqrt(num_words),
        math.log1p(word_lengths.sum() / num_words),
        *map(math.sqrt, ratios),
    ]


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in `SIGNALS`."""
    return np.array(
        list(map(_compute_signals, to_bytes_list(texts))), np.float32
    ).reshape(-1, len(SIGNALS))
