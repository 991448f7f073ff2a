r"""Pre-tokenize texts into the words within which byte-level BPE applies its merges.

The word boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed for a whole batch at once, by comparing the classes of adjacent characters.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from stallbook.llm.flat import mark_run_starts

LETTER, NUMBER, OTHER, SPACE = range(4)

# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point with `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return SPACE


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique, inverse = np.unique(code_points, return_inverse=True)
    unique_classes = np.array(
        [_classify_code_point(code_point) for code_point in unique.tolist()], np.uint8
    )
    classes[non_ascii_idx] = unique_classes[inverse][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return classes


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking each word's start and the last word's end.

    `text_offsets` lists where texts start and end; matching never crosses a text boundary.
    """
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    classes = _classify_bytes(data)
    boundaries = np.append(mark_run_starts(classes), True) | is_text_boundary

    # Split off the last whitespace character before a word; a plain space attaches to the word.
    is_space = classes == SPACE
    last_space_idx = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    boundaries[last_space_idx + 1] = data[last_space_idx] != ord(" ")
    while (is_continuation_byte := data[last_space_idx] & 0xC0 == 0x80).any():
        last_space_idx -= is_continuation_byte
    boundaries[last_space_idx] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries
