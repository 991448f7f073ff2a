"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

Merging is vectorized over the distinct words in a batch: their symbols are stored in one flat
array, and each iteration merges the lowest-ranked pair of every word. Ranks are looked up by
binary search over the sorted keys of all mergeable pairs. Neither encoding nor decoding shuffles.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from stallbook.llm.corpus import sanitize_text
from stallbook.llm.flat import (
    RaggedArray,
    mark_run_starts,
    concat_ranges,
    iter_text_chunks,
)
from stallbook.llm.pretokenize import find_word_boundaries
from stallbook.llm.runtime import prepare

DEFAULT_FILE = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.int32).max

# Little-endian uint32, so a trainer can memory-map the ids without conversion.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes that represent themselves in a vocabulary file; the rest map to code points from U+0100 up.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def _bytes_to_unicode() -> list[str]:
    fallback_codes = count(0x100)
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(fallback_codes))
        for byte in range(256)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options)) for token in spec["added_tokens"]
        )
    )


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class Tokenizer:
    """An array-backed byte-level BPE tokenizer, using about 30 bytes per vocabulary entry."""

    token_bytes: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> Tokenizer:
        """Load a `tokenizers` JSON file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

        Raises `ValueError` for unsupported tokenizers, which would produce incorrect ids.
        """
        path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        vocab = spec["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32
        )
        left, right, merged = merges.reshape(-1, 3).T
        ranks = np.arange(len(merged), dtype=np.int32)
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        rank_by_token[merged] = ranks
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(
                f"{path} has merges that rank before those that make their parts"
            )

        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {token_id: text for text, token_id in special_ids.items()}
        id_to_bytes |= {
            n: bytes(map(char_to_byte.get, text))
            for text, n in vocab.items()
            if n not in id_to_bytes
        }
        keys = _pack_pair_keys(left, right)
        order = np.argsort(keys)
        return cls(
            # All unknown ids map to an extra empty entry at the end.
            token_bytes=pa.array(
                [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
            ),
            byte_ids=np.array([vocab[char] for char in char_to_byte], np.int32),
            # A sentinel larger than any key keeps binary search results in bounds.
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks[order], np.int32(NO_MERGE)),
            merged_ids=merged.copy(),
            special_ids=special_ids,
        )

    def encode_batch(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as a list of token ids."""
        data, byte_offsets = text_bytes = RaggedArray.of_strings(texts)
        starts, ends, special_ids = self._special_tokens(text_bytes)
        is_boundary = find_word_boundaries(
            data, np.concatenate([byte_offsets, starts, ends])
        )
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        word_offsets = np.flatnonzero(is_boundary)

        words = RaggedArray(data, word_offsets).to_binary().dictionary_encode()
        merged = self._merge(RaggedArray.of_strings(words.dictionary))
        specials = RaggedArray(special_ids.astype(np.int32), np.arange(len(starts) + 1))
        indices = words.indices.to_numpy().copy()
        indices[np.searchsorted(word_offsets, starts)] = (
            len(words.dictionary) + specials.owners()
        )
        word_tokens = pa.concat_arrays([merged.to_lists(), specials.to_lists()]).take(
            indices
        )
        text_offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(word_offsets, byte_offsets)
        ]
        return RaggedArray(word_tokens.values.to_numpy(), text_offsets)

    def decode_batch(self, ids: RaggedArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self.token_bytes) - 1
        safe_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        pieces = RaggedArray.of_strings(
            self.token_bytes.take(safe_ids.astype(np.int32, copy=False))
        )
        texts = RaggedArray(pieces.values, pieces.offsets[ids.offsets]).lists()
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _special_tokens(self, texts: RaggedArray) -> np.ndarray:
        """Return the start offsets, end offsets and ids of the special tokens in the texts."""
        data = texts.values.tobytes()
        present = sorted(
            (text for text in self.special_ids if text in data), key=len, reverse=True
        )
        pattern = re.compile(b"|".join(map(re.escape, present)))
        matches = [
            (*match.span(), self.special_ids[match[0]])
            for start, end in pairwise(texts.offsets.tolist() if present else ())
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of each symbol at `positions` with the next symbol in its word."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pairs = pa.array(
            _pack_pair_keys(symbols[positions], symbols[next_positions])
        ).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        slots = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[slots] == keys, self.pair_ranks[slots], NO_MERGE
        )
        in_same_word = (word_ids[positions] == word_ids[next_positions]) & (
            positions != next_positions
        )
        return np.where(in_same_word, ranks[pairs.indices.to_numpy()], NO_MERGE)

    def _merge(self, words: RaggedArray) -> RaggedArray:
        """Merge each word's bytes into tokens, dropping finished words from the working arrays."""
        block_size = int(RaggedArray.of_strings(self.token_bytes).sizes.max()) + 1
        tokens = self.byte_ids[words.values]
        symbols = tokens.copy()
        word_ids = words.owners()
        source_idx = np.arange(len(tokens))
        ranks = self._ranks(symbols, word_ids, source_idx)
        while len(symbols):
            positions, is_active = _select_next_merges(
                ranks, mark_run_starts(word_ids), block_size
            )
            symbols[positions] = tokens[source_idx[positions]] = self.merged_ids[
                ranks[positions]
            ]
            tokens[source_idx[positions + 1]] = -1
            ranks[positions] = ranks[positions - 1] = -1
            is_active[positions + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            source_idx = source_idx[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(symbols, word_ids, stale)
        return RaggedArray(tokens, words.offsets).where(tokens >= 0)


def _select_next_merges(
    ranks: np.ndarray, is_word_start: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return this iteration's merge positions and a mask of the symbols in unfinished words.

    Every token is shorter than `block_size`, so the lowest-ranked pair within that distance
    merges regardless of more distant pairs. Comparing only adjacent blocks of that size lets a
    million-character word finish in hundreds of iterations instead of one per merge rule.
    """
    is_block_start = is_word_start.copy()
    is_block_start[::block_size] = True
    starts = np.flatnonzero(is_block_start)
    sizes = np.diff(starts, append=len(ranks))
    is_first_block = is_word_start[starts]
    block_min = np.minimum.reduceat(ranks, starts)
    local_min = block_min.copy()
    continuations = np.flatnonzero(~is_first_block)
    local_min[continuations] = np.minimum(
        local_min[continuations], block_min[continuations - 1]
    )
    local_min[continuations - 1] = np.minimum(
        local_min[continuations - 1], block_min[continuations]
    )
    positions = np.flatnonzero(
        (ranks == np.repeat(local_min, sizes)) & (ranks != NO_MERGE)
    )

    # Pairs overlap in a run of identical symbols, so merge every other pair from the run's start.
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(ranks[positions] != ranks[positions - 1], index, -1)
    )
    run_offset = index - run_start
    positions = positions[
        (run_start >= 0)
        & (positions - positions[run_start] == run_offset)
        & (run_offset % 2 == 0)
    ]

    unfinished = (
        np.minimum.reduceat(block_min, np.flatnonzero(is_first_block)) != NO_MERGE
    )
    return positions, np.repeat(unfinished[np.cumsum(is_first_block) - 1], sizes)


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    output: str = "ids",
    *,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize `text_col` into `output`: an id array, or packed `TOKEN_ID_DTYPE` if `as_bytes`.

    No tokens are inserted, and there is no truncation or padding. Special tokens that appear in
    the text map to their ids. Null or empty text yields no ids. Rows are encoded independently,
    so duplicates are preserved.
    """
    prepare(docs.sparkSession)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def format_ids(ids: RaggedArray) -> pa.Array:
        if as_bytes:
            return RaggedArray(
                ids.values.astype(TOKEN_ID_DTYPE), ids.offsets
            ).to_binary()
        return ids.to_lists()

    @arrow_udf("binary" if as_bytes else "array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoded = [
            format_ids(tokenizer_bc.value.encode_batch(chunk))
            for chunk in iter_text_chunks(texts)
        ]
        return pa.concat_arrays(encoded)

    # Mark the UDF nondeterministic, or Spark re-evaluates it for each Python UDF that reads the ids.
    return docs.withColumn(
        output, token_ids.asNondeterministic()(sanitize_text(text_col))
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode `ids_col` (array or packed binary) into `output`, keeping special tokens.

    Null and unknown ids are skipped, and a null list yields an empty string. Invalid UTF-8, such
    as at the end of a truncated sequence, is replaced with U+FFFD.
    """
    prepare(df.sparkSession)
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    as_bytes = df.schema[ids_col].dataType == BinaryType()

    @arrow_udf("string")
    def decoded_text(id_lists: pa.Array) -> pa.Array:
        if not as_bytes:
            return tokenizer_bc.value.decode_batch(RaggedArray.of_lists(id_lists))
        data, offsets = RaggedArray.of_strings(id_lists.fill_null(b""))
        return tokenizer_bc.value.decode_batch(
            RaggedArray(data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize)
        )

    return df.withColumn(output, decoded_text(ids_col))
