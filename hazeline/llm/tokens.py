"""Token counting and encoding with vectorized byte-pair encoding (BPE).

The distinct pre-tokens in a batch of texts are concatenated into one symbol array. Each iteration merges the
lowest-ranked pair of every pre-token at once. When a pre-token has no merges left, its symbols are its final tokens.
"""

import json
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from hazeline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    dictionary_encode,
    per_row,
    concat_ranges,
    text_bytes,
)
from hazeline.llm.frames import map_texts, sanitize_text
from hazeline.llm.pretokens import PreTokenizer

# Bytes of text per batch. Each distinct pre-token is merged once per batch, so larger batches repeat less work.
ENCODE_BYTES = 4 << 20

_NO_MERGE = np.iinfo(np.int32).max
_REMOVED_TOKEN = -1

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _bytes_to_unicode() -> list[str]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += (
        token[flag]
        for token in spec["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )


class BytePairEncoder:
    """Byte-level BPE encoder that loads a ``tokenizers`` JSON file into arrays serialized with the job.

    Token ids match that library with ``add_special_tokens=False``: a special token inside a text encodes to one id.
    Raises ``ValueError`` for any other tokenizer type.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        boundary_pairs = {left[-1] + right[0] for left, right in merges}
        self._can_join = np.array(
            [
                [left + right in boundary_pairs for right in byte_chars]
                for left in byte_chars
            ]
        )
        self._specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._splitter = PreTokenizer()

    def _ranks(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the merge rank of the symbol pair starting at each index."""
        ranks = self._pairs.get_indexer(
            symbols[indices].astype(np.int64) << 32 | symbols[indices + 1]
        )
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the token id starting at each byte, or ``_REMOVED_TOKEN`` if there is none."""
        # Splitting between bytes that no merge can join leaves the result unchanged and prevents very long words
        # from taking thousands of iterations.
        is_last = np.ones(len(data), bool)
        is_last[:-1] = ~self._can_join[data[:-1], data[1:]]
        is_last[offsets[1:] - 1] = True
        symbols = self._byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        ranks = np.full(len(data), _NO_MERGE, np.int32)
        tokens = np.full(len(data), _REMOVED_TOKEN, np.int32)
        stale_idx = np.flatnonzero(~is_last)
        while len(symbols):
            ranks[stale_idx] = self._ranks(symbols, stale_idx)
            segment_offsets = np.append(0, np.flatnonzero(is_last) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, segment_offsets[:-1]),
                np.diff(segment_offsets),
            )
            is_active = min_ranks != _NO_MERGE
            finished_idx = np.flatnonzero(~is_active)
            tokens[positions[finished_idx]] = symbols[finished_idx]

            pair_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaaa", so merge every other pair, starting from the left.
            run_start = np.maximum.accumulate(
                np.where(np.diff(pair_idx, prepend=-2) == 1, 0, pair_idx)
            )
            pair_idx = pair_idx[(pair_idx - run_start) & 1 == 0]
            symbols[pair_idx] = self._merged_ids[ranks[pair_idx]]
            is_last[pair_idx], ranks[pair_idx], is_active[pair_idx + 1] = (
                is_last[pair_idx + 1],
                _REMOVED_TOKEN,
                False,
            )

            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            is_last = is_last[active_idx]
            positions = positions[active_idx]
            merged_idx = np.flatnonzero(ranks == _REMOVED_TOKEN)
            ranks[merged_idx] = _NO_MERGE
            stale_idx = np.concatenate([merged_idx - 1, merged_idx])
            stale_idx = stale_idx[~is_last[stale_idx]]
        return tokens

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw, spans = data.tobytes(), []
        if present := sorted(
            (special for special in self._specials if special in raw),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, present)))
            spans = [
                match.span()
                for text_span in zip(offsets, offsets[1:])
                for match in pattern.finditer(raw, *text_span)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _pretokens(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return pre-token dictionary codes with per-text offsets, then token ids with per-code offsets."""
        data, offsets = text_bytes(texts)
        spans = self._special_spans(data, offsets)
        starts = self._splitter.starts(data, offsets, spans)
        codes, dictionary = dictionary_encode(
            to_binary_array(data, np.append(starts, len(data)))
        )
        pretoken_bytes, pretoken_offsets = text_bytes(dictionary)
        tokens = self._merge(pretoken_bytes, pretoken_offsets)
        for code in np.unique(codes[np.searchsorted(starts, spans[:, 0])]):
            tokens[pretoken_offsets[code] : pretoken_offsets[code + 1]] = _REMOVED_TOKEN
            tokens[pretoken_offsets[code]] = self._specials[dictionary[code].as_py()]
        is_token = tokens != _REMOVED_TOKEN
        return (
            codes,
            np.searchsorted(starts, offsets),
            tokens[is_token],
            lengths_to_offsets(per_row(is_token, pretoken_offsets)),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        codes, offsets, _, id_offsets = self._pretokens(texts)
        return per_row(np.diff(id_offsets)[codes], offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-text offsets."""
        codes, offsets, ids, id_offsets = self._pretokens(texts)
        lengths = np.diff(id_offsets)[codes]
        return ids[concat_ranges(id_offsets[codes], lengths)], lengths_to_offsets(
            per_row(lengths, offsets)
        )


def count_tokens(
    docs: DataFrame, encoder: BytePairEncoder, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns computed over each full text, without a shuffle.

    Null and empty texts yield 0, and duplicate rows are counted separately. Existing columns with these two names
    are overwritten and all others are preserved.
    """
    n_tokens = map_texts(
        text_col, lambda texts: pa.array(encoder.count(texts)), "long", ENCODE_BYTES
    )
    return docs.withColumns(
        {
            "n_bytes": octet_length(sanitize_text(text_col)).cast("long"),
            "n_tokens": n_tokens,
        }
    )
