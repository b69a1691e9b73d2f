"""Hashed term features: lowercased words without punctuation, their prefix stems, and repetition indicators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.arrays import lengths_to_offsets, per_row, concat_ranges, text_bytes
from hazeline.llm.words import Words, hash_spans

# Width of a term hash. The next two bits distinguish a term from its repetition features.
_TERM_BITS = 28

# Prefix lengths used as stems, so that inflections and compounds share features.
_STEM_LENGTHS = (4, 6)

# A term gets one extra feature for each of these thresholds that its frequency in a text reaches.
_REPEAT_THRESHOLDS = (2, 4)


def _hash_strings(strings: pa.Array, salt: int) -> np.ndarray:
    data, offsets = text_bytes(strings)
    return (
        hash_spans(data, offsets[:-1], np.diff(offsets)) >> np.uint64(64 - _TERM_BITS)
    ).astype(np.int32) ^ salt


def _extract_word_terms(vocabulary: pa.Array) -> Words:
    """Return the hashed terms of each distinct whitespace-delimited word, splitting it further on punctuation."""
    lowercased = pc.utf8_lower(vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    words, tokens = Words.numbered(
        pc.replace_with_mask(lowercased, has_non_alnum, cleaned)
    )
    hashes = [
        _hash_strings(tokens, 0),
        *(
            _hash_strings(pc.utf8_slice_codeunits(tokens, 0, n), n)
            for n in _STEM_LENGTHS
        ),
    ]
    length_mask = (pc.utf8_length(tokens).to_numpy()[:, None] >= (0, *_STEM_LENGTHS))[
        words.values
    ]
    return Words(
        np.column_stack(hashes)[words.values][length_mask],
        lengths_to_offsets(per_row(length_mask.sum(1), words.bounds)),
    )


def extract_hashed_terms(texts: pa.Array) -> Words:
    """Return the distinct hashed terms of each text."""
    words, vocabulary = Words.numbered(texts)
    word_terms = _extract_word_terms(vocabulary)
    lengths = np.diff(word_terms.bounds)[words.values]
    term_hashes = word_terms.values[
        concat_ranges(word_terms.bounds[words.values], lengths)
    ]
    terms, counts = Words(
        term_hashes, lengths_to_offsets(per_row(lengths, words.bounds))
    ).tally()
    n_features = 1 + sum(counts >= threshold for threshold in _REPEAT_THRESHOLDS)
    features = (
        np.repeat(terms.values, n_features)
        | concat_ranges(0, n_features).astype(np.int32) << _TERM_BITS
    )
    return Words(features, lengths_to_offsets(per_row(n_features, terms.bounds)))


def positions_in(terms: Words, vocabulary: np.ndarray) -> Words:
    """Map each text's terms to their indices in ``vocabulary``, dropping out-of-vocabulary terms."""
    indices = (
        pc.index_in(terms.values, pa.array(vocabulary, pa.int32()))
        .fill_null(-1)
        .to_numpy()
    )
    return Words(
        indices[indices >= 0], lengths_to_offsets(per_row(indices >= 0, terms.bounds))
    )
