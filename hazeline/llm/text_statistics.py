"""Exact full-text statistics used by the quality rules and the quality classifier."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hazeline.llm.arrays import (
    lengths_to_offsets,
    dictionary_encode,
    per_row,
    concat_ranges,
    text_bytes,
)
from hazeline.llm.frames import map_texts
from hazeline.llm.words import Words

REPEAT_WIDTH = 5

# Maps each character statistic to the ASCII characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_upper": ascii_uppercase,
    "n_lower": ascii_lowercase,
    "n_digits": digits,
    "n_stops": ".,;:?",
    "n_exclamations": "!",
}

STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
    "n_short_words",
    "longest_word",
    *_CHARACTER_CLASSES,
)


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(texts)
    lookup_table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        lookup_table[list(characters.encode())] = class_id
    class_ids = np.frombuffer(
        data.tobytes().translate(lookup_table.tobytes()), np.uint8
    )
    return {
        name: per_row(class_ids == class_id, offsets, dtype=np.int32)
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
    )
    n_lines = per_row(has_word, lengths_to_offsets(lines.value_lengths().to_numpy()))
    distinct = Words(
        dictionary_encode(lines.flatten())[0][has_word], lengths_to_offsets(n_lines)
    ).distinct()
    return {"n_lines": n_lines, "n_dup_lines": n_lines - np.diff(distinct.bounds)}


def _repeated_word_counts(words: Words) -> np.ndarray:
    """Count the words in each text covered by n-grams that occur more than once in that text."""
    ngrams = words.numbered_windows(REPEAT_WIDTH)
    candidates = np.flatnonzero(np.bincount(ngrams.values)[ngrams.values] > 1)
    repeated = candidates[
        Words(
            ngrams.values[candidates], np.searchsorted(candidates, ngrams.bounds)
        ).occurrences()
        > 1
    ]
    starts = concat_ranges(words.bounds[:-1], np.diff(ngrams.bounds))[repeated]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WIDTH):
        is_covered[starts + offset] = True
    return per_row(is_covered, words.bounds)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the statistics in :data:`STATISTIC_NAMES` for each text; see :func:`text_statistics`."""
    words, vocabulary = Words.numbered(texts)
    lengths = pc.utf8_length(vocabulary).to_numpy()[words.values]
    repeats_previous = np.zeros(len(lengths) + 1, bool)
    repeats_previous[1:-1] = words.values[1:] == words.values[:-1]
    repeats_previous[words.bounds] = False
    distinct, frequencies = words.tally()
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": per_row(lengths, words.bounds),
        "n_repeat_words": _repeated_word_counts(words),
        "n_distinct_words": np.diff(distinct.bounds),
        "n_top_word": per_row(frequencies, distinct.bounds, np.maximum),
        "n_stutters": per_row(repeats_previous[:-1], words.bounds),
        "n_short_words": per_row(lengths <= 3, words.bounds),
        "longest_word": per_row(lengths, words.bounds, np.maximum),
        **_line_counts(texts),
        **_character_counts(texts),
    }
    return {name: counts[name].astype(np.int64) for name in STATISTIC_NAMES}


def text_statistics(text: str | Column = "text") -> Column:
    """Return a struct column of the full-text statistics in :data:`STATISTIC_NAMES`, all 0 for null or blank text.

    Words are delimited by ASCII whitespace, and lengths are in code points. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by 5-grams
    that occur more than once, and ``n_stutters`` counts words identical to the previous word.
    """

    def compute_statistics_struct(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            compute_text_statistics(texts).values(), STATISTIC_NAMES
        )

    return map_texts(
        text,
        compute_statistics_struct,
        ", ".join(f"{name} long" for name in STATISTIC_NAMES),
    )
