"""Pre-tokenize UTF-8 text for byte-level BPE using vectorized operations on character classes.

A pre-token is an English contraction suffix; a run of letters, digits or symbols with an optional leading space; or
a run of whitespace. When text follows a whitespace run, the run's last character starts the next pre-token.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from hazeline.llm.arrays import concat_ranges

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _WHITE = range(5)
_SPACE, _APOSTROPHE = b" '"

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _classify_code_point(code_point: int) -> int:
    """Classify a character by probing the ``tokenizers`` library, so that both use the same Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1:
            return char_class
    return _WHITE


class PreTokenizer:
    """Find pre-token boundaries, caching the class of each character encountered."""

    def __init__(self):
        self._ascii_classes = bytes(map(_classify_code_point, range(128))) + bytes(
            [_UNKNOWN] * 128
        )
        self._wide_classes = np.zeros(0, np.uint8)

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._ascii_classes), np.uint8
        )
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        if len(non_ascii_idx):
            non_ascii_bytes = data[non_ascii_idx]
            code_points = np.frombuffer(
                non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
            )
            if (n_missing := int(code_points.max()) + 1 - len(self._wide_classes)) > 0:
                self._wide_classes = np.pad(self._wide_classes, (0, n_missing))
            for code_point in np.unique(
                code_points[self._wide_classes[code_points] == _UNKNOWN]
            ):
                self._wide_classes[code_point] = _classify_code_point(code_point)
            classes[non_ascii_idx] = self._wide_classes[code_points][
                np.cumsum(non_ascii_bytes >= 0xC0) - 1
            ]
        return classes

    def starts(
        self, data: np.ndarray, offsets: np.ndarray, protected_spans: np.ndarray
    ) -> np.ndarray:
        """Return the byte offset of each pre-token. The ``(start, stop)`` ranges in ``protected_spans`` are never split."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[protected_spans.ravel()] = True
        classes = self._classes(data)
        is_start = is_boundary.copy()
        is_whitespace = classes == _WHITE
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != _SPACE)
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace & (data[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(is_last_whitespace & (data[:-1] >= 0x80))
        is_start[
            np.where(
                data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
            )
        ] = True

        apostrophes = np.flatnonzero((data == _APOSTROPHE) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[data[matches + step] == letter]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        is_start[
            concat_ranges(
                protected_spans[:, 0] + 1,
                protected_spans[:, 1] - protected_spans[:, 0] - 1,
            )
        ] = False
        return np.flatnonzero(is_start[:-1])
