"""Vectorized word splitting and hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

from boxsift.llm.ragged import Ragged, running_total, splitmix64

SEPARATOR = "\0"

Fold = Callable[[str], str]


def letters(char: str) -> str:
    """Lowercase a letter and map any other character to `SEPARATOR`."""
    return char.lower()[0] if char.isalpha() else SEPARATOR


def letters_and_digits(char: str) -> str:
    """Lowercase an alphanumeric character and map any other character to `SEPARATOR`."""
    return char.lower()[0] if char.isalnum() else SEPARATOR


def fold_code_points(texts: Sequence[str], fold: Fold) -> Ragged:
    """Return each text's code points, normalized by `fold` and padded with one `SEPARATOR` on each side."""
    codes = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
    )
    table = np.bincount(codes).astype(np.uint32)
    unique_codes = np.flatnonzero(table)
    table[unique_codes] = [
        ord(SEPARATOR if chr(code).isspace() else fold(chr(code)))
        for code in unique_codes.tolist()
    ]
    return Ragged(
        table[codes], running_total(np.fromiter(map(len, texts), np.int64) + 2)
    )


def word_hashes(texts: Sequence[str], fold: Fold = letters_and_digits) -> Ragged:
    """Return a 64-bit hash for each word of each text, in reading order."""
    code_points = fold_code_points(texts, fold)
    in_word = code_points.values != ord(SEPARATOR)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    words = Ragged(code_points.values[in_word], running_total(ends - starts))
    return Ragged(words.hashes(), np.searchsorted(starts, code_points.offsets))


def chain_hashes(words: Ragged, starts: Ragged, length: int, step: int = 1) -> Ragged:
    """Hash the chain of `length` words, `step` apart, at each start. Chains are truncated at the end of the text.

    `starts` has one row per text, containing indices into ``words.values``.
    """
    ends = starts.spread(words.offsets[1:])
    hashes = np.zeros(len(ends), np.uint64)
    for i, multiplier in enumerate(splitmix64(np.arange(length)) | np.uint64(1)):
        positions = starts.values + i * step
        hashes += (
            words.values.take(positions, mode="clip") * (positions < ends) * multiplier
        )
    return starts.with_values(splitmix64(hashes))


def fill_empty_with_text_hash(features: Ragged, texts: Sequence[str]) -> Ragged:
    """Fall back to a full-text hash for texts with no features, so that they match only exact duplicates."""
    is_empty = features.lengths == 0
    hashes = [
        xxhash.xxh3_64_intdigest(texts[row].encode())
        for row in np.flatnonzero(is_empty)
    ]
    return features.followed_by(
        Ragged(np.array(hashes, np.uint64), running_total(is_empty))
    )


def multiset_to_set(elements: Ragged, counts: np.ndarray) -> Ragged:
    """Convert multisets to sets of numbered occurrences, so that plain Jaccard similarity equals weighted Jaccard."""
    occurrences = Ragged.ranges(elements.values.view(np.int64), counts)
    return Ragged(splitmix64(occurrences.values), occurrences.offsets[elements.offsets])
