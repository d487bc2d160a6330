"""Tokenizer file lookup and batch encoding with a per-word cache."""

import os
import re
import string
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from boxsift.llm.ragged import Ragged, running_total

TOKEN_TYPE = "<u4"
REMEMBERED_BYTES = 56 * 2**20
WORDS_PER_CALL = 512

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
PUNCTUATION = ".,;:!?"
# ASCII, Latin-1 and Latin Extended-A letters that remain alphabetic when lowercased.
LATIN_LETTERS = string.ascii_letters + "".join(
    char for char in map(chr, range(0xC0, 0x180)) if char.lower().isalpha()
)
PLAIN_WORD = f"^ ?[{LATIN_LETTERS}]+$"
PROBE = "It's 12 o'clock.\nTwo  words,\xa0 and (more)!\n\n Done "


def tokenizer_file(name: str, folder: str | Path | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def build_translation_table(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Build a `str.translate` table that reproduces normalization and pre-tokenization of a `PLAIN_WORD`.

    Returns None if the tokenizer would split such a word or does not map its characters independently.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        re.match(PLAIN_WORD, f"{token.content}a") for token in added_tokens
    ):
        return None
    table = {ord(char): "".join(pre_tokenize(char)) for char in f" {LATIN_LETTERS}"}
    probes = [
        f"{prefix}{letter}a{letter}A"
        for prefix in ("", " ")
        for letter in LATIN_LETTERS
    ] + [LATIN_LETTERS]
    return (
        table
        if all(pre_tokenize(word) == [word.translate(table)] for word in probes)
        else None
    )


class WordwiseEncoder:
    """Batch encoder for tokenizers that never merge a word with trailing whitespace or punctuation.

    Texts are split at those boundaries. Most words are cache hits, so the tokenizer processes less than a tenth
    of the input, and the ids are the same as for whole texts. Uncached words with only Latin letters go directly
    to the tokenizer's model, because normalization and pre-tokenization cost more than merging.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._spelling = build_translation_table(tokenizer)
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()
        # Lookup table of possible whitespace characters, indexed by the last two UTF-8 bytes.
        self._may_end_space = np.zeros((256, 256), bool)
        for *second_last, last in (char.encode()[-2:] for char in WHITE_SPACE):
            self._may_end_space[second_last or slice(None), last] = True
        probe = PROBE + "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if (
            self.encode(pa.array([probe])).values.tolist()
            != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError("this tokenizer does not encode each word on its own")

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        data = Ragged.from_bytes(texts)
        boundaries = self._word_bounds(data)
        words = Ragged(data.values, boundaries).to_bytes().dictionary_encode()
        ids_by_word = Ragged.from_bytes(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_TYPE
        )
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(boundaries, data.offsets)],
        )

    def _word_bounds(self, data: Ragged) -> np.ndarray:
        positions = np.flatnonzero(_is_in(data.values, " \n" + PUNCTUATION))
        second_last, last = (
            data.values.take(positions - distance, mode="clip") for distance in (2, 1)
        )
        is_boundary = np.zeros(len(data.values) + 1, bool)
        is_boundary[positions] = np.where(
            _is_in(data.values[positions], PUNCTUATION),
            _is_in(last, string.ascii_letters),
            ~self._may_end_space[second_last, last],
        )
        is_boundary[data.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return packed token ids for distinct words. The cache uses Arrow, at a quarter of the memory of a dict."""
        if self._known.get_total_buffer_size() > REMEMBERED_BYTES:
            self._known = self._known.schema.empty_table()
        positions = pc.index_in(self._known["word"], words)
        hit_indices = positions.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        miss_indices = np.flatnonzero(is_miss)
        new_words = words.take(miss_indices)
        new_ids = self._tokenize(new_words.view(pa.large_string()))
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        self._known = pa.concat_tables(
            [self._known, pa.table({"word": new_words, "ids": new_ids})]
        )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(words, PLAIN_WORD)) & (
            self._spelling is not None
        )
        parts = [
            self._merged(words.filter(is_plain).to_pylist()),
            *self._encoded(words.filter(~is_plain).to_pylist()),
        ]
        positions = np.append(np.flatnonzero(is_plain), np.flatnonzero(~is_plain))
        return pa.concat_arrays([part.to_bytes() for part in parts]).take(
            np.argsort(positions)
        )

    def _merged(self, words: Sequence[str]) -> Ragged:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            ids += [token.id for token in tokenize(word.translate(self._spelling))]
            offsets.append(len(ids))
        return Ragged(np.array(ids, TOKEN_TYPE), np.array(offsets))

    def _encoded(self, words: Sequence[str]) -> Iterator[Ragged]:
        for batch in batched(words, WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            yield Ragged(np.array(encoding.ids, TOKEN_TYPE), running_total(counts))


def _is_in(data: np.ndarray, chars: str) -> np.ndarray:
    table = bytes(chr(byte) in chars for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)
