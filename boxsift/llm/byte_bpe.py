"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

The tokenizers library operates on characters, so each byte is mapped to a printable character. Encoding
uses a vocabulary of byte strings translated to that alphabet, and decoding applies the inverse mapping.
"""

import base64
import codecs
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from boxsift.llm.batches import BATCH_BYTES, annotate, broadcast_model, whole_text
from boxsift.llm.ragged import Ragged, running_total
from boxsift.llm.vocabularies import WordwiseEncoder

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REPLACEMENT = "\ufffd".encode()

ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>, packed_ids binary"
DECODED_SCHEMA = "decoded_bytes binary, decoded_text string, unfinished binary"


def byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    )


def tokenizer_from_ranks(path: str | Path, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """Build a tokenizer from a file with one Base64-encoded token and its rank per line. The rank is the token id.

    The file has no merge list: adjacent tokens can merge if the result is in the vocabulary, lowest rank first.
    """
    alphabet = byte_alphabet()
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(alphabet): int(rank)
        for token, rank in lines
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes of each token, indexed by id. Ids missing from the vocabulary map to U+FFFD."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    id_to_bytes = {
        idx: token.translate(char_to_byte).encode("latin-1")
        for token, idx in vocabulary.items()
    }
    id_to_bytes |= {
        idx: token.content.encode()
        for idx, token in tokenizer.get_added_tokens_decoder().items()
    }
    return [id_to_bytes.get(idx, REPLACEMENT) for idx in range(max(id_to_bytes) + 1)]


class Codec:
    """Batch encoder and decoder that produces the columns of `ENCODED_SCHEMA` and `DECODED_SCHEMA`."""

    def __init__(self, tokenizer: Tokenizer):
        self._encoder = WordwiseEncoder(tokenizer)
        self._tokens = pa.array(
            [*token_bytes(tokenizer), REPLACEMENT], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Encode a batch of texts. Tokenization is lossless, so offsets can be derived from token byte lengths."""
        ids = self._encoder.encode(texts)
        text_bytes = Ragged.from_bytes(texts)
        char_offsets = running_total(text_bytes.values & 0xC0 != 0x80)
        byte_offsets = running_total(
            Ragged.from_bytes(self._tokens).lengths[ids.values]
        )
        text_starts = ids.spread(char_offsets[text_bytes.offsets[:-1]])
        starts = char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts
        ends = char_offsets[byte_offsets[1:]] - text_starts
        columns = (
            ids.with_values(values.astype(np.int32)).to_lists()
            for values in (ids.values, starts, ends)
        )
        return [*columns, ids.to_bytes()]

    def decode(self, id_lists: pa.ListArray) -> list[list]:
        """Decode a batch of id lists. Bytes are concatenated first so characters split across tokens stay intact."""
        ids = Ragged.from_lists(id_lists)
        unknown_id = len(self._tokens) - 1
        indices = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        tokens = Ragged.from_bytes(self._tokens.take(indices))
        joined = (
            Ragged(tokens.values, tokens.offsets[ids.offsets]).to_bytes().to_pylist()
        )
        decoded = [codecs.utf_8_decode(data, "replace", False) for data in joined]
        return [
            joined,
            [text for text, _ in decoded],
            [data[n_read:] for data, (_, n_read) in zip(joined, decoded)],
        ]

    def round_trip(self, texts: pa.Array) -> list:
        """Encode a batch of texts, decode the resulting ids, and return both sets of columns."""
        ids, *other_columns = self.encode(texts)
        return [ids, *other_columns, *self.decode(ids)]


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each text, adding the token `ids` and their character offsets `starts` and `ends`.

    Offsets are in code points, and ends are exclusive. If a character is split across tokens, each of them
    spans the whole character. `packed_ids` holds the ids as little-endian 32-bit integers, the format used
    for training. Null or empty text produces no tokens. Does not trigger a shuffle.
    """
    return _apply_codec(docs, tokenizer, Codec.encode, ENCODED_SCHEMA, whole_text())


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's `ids`, adding the raw `decoded_bytes`, also split into `decoded_text` and `unfinished`.

    `unfinished` holds any incomplete trailing UTF-8 sequence, to be prepended to the bytes of the next ids.
    Other invalid bytes decode to U+FFFD, as do null and unknown ids. A null list is treated as empty.
    """
    return _apply_codec(df, tokenizer, Codec.decode, DECODED_SCHEMA, col("ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply `encode` followed by `decode`, using one Python worker per task instead of two."""
    return _apply_codec(
        docs,
        tokenizer,
        Codec.round_trip,
        f"{ENCODED_SCHEMA}, {DECODED_SCHEMA}",
        whole_text(),
    )


def _apply_codec(
    df: DataFrame,
    tokenizer: Tokenizer,
    method: Callable,
    schema: str,
    input_col: Column,
) -> DataFrame:
    codec = broadcast_model(df.sparkSession, Codec(tokenizer))

    def process_batch(values: pa.Array) -> list:
        return method(codec.value, values)

    # Use larger slices so the encoder sees a higher proportion of repeated words.
    return annotate(df, process_batch, schema, input_col, slice_bytes=2 * BATCH_BYTES)
