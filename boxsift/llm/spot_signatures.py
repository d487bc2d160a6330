"""Document fingerprints based on spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).

Articles and auxiliary verbs are common in prose and rare in boilerplate such as menus and ads. A spot signature
is one such anchor word plus the chain of content words that follows it, and a fingerprint is the multiset of a
text's signatures. The same content in two different page templates therefore gets nearly the same fingerprint.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from boxsift.llm import linking
from boxsift.llm.batches import annotate, whole_text
from boxsift.llm.ragged import Ragged, splitmix64
from boxsift.llm.skew import skew_join
from boxsift.llm.words import (
    multiset_to_set,
    chain_hashes,
    fill_empty_with_text_hash,
    word_hashes,
)
from boxsift.operators.joins import broadcast_if_small
from boxsift.workspace import materialize

# Articles and forms of "to be" and "to have", in English, German, French and Spanish.
ANCHORS = """
    a an the is are was were be been has have had
    der die das den dem ein eine ist sind war hat
    le la les un une est sont était ont
    el los las una es son era ha
"""
# Other function words in the same languages, skipped when building a chain.
STOPWORDS = """
    and as at by for from in it not of on or that this to with
    als auf für im mit nicht sich und von zu
    au avec dans de des du en et par pour que qui sur
    con del no para por se su y
"""
SIGNATURE_TYPE = "<u8"
SIGNATURE_BYTES = 8


@dataclass(frozen=True)
class SpotSignatures:
    """Extracts a chain of `chain_length` content words, `spot_distance` apart, after each anchor.

    Lists, tables and text in other languages have no anchors and would be missing from the fingerprint. As a
    fallback, every word starts a chain in spans of over `longest_gap` words, or entire texts, without an anchor.
    """

    anchors: str = ANCHORS
    fillers: str = STOPWORDS
    chain_length: int = 2
    spot_distance: int = 1
    longest_gap: int = 64

    def fingerprint(
        self, docs: DataFrame, text_columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Add a `fingerprint` column with each text's signatures as ascending little-endian 64-bit hashes.

        To fingerprint other columns, pass `text_columns`, a mapping from output column to input text column.

        Repeated signatures are hashed with their occurrence index. Case, punctuation and spacing are ignored. A
        text without words, such as a null or empty one, gets a single signature: the hash of its exact content.
        Does not shuffle.
        """
        text_columns = text_columns or {"fingerprint": "text"}
        output_schema = ", ".join(f"{name} binary" for name in text_columns)
        return annotate(
            docs,
            self._fingerprints,
            output_schema,
            *map(whole_text, text_columns.values()),
        )

    def signatures(self, texts: pa.Array) -> Ragged:
        """Return the spot signature hashes of each text, in reading order."""
        strings = texts.to_pylist()
        words = word_hashes(strings)
        function_words = word_hashes([self.anchors, self.fillers])
        is_anchor = _is_in(words.values, function_words[0])
        is_content = ~_is_in(words.values, function_words.values)
        is_spot = is_anchor | self._is_in_gap(words, is_anchor)
        chain_starts = words.with_values(np.cumsum(is_content)).filter(is_spot)
        # Append a sentinel so that chains starting after the last content word still have a valid index.
        content = words.filter(is_content)
        padded = content.with_values(np.append(content.values, np.uint64(0)))
        chains = chain_hashes(
            padded, chain_starts, self.chain_length, self.spot_distance
        )
        return fill_empty_with_text_hash(
            chains.with_values(splitmix64(chains.values + words.values[is_spot])),
            strings,
        )

    def _is_in_gap(self, words: Ragged, is_anchor: np.ndarray) -> np.ndarray:
        anchor_indices = np.flatnonzero(is_anchor)
        span_lengths = np.diff(
            np.sort(np.concatenate([words.offsets, anchor_indices, anchor_indices + 1]))
        )
        has_no_anchor = words.with_values(is_anchor).sums(np.int64) == 0
        return np.repeat(span_lengths > self.longest_gap, span_lengths) | words.spread(
            has_no_anchor
        )

    def _fingerprints(self, *columns: pa.Array) -> list[pa.Array]:
        signature_sets = (
            multiset_to_set(*self.signatures(texts).tally()).sorted()
            for texts in columns
        )
        return [
            sets.with_values(sets.values.astype(SIGNATURE_TYPE)).to_bytes()
            for sets in signature_sets
        ]


def n_signatures(fingerprint_col: str) -> Column:
    """Return the number of signatures in a fingerprint."""
    return (octet_length(fingerprint_col) / SIGNATURE_BYTES).cast("long")


def length_partition(size: Column, threshold: float) -> Column:
    """Map a set size to a partition index that differs by at most 1 for sets with similarity >= `threshold`."""
    return floor(log(size) / (linking.FLOAT_TOLERANCE - math.log(threshold)))


def with_similarity(
    pairs: DataFrame,
    fingerprint: str,
    others: Mapping[str, str],
    threshold: float = 0.0,
) -> DataFrame:
    """Add similarity columns. `others` maps each output column to the column to compare with `fingerprint`.

    The score is the Jaccard similarity of the two multisets, from 0 to 1. It is null if either fingerprint is null
    or the score is below `threshold`. Pairs that can be ruled out by length alone are not compared.
    """

    def compare_batch(base_column: pa.Array, *other_columns: pa.Array) -> list[list]:
        base_sets = Ragged.from_bytes(base_column, SIGNATURE_TYPE)
        return [
            [
                _pruned_jaccard(base_sets[row], other_sets[row], threshold)
                for row in range(len(base_sets))
            ]
            for other_sets in (
                Ragged.from_bytes(column, SIGNATURE_TYPE) for column in other_columns
            )
        ]

    output_schema = ", ".join(f"{name} double" for name in others)
    return annotate(
        pairs, compare_batch, output_schema, *map(col, [fingerprint, *others.values()])
    )


def fingerprint_classes(
    docs: DataFrame, extractor: SpotSignatures, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose fingerprint similarity is at least `threshold`, with no false negatives.

    The output and the handling of null and duplicate ids match `NearDuplicates.classes`. Similar fingerprints
    have similar lengths and share one of their rarest signatures, so a document is indexed only under those
    signatures (prefix filtering), and only in its own length partition and the next (length filtering).
    """
    fingerprinted = extractor.fingerprint(linking.select_texts_with_id(docs))
    unpacked = annotate(
        fingerprinted.drop("text"),
        _unpack,
        "elements array<bigint>",
        col("fingerprint"),
    )
    sets = materialize(
        unpacked.select(
            "doc_id", "elements", unhex(sha2("fingerprint", 224)).alias("digest")
        )
    )
    unique_sets, duplicate_edges = linking.split_exact_duplicates(sets)
    partition = length_partition(col("size"), threshold)
    buckets = explode(
        array(xxhash64(partition, "element"), xxhash64(partition + 1, "element"))
    )
    candidates = linking.find_candidate_groups(
        _prefix_filter(unique_sets, threshold).select("doc_id", buckets.alias("bucket"))
    )
    edges = linking.find_verified_edges(
        sets.join(broadcast_if_small(candidates), "doc_id"), threshold
    )
    return linking.classes(sets, edges.union(duplicate_edges))


def _pruned_jaccard(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> float | None:
    shorter, longer = sorted((left, right), key=len)
    if not len(shorter) or len(shorter) / len(longer) < threshold:
        return None
    overlap = np.count_nonzero(
        longer.take(longer.searchsorted(shorter), mode="clip") == shorter
    )
    similarity = overlap / (len(shorter) + len(longer) - overlap)
    return similarity if similarity >= threshold else None


def _is_in(hashes: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(hashes), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _unpack(fingerprints: pa.Array) -> list[pa.Array]:
    return [Ragged.from_bytes(fingerprints, SIGNATURE_TYPE).to_lists()]


def _prefix_filter(sets: DataFrame, threshold: float) -> DataFrame:
    """Return materialized (`doc_id`, `size`, `element`) rows for the elements each set must be indexed under.

    With elements sorted rarest first, a set that shares a `threshold` fraction of them with another set has a shared
    element among its first size - ceil(threshold * size) + 1. Elements that occur only once count toward this
    prefix but are dropped because they cannot match.
    """
    sized = sets.select(
        "doc_id",
        F.hash("digest").alias("version"),
        F.size("elements").alias("size"),
        "elements",
    )
    exploded = sized.withColumn("element", explode("elements")).drop("elements")
    frequencies = materialize(exploded.groupBy("element").count().filter("count > 1"))
    shared = skew_join(exploded, frequencies, ["element"], "count").groupBy(
        "doc_id", "version", "size"
    )
    by_frequency = shared.agg(
        sort_array(collect_set(struct("count", "element")))["element"].alias("shared")
    )
    prefix_length = (
        F.size("shared") - ceil(threshold * col("size") - linking.FLOAT_TOLERANCE) + 1
    )
    prefix = F.slice("shared", 1, greatest(prefix_length, lit(0)).cast("int"))
    return materialize(
        by_frequency.select("doc_id", "size", explode(prefix).alias("element"))
    )
