"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

A shingle that occurs n times has weight floor(1 + ln(n)). With raw counts, one phrase repeated throughout two
unrelated pages would dominate their similarity. LSH banding of DartMinHash signatures generates candidates, and
`boxsift.llm.linking` verifies them against the actual shingles, so no match relies on an estimated similarity.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    lit,
    min_by,
    struct,
    substring,
    xxhash64,
)

from boxsift.functions.names import column_named
from boxsift.llm import linking
from boxsift.llm.batches import annotate, whole_text
from boxsift.llm.dart_minhash import MINHASH_BITS, signatures
from boxsift.llm.ragged import Ragged
from boxsift.llm.words import (
    multiset_to_set,
    chain_hashes,
    fill_empty_with_text_hash,
    word_hashes,
)
from boxsift.operators.joins import broadcast_if_small
from boxsift.workspace import materialize


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters documents into connected components of pairs with a similarity of at least `threshold`.

    Words are lowercased runs of letters and digits. A text with fewer than `shingle_words` words forms a single
    shingle. A text with no words, such as a null or empty text, matches only identical texts.

    A pair with similarity s shares no band with probability (1 - s ** band_size) ** n_bands. With the defaults,
    that is 6e-5 for s = 0.8 and 3e-11 for s = 0.9. Use a smaller `band_size` for lower thresholds.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per `doc_id` with `class_id` (the smallest id in its cluster), `class_size` and `kept`.

        Rows sharing a `doc_id` count as one document, which can match on any of their texts. Rows with a null
        `doc_id` are dropped, and other columns are ignored.
        """
        texts = linking.select_texts_with_id(docs)
        sketches = self._sketches(texts)
        unique, duplicate_edges = linking.split_exact_duplicates(sketches)
        candidates = texts.join(
            broadcast_if_small(linking.find_candidate_groups(self._bands(unique))),
            "doc_id",
        )
        edges = linking.find_verified_edges(
            self._with_elements(candidates), self.threshold
        )
        return linking.classes(sketches, edges.union(duplicate_edges))

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each cluster.

        If several rows share that id, the one whose text sorts first is kept. Rows with a null `doc_id` are all kept.
        """
        dropped_ids = (
            self.classes(docs)
            .filter(~col("kept"))
            .select("doc_id", lit(False).alias("stays"))
        )
        shared_ids = (
            docs.groupBy("doc_id")
            .count()
            .filter("count > 1")
            .select("doc_id", lit(True).alias("stays"))
        )
        flagged = materialize(
            dropped_ids.union(shared_ids)
            .groupBy("doc_id")
            .agg(bool_and("stays").alias("stays"))
        )
        columns = [column_named(name) for name in docs.columns]
        unaffected = docs.join(
            broadcast_if_small(flagged.select("doc_id")), "doc_id", "left_anti"
        ).select(*columns)
        if (tied_ids := flagged.filter("stays").select("doc_id")).isEmpty():
            return unaffected
        tied_rows = docs.join(
            broadcast_if_small(tied_ids), "doc_id", "left_semi"
        ).groupBy("doc_id")
        return unaffected.union(
            tied_rows.agg(min_by(struct(*columns), whole_text()).alias("row")).select(
                "row.*"
            )
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        n_hashes = self.n_bands * self.band_size

        def sketch_batch(batch: pa.Array) -> tuple[list[bytes], list[bytes]]:
            shingles, weights = weighted_shingles(batch.to_pylist(), shingle_words)
            occurrences = multiset_to_set(shingles, weights)
            digests = [
                hashlib.blake2b(occurrences[row], digest_size=16).digest()
                for row in range(len(batch))
            ]
            return digests, list(map(bytes, signatures(shingles, weights, n_hashes)))

        return materialize(
            annotate(
                texts, sketch_batch, "digest binary, signature binary", whole_text()
            ).drop("text")
        )

    def _bands(self, sketches: DataFrame) -> DataFrame:
        width = self.band_size * MINHASH_BITS // 8
        bands = (
            xxhash64(lit(i), substring("signature", i * width + 1, width))
            for i in range(self.n_bands)
        )
        return sketches.select("doc_id", explode(array(*bands)).alias("bucket"))

    def _with_elements(self, texts: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def build_shingle_sets(batch: pa.Array) -> list[pa.Array]:
            return [
                multiset_to_set(
                    *weighted_shingles(batch.to_pylist(), shingle_words)
                ).to_lists()
            ]

        return annotate(
            texts, build_shingle_sets, "elements array<bigint>", whole_text()
        )


def weighted_shingles(
    texts: Sequence[str], shingle_words: int
) -> tuple[Ragged, np.ndarray]:
    """Return the distinct shingle hashes of each text and their weights."""
    words = word_hashes(texts)
    n_shingles = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    shingles = chain_hashes(
        words, Ragged.ranges(words.offsets[:-1], n_shingles), shingle_words
    )
    distinct, counts = fill_empty_with_text_hash(shingles, texts).tally()
    return distinct, 1 + np.log(counts).astype(np.int64)
