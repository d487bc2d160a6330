"""Exact token counting without materializing tokens.

The texts in a batch are split into short chunks, which a counting transducer processes in parallel. A chunk's
entry state is not known in advance, so each chunk yields a map from every candidate entry state to its exit
state and token count. These maps compose, and a parallel prefix scan over them gives the cumulative token
count at the end of every chunk. One long text therefore vectorizes as well as many short ones.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from boxsift.llm.batches import annotate, broadcast_model, whole_text
from boxsift.llm.ragged import running_total
from boxsift.llm.transducer import END, INITIAL_STATE, CountingTransducer

CHUNK_LENGTH = 96
CHUNKS_PER_WINDOW = 4096
LOOKBACK = 16
LONGEST_REACH = 256
# Cache limits that bound worker memory. Evicting transitions costs time but never changes a count.
REMEMBERED_TRANSITIONS = 1_000_000
REMEMBERED_STATES = 400_000


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `n_tokens`, the text's token count under a byte-level BPE tokenizer, without adding special tokens.

    A special token that appears in the text counts as one token. Null and empty texts have zero tokens. Does not
    shuffle.
    """
    transducer = broadcast_model(docs.sparkSession, CountingTransducer(tokenizer))

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [count_texts(transducer.value, texts.to_pylist())]

    return annotate(docs, count_batch, "n_tokens bigint", whole_text())


def count_texts(transducer: CountingTransducer, texts: Sequence[str]) -> np.ndarray:
    """Return the number of tokens in each text."""
    n_chunks = [len(text) // CHUNK_LENGTH + 1 for text in texts]
    padded = "".join(
        text.ljust(n * CHUNK_LENGTH, END) for text, n in zip(texts, n_chunks)
    )
    chunks = np.frombuffer(
        padded.encode("utf-32-le", "surrogatepass"), np.uint32
    ).reshape(-1, CHUNK_LENGTH)
    totals = np.zeros(len(chunks) + 1, np.int64)
    state = INITIAL_STATE
    for start in range(0, len(chunks), CHUNKS_PER_WINDOW):
        if (
            not 0 < len(transducer.states) <= REMEMBERED_STATES
            or transducer.n_transitions > REMEMBERED_TRANSITIONS
        ):
            transducer.reset()
        window = chunks[start : start + CHUNKS_PER_WINDOW]
        targets, emitted, final_states = state_maps(
            transducer, window, transducer.number_of(state)
        )
        targets, emitted = prefix_scan(targets, emitted)
        totals[start + 1 : start + 1 + len(window)] = totals[start] + emitted[:, 0]
        state = transducer.states[final_states[targets[-1, 0]]]
    return np.diff(totals[running_total(np.array(n_chunks, np.int64))])


def state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, start_state: int
) -> tuple[np.ndarray, ...]:
    """Return the transition map of every chunk and the candidate exit states of the last chunk.

    From its j-th candidate entry state, chunk i emits ``emitted[i, j]`` tokens and transitions to the
    ``targets[i, j]``-th candidate state of the next chunk. The first chunk's only candidate is `start_state`.
    """
    entry_keys, exit_keys, counts = _explore_states(transducer, chunks, start_state)
    all_keys = np.union1d(entry_keys, exit_keys)
    chunk_offsets = np.searchsorted(
        all_keys, _encode_chunk_states(np.arange(len(chunks) + 1), 0)
    )

    def get_column_indices(keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(all_keys, keys) - chunk_offsets[keys >> 32]

    targets, emitted = np.zeros(
        (2, len(chunks), np.diff(chunk_offsets).max()), np.int64
    )
    cells = entry_keys >> 32, get_column_indices(entry_keys)
    targets[cells], emitted[cells] = get_column_indices(exit_keys), counts
    return targets, emitted, all_keys[chunk_offsets[-1] :] & 0xFFFFFFFF


def prefix_scan(
    targets: np.ndarray, emitted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each transition map with all preceding maps, doubling the stride each step (Hillis-Steele scan)."""
    targets = targets.copy()
    emitted = emitted.copy()
    stride = 1
    while stride < len(targets):
        prev_targets = targets[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], prev_targets, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], prev_targets, axis=1)
        stride *= 2
    return targets, emitted


def _encode_chunk_states(
    chunk_indices: np.ndarray, states: np.ndarray | int
) -> np.ndarray:
    """Pack each chunk index (high 32 bits) and entry state (low 32 bits) into a single key."""
    return chunk_indices.astype(np.int64) << 32 | states


def _explore_states(
    transducer: CountingTransducer, chunks: np.ndarray, start_state: int
) -> list[np.ndarray]:
    """Iterate until every chunk has been run from every exit state of the previous chunk.

    A state rarely depends on more than the last few characters, so a short lookback almost always predicts the
    entry state. Long repetitions are the exception, as their state depends on where they began. Newly found states
    are therefore run speculatively on a growing number of later chunks instead of propagating one chunk at a time.
    """
    guesses, _ = transducer.run(
        np.full(len(chunks) - 1, transducer.number_of(INITIAL_STATE)),
        chunks[:-1, -LOOKBACK:],
    )
    visited = entry_keys = _encode_chunk_states(
        np.arange(len(chunks)), np.append(start_state, guesses)
    )
    runs, lookahead = [], 1
    while len(entry_keys):
        states, emitted = transducer.run(
            entry_keys & 0xFFFFFFFF, chunks[entry_keys >> 32]
        )
        exit_keys = _encode_chunk_states((entry_keys >> 32) + 1, states)
        runs.append((entry_keys, exit_keys, emitted))
        candidates = np.setdiff1d(exit_keys, visited)[:, None] + _encode_chunk_states(
            np.arange(lookahead), 0
        )
        entry_keys = np.setdiff1d(candidates[candidates >> 32 < len(chunks)], visited)
        visited = np.append(visited, entry_keys)
        lookahead = min(2 * lookahead, LONGEST_REACH)
    return [np.concatenate(parts) for parts in zip(*runs)]
