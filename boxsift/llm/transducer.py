"""A byte-level BPE tokenizer compiled into one deterministic transducer that counts tokens.

The tokenizer is a cascade of three finite-state stages: extracting special tokens, splitting the rest into
pre-tokens, and merging the bytes of each pre-token. A state of the product automaton holds each stage's pending
input, and a transition consumes one code point and emits the number of tokens it finalizes.
The product has too many states to enumerate, so transitions are compiled lazily on first use.
"""

import json
import math
from collections.abc import Iterable

import numpy as np
from tokenizers import Regex, Tokenizer, pre_tokenizers

from boxsift.llm.byte_bpe import token_bytes

# Sentinels for the end of a text or pre-token, and for a special token. Surrogates never occur in valid text.
END = "\ud800"
SPECIAL = "\ud801"

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CHARACTER_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}
NO_TOKEN = -1

SYMBOL_BITS = 21
FIRST_TABLE_BITS = 16
EMPTY_SLOT = -1

# A candidate tokenization of the end of a pre-token: the bytes of a partial token, the previous token id, and
# the number of completed tokens not yet emitted.
Hypothesis = tuple[bytes, int, int]
State = tuple[tuple[str, str, str], tuple[Hypothesis, ...]]

INITIAL_HYPOTHESES: tuple[Hypothesis, ...] = ((b"", NO_TOKEN, 0),)
INITIAL_STATE: State = (("", "", ""), INITIAL_HYPOTHESES)


class PreTokenizer:
    """The first two stages: replaces special tokens with `SPECIAL` and inserts `END` between pre-tokens.

    The state holds a partially matched special token, the character class of the current run, and buffered
    characters whose pre-token depends on later input: the last whitespace character or a partial contraction.
    """

    def __init__(self, special_tokens: Iterable[str]):
        self._specials = frozenset(special_tokens)
        if any(
            token != other and token in other
            for token in self._specials
            for other in self._specials
        ):
            raise ValueError("one special token is part of another")
        self._steps: dict[tuple, tuple] = {}
        self._classes = {END: "end", SPECIAL: "end"}

    def step(
        self, state: tuple[str, str, str], char: str
    ) -> tuple[tuple[str, str, str], str]:
        """Consume one character and return the next state and the output."""
        if (state, char) not in self._steps:
            special_prefix, flushed = self._cut_specials(state[0] + char)
            *split_state, output = self._split_all(*state[1:], flushed)
            self._steps[state, char] = (special_prefix, *split_state), output
        return self._steps[state, char]

    def forget(self) -> None:
        """Clear the transition cache."""
        self._steps.clear()

    def _cut_specials(self, text: str) -> tuple[str, str]:
        for start in range(len(text)):
            if text[start:] in self._specials:
                return "", text[:start] + SPECIAL
            if any(special.startswith(text[start:]) for special in self._specials):
                return text[start:], text[:start]
        return "", text

    def _split_all(
        self, run_class: str, buffer: str, chars: str, output: str = ""
    ) -> tuple[str, str, str]:
        for char in chars:
            run_class, buffer, emitted = self._split(run_class, buffer, char)
            output += emitted
        return run_class, buffer, output

    def _split(self, run_class: str, buffer: str, char: str) -> tuple[str, str, str]:
        char_class = self._class_of(char)
        if buffer.startswith("'"):
            if buffer + char in CONTRACTIONS:
                return "", "", buffer + char + END
            if any(
                contraction.startswith(buffer + char) for contraction in CONTRACTIONS
            ):
                return "", buffer + char, ""
            return self._split_all("other", "", buffer[1:] + char, output="'")
        if char_class == "end":
            return "", "", buffer + char
        if char_class == "space":
            return "", char, buffer or END
        if buffer == " ":
            return char_class, "", END + buffer + char
        if buffer:
            return self._split_all("", "", char, output=END + buffer)
        if char_class == run_class:
            return run_class, "", char
        return ("", char, END) if char == "'" else (char_class, "", END + char)

    def _class_of(self, char: str) -> str:
        """Classify a character with the `tokenizers` regex engine, whose Unicode version may differ from Python's."""
        if char not in self._classes:
            splitters = (
                (name, pre_tokenizers.Split(Regex(pattern), "removed"))
                for name, pattern in CHARACTER_CLASSES.items()
            )
            matching = (
                name
                for name, splitter in splitters
                if not splitter.pre_tokenize_str(char)
            )
            self._classes[char] = next(matching, "other")
        return self._classes[char]


class BpeMerger:
    """The last stage: applies BPE merges incrementally, with a set of hypotheses as its state.

    BPE produces the only segmentation of a pre-token in which every pair of adjacent tokens would stay unmerged
    if encoded in isolation (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
    So after each byte exactly one hypothesis ends on a token boundary. The count common to all hypotheses is emitted.
    """

    def __init__(self, tokens: list[bytes], merges: Iterable[tuple[int, int]]):
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._tokens = {
            bytes([byte]): token_to_id[bytes([byte])] for byte in range(256)
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._origins = dict.fromkeys(self._tokens.values(), (-1, NO_TOKEN, NO_TOKEN))
        defined_ids = set(self._origins)
        for rank, (left, right) in enumerate(merges):
            if left not in defined_ids or right not in defined_ids:
                raise ValueError("a merge uses a token that only a later merge makes")
            token = tokens[left] + tokens[right]
            defined_ids.add(token_to_id[token])
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._ranks[left, right] = rank
                self._origins[token_to_id[token]] = rank, left, right
                self._tokens[token] = token_to_id[token]
        self._prefixes = {
            token[:end]: token[:end]
            for token in self._tokens
            for end in range(1, len(token))
        }

    def step(
        self, hypotheses: tuple[Hypothesis, ...], char: str
    ) -> tuple[tuple[Hypothesis, ...], int]:
        """Consume one character and return the next state and the number of tokens emitted."""
        if char in (END, SPECIAL):
            return INITIAL_HYPOTHESES, hypotheses[-1][2] + (char == SPECIAL)
        for byte in char.encode():
            hypotheses = self._read(hypotheses, bytes([byte]))
        finalized = min(count for _, _, count in hypotheses)
        return (
            tuple(
                (partial, prev_token, count - finalized)
                for partial, prev_token, count in hypotheses
            ),
            finalized,
        )

    def _read(self, hypotheses: Iterable[Hypothesis], byte: bytes) -> list[Hypothesis]:
        unfinished, finished = [], None
        for partial, prev_token, count in hypotheses:
            partial += byte
            if prefix := self._prefixes.get(partial):
                unfinished.append((prefix, prev_token, count))
            if not finished and (token := self._tokens.get(partial)) is not None:
                if prev_token == NO_TOKEN or self._stay_apart(prev_token, token):
                    finished = b"", token, count + 1
        return [*unfinished, finished]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE preserves the boundary between two adjacent tokens.

        Undoes their merges in reverse rank order and checks that no merge across the boundary would have applied
        first. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class CountingTransducer:
    """The product automaton of all stages, with integer state ids and a NumPy-backed hash table of transitions."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        merges = (
            (vocabulary[left], vocabulary[right])
            for left, right in config["model"]["merges"]
        )
        self._splitter = PreTokenizer(
            token["content"] for token in config["added_tokens"]
        )
        self._merger = BpeMerger(token_bytes(tokenizer), merges)
        self.states: list[State] = []
        self.n_transitions = 0

    def reset(self) -> None:
        """Clear the transition table and invalidate all state ids. Must be called before first use."""
        self.states, self.n_transitions = [], 0
        self._numbers: dict[State, int] = {}
        self._guesses: dict[Hypothesis, Hypothesis] = {}
        self._new_table(FIRST_TABLE_BITS)
        self._splitter.forget()

    def number_of(self, state: State) -> int:
        """Return the id of a state, assigning a new id if the state has not been seen."""
        if (state_id := self._numbers.get(state)) is None:
            interned = state[0], tuple(
                self._guesses.setdefault(hypothesis, hypothesis)
                for hypothesis in state[1]
            )
            state_id = self._numbers[interned] = len(self.states)
            self.states.append(interned)
        return state_id

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row i of `symbols` from ``states[i]`` in lockstep and return the final states and token counts."""
        emitted = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(symbols.T):
            keys = states.astype(np.int64) << SYMBOL_BITS | column
            slots, missing = self._find(keys)
            if len(missing):
                self._compile(np.unique(keys[missing]))
                slots, _ = self._find(keys)
            states, counts = self._moves.take(slots, axis=0).T
            emitted += counts
        return states, emitted

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's matching or first free slot, using linear probing, and the indices of missing keys."""
        slots = (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - self._bits
        ).view(np.int64)
        found = self._keys.take(slots)
        mismatches = probing = np.flatnonzero(found != keys)
        while len(
            probing := probing[
                (found[probing] != keys[probing]) & (found[probing] != EMPTY_SLOT)
            ]
        ):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            found[probing] = self._keys[slots[probing]]
        return slots, mismatches[found[mismatches] == EMPTY_SLOT]

    def _new_table(self, bits: int) -> None:
        self._bits, self._keys, self._moves = (
            bits,
            np.full(2**bits, EMPTY_SLOT),
            np.zeros((2**bits, 2), np.int32),
        )

    def _store(self, keys: np.ndarray, transitions: np.ndarray) -> None:
        slots, missing = self._find(keys)
        while len(missing):
            self._keys[slots[missing]] = keys[missing]
            slots, missing = self._find(keys)
        self._moves[slots] = transitions

    def _compile(self, keys: np.ndarray) -> None:
        self.n_transitions += len(keys)
        if (bits := (2 * self.n_transitions).bit_length()) > self._bits:
            occupied = self._keys != EMPTY_SLOT
            old_entries = self._keys[occupied], self._moves[occupied]
            self._new_table(bits)
            self._store(*old_entries)
        self._store(
            keys,
            np.array(
                [
                    self._transition(*divmod(key, 2**SYMBOL_BITS))
                    for key in keys.tolist()
                ]
            ),
        )

    def _transition(self, state_id: int, symbol: int) -> tuple[int, int]:
        splitter_state, hypotheses = self.states[state_id]
        splitter_state, output = self._splitter.step(splitter_state, chr(symbol))
        emitted = 0
        for char in output:
            hypotheses, finalized = self._merger.step(hypotheses, char)
            emitted += finalized
        return self.number_of((splitter_state, hypotheses)), emitted


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        model["type"] != "BPE",
        config["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"],
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    )
    if any(unsupported_options):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
