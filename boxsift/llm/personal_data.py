"""Finding and masking personal data by anchor expansion.

One Aho-Corasick automaton finds every at-sign, scheme, digit and cue word in a single pass. Only there
do the parsers of `boxsift.llm.identifiers` look at the text, so plain prose costs nothing more.
"""

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from boxsift.llm.batches import annotate, temp_column_name, whole_text
from boxsift.llm.identifiers import RULES, Rule

Span = tuple[str, int, int]

SPANS_COLUMN = "spans array<struct<kind: string, start: int, end: int>>"
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Scanner:
    """Scans texts for spans that match PII detection rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._anchors = ahocorasick.Automaton()
        for anchor in {anchor for rule in rules for anchor in rule.anchors}:
            rule_indices = [i for i, rule in enumerate(rules) if anchor in rule.anchors]
            self._anchors.add_word(anchor, (len(anchor), rule_indices))
        self._anchors.make_automaton()

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in each text, sorted by start offset and then by rule order."""
        return [self._spans_of(text) for text in pc.ascii_lower(texts).to_pylist()]

    def _spans_of(self, text: str) -> list[Span]:
        matches, min_starts = [], [0] * len(self._rules)
        for last_pos, (length, rule_indices) in self._anchors.iter(text):
            pos = last_pos + 1 - length
            for i in rule_indices:
                if pos >= min_starts[i] and (
                    parsed := self._rules[i].parse(
                        text, pos, last_pos + 1, min_starts[i]
                    )
                ):
                    start, min_starts[i], is_valid = parsed
                    if is_valid:
                        matches.append((start, i, min_starts[i]))
        return [(self._rules[i].kind, start, end) for start, i, end in sorted(matches)]


def find_personal_data(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a `spans` column with each identifier's `kind`, `start` and exclusive `end`, as code point offsets.

    Spans are sorted by start offset, with ties broken by rule order. Spans of the same kind are matched left to
    right and never overlap. Text that matches a kind's pattern but fails validation is not rescanned for that kind.
    A null or empty text has no spans. No shuffle is required.
    """
    scanner = Scanner(rules)

    def find_spans(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(scanner.scan(texts), SPANS_TYPE)]

    return annotate(docs, find_spans, SPANS_COLUMN, whole_text())


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `spans` like `find_personal_data`, and replace each span in `text` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Offsets in `spans` refer to the original
    text. Texts without spans, including nulls, are left unchanged.
    """
    scanner = Scanner(rules)
    redacted_col = temp_column_name()

    def redact_batch(texts: pa.Array) -> list:
        batch_spans = scanner.scan(texts)
        redacted = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, batch_spans)
        ]
        return [pa.array(batch_spans, SPANS_TYPE), redacted]

    annotated = annotate(
        docs, redact_batch, f"{SPANS_COLUMN}, {redacted_col} string", whole_text()
    )
    return annotated.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
