"""Small corpora and helpers for testing the text operators. All texts are synthetic."""

from collections.abc import Callable, Iterable, Mapping
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from boxsift.llm.vocabularies import tokenizer_file

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "It's we'll 'r 'l've  two  spaces and wide \n\n ends ",
    "naïve café \u0301 İstanbul ΟΔΟΣ 日本語のテキスト 😀👍🏽 \0 \x1c\x85",
    "before<|endoftext|> after <|endoftext <|<|endoftext|>",
    "1234567890 3.14 !!! ---",
    "x" + "a" * 20_001,
    "a very long text, " * 15_000,
]
FRAGMENTS = [
    *"'slve \n\ta1!-=é日😀 \x1c\x85",
    "'re",
    "  ",
    "aa",
    "the",
    "23",
    "--",
    "<|endoftext|>",
    "<|endo",
    "|>",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of its leading columns: `doc_id`, `text`, `lang`, `source`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table)


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def make_fuzz_texts(n_texts: int) -> list[str]:
    """Generate random concatenations of fragments that tokenizers treat specially."""
    rng = Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(80))) for _ in range(n_texts)
    ]


def make_random_words(
    rng: Random, n_words: int, alphabet: str = "bcdfgkmpvwz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)]


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` of them replaced at random."""
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), make_random_words(rng, n_edits))
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def brute_force_clusters(
    items: Mapping[int, object], is_similar: Callable
) -> list[tuple]:
    """Find connected components and return (ID, minimum ID in the cluster, cluster size, is minimum) per item."""
    clusters = {doc_id: {doc_id} for doc_id in items}
    for left, right in combinations(items, 2):
        if clusters[left] is not clusters[right] and is_similar(
            items[left], items[right]
        ):
            clusters |= dict.fromkeys(
                merged := clusters[left] | clusters[right], merged
            )
    return [
        (doc_id, min(cluster), len(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()
