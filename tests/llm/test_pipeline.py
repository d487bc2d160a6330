"""Tests that each pipeline stage is applied to the output. The email address in the test data is fictitious."""

from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    documents,
    replace_random_words,
    load_tokenizer,
    make_random_words,
)


def test_sequences_contain_only_clean_deduplicated_text(spark, tmp_path):
    rng = Random(0)
    bodies = [" ".join(make_random_words(rng, 150)) for _ in range(13)]
    pages = [
        (n, f"Accept all cookies\n{body}", "xx", f"site {n}")
        for n, body in enumerate(bodies[:11])
    ]
    pages += [
        (11, f"{bodies[11]} ann@example.org", None, None),
        (20, None, "xx"),
        (21, "1 2 3", "xx"),
    ]
    pages += [
        (22, "совсем другой язык"),
        (23, " ".join(replace_random_words(rng, bodies[3].split(), 1)), "xx"),
    ]
    pages += [(30 + n, bodies[12], "xx", f"site {n}") for n in range(10)]
    pq.write_table(documents(spark, pages).toArrow(), tmp_path / "documents.parquet")

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            memoryview(piece.ids).cast("I")
        )
    expected_texts = dict(enumerate(bodies[:11])) | {
        0: pages[0][1],
        11: f"{bodies[11]} [EMAIL]",
        30: bodies[12],
    }
    tokenizer = load_tokenizer("word_bpe_49k.json")
    assert token_ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_texts.items()
    }


def test_stage_that_edits_text_recomputes_char_count(spark):
    masked = corpus_pipeline.mask_personal_data(
        spark, documents(spark, [(1, "é ann@example.org"), (2, None)]), ""
    )
    assert sorted(masked.select("doc_id", "text", "n_chars").collect()) == [
        (1, "é [EMAIL]", 9),
        (2, None, None),
    ]
