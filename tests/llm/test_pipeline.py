"""Test each corpus pipeline stage on a synthetic corpus containing one case of each kind."""

from random import Random
from string import ascii_lowercase

import pytest

import corpus_pipeline
from pitchlake.llm.pieces import PieceVocabulary
from pitchlake.llm.queries import PIECE_MODEL_FILE, resolve_tokenizer_path
from pitchlake.llm.segmentation import decode_pieces
from pitchlake.llm.tables import store
from pitchlake.operators.relational import create_local_df
from tests.builders import values, write_parquet_file
from tests.llm.corpora import replace_random_words, with_conflicting_columns

COLUMNS = {
    "source": "string",
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "n_chars": "bigint",
}
RNG = Random(17)
VOCABULARY = ["".join(RNG.choices(ascii_lowercase, k=6)) for _ in range(300)]


def generate_vocabulary_text(num_words: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=num_words))


ORIGINAL = generate_vocabulary_text(200)
PASSAGE = generate_vocabulary_text(60)
ITEM = generate_vocabulary_text(25)
OPENING = generate_vocabulary_text(100)
TEXTS = {
    1: f" {ORIGINAL}\n",
    2: ORIGINAL,
    3: replace_random_words(RNG, ORIGINAL, 2),
    4: f"{PASSAGE}\n\n{generate_vocabulary_text(100)}",
    5: f"{OPENING}\n{PASSAGE}",
    6: PASSAGE,
    7: f"{generate_vocabulary_text(300)} {ITEM} {generate_vocabulary_text(300)}",
    8: None,
    9: "404 - 404",
    10: generate_vocabulary_text(3),
}
UNLABELLED = {11: generate_vocabulary_text(50), 12: "これは 別の 言語です"}


def make_corpus(spark, labelled: dict, unlabelled: dict):
    rows = [
        (None, doc_id, text, lang, None if text is None else len(text))
        for lang, texts in (("xx", labelled), (None, unlabelled))
        for doc_id, text in texts.items()
    ]
    return with_conflicting_columns(create_local_df(spark, rows, COLUMNS)).selectExpr(
        "*", "1 AS `odd.name`"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    write_parquet_file(
        make_corpus(spark, TEXTS, UNLABELLED), folder / "documents.parquet"
    )
    write_parquet_file(
        create_local_df(spark, [(0, ITEM)], {"item_id": "bigint", "text": "string"}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = input_docs = make_corpus(spark, TEXTS, UNLABELLED)
    removed = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, store(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        removed[name] = [
            doc_id
            for (doc_id,) in values(
                previous_docs.select("doc_id").exceptAll(docs.select("doc_id"))
            )
        ]
    assert removed == {
        "language_id": [8, 9, 12],
        "near_dedup": [2, 3],
        "substring_dedup": [6],
        "decontamination": [7],
    }
    assert values(docs.exceptAll(input_docs), "doc_id", "text", "n_chars") == [
        (5, f"{OPENING}\n", len(OPENING) + 1)
    ]


def test_output_decodes_to_retained_texts(spark, folder):
    decoded = decode_pieces(
        corpus_pipeline.run(spark, folder),
        PieceVocabulary(resolve_tokenizer_path(PIECE_MODEL_FILE)),
    )
    expected = {
        1: TEXTS[1],
        4: TEXTS[4],
        5: f"{OPENING}\n",
        10: TEXTS[10],
        11: UNLABELLED[11],
    }
    assert values(decoded, "doc_id", "text") == sorted(2 * list(expected.items()))


def test_each_document_gets_two_different_encodings(spark, folder):
    encoded = corpus_pipeline.encode(
        spark, make_corpus(spark, {1: ORIGINAL, 2: PASSAGE}, {}), folder
    ).collect()
    assert len({tuple(row.token_ids) for row in encoded}) == 4
    assert sorted((row.doc_id, row.sample_no) for row in encoded) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
    assert all(row.round_trip for row in encoded)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_duplicates_nulls_and_empty_input(spark, folder, name, stage):
    docs = make_corpus(spark, {1: ORIGINAL, 2: None, None: PASSAGE}, {})
    expected = {"language_id": [(1,)], "sentencepiece": [(1,), (1,), (2,)]}.get(
        name, [(1,), (2,)]
    )
    assert values(stage(spark, docs.union(docs), folder), "doc_id") == expected
    assert stage(spark, docs.limit(0), folder).isEmpty()


@pytest.mark.parametrize(
    "labelled", [{}, {4: "", 5: "404"}], ids=["no_labels", "labels_without_letters"]
)
def test_untrained_language_filter_drops_only_texts_without_letters(
    spark, folder, labelled
):
    filtered_docs = corpus_pipeline.keep_known_languages(
        spark, make_corpus(spark, labelled, {1: "word", 2: "42", 3: None}), folder
    )
    assert values(filtered_docs, "doc_id") == [(1,)]
