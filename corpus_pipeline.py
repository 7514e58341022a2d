"""Corpus preprocessing pipeline: language filtering, near dedup, substring dedup, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Every stage drops rows with a null ``doc_id``,
deduplicates on ``doc_id`` by keeping the maximum text, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pitchlake.llm.decontamination import find_contamination
from pitchlake.llm.language import identify_languages, train_language_filters
from pitchlake.llm.near_duplicates import group_near_duplicates
from pitchlake.llm.pieces import PieceVocabulary
from pitchlake.llm.queries import PIECE_MODEL_FILE, read_table, resolve_tokenizer_path
from pitchlake.llm.segmentation import sample_segmentations
from pitchlake.llm.substrings import remove_repeats
from pitchlake.llm.tables import ScratchTables, deduplicate_by_key, store

MIN_LANGUAGE_SCORE = 0.2

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless already configured, since the JVM and Python each hold one off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def _exclude_docs(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    return docs.join(
        store(rejected_docs.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which no language labeled in the corpus covers at least 20% of the text.

    Null texts and texts without letters are dropped. Documents with a null ``lang`` are scored like any other. If no
    document with letters has a ``lang``, there is no training data, so all documents with letters are kept.
    """
    _set_default_arrow_batch_size(spark)
    docs = deduplicate_by_key(docs, "doc_id", "text")
    docs_with_letters = docs.filter(col("text").rlike(r"\p{L}"))
    if docs_with_letters.filter("lang IS NOT NULL").isEmpty():
        return docs_with_letters
    scored_docs = identify_languages(docs, train_language_filters(docs))
    return _exclude_docs(docs, scored_docs.filter(col("score") < MIN_LANGUAGE_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with 80% five-word shingle similarity. Texts without words are kept."""
    _set_default_arrow_batch_size(spark)
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return _exclude_docs(
        docs,
        group_near_duplicates(docs, shingle_words=5, threshold=0.8).filter("NOT kept"),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occur earlier, update ``n_chars``, and drop documents with no words left.

    Documents without a repeated span, including null and empty ones, are returned unchanged.
    """
    _set_default_arrow_batch_size(spark)
    deduped = remove_repeats(docs, window=20).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col("carried").getField(name) for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped.select(*(column.alias(name) for name, column in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Texts without words are kept."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return _exclude_docs(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document, one per row, and decode them as a round-trip check.

    A text with only one possible segmentation yields one row. A null or empty text yields one row with no tokens.
    """
    _set_default_arrow_batch_size(spark)
    vocabulary = PieceVocabulary(resolve_tokenizer_path(PIECE_MODEL_FILE))
    return sample_segmentations(
        deduplicate_by_key(docs, "doc_id", "text"), vocabulary, samples=2
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchTables(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
