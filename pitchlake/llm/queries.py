"""Queries that run each corpus operator on a full table. Each takes a SparkSession and a directory of Parquet tables.

Queries that write files use the shared scratch directory. Queries that tokenize load their vocabulary from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from pitchlake.llm.decontamination import find_contamination
from pitchlake.llm.embeddings import group_similar_vectors
from pitchlake.llm.language import identify_languages, train_language_filters
from pitchlake.llm.near_duplicates import group_near_duplicates
from pitchlake.llm.pieces import PieceVocabulary
from pitchlake.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from pitchlake.llm.segmentation import sample_segmentations
from pitchlake.llm.substrings import remove_repeats
from pitchlake.llm.token_shards import (
    load_ranks,
    read_training_order,
    write_training_order,
)
from pitchlake.llm.toxicity import score_toxicity, train_toxicity_model
from pitchlake.llm.warc import fetch_records, write_archive
from pitchlake.session import new_scratch_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. It only needs to be readable from the driver."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a boolean column marking the 25% of documents held out from classifier training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word sequences and return each document's word counts and a hash of the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=20
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out(), "score", predicted)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of neighbours with cosine similarity of at least 0.9, and its connected component."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the labelled documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    filters = train_language_filters(docs.filter(~held_out()))
    return identify_languages(docs, filters).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document, with inclusion probabilities and a round-trip check."""
    vocabulary = PieceVocabulary(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return sample_segmentations(
        read_table(spark, data_dir, "documents"), vocabulary, samples=2
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's masked pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the capture index, and return the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archive_path = new_scratch_path(spark, "archive")
    write_archive(pages, archive_path, least_revisit_bytes=0)
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    return fetch_records(pages, archive_path).select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to"
    )


def training_order(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as shuffled token shards, then read back each sequence with a checksum of its token ids."""
    ranks = load_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    shards_path = new_scratch_path(spark, "shards")
    write_training_order(read_table(spark, data_dir, "documents"), shards_path, ranks)
    return (
        read_training_order(spark, shards_path)
        .withColumn("checksum", xxhash64("token_ids"))
        .drop("token_ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose 4-word shingles have Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )
