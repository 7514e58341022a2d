"""Test corpus queries on the sample tables against reference SQL where possible, otherwise by held-out accuracy."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr

from pitchlake.llm import queries, queries_sql
from pitchlake.llm.__main__ import main
from tests.builders import values
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    queries.substring_dedup: queries_sql.WORDS_WITHOUT_REPEATS,
    queries.embedding_near_duplicates: queries_sql.SIMILAR_VECTOR_GROUPS,
    queries.benchmark_contamination: queries_sql.CONTAINED_BENCHMARK_ITEMS,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
}
TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def copy_tables(source: str, target, transform) -> str:
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
            target / f"{name}.parquet",
        )
    return str(target)


@pytest.fixture(scope="module")
def gappy_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small tables, injecting nulls into every non-ID column and duplicating rows under new IDs."""

    def inject_nulls_and_duplicates(rows: list[dict]) -> list[dict]:
        id_column, *value_columns = rows[0]
        rows_with_nulls = [
            row
            | {
                name: None
                for index, name in enumerate(value_columns)
                if n % 23 == index
            }
            for n, row in enumerate(rows)
        ]
        return rows_with_nulls + [
            row | {id_column: -1 - n} for n, row in enumerate(rows_with_nulls[:30] * 2)
        ]

    return copy_tables(
        small_dir, tmp_path_factory.mktemp("gappy"), inject_nulls_and_duplicates
    )


@pytest.mark.parametrize("tables", ["medium_dir", "gappy_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, spark, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


def test_detects_toxic_documents_in_held_out_set(spark, large_dir):
    scored = queries.toxicity(spark, large_dir).filter("held_out")
    labelled = scored.join(queries.read_table(spark, large_dir, "labels"), "doc_id")
    (_, false_positive_rate), (_, recall) = values(
        labelled.groupBy("toxic").agg(avg("predicted"))
    )
    # One in twenty sample documents labelled toxic is repetitive spam with no insult to detect.
    assert recall >= 0.95 and false_positive_rate < 0.01


def test_language_id_accuracy_on_held_out_set(spark, medium_dir):
    labelled = queries.language_id(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    )
    rows = values(labelled, "doc_id", "held_out", expr("lang = lang_pred"))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, _ in rows)
    assert sum(is_correct for _, held_out, is_correct in rows if held_out) > 0.99 * sum(
        held_out for _, held_out, _ in rows
    )


@pytest.mark.parametrize(
    "query", [queries.toxicity, queries.language_id], ids=lambda query: query.__name__
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, query
):
    def mislabel(rows: list[dict]) -> list[dict]:
        return [
            row | {"lang": "xx", "toxic": 1} if is_held_out(row.get("doc_id")) else row
            for row in rows
        ]

    baseline, mislabelled = (
        values(query(spark, data_dir))
        for data_dir in (small_dir, copy_tables(small_dir, tmp_path, mislabel))
    )
    assert len(baseline) == 200 and mislabelled == [
        pytest.approx(row) for row in baseline
    ]


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        (
            "sampled_segmentations",
            "count(DISTINCT doc_id) = 260 AND bool_and(round_trip)",
        ),
        ("pseudo_likelihood", "count(*) = 260 AND max(log_pseudo_likelihood) = 0"),
        (
            "training_order",
            "count(DISTINCT sequence_no) = max(slot) + 1 AND count_if(n_tokens < 2048) <= 1",
        ),
    ],
)
def test_query_runs_from_cli(spark, gappy_dir, tmp_path, name, condition):
    main([name, "--stored", gappy_dir, "--target", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").selectExpr(condition).first()[0]
