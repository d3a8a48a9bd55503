"""Tests for the built-in corpus queries and the pipeline stages."""

from random import Random

import duckdb
import pytest

import corpus_pipeline
from tallyhouse.llm import queries, sql
from tallyhouse.llm.stages import DOCUMENT_COLUMNS
from tallyhouse.llm.tasks import store
from tests.helpers import assert_matches_sql, assert_same_rows, data_dir, collect_tuples
from tests.llm.corpus import (
    SCHEMAS,
    apply_random_edits,
    junk,
    prose,
    split,
    table,
    with_conflicting_columns,
    write_corpus,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.decontamination, sql.DECONTAMINATION),
        (queries.near_dedup, sql.NEAR_DEDUP),
        (queries.substring_dedup, sql.SUBSTRING_DEDUP),
    ],
    ids=["decontamination", "near_dedup", "substring_dedup"],
)
def test_exact_queries_match_reference_sql(spark, query, statement):
    corpus_dir = data_dir("sf0.01")
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        assert_matches_sql(query(spark, corpus_dir), conn, statement)


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "accuracy"),
    [
        (queries.quality_classifier, "labels", "predicted = quality", 0.99),
        (queries.toxicity, "labels", "predicted = toxic", 0.98),
        (queries.language_id, "documents", "lang_pred = lang", 0.99),
    ],
)
def test_classifiers_are_accurate_on_held_out_rows(
    spark, query, truth, is_right, accuracy
):
    corpus_dir = data_dir("sf0.1")
    held_out_df = (
        query(spark, corpus_dir)
        .filter("held_out")
        .join(queries.read(spark, corpus_dir, truth), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy


@pytest.mark.parametrize(
    "query",
    [
        queries.url_filter,
        queries.warc_round_trip,
        queries.quality_rules,
        queries.toxicity,
        queries.sequence_packing,
        queries.decontamination,
        queries.language_id,
        queries.near_dedup,
        queries.substring_dedup,
        queries.quality_classifier,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus where every eighth document is junk and each ID from 200 on targets one pipeline stage."""
    rng = Random(0)
    texts = {doc_id: (prose if doc_id % 8 else junk)(rng, 200) for doc_id in range(200)}
    benchmark_item = prose(rng, 60)
    unique_prefix = prose(rng, 100)
    uncontaminated_prefix = prose(rng, 100)
    texts |= {
        200: texts[1],
        201: " ".join(apply_random_edits(rng, split(texts[2]), 2)),
        202: unique_prefix + " ".join(split(texts[3])[50:110]),
        203: uncontaminated_prefix + benchmark_item,
        204: " ".join(split(texts[4])[:90]),
    }
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "north", "web", len(text)) for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id % 8 > 0)) for doc_id in range(200)],
        benchmark=[(1, benchmark_item)],
    )
    return corpus_dir, texts, unique_prefix, uncontaminated_prefix


def test_each_stage_removes_only_its_target_cases(spark, planted):
    corpus_dir, texts, unique_prefix, uncontaminated_prefix = planted
    docs_df = queries.read(spark, corpus_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == queries.read(spark, corpus_dir, "documents").dtypes
        assert docs_df.filter("n_chars <> length(text) OR source <> 'web'").isEmpty()
        stage_outputs.append(dict(collect_tuples(docs_df.select("doc_id", "text"))))

    clean_texts = {doc_id: texts[doc_id] for doc_id in range(200) if doc_id % 8}
    assert all(clean_texts.items() <= output.items() for output in stage_outputs)
    remaining_case_ids = [
        sorted(output.keys() - clean_texts.keys()) for output in stage_outputs
    ]
    assert remaining_case_ids == [
        [200, 201, 202, 203, 204],
        [202, 203, 204],
        [202, 203],
        [202, 203],
    ]
    assert (
        stage_outputs[2][202] == unique_prefix
        and stage_outputs[2][203] == texts[203]
        and stage_outputs[3][203].strip(" ,.\n") == uncontaminated_prefix.strip(" ,.\n")
    )
    piece_columns = ("doc_id", "piece", "ids_crc32")
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).select(*piece_columns),
        queries.build_packing_plan(docs_df).select(*piece_columns),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, planted, name, stage
):
    rng = Random(1)
    duplicate_text = prose(rng, 90)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (None, prose(rng, 90)),
        (2, prose(rng, 30_000)),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows),
        "score",
        "kept",
        "n_words",
        "n_hit",
        "length",
        "offset",
    )
    result_df = stage(spark, docs_df, planted[0])
    ids = [
        row.doc_id
        for row in (
            result_df.filter("piece = 0") if name == "packing" else result_df
        ).collect()
    ]
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert (ids.count(1), ids.count(None), ids.count(2)) == (
        1 if name == "substring_dedup" else 2,
        1,
        1,
    )
    assert ids.count(3) == ids.count(4) and (
        name == "quality_classifier" or ids.count(3) == 1
    )
