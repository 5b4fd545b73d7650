from collections import defaultdict

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from taplake.llm import queries
from taplake.sources.storage import materialize
from tests.llm.corpora import (
    SAMPLE_DIR,
    documents,
    pack_token_ids,
    reference_token_ids,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import table


@pytest.fixture
def labelled_dir(spark, tmp_path):
    labels = [(doc_id, 1) for doc_id in range(100, 300, 2)] + [(None, 1), (101, None)]
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def run_stages(spark, rows, data_dir):
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text")
    )
    results = {}
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results[name] = docs_df.collect()
    return results


def test_each_stage_processes_previous_stage_output(spark, labelled_dir):
    texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(100, 300)}
    passage = generate_prose(1, 60, 2000)
    # Deliberately degraded with uppercase and exclamation marks; these texts still pass the quality rules.
    low_quality = {
        doc_id: generate_prose(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(400, 440)
    }
    overlapping = {
        300: f"{generate_prose(300, 150)} {passage}",
        301: f"{generate_prose(301, 150)} {passage}",
    }
    duplicate_or_invalid = {
        500: texts[100],
        501: texts[101].replace("\n", " "),
        600: "spam " * 80,
        601: None,
    }
    results = run_stages(
        spark,
        (texts | low_quality | overlapping | duplicate_or_invalid).items(),
        labelled_dir,
    )

    def get_doc_ids(stage):
        return {row.doc_id for row in results[stage]}

    assert get_doc_ids("quality_rules") == {
        *texts,
        *overlapping,
        *low_quality,
        500,
        501,
    }
    assert get_doc_ids("quality_classifier") == {*texts, *overlapping, 500, 501}
    assert get_doc_ids("simhash_near_dedup") == {*texts, *overlapping}
    cleaned = texts | {
        doc_id: text.removesuffix(passage) for doc_id, text in overlapping.items()
    }
    assert {row.doc_id: row.text for row in results["substring_dedup"]} == cleaned
    assert all(row.n_chars == len(row.text) for row in results["substring_dedup"])
    encoded = {
        doc_id: pack_token_ids([*reference_token_ids(queries.BYTE_VOCABULARY, text), 2])
        for doc_id, text in cleaned.items()
    }
    assert {row.doc_id: row.ids for row in results["best_fit_packing"]} == encoded


def test_every_stage_handles_edge_case_rows(spark, labelled_dir):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    for _, stage in corpus_pipeline.STAGES:
        assert {None, -7, 50, 51} <= {
            row.doc_id for row in stage(spark, docs_df, labelled_dir).collect()
        }


def test_empty_input_produces_empty_output(spark, labelled_dir):
    assert not any(run_stages(spark, [], labelled_dir).values())


def test_run_retains_most_sample_documents_and_packs_efficiently(spark):
    rows = corpus_pipeline.run(spark, SAMPLE_DIR).collect()
    loads = defaultdict(int)
    for row in rows:
        loads[row.sequence_id] += row.length
    assert 130 < len({row.doc_id for row in rows}) < 190
    assert max(loads.values()) == 1024 and sum(loads.values()) > 0.95 * 1024 * len(
        loads
    )
