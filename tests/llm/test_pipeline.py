"""Tests for the corpus pipeline. The documents, benchmark item, email address and token are synthetic."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loadwright import storage
from loadwright.llm import jobs
from tests.llm.corpora import documents, edge_case_texts, generate_prose
from tests.support import assert_same_multiset, make_df

BENCHMARK_ITEM = (
    "which of the following seven rivers flows north through more than two countries"
)
ALL_IDS = [doc_id for doc_id, _ in edge_case_texts()]
EDGE_CASE_RETAINED_IDS = {
    "quality_rules": [1005, 1006, 1006, 1007, 1007, None, None],
    "simhash_near_dedup": [-5, 1003, 1004, 1005, 1006, 1007, 1007, None, 2**63 - 1],
    "benchmark_decontamination": ALL_IDS,
    "pii": ALL_IDS,
}
CLEAN_DOCS = {index: generate_prose(index, 150 + 20 * index) for index in range(30)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | {
        40: "too short",
        41: generate_prose(41, 200).replace(" ", "### "),
        42: CLEAN_DOCS[29].replace(" ", "  "),
        43: f"{generate_prose(43, 100)} {BENCHMARK_ITEM.title()}?",
        44: f"{generate_prose(44, 100)} kim@example.com",
    }
    documents(list(texts.items())).write.parquet(f"{path}/documents.parquet")
    labels_df = make_df(
        "doc_id bigint, quality int", (41, 0), *((index, 1) for index in range(20))
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    make_df("item_id bigint, text string", (1, BENCHMARK_ITEM)).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    ids_by_doc = defaultdict(list)
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)
    )
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    prefix, _, email = texts.pop(44).rpartition(" ")
    assert texts == CLEAN_DOCS
    assert (
        prefix == generate_prose(44, 100)
        and "@" in email
        and email != "kim@example.com"
    )


def test_deletes_stage_output_after_next_stage_is_written(spark, folder, monkeypatch):
    input_paths, exists_by_stage = [], []

    def record_inputs(spark, docs_df, sf_dir):
        input_paths.append(docs_df.inputFiles()[0])
        exists_by_stage.append([storage.exists(spark, path) for path in input_paths])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_inputs)] * 3)
    assert corpus_pipeline.run(spark, folder).count() == len(CLEAN_DOCS) + 5
    assert exists_by_stage == [[True], [True, True], [True, False, True]]
    assert [storage.exists(spark, path) for path in input_paths] == [True, False, False]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_columns_for_edge_case_rows(spark, folder, name, stage):
    docs_df = documents(edge_case_texts())
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_multiset(
        result_df.select("doc_id", "kept", "doc").collect(),
        [(doc_id, "kept", "doc") for doc_id in EDGE_CASE_RETAINED_IDS[name]],
    )


def test_pseudonymize_redacts_secrets_updates_lengths_and_warns_about_trial_key(
    spark, folder, caplog
):
    texts = [
        "token=made.up.token.0123",
        *(f"Mr. {first}{second}" for first in "AEIOU" for second in "aeiou"),
    ]
    docs_df = make_df(
        "doc_id bigint, text string, n_chars int",
        *((n, text, len(text)) for n, text in enumerate(texts)),
    )
    rows = corpus_pipeline.pseudonymize(spark, docs_df, folder).collect()
    assert all(
        row.text not in texts and row.n_chars == len(row.text) > 6 for row in rows
    )
    assert "trial key" in caplog.text


def test_final_stage_packs_all_edge_case_rows(spark, folder):
    chunks_df = corpus_pipeline.pack(spark, documents(edge_case_texts()), folder)
    assert_same_multiset(
        [chunk.doc_id for chunk in chunks_df.where("start = 0").collect()], ALL_IDS
    )


def test_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), folder).collect() == []
