"""Integration tests for the corpus jobs and pipeline on Parquet tables."""

import inspect
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    replace_random_words,
    make_dataframe,
    generate_text,
    run_sql,
    load_texts,
)
from tests.llm.test_token_store import load
from tests.support import assert_same_rows
from valuewatch.llm import jobs, jobs_sql
from valuewatch.llm.__main__ import JOBS, main
from valuewatch.llm.filters import decontamination, positional_index
from valuewatch.llm.output.token_store import TokenStore
from valuewatch.llm.selection import domain_classifier, mixing

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def write_tables(spark, data_dir, documents=(), labels=(), benchmark=(), pages=()):
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
        "pages": (pages, "page_id long, url string"),
    }
    for name, (rows, schema) in tables.items():
        make_dataframe(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(jobs_sql, name.upper())]
)
def test_job_matches_reference_sql(spark, medium_dir, name):
    assert_same_rows(
        JOBS[name](spark, medium_dir),
        run_sql(medium_dir, getattr(jobs_sql, name.upper())),
    )


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "module", [mixing, domain_classifier, decontamination, positional_index]
)
def test_sql_operators_do_not_run_python_on_executors(module):
    assert not re.search(
        r"udf|pandas|[aA]rrow\b|\.rdd|map_texts|map_partitions",
        inspect.getsource(module),
    )


def test_token_checksums_match_tokenizer_output(spark, small_dir, out):
    assert (
        main(
            [
                "token_files",
                small_dir,
                "--output-dir",
                str(out),
                "--save",
                f"{out}/report",
            ]
        )
        == 0
    )
    tokenizer = load(jobs.TOKENIZER_FILE)
    expected = {}
    offset = 0
    for doc_id, text in load_texts(small_dir).items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected[doc_id], offset = (
            offset,
            len(token_ids),
            zlib.crc32(token_ids.tobytes()),
        ), offset + len(token_ids)
    assert (
        collect_by_id(
            spark.read.parquet(f"{out}/report"), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )


def test_toxicity_model_is_accurate_on_holdout_without_label_leakage(
    spark, medium_dir, data
):
    large_dir = str(Path(medium_dir).with_name("sf0.1"))
    scores = collect_by_id(jobs.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out = {
        doc_id: toxic
        for doc_id, toxic in collect_by_id(labels, "toxic").items()
        if scores[doc_id]["held_out"]
    }
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        is_correct = [
            scores[doc_id]["predicted"] == label
            for doc_id, toxic in held_out.items()
            if toxic == label
        ]
        assert np.mean(is_correct) >= min_recall

    flipped_label = F.when(
        F.col("doc_id").isin(list(held_out)), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(f"{data}/labels.parquet")
    retrained_scores = collect_by_id(
        jobs.toxicity_scores(spark, f"{data},{large_dir}"), "score"
    )
    assert retrained_scores == pytest.approx(
        {doc_id: row["score"] for doc_id, row in scores.items()}
    )


def test_pages_inherit_labels_from_referenced_documents(spark, data):
    pages = [
        (
            page_id,
            f"http://{'bad' if page_id % 2 else 'good'}.org/de/{page_id + 1}.html",
        )
        for page_id in range(60)
    ]
    labels = [(page_id + 1, 1, page_id % 2) for page_id in range(30)]
    pages += [(60, None), (61, f"http://good.org/{'9' * 30}")]
    verdicts_df = jobs.url_verdicts(
        spark, write_tables(spark, data, labels=labels, pages=pages)
    )
    assert {
        row.page_id for row in verdicts_df.where("verdict = 'block'").collect()
    } == set(range(1, 60, 2))


def test_pipeline_filters_expected_documents_per_stage_and_resumes_after_failure(
    spark, data, out, stop_once
):
    languages = ["en"] * 6 + ["de", "de", "fr", "fr", "es", None]
    texts = {
        key: generate_text(key, 60, vocabulary=200, stem=languages[key % 12] or "xx")
        for key in range(360)
    }
    toxic_ids = set(range(0, 360, 7))
    item_text = generate_text(-1, 20, stem="q")
    # "grobnik" is a made-up word used as the toxic term.
    texts |= {doc_id: f"{texts[doc_id]} grobnik" for doc_id in toxic_ids}
    texts |= {
        400: texts[1].upper(),
        401: replace_random_words(texts[2], 0, 1),
        402: f"{generate_text(402, 50)} {item_text}",
        403: None,
        404: "",
    }
    texts |= {405: f"{generate_text(405, 40_000)} {item_text}"}
    rows = [(doc_id, text, languages[doc_id % 12]) for doc_id, text in texts.items()]
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(250)] + [
        (None, None, None)
    ]
    data_dir = write_tables(
        spark,
        data,
        [*rows, *rows[:5], (None, "no id", "en")],
        labels,
        [(1, item_text), (2, None)],
    )
    with stop_once(TokenStore, "write"):
        corpus_pipeline.run(spark, data_dir, str(out))
    result = corpus_pipeline.run(spark, data_dir, str(out))

    stage_dfs = [
        spark.read.parquet(path)
        for path in corpus_pipeline.get_completed_stages(spark, str(out)).values()
    ][:-1]
    assert all(
        df.columns == spark.read.parquet(f"{data}/documents.parquet").columns
        for df in stage_dfs
    )
    non_toxic, deduplicated, decontaminated, resampled = (
        collect_by_id(df, "text") for df in stage_dfs
    )
    assert non_toxic == {
        doc_id: text for doc_id, text in texts.items() if doc_id not in toxic_ids
    }
    assert set(deduplicated) == {
        component_id
        for _, component_id in brute_force.near_duplicates(non_toxic, 5).values()
    }
    assert (
        set(non_toxic) - set(deduplicated),
        set(deduplicated) - set(decontaminated),
    ) == ({400, 401}, {402})
    assert set() < set(resampled) < set(decontaminated) and set(
        collect_by_id(result)
    ) == set(resampled)
