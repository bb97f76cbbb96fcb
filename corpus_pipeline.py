"""Preprocess raw documents into token files for a training run.

    python corpus_pipeline.py DATA_DIR [--output-dir OUT]

Each stage takes a Spark session, the previous stage's output, and the data directory containing `labels` and
`benchmark`. All but the last return the filtered documents with every input column preserved. Stages drop rows with a
null `doc_id`, deduplicate by `doc_id`, treat null text as empty, and return no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from valuewatch.llm import jobs
from valuewatch.llm.common.documents import read_corpus_table
from valuewatch.llm.dedup.near import drop_near_duplicates
from valuewatch.llm.filters.decontamination import drop_contaminated
from valuewatch.llm.filters.toxicity import ToxicityModel
from valuewatch.llm.selection.mixing import fit_mixture
from valuewatch.session import build_session
from valuewatch.sources import storage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to the target language mix. Upsampling is disabled because it would undo deduplication."""
    labels_df = jobs.select_language_labels(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return fit_mixture(docs, labels_df, jobs.LANGUAGE_WEIGHTS, max_rate=1.0).resample(
        docs
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's offset in them."""
    return jobs.write_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_languages),
    ("tokens", write_tokens),
]


def get_completed_stages(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Return the output path of each completed stage in `output_dir`, keyed by stage name."""
    return storage.read_json(spark, f"{output_dir}/stages.json") or {}


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each stage's output to Parquet and reading it back for the next.

    Each stage attempt writes to a new directory and is recorded in `stages.json` on completion. Rerunning with the
    output directory of an interrupted run therefore resumes from the first incomplete stage. Token files are written
    to the `tokens` directory next to the last stage's output.
    """
    run_dir = storage.resolve_output_folder(spark, output_dir, "corpus_pipeline")
    completed_stages = get_completed_stages(spark, run_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed_stages:
            attempt_dir = storage.ManagedFolder(spark, run_dir, f"{name}-").path
            options = {"output_dir": attempt_dir} if stage is write_tokens else {}
            completed_stages[name] = f"{attempt_dir}/documents.parquet"
            stage(spark, docs, sf_dir, **options).write.parquet(completed_stages[name])
            storage.write_json(spark, f"{run_dir}/stages.json", completed_stages)
        docs = spark.read.parquet(completed_stages[name])
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into token files."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output-dir", help="default: a new folder inside spark.checkpoint.dir"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.output_dir).show()


if __name__ == "__main__":
    main()
