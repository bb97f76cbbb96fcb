"""Jobs that run each operator with its production settings on the full tables in a data directory.

    documents   doc_id, text, lang, source, n_chars
    labels      doc_id, quality, toxic (each 0 or 1), for a subset of the documents
    benchmark   item_id, text
    pages       page_id, url

Jobs return reports with digests in place of texts and ids. Call the operators directly for the full output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.llm.common.documents import read_corpus_table
from valuewatch.llm.dedup.exact import find_exact_duplicates
from valuewatch.llm.dedup.near import near_duplicates
from valuewatch.llm.dedup.passages import PassageMatchConfig, remove_repeated_passages
from valuewatch.llm.dedup.repeats import remove_repeated_substrings
from valuewatch.llm.filters import toxicity, urls
from valuewatch.llm.filters.decontamination import measure_contamination
from valuewatch.llm.output.token_store import TokenFormat, TokenStore
from valuewatch.llm.output.tokenizing import get_default_tokenizer_path
from valuewatch.llm.selection.cross_entropy import cross_entropy_difference
from valuewatch.llm.selection.mixing import fit_mixture
from valuewatch.sources import storage
from valuewatch.sources.tables import literal_table

TOKENIZER_FILE = "word_bpe_49k.json"

# Manually curated URL rules: (host, path prefix, verdict).
LISTED_URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy among texts that are identical apart from whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, similarity: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, similarity
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_length: int = 400
) -> DataFrame:
    """Remove all long byte substrings that occur more than once, and report removal statistics per document."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_length
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Remove near-duplicates of earlier passages, and report removal statistics per document."""
    config = PassageMatchConfig(min_words, similarity=similarity)
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), config
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        "n_repeated",
        "source_ids",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window_words: int = 13, min_share: float = 0.05
) -> DataFrame:
    """Report how many words in each document overlap benchmark passages, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return measure_contamination(docs, benchmark, window_words, min_share).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the listed rules, falling back to rules mined from the labels.

    The last number in a page's path is the id of the document extracted from it. For rule mining, a page is labelled
    as blocked if that document is labelled toxic or low quality.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    doc_id = F.try_element_at(
        F.regexp_extract_all(urls.extract_path(F.col("url")), F.lit(r"\d+"), 0),
        F.lit(-1),
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(_is_positive_label("toxic") | ~_is_positive_label("quality")).alias(
            "blocked"
        )
    )
    labelled_urls = pages.select("url", doc_id.try_cast("long").alias("doc_id")).join(
        doc_labels, "doc_id"
    )
    listed_rules = literal_table(
        spark, LISTED_URL_RULES, "host string, path string, verdict string"
    )
    return urls.classify_urls(pages, listed_rules, urls.learn_url_rules(labelled_urls))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.ToxicityModel.fit(docs, labels.where(~is_held_out)).score(
        docs, threshold
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "offending",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference; lower means more similar to those labelled high quality."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return cross_entropy_difference(docs, labels.where(_is_positive_label("quality")))


def mixture_rates(
    spark: SparkSession, data_dir: str, max_rate: float = 4.0
) -> DataFrame:
    """Compute the per-document sampling rates (number of copies) needed to reach the target language mix."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rates = fit_mixture(
        docs, select_language_labels(docs, labels), LANGUAGE_WEIGHTS, max_rate=max_rate
    ).rates
    posterior_entries = F.map_entries("posterior").cast(
        "array<struct<domain: string, share: double>>"
    )
    return rates.withColumn("posterior", posterior_entries)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    layout: str = "byte",
) -> DataFrame:
    """Write token ids for all documents, then read them back to report each document's offset and checksum."""
    return write_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer, layout
    )


def select_language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ids of manually labelled documents, with their language as the `domain`."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(
        labels.select("doc_id"), "doc_id", "left_semi"
    )


def write_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    layout: str = "byte",
) -> DataFrame:
    """Write a `TokenStore` to `tokens` in the output directory, and read back `start`, `n_tokens` and `ids_crc32`."""
    path = f"{storage.resolve_output_folder(docs.sparkSession, output_dir, 'token_files')}/tokens"
    store = TokenStore.write(
        docs,
        path,
        tokenizer or get_default_tokenizer_path(TOKENIZER_FILE),
        TokenFormat(layout=layout),
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_positive_label(label_col: str) -> Column:
    return F.col(label_col).cast("int") > 0
