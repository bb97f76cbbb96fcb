"""A positional inverted index with phrase search, implemented entirely in Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.llm.common.documents import select_document_texts
from valuewatch.llm.common.words import lower_ascii
from valuewatch.operators.execution import Workspace, repartition_for_compute, stage
from valuewatch.operators.joins import size_aware_join, skew_aware_join
from valuewatch.sources.tables import literal_table

# A word is a sequence of any characters except ASCII control characters, spaces and punctuation.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_END_MARK = ""
_BLOCK_WORDS = 64


def extract_terms(text: Column) -> Column:
    """Tokenise text into words, lowercasing ASCII letters only."""
    return F.transform(_extract_words(text), lower_ascii)


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """An index of `texts` as `postings` (`term`, `doc_id`, `position`), with an empty term marking each text's end.

    The index is partitioned by document, like search engine shards. Building it requires no shuffle, and the posting
    list of a frequent term is spread across all its files.
    """

    postings: DataFrame
    texts: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, vocabulary: DataFrame | None = None
    ) -> PositionalIndex:
        """Write the postings to a new table. If `vocabulary` is given, index only the words in its `term` column."""
        spark = docs.sparkSession
        texts = select_document_texts(docs)
        words = F.posexplode(
            F.array_append(_extract_words(F.col("text")), _END_MARK)
        ).alias("position", "word")
        term = lower_ascii(F.col("word")).alias("term")
        postings = (
            repartition_for_compute(texts)
            .select("doc_id", words)
            .select(term, "doc_id", "position")
        )
        if vocabulary is not None:
            indexed_terms = (
                vocabulary.select("term")
                .union(literal_table(spark, [(_END_MARK,)], "term string"))
                .distinct()
            )
            postings = skew_aware_join(postings, stage(indexed_terms), ["term"])
        postings.write.parquet(path, compression="zstd")
        return cls(spark.read.schema(postings.schema).parquet(path), texts)

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Load an index previously built from `docs`."""
        return cls(docs.sparkSession.read.parquet(path), select_document_texts(docs))

    def lengths(self) -> DataFrame:
        """Return `doc_id` and `n_words` for every document."""
        end_markers = self.postings.where(F.col("term") == _END_MARK)
        return end_markers.select(
            "doc_id", F.col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, given as rows with a unique `phrase_id` and an array of `terms`.

        Each match is anchored on the phrase's rarest term; the others may be up to `slop` words from their expected
        positions. Returns `phrase_id`, `doc_id`, the expected word range [`start`, `end`) and `displacement`: the maximum
        distance of any term from its expected position (0 for an exact match). A phrase with no terms matches nothing.
        """
        with Workspace(phrases.sparkSession) as workspace:
            queries = workspace.stage(
                phrases.select("phrase_id", "terms"),
                longest=F.max(F.array_size("terms")),
            )
            candidates = workspace.stage(
                self._intersect(
                    self._rarest_terms(queries.rows, workspace), slop, workspace
                )
            ).rows
            margin = (queries.metrics["longest"] or 0) + slop
            with_context = self._with_surroundings(candidates, margin, workspace)

            def compute_displacement(term: Column, offset: Column) -> Column:
                expected_index = F.col("start") + offset - F.col("first_word")
                distances = (
                    F.when(F.get("words", expected_index + shift) == term, abs(shift))
                    for shift in range(-slop, slop + 1)
                )
                return F.least(F.lit(slop + 1), *distances)

            scored = skew_aware_join(with_context, queries, ["phrase_id"]).select(
                "phrase_id",
                "doc_id",
                "start",
                (F.col("start") + F.size("terms")).alias("end"),
                F.array_max(F.transform("terms", compute_displacement)).alias(
                    "displacement"
                ),
            )
            return stage(scored.where(F.col("displacement") <= slop)).rows

    def _rarest_terms(self, phrases: DataFrame, workspace: Workspace) -> DataFrame:
        """Return each phrase's rarest `term` and `second_term` with their offsets. A one-term phrase uses it for both."""
        terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        occurrences = skew_aware_join(
            self.postings.select("term"),
            workspace.stage(terms.select("term").distinct()),
            ["term"],
        )
        term_counts = skew_aware_join(
            terms,
            workspace.stage(occurrences.groupBy("term").count()),
            ["term"],
            "left",
        )
        by_rarity = F.array_sort(
            F.collect_list(F.struct(F.zeroifnull("count"), "offset", "term"))
        )
        rarest = F.col("by_rarity")[0]
        second = F.coalesce(F.get("by_rarity", 1), F.col("by_rarity")[0])
        ranked = term_counts.groupBy("phrase_id").agg(by_rarity.alias("by_rarity"))
        ranked = ranked.select(
            "phrase_id",
            rarest["term"],
            rarest["offset"],
            second["term"],
            second["offset"],
        )
        return ranked.toDF(
            "phrase_id", "term", "offset", "second_term", "second_offset"
        )

    def _intersect(
        self, rarest_terms: DataFrame, slop: int, workspace: Workspace
    ) -> DataFrame:
        """Return postings of each phrase's rarest term whose second term occurs within `slop` of its expected position."""
        anchors = workspace.stage(rarest_terms)
        start = F.col("position") - F.col("offset")
        expected_position = start + F.col("second_offset")
        second_positions = F.explode(
            F.array(*(expected_position + shift for shift in range(-slop, slop + 1)))
        )
        first_postings = skew_aware_join(self.postings, anchors, ["term"]).select(
            "phrase_id",
            "doc_id",
            "position",
            start.alias("start"),
            "second_term",
            second_positions.alias("second_position"),
        )
        second_postings = self.postings.toDF("second_term", "doc_id", "second_position")
        second_postings = skew_aware_join(
            second_postings,
            workspace.stage(anchors.rows.select("second_term").distinct()),
            ["second_term"],
        )
        candidates = first_postings.join(
            second_postings, second_postings.columns, "left_semi"
        ).drop("second_term", "second_position")
        return candidates.distinct() if slop else candidates

    def _with_surroundings(
        self, candidates: DataFrame, margin: int, workspace: Workspace
    ) -> DataFrame:
        """Add the context `words` around each candidate's position, starting at index `first_word`.

        The remaining terms are checked against this context, so long posting lists of common terms are never shuffled.
        """
        block = F.floor(F.col("position") / _BLOCK_WORDS).cast("int")
        candidate_blocks = workspace.stage(
            candidates.groupBy("doc_id").agg(F.collect_set(block).alias("blocks"))
        )
        tokenised = size_aware_join(
            self.texts, candidate_blocks, ["doc_id"]
        ).withColumn("words", extract_terms(F.col("text")))

        def extract_context(block_index: Column) -> Column:
            first_word = F.greatest(block_index * _BLOCK_WORDS - margin, F.lit(0))
            words = F.slice("words", first_word + 1, _BLOCK_WORDS + 2 * margin)
            return F.struct(
                block_index.alias("block"),
                first_word.alias("first_word"),
                words.alias("words"),
            )

        blocks = tokenised.select(
            "doc_id", F.inline(F.transform("blocks", extract_context))
        )
        return candidates.withColumn("block", block).join(blocks, ["doc_id", "block"])
