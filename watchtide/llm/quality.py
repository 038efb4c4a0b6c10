"""Quality filtering based on per-document statistics and boilerplate lines repeated within a host.

All logic uses native Spark expressions. Counting lines shuffles only their hashes, never their text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions import bind_once
from watchtide.llm import corpus
from watchtide.llm.corpus import total
from watchtide.sources.scratch import Workspace, materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"

_SHINGLE_WORDS = 5
_MEAN_PASSAGE_SHINGLES = 8
_TEXT = ["host", "text_hash"]
_LINE = ["host", "line_hash"]
_FAMILY = ["host", "family"]
_PASSAGE_KEY = ["host", "passage_hash"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A line is boilerplate if it appears in more than ``max_line_documents`` documents and in more than
    ``max_line_share`` of its host's documents. The share-based threshold is capped at
    ``line_share_ceiling`` documents, regardless of host size.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_left_percent: int = 30
    line_share_ceiling: int = 10
    near_copy_percent: int = 80


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once in the text."""

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(width)
            ),
        )
        return total(covered_lengths)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            neighbours = [
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            ]
            return entry["window"].isin(neighbours)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams,
            lambda ngram, index: F.struct(ngram.alias("window"), index.alias("start")),
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind_once(
                bind_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, width), " ")
    )
    return (
        F.when(F.size(words) > width, bind_once(ngrams, count_from_ngrams))
        .otherwise(0)
        .cast("long")
    )


def compute_text_statistics(text: Column, repeat_window: int) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(corpus.WORD_PATTERN))
    n_duplicate_lines = bind_once(
        lines,
        lambda bound_lines: F.size(bound_lines) - F.size(F.array_distinct(bound_lines)),
    )

    def build_statistics(words: Column) -> Column:
        statistics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": n_duplicate_lines,
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in statistics.items())
        )

    return bind_once(corpus.words(text), build_statistics)


def _normalise_words(words: Column) -> Column:
    return F.regexp_replace(F.lower(F.array_join(words, " ")), "[0-9]+", "0")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per line that contains a word. ``line_hash`` ignores case, spacing and digit values."""

    def build_line_struct(words: Column) -> Column:
        return F.struct(
            F.xxhash64(_normalise_words(words)).alias("line_hash"),
            F.size(words).alias("words"),
        )

    lines = F.transform(
        F.split("text", "\n"),
        lambda line: bind_once(corpus.words(line), build_line_struct),
    )
    return (
        texts.select(
            "doc_id",
            "host",
            F.xxhash64("text").alias("text_hash"),
            lines.alias("lines"),
        )
        .withColumn("text_words", total(F.col("lines.words")))
        .select(
            "doc_id",
            *_TEXT,
            "text_words",
            F.posexplode_outer("lines").alias("number", "line"),
        )
        .select("doc_id", *_TEXT, "text_words", "number", "line.*")
        .where("words > 0")
    )


def _hash_shingles(text: Column) -> Column:
    def hash_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.array_distinct(
            F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS))
            )
        )

    return bind_once(F.split(_normalise_words(corpus.words(text)), " "), hash_ngrams)


def _split_passages(shingles: Column) -> Column:
    """Split ``shingles`` into passages using content-defined chunking.

    Boundaries depend on the shingle hashes, so shared content is split the same way in every text.
    """

    def is_boundary(position: Column) -> Column:
        return (position == 1) | (
            F.element_at(shingles, position) % _MEAN_PASSAGE_SHINGLES == 0
        )

    def split_at(starts: Column) -> Column:
        def slice_passage(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(starts, index + 1), F.size(shingles) + 1)
            return F.slice(shingles, start, end - start)

        return F.transform(starts, slice_passage)

    return bind_once(
        F.filter(F.sequence(F.lit(1), F.size(shingles)), is_boundary), split_at
    )


def _explode_passage_shingles(passages_df: DataFrame, *scope: str) -> DataFrame:
    """Return one row per ``shingle`` of each distinct passage in ``scope``, with the passage count as ``copies``."""
    return (
        passages_df.groupBy(*scope, "passage")
        .agg(F.count("*").alias("copies"))
        .withColumn("passage_hash", F.xxhash64("passage"))
        .select(*scope, "passage_hash", "copies", F.explode("passage").alias("shingle"))
    )


def _find_shared_shingles(shingles_df: DataFrame, *scope: str) -> DataFrame:
    """Return each ``shingle`` found in multiple texts in ``scope``, with its document frequency as ``holders``."""
    return (
        shingles_df.groupBy(*scope, "shingle")
        .agg(F.sum("copies").alias("holders"))
        .where("holders > 1")
    )


def _count_shingle_frequencies(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each text's ``passages`` and the per-host document frequency of its shingles.

    ``counts`` is a sorted array of (``holders``, ``shingle``) structs. Each shingle of a text belongs to
    exactly one passage, so summing passage counts gives exact frequencies. Shingles are looked up once
    per distinct passage, regardless of how many texts contain it.
    """
    passages = F.explode(bind_once(_hash_shingles(F.col("text")), _split_passages))
    passages_df = workspace.keep(texts.select(*_TEXT, passages.alias("passage")))
    shingles_df = workspace.keep(_explode_passage_shingles(passages_df, "host"))
    shared_shingles_df = workspace.keep(_find_shared_shingles(shingles_df, "host"))
    shared_by_passage_df = workspace.keep(
        shingles_df.join(shared_shingles_df.hint("shuffle_hash"), ["host", "shingle"])
        .groupBy(_PASSAGE_KEY)
        .agg(F.collect_list(F.struct("holders", "shingle")).alias("shared"))
    )
    unshared_counts = F.transform(
        F.array_except(F.flatten("passages"), "shared.shingle"),
        lambda shingle: F.struct(
            F.lit(1).cast("long").alias("holders"), shingle.alias("shingle")
        ),
    )
    return (
        corpus.left_shuffle_join(
            passages_df.withColumn("passage_hash", F.xxhash64("passage")),
            shared_by_passage_df,
            *_PASSAGE_KEY,
        )
        .groupBy(_TEXT)
        .agg(
            F.collect_list("passage").alias("passages"),
            F.flatten(F.collect_list("shared")).alias("shared"),
        )
        .select(
            *_TEXT,
            "passages",
            F.sort_array(F.concat(unshared_counts, "shared")).alias("counts"),
        )
    )


def _cluster_near_duplicates(
    texts: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return the cluster id (``family``) of each near-duplicate among distinct texts, by ``host`` and ``text_hash``.

    Texts are grouped by their minimum shingle hash among those within a factor of two of their median
    shingle frequency, which skips both rare edits and common footers. A cluster's core is the set of
    shingles found in most of its members. A text is a near-duplicate if its overlap with the core is
    at least ``percent`` percent of the larger of the two sets.
    """

    def select_cluster_key(sorted_counts: Column) -> Column:
        median = F.get(sorted_counts, (F.size(sorted_counts) / 2).cast("int"))[
            "holders"
        ]
        return F.array_min(
            F.filter(
                sorted_counts,
                lambda entry: entry["holders"].between(median / 2, median * 2),
            )["shingle"]
        )

    cluster_key = bind_once(F.col("counts"), select_cluster_key).alias("family")
    clustered_df = workspace.keep(
        _count_shingle_frequencies(texts, workspace).select(
            *_TEXT, cluster_key, "passages"
        )
    )
    cluster_sizes_df = workspace.keep(
        clustered_df.groupBy(_FAMILY)
        .agg(F.count("*").alias("members"))
        .where("members > 1")
    )
    passages_df = clustered_df.select(*_FAMILY, F.explode("passages").alias("passage"))
    cluster_cores_df = workspace.keep(
        _find_shared_shingles(
            _explode_passage_shingles(passages_df, *_FAMILY), *_FAMILY
        )
        .join(cluster_sizes_df, _FAMILY)
        .where("2 * holders > members")
        .groupBy(_FAMILY)
        .agg(F.collect_list("shingle").alias("core"))
    )
    shingles = F.flatten("passages")
    overlap = F.size(F.array_intersect(shingles, "core"))
    max_size = F.greatest(F.size(shingles), F.size("core"))
    return workspace.keep(
        clustered_df.join(cluster_cores_df, _FAMILY)
        .where(100 * overlap >= percent * max_size)
        .select(*_TEXT, "family")
    )


def _boilerplate(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate line ``numbers`` and their total ``words`` for each ``doc_id`` that has any."""
    share_threshold = F.least(
        rules.max_line_share * F.count_distinct("text_hash"),
        F.lit(rules.line_share_ceiling),
    )
    with Workspace() as workspace:
        lines_df = workspace.keep(_hash_lines(texts))
        host_thresholds_df = workspace.keep(
            lines_df.groupBy("host").agg(share_threshold.alias("allowed"))
        )

        def find_frequent_lines(df: DataFrame, document_key: Column) -> DataFrame:
            return workspace.keep(
                df.groupBy(_LINE)
                .agg(F.count_distinct(document_key).alias("documents"))
                .where(F.col("documents") > rules.max_line_documents)
                .join(host_thresholds_df, "host")
                .where("documents > allowed")
                .select(_LINE)
            )

        repeated_lines_df = workspace.keep(
            lines_df.join(find_frequent_lines(lines_df, F.col("text_hash")), _LINE)
        )
        # Only cluster texts that could lose a large share of their words. Any other text remains a
        # near-duplicate of its original even if all of its repeated lines are removed.
        cluster_candidates_df = workspace.keep(
            repeated_lines_df.groupBy("doc_id", *_TEXT, "text_words")
            .agg(F.sum("words").alias("words"))
            .where(
                100 * F.col("words")
                > (100 - rules.near_copy_percent) * F.col("text_words")
            )
            .groupBy(_TEXT)
            .agg(F.min("doc_id").alias("doc_id"))
            .drop("host")
        )
        clusters_df = _cluster_near_duplicates(
            texts.join(cluster_candidates_df, "doc_id"),
            rules.near_copy_percent,
            workspace,
        )
        boilerplate_df = find_frequent_lines(
            repeated_lines_df.join(clusters_df, _TEXT, "left"),
            F.coalesce("family", "text_hash"),
        )
        return materialize(
            repeated_lines_df.join(boilerplate_df, _LINE)
            .groupBy("doc_id")
            .agg(
                F.collect_list("number").alias("numbers"), F.sum("words").alias("words")
            )
        )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )


def assess_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute statistics for each document, remove its boilerplate lines and flag whether it is ``kept``.

    ``base_failed`` is true if the original text is too short or too repetitive. A document is also
    rejected if removing boilerplate leaves it too short or with too small a share of its words.
    Exact duplicates count once towards line frequencies, so duplication does not turn a text into
    boilerplate. Near-duplicates also count once if they would otherwise lose more than
    ``100 - near_copy_percent`` percent of their words (20% by default).

    Returns ``doc_id``, the fields of ``compute_text_statistics``, ``base_failed``, ``kept``,
    ``n_removed_lines``, ``n_removed_words`` and ``document``, the input row with the cleaned text.
    Null or blank text has all-zero statistics and fails. Null hosts are treated as a single host.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = corpus.deduplicate_by_id(docs).select(
        "doc_id",
        F.xxhash64(host).alias("host"),
        corpus.coalesce_to_empty("text").alias("text"),
        F.struct("*").withField("text", F.lit("")).alias("document"),
    )
    # Use a generator expression (inline) so that downstream filters do not recompute the statistics.
    statistics_df = texts.select(
        "*",
        F.inline(F.array(compute_text_statistics(F.col("text"), rules.repeat_window))),
    )
    n_words = F.col("n_words")
    n_removed_words = F.zeroifnull("words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    n_remaining_words = n_words - n_removed_words
    too_short_after_cleaning = (n_remaining_words < rules.min_words) | (
        100 * n_remaining_words < rules.min_left_percent * n_words
    )
    cleaned_text = _remove_lines(F.col("text"), F.col("numbers"))
    return corpus.left_shuffle_join(
        statistics_df, _boilerplate(texts, rules), "doc_id"
    ).select(
        "doc_id",
        *statistics_df.columns[len(texts.columns) :],
        base_failed.alias("base_failed"),
        (~base_failed & ~too_short_after_cleaning).alias("kept"),
        F.zeroifnull(F.array_size("numbers")).cast("long").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        F.col("document").withField("text", cleaned_text).alias("document"),
    )
