"""PII detection and redaction using weak supervision.

High-recall regexes generate candidates, labeling functions vote on them, and a classifier trained
on those votes decides which to accept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.llm import corpus
from watchtide.llm.privacy import labelers, spans
from watchtide.llm.privacy.labelers import BASE_KINDS, PII_PATTERNS, NUMERIC_KINDS
from watchtide.llm.privacy.weak_supervision import fit_classifiers
from watchtide.sources.scratch import Workspace, materialize


def _candidates(texts: DataFrame) -> DataFrame:
    """Return all PII pattern matches, excluding base-kind matches that fail validation."""
    text = F.col("text")

    def find_matches(kind: str) -> Column:
        passes_prefilter = text.contains(PII_PATTERNS[kind].needs) & (
            F.col("has_digit") | F.lit(kind not in NUMERIC_KINDS)
        )
        return F.when(passes_prefilter, spans.matches(text, PII_PATTERNS[kind].pattern))

    matches_df = spans.locate_matches(
        texts.withColumn("has_digit", text.rlike("[0-9]")),
        {kind: find_matches(kind) for kind in PII_PATTERNS},
    )
    return matches_df.where(F.coalesce(labelers.is_valid_candidate(), F.lit(True)))


def _drop_base_span_overlaps(spans_df: DataFrame) -> DataFrame:
    """Drop non-base spans that overlap a span of a base kind."""
    is_base = F.col("kind").isin(*BASE_KINDS)
    doc_window = Window.partitionBy("doc_id")
    max_base_end = F.max(F.when(is_base, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (max_base_end > F.col("start")) | (next_base_start < F.col("end")), F.lit(False)
    )
    return (
        spans_df.withColumn("overlaps", overlaps)
        .where(is_base | ~F.col("overlaps"))
        .drop("overlaps")
    )


def _detect_pii_spans(docs: DataFrame, min_probability: float) -> DataFrame:
    vote_cols = labelers.votes().values()
    feature_cols = labelers.traits().values()
    span_cols = ["doc_id", "kind", "start", "end"]
    with Workspace() as workspace:
        labeled_df = workspace.keep(
            _candidates(
                docs.select("doc_id", corpus.coalesce_to_empty("text").alias("text"))
            ).select(
                *span_cols,
                F.array(*vote_cols).alias("votes"),
                F.array(*feature_cols).cast("array<int>").alias("traits")
            )
        )
        classifiers = fit_classifiers(
            labeled_df, PII_PATTERNS, len(vote_cols), len(feature_cols)
        )
        probability = labelers.lookup_by_kind(
            {kind: classifier.probability() for kind, classifier in classifiers.items()}
        )
        is_accepted = F.col("kind").isin(*BASE_KINDS) | (probability > min_probability)
        return materialize(
            _drop_base_span_overlaps(labeled_df.where(is_accepted).select(span_cols))
        )


def find_personal_data(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans`` (``kind``, ``start``, ``end``), sorted by start and kind.

    Valid emails, IP addresses, card numbers and international phone numbers are always reported.
    Other kinds are reported only if they overlap none of those and the classifier, fitted on all
    candidates in ``docs``, scores them above ``min_probability``. Null or empty text has no spans.
    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = corpus.deduplicate_by_id(docs)
    return spans.attach_spans(
        docs.select("doc_id"),
        spans.collect_spans(
            _detect_pii_spans(docs, min_probability), list(PII_PATTERNS)
        ),
    )


def redact_personal_data(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    All other text and columns are unchanged, and null text stays null.
    """
    docs = corpus.deduplicate_by_id(docs)
    return spans.redact(docs, _detect_pii_spans(docs, min_probability))
