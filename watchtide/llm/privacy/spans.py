"""Helpers for locating regex matches and for collecting, formatting and redacting their spans.

Offsets are zero-based and count code points. A span's end is exclusive.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.functions import bind_once
from watchtide.llm.corpus import left_shuffle_join

CONTEXT_CHARS = 40


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, or null if there are none.

    ``pattern`` must not produce empty matches. Each match is a struct of its index (``number``),
    its ``value``, the length of the ``gap`` since the previous match, and up to ``CONTEXT_CHARS``
    trailing characters of that gap (``before``).
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                index.alias("number"),
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
            ),
        )

    def build_if_matched(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind_once(
                F.split(text, pattern), lambda gaps: build_match_structs(values, gaps)
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_if_matched)


def locate_matches(
    texts: DataFrame, matches_by_kind: Mapping[str, Column]
) -> DataFrame:
    """Explode each kind's ``matches`` into rows with ``doc_id``, ``kind``, ``start`` and ``end``."""
    kind_structs = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), kind_matches.alias("found"))
            for kind, kind_matches in matches_by_kind.items()
        )
    )
    cumulative_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.select("doc_id", F.inline(kind_structs))
        .select("doc_id", "kind", F.inline("found"))
        .repartition("doc_id")
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(cumulative_window)
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .drop("number", "gap")
    )


def collect_spans(spans_df: DataFrame, kinds: list[str]) -> DataFrame:
    """Collect a ``spans`` array per ``doc_id``, sorted by start and then by the order of ``kinds``."""
    rank = F.array_position(F.lit(kinds), F.col("kind"))
    sortable_span = F.struct(
        "start", rank.alias("rank"), F.struct("kind", "start", "end").alias("span")
    )
    return spans_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(sortable_span))["span"].alias("spans")
    )


def attach_spans(df: DataFrame, doc_spans_df: DataFrame) -> DataFrame:
    """Left join ``spans`` onto ``df`` by ``doc_id``, defaulting to an empty array."""
    return df.join(doc_spans_df, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def redact(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the first span's kind."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "kind")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.col("reached").isNull() | (F.col("start") >= F.col("reached"))
    redaction = F.when(
        starts_new_span,
        F.struct(F.zeroifnull("reached").alias("since"), "start", "kind"),
    )
    redactions_df = (
        spans_df.withColumn("reached", max_previous_end)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(redaction)).alias("cuts"),
            F.max("end").alias("rest"),
        )
    )

    # Slice a character array, because each substring call would scan the text from the beginning.
    def apply_redactions(chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(chars, (start + 1).cast("int"), (end - start).cast("int")), ""
            )

        def render_segment(segment: Column) -> Column:
            return F.format_string(
                "%s[%s]",
                slice_text(segment["since"], segment["start"]),
                F.upper(segment["kind"]),
            )

        return F.concat(
            F.array_join(F.transform("cuts", render_segment), ""),
            slice_text(F.col("rest"), F.size(chars)),
        )

    redacted_text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(
        bind_once(F.split("row.text", ""), apply_redactions)
    )
    joined_df = left_shuffle_join(
        docs.select("doc_id", F.struct("*").alias("row")), redactions_df, "doc_id"
    )
    return joined_df.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")
