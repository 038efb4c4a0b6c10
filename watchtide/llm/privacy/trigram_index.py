"""An inverted index from lower-case trigrams to documents.

Each posting holds a ``trigram``, a ``block`` of 64 consecutive ids and a ``mask`` with one bit per id.
Postings are intersected per block, so a trigram that occurs in every document is not a hot key.
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions import bind_once
from watchtide.llm.privacy.trigram_queries import Clause, trigrams_in

_BLOCK_BITS = 6


def _bit_mask(position: Column) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(position, 1 << _BLOCK_BITS).cast("int"),
    )


def build_index(texts: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build the postings of a trigram index.

    By default all trigrams are indexed, so the result can be stored and reused for any rule. Pass
    ``trigrams`` to index only those needed for a single scan.
    """

    def extract_trigrams(text: Column) -> Column:
        if trigrams:
            return F.filter(
                F.lit(sorted(trigrams)), lambda trigram: text.contains(trigram)
            )
        return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))

    return (
        texts.select(
            "doc_id",
            F.explode(bind_once(F.lower("text"), extract_trigrams)).alias("trigram"),
        )
        .groupBy("trigram", F.shiftright("doc_id", _BLOCK_BITS).alias("block"))
        .agg(F.bit_or(_bit_mask(F.col("doc_id"))).alias("mask"))
    )


def _query_bitmap(query: Clause | str) -> Column:
    """Return the bitmap of the documents in a block that satisfy ``query``."""
    if isinstance(query, str):
        return F.zeroifnull(F.try_element_at("masks", F.lit(query)))
    is_conjunction = query.needs == "all"
    bitmaps = map(_query_bitmap, query.parts)
    return reduce(
        lambda left, right: (
            left.bitwiseAND(right) if is_conjunction else left.bitwiseOR(right)
        ),
        bitmaps,
    )


def search_index(index: DataFrame, queries: Mapping[str, Clause | str]) -> DataFrame:
    """Return each ``doc_id`` that matches any of ``queries``, with the ``names`` of those it matches."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    query_results = [
        F.struct(F.lit(name).alias("name"), _query_bitmap(query).alias("mask"))
        for name, query in queries.items()
    ]
    bit_position = F.explode(F.sequence(F.lit(0), F.lit((1 << _BLOCK_BITS) - 1))).alias(
        "slot"
    )
    matched_names = F.filter(
        "answers",
        lambda result: result["mask"].bitwiseAND(_bit_mask(F.col("slot"))) != 0,
    )["name"]
    return (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "mask"))).alias(
                "masks"
            )
        )
        .select(
            "block",
            F.filter(F.array(*query_results), lambda result: result["mask"] != 0).alias(
                "answers"
            ),
        )
        .select("block", "answers", bit_position)
        .select(
            (F.shiftleft("block", _BLOCK_BITS) + F.col("slot")).alias("doc_id"),
            matched_names.alias("names"),
        )
        .where("size(names) > 0")
    )
