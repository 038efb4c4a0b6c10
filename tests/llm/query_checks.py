"""Checks that validate each corpus query's output against its input tables."""

import base64
import hashlib
import html
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.brute_force import sha256
from watchtide.llm import queries
from watchtide.llm.packing.tokens import read_tokenizer


def read_texts_by_id(
    folder: str,
    table_name: str = "documents",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> dict:
    columns = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=[id_col, text_col]
    ).to_pydict()
    return dict(zip(columns[id_col], columns[text_col]))


def index_by_id(rows: list[dict], width: int) -> dict[int, tuple]:
    """Map each row's first column, which must be unique, to its next ``width`` columns."""
    result = {key: tuple(values[:width]) for key, *values in map(dict.values, rows)}
    assert len(result) == len(rows)
    return result


def check_repeated_bytes(rows: list[dict], folder: str) -> None:
    assert index_by_id(rows, 4) == {
        doc_id: (
            byte_count,
            byte_count - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (byte_count, spans, kept_bytes) in brute_force.find_repeated_bytes(
            read_texts_by_id(folder)
        ).items()
    }


def check_repeated_passages(rows: list[dict], folder: str) -> None:
    assert index_by_id(rows, 3) == {
        doc_id: (word_count, word_count - len(kept_words), sha256(" ".join(kept_words)))
        for doc_id, (word_count, _, kept_words) in brute_force.find_repeated_passages(
            read_texts_by_id(folder)
        ).items()
    }


def check_main_text(rows: list[dict], folder: str) -> None:
    """Check the extracted text, assuming each sample page has exactly its main text in one ``article`` element."""
    urls = read_texts_by_id(folder, "pages", "page_id", "url")
    expected = {}
    for page_id, page in read_texts_by_id(folder, "pages", "page_id", "html").items():
        article = "".join(re.findall("(?s)<article>.*</article>", page or ""))
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = urls[page_id], text, len(text)
    assert index_by_id(rows, 3) == expected


def _check_spans(rows: list[dict], folder: str, rules: dict) -> None:
    actual = index_by_id(rows, len(rules) + 2)
    assert actual.keys() == read_texts_by_id(folder).keys()
    for doc_id, text in read_texts_by_id(folder).items():
        spans = brute_force.find_rule_spans(text, rules)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        assert actual[doc_id][:-1] == (*counts, sha256(",".join(serialized_spans)))
        assert [
            span
            for span in actual[doc_id][-1].split(",")
            if span.split(":")[0] in rules
        ] == serialized_spans
        assert not actual[doc_id][-1] or re.search(
            "[0-9@]", text
        ), "prose alone holds nothing private"


def check_personal_data(rows: list[dict], folder: str) -> None:
    _check_spans(rows, folder, brute_force.PII_RULES)


def check_secrets(rows: list[dict], folder: str) -> None:
    _check_spans(rows, folder, brute_force.SECRET_RULES)


def check_archived_pages(rows: list[dict], folder: str) -> None:
    first_id_by_payload, expected = {}, {}
    for page_id, page in sorted(
        read_texts_by_id(folder, "pages", "page_id", "html").items()
    ):
        payload = (page or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if first_id_by_payload.setdefault(payload, page_id) < page_id
            else ("response", None)
        )
        expected[page_id] = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )
    assert index_by_id(rows, 4) == expected


def check_classes(rows: list[dict], folder: str) -> None:
    assert index_by_id(rows, 3) == brute_force.cluster_near_duplicates(
        read_texts_by_id(folder)
    )


def check_contamination(rows: list[dict], folder: str) -> None:
    matches = brute_force.find_verbatim_items(
        read_texts_by_id(folder), read_texts_by_id(folder, "benchmark", "item_id")
    )
    assert index_by_id(rows, 2) == {
        doc_id: (bool(item_ids), item_ids) for doc_id, item_ids in matches.items()
    }


def check_sequence_packing(
    rows: list[dict], texts: dict, capacity: int = 2048
) -> float:
    """Check that each token is in exactly one chunk and sequences have no gaps. Return the padding ratio."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["start"]):
        token_ids = token_ids_by_doc[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (
            doc_offsets[row["doc_id"]],
            len(token_ids),
        ) and row["length"] > 0
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["start"] :][: row["length"]]
        )
        doc_offsets[row["doc_id"]] += row["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert (
            row["offset"]
            == sequence_lengths[row["sequence_id"]]
            <= capacity - row["length"]
        )
        sequence_lengths[row["sequence_id"]] += row["length"]
    return (
        1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))
        if sequence_lengths
        else 0
    )


def check_packing(rows: list[dict], folder: str) -> None:
    padding_ratio = check_sequence_packing(rows, read_texts_by_id(folder))
    assert padding_ratio < 0.02 or len({row["sequence_id"] for row in rows}) == 1


def check_quality(rows: list[dict], folder: str) -> None:
    assert index_by_id(rows, 6) == {
        doc_id: brute_force.compute_text_statistics(text)
        for doc_id, text in read_texts_by_id(folder).items()
    }
    for row in rows:
        remaining_words = row["n_words"] - row["n_removed_words"]
        assert row["kept"] == (
            not row["base_failed"] and remaining_words >= max(20, 0.3 * row["n_words"])
        )


CHECKS = {
    queries.repeated_bytes: check_repeated_bytes,
    queries.repeated_passages: check_repeated_passages,
    queries.page_main_text: check_main_text,
    queries.personal_data_spans: check_personal_data,
    queries.secret_spans: check_secrets,
    queries.archived_pages: check_archived_pages,
    queries.near_duplicate_classes: check_classes,
    queries.benchmark_contamination: check_contamination,
    queries.packed_pieces: check_packing,
    queries.quality_verdicts: check_quality,
}
