"""Brute-force reference implementations of the corpus operators. Texts are keyed by id."""

import hashlib
import re
from collections import Counter, defaultdict

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def mark_duplicate_windows(sequences: dict, width: int) -> dict[int, list[bool]]:
    """Flag each position covered by a window that also occurs in a sequence with a smaller id."""
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        windows = [
            sequence[start : start + width]
            for start in range(len(sequence) - width + 1)
        ]
        masks[doc_id] = [False] * len(sequence)
        for start, window in enumerate(windows):
            if window in seen:
                masks[doc_id][start : start + width] = [True] * width
        seen.update(windows)
    return masks


def find_flagged_spans(flags: list[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def find_repeated_bytes(texts: dict, width: int = 50) -> dict[int, tuple]:
    """Return the byte length, removed spans and remaining bytes of each text."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(mask),
            find_flagged_spans(mask),
            bytes(
                byte
                for byte, is_duplicate in zip(encoded[doc_id], mask)
                if not is_duplicate
            ),
        )
        for doc_id, mask in mark_duplicate_windows(encoded, width).items()
    }


def find_repeated_passages(texts: dict, width: int = 50) -> dict[int, tuple]:
    """Return the word count, removed spans and remaining words of each text."""
    words = {
        doc_id: tuple(WORD_PATTERN.findall(text or ""))
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (
            len(mask),
            find_flagged_spans(mask),
            [
                word
                for word, is_duplicate in zip(words[doc_id], mask)
                if not is_duplicate
            ],
        )
        for doc_id, mask in mark_duplicate_windows(words, width).items()
    }


def shingles(words: list[str], width: int = 5) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_near_duplicates(
    texts: dict, width: int = 5, percent: int = 80
) -> dict[int, tuple]:
    """Return each text's shingle count, connected component and degree, using all-pairs Jaccard similarity."""
    lowercased = {
        doc_id: re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        for doc_id, text in texts.items()
    }
    shingle_sets = {
        doc_id: set(map(hash, shingles(WORD_PATTERN.findall(text), width)))
        for doc_id, text in lowercased.items()
    }
    neighbors = defaultdict(list)
    for left_id, left in shingle_sets.items():
        for right_id, right in shingle_sets.items():
            if (
                left_id < right_id
                and left
                and 100 * min(len(left), len(right))
                >= percent * max(len(left), len(right))
            ):
                overlap = len(left & right)
                if 100 * overlap >= percent * (len(left) + len(right) - overlap):
                    neighbors[left_id].append(right_id)
                    neighbors[right_id].append(left_id)
    components = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root
                stack += neighbors[doc_id]
    return {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id], len(neighbors[doc_id]))
        for doc_id in shingle_sets
    }


def compute_text_statistics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def _extract_digits(found: re.Match) -> list[int]:
    return [int(char) for char in found[0] if char.isdigit()]


def _is_card_number(found: re.Match) -> bool:
    digits = _extract_digits(found)[::-1]
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
    return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda found: max(map(int, found[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: 10 <= len(_extract_digits(found)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda found: len(found[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda found: len(found[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda found: len(found[0]) >= 24),
}


def find_rule_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def find_verbatim_items(texts: dict, items: dict) -> dict[int, list[int]]:
    """Return the ids of the items each text contains verbatim, ignoring case and punctuation."""

    def normalize(text: str | None) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    normalized_items = {
        item_id: normalize(text) for item_id, text in sorted(items.items())
    }
    normalized_texts = {doc_id: normalize(text) for doc_id, text in texts.items()}
    return {
        doc_id: [
            item_id
            for item_id, item_text in normalized_items.items()
            if item_text in text
        ]
        for doc_id, text in normalized_texts.items()
    }
