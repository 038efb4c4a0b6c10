"""Candidate PII patterns and the weak-supervision labeling functions that vote on their matches.

A labeling function reads a candidate's ``kind``, ``value`` and preceding text (``before``), and
votes 1 for PII, -1 for not PII, or 0 to abstain. Patterns use Java regex syntax. They are possessive
and only start matching at the beginning of a run of their characters, so they take linear time and
do not overflow the stack on very long runs.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchtide.llm.corpus import total


class PiiPattern(NamedTuple):
    """Regexes and context keywords for one kind of PII.

    ``pattern`` is a high-recall regex, ``needs`` is a substring required for it to match, ``usual``
    is a regex for the typical format, and ``cues`` matches keywords that tend to precede the value.
    """

    pattern: str
    needs: str
    usual: str | None
    cues: str


_EMAIL_CONTEXT = "e-?mail|contact|write to|mailto"
_CARD_CONTEXT = "card|visa|mastercard|amex|account|payment"
_PHONE_CONTEXT = "phone|telephone|tel|call|mobile|fax"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,24}+"

PII_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        r".{1,64}@.{1,255}\.[A-Za-z]{2,24}",
        _EMAIL_CONTEXT,
    ),
    "ip": PiiPattern(
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
        "ip|host|client|login",
    ),
    "card": PiiPattern(
        r"[0-9](?:[\x20-]?[0-9])++", "", r"[0-9]{4}(?:[ -]?[0-9]{4}){3}", _CARD_CONTEXT
    ),
    "phone": PiiPattern(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        r"\+[0-9]{1,3}(?:[ ().-]{0,2}[0-9]){9,12}",
        _PHONE_CONTEXT,
    ),
    "account": PiiPattern(
        r"[0-9](?<![\w.]{2})(?:[ -]?[0-9]){11,18}+(?!\w)",
        "",
        r"[0-9]{4}(?:[ -]?[0-9]{4}){3}",
        _CARD_CONTEXT,
    ),
    "local_phone": PiiPattern(
        r"[(0-9](?<![\w.+-].)[0-9]{2,4}+\)?[ ./-][0-9]{3,4}+[ .-][0-9]{3,4}+(?![\w-]|\.[0-9])",
        "",
        r"(?:\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9]{2,4} [0-9]{3,4} [0-9]{4}",
        _PHONE_CONTEXT,
    ),
    "national_id": PiiPattern(
        r"[0-9](?<![\w-]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        "",
        r"(?!000|666|9)[0-9]{3}-[0-9]{2}-[0-9]{4}",
        "ssn|social security|taxpayer|passport|national id",
    ),
    "birth_date": PiiPattern(
        r"[0-9](?<![\w./-]{2})(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        "",
        None,
        "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    ),
    "address": PiiPattern(
        rf"[0-9](?<![\w.-]{{2}})[0-9]{{0,4}}+(?: {_CAPITALISED_WORD}){{2,4}}+",
        "",
        None,
        "lives? at|living at|resides? at|home|address|ship to",
    ),
    "name": PiiPattern(
        rf"\p{{Lu}}(?<!\p{{L}}{{2}})\p{{Ll}}{{1,24}}+(?<!Dear|Mr|Mrs|Ms|Dr|Contact|Call|Herr|Frau)"
        rf"(?: \p{{Lu}}\.)?(?: {_CAPITALISED_WORD}){{1,2}}+",
        "",
        None,
        "mr|mrs|ms|dr|dear|name is|name|signed|patient|herr|frau|madame|señora?",
    ),
}

# Base kinds are decided by a deterministic validation rule. Numeric kinds always contain a digit.
BASE_KINDS = ("email", "ip", "card", "phone")
NUMERIC_KINDS = tuple(kind for kind in PII_PATTERNS if kind not in ("email", "name"))

# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = """alice ana andrea andreas anna anne antonio barbara bob carlos carmen charles claire daniel
david elizabeth emily emma francisco hans isabel james jane jean jennifer jessica john josé joseph juan
julia karen klaus laura linda lisa luis manuel maria marie mark mary michael michel nathalie patricia paul
peter pierre richard robert sabine sarah sophie stefan susan thomas ursula william""".split()
SURNAMES = """anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález
johnson jones lee lopez lópez martin martinez martínez meyer miller moore moreau müller petit rodriguez
rodríguez schmidt schneider smith sánchez taylor wagner weber williams wilson""".split()
# Street types and their abbreviations.
STREET_WORDS = "ave avenue blvd boulevard calle court drive lane rd road rue st straße street way weg".split()
# Words that indicate an institution, document, place or shared mailbox.
NON_PERSONAL_WORDS = """admin airport bank city college commons company corporation foundation hospital inc info
institute licence license ltd museum noreply postmaster public school support university webmaster""".split()
# Keywords that precede non-personal identifiers, such as version or order numbers.
IDENTIFIER_CONTEXT = "version|build|release|order|invoice|isbn|serial|tracking|sku|part|section|timestamp"


def _extract_digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _passes_luhn() -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        scaled = digit.cast("int") * (1 + position % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    return (
        total(F.transform(F.split(F.reverse(_extract_digits()), ""), luhn_term)) % 10
        == 0
    )


def lookup_by_kind(values_by_kind: Mapping[str, Column]) -> Column:
    """Return the value mapped to the candidate's ``kind``, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, value)
            for kind, value in values_by_kind.items()
        )
    )


def is_valid_candidate() -> Column:
    """Return whether a candidate of a base kind passes validation, or null for other kinds."""
    octets_in_range = F.forall(
        F.split("value", r"\."),
        lambda octet: F.ifnull(octet.try_cast("int"), F.lit(256)) <= 255,
    )
    return lookup_by_kind(
        {
            "email": F.lit(True),
            "ip": octets_in_range,
            "card": F.length(_extract_digits()).between(14, 19) & _passes_luhn(),
            "phone": F.length(_extract_digits()).between(10, 15),
        }
    )


def _contains_any_word(words: list[str]) -> Column:
    return F.arrays_overlap(F.split(F.lower("value"), r"\P{L}+"), F.lit(words))


def _preceded_by(keyword_pattern: str) -> Column:
    """Return whether a keyword precedes the candidate with at most two short words in between."""
    return F.lower("before").rlike(
        rf"(?<!\p{{L}})(?:{keyword_pattern})(?:\P{{L}}+\p{{L}}{{1,6}}){{0,2}}\P{{L}}{{0,4}}\z"
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """Return each labeling function's vote: two use patterns, three gazetteers and two context."""
    kind = F.col("kind")
    value = F.col("value")
    always_false = F.lit(False)
    has_typical_format = lookup_by_kind(
        {
            name: value.rlike(rf"^(?:{spec.usual})\z")
            for name, spec in PII_PATTERNS.items()
            if spec.usual
        }
    )
    is_valid = F.coalesce(is_valid_candidate(), (kind == "account") & _passes_luhn())
    is_dummy_number = kind.isin(*NUMERIC_KINDS) & _extract_digits().rlike(
        r"^(?:(.)\1*+|0?123456789[0-9]*+)$"
    )
    is_institution = _contains_any_word(NON_PERSONAL_WORDS)
    may_be_person = kind.isin("name", "email") & ~is_institution
    in_gazetteer = (may_be_person & _contains_any_word(GIVEN_NAMES)) | (
        (kind == "address") & _contains_any_word(STREET_WORDS)
    )
    return {
        "usual_form": _vote(has_typical_format, always_false),
        "checksum": _vote(is_valid, is_dummy_number),
        "given_name_or_street": _vote(in_gazetteer, always_false),
        "surname": _vote(may_be_person & _contains_any_word(SURNAMES), always_false),
        "institution": _vote(always_false, is_institution),
        "cue": _vote(
            lookup_by_kind(
                {name: _preceded_by(spec.cues) for name, spec in PII_PATTERNS.items()}
            ),
            always_false,
        ),
        "counter_cue": _vote(always_false, _preceded_by(IDENTIFIER_CONTEXT)),
    }


def traits() -> dict[str, Column]:
    """Return the boolean features that the classifier uses in addition to the votes."""
    left_context = F.col("before")
    value = F.col("value")
    return {
        "after_label": left_context.rlike(r"[:=]\s*\z"),
        "opens_sentence": left_context.rlike(r"(?:^|[.!?\n])\s*\z"),
        "grouped": value.rlike("[0-9][ .-][0-9]"),
        "long": F.length(value) > 15,
    }
