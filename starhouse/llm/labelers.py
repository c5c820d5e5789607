"""PII candidate extraction and labeling functions for weak supervision.

Candidate patterns favor recall. No labeling function is reliable alone: each votes 1 (PII), -1 (not) or 0 (abstain).
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from starhouse.llm import gazetteers
from starhouse.llm.spans import Span
from starhouse.llm.text import filter_by_pattern

# Valid matches of these patterns count as PII regardless of the labeling functions' votes. The second
# alternative consumes runs of characters that cannot start a match, which keeps the search linear.
_STRICT_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]+(?:\.[0-9]+){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[\x20-]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][\x20().0-9-]+[0-9])"),
}
PATTERN_KINDS = tuple(_STRICT_PATTERNS)

_CAPITALIZED = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,24}"
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_NO_NUMBER_BEFORE = r"(?<![\w+(])(?<![0-9)][ .-])"
_NO_NUMBER_AFTER = r"(?![ .-]?[0-9]|\w)"

# Maps each PII type to its (cheap prefilter, high-recall candidate pattern, standard format pattern).
_CANDIDATE_PATTERNS = {
    "email": (
        r"@|[\[(]at[\])]",
        rf"(?<![\w.%+-])([\w.%+-]+{_AT}[\w-]+(?:{_DOT}[\w-]+)+)",
        rf"[\w.%+-]+{_AT}(?:[\w-]+{_DOT})+[A-Za-z]{{2,}}",
    ),
    "ip": (
        r"[0-9]\.[0-9]",
        r"(?<![\w.])([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.?\w)",
        r"[1-9][0-9]{1,2}\.[0-9.]+",
    ),
    "card": (
        "[0-9]{4}",
        rf"{_NO_NUMBER_BEFORE}([0-9]{{4}}(?:[ .-]?[0-9]){{9,15}}){_NO_NUMBER_AFTER}",
        r"\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{1,4}|\d{6}\1\d{4,5})",
    ),
    "phone": (
        "[0-9]{2}",
        rf"{_NO_NUMBER_BEFORE}(\+?\(?[0-9](?:[ ()./-]{{0,2}}[0-9]){{6,14}}){_NO_NUMBER_AFTER}",
        r"\+.*|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}",
    ),
    "national_id": (
        "[0-9]{4}",
        rf"{_NO_NUMBER_BEFORE}([0-9]{{3}}[ -]?[0-9]{{2}}[ -]?[0-9]{{4}}){_NO_NUMBER_AFTER}",
        r"\d{3}-\d\d-\d{4}",
    ),
    "iban": (
        "[A-Z]{2}[0-9]{2}",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        r"[A-Z]{2}\d\d ?\w{4}[\d ]{8,}",
    ),
    "name": (
        r"\p{Lu}\p{Ll}+ (\p{Lu}\. )?\p{Lu}\p{Ll}",
        rf"\b(?=({_CAPITALIZED} (?:[A-Z]\. )?{_CAPITALIZED}(?:-{_CAPITALIZED})?)\b)",
        r"\w+ \w\. [\w-]+",
    ),
    "address": (
        r"[0-9] \p{Lu}",
        rf"{_NO_NUMBER_BEFORE}([0-9]{{1,5}}(?: {_CAPITALIZED}){{2,4}})\b",
        rf"\d+ .+ (?i:{'|'.join(sorted(gazetteers.STREET_TYPES))})",
    ),
}

# Common false positives: dates, year ranges, amounts, ISBNs, image file names and repeated words.
_FALSE_POSITIVE_PATTERN = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?.*|\d\d?[./-]\d\d?[./-](?:19|20)\d\d|\(?[12]\d{3} ?- ?[12]\d{3}"
    r"|\d+\.\d+|\d\d?(?:[ .]\d{3})+ 000|97[89][\d -]{10,14}|.*\.(?:gif|jpe?g|png|svg)|(\w+) \1"
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS, _CONTEXT_WORDS = 60, 4


@dataclass(frozen=True)
class Candidate:
    """A potential PII match, with its lowercased words and surrounding context words."""

    kind: str
    start: int
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield (row index, span) for each valid strict-pattern match, grouped by PII type within each text."""
    for row, text in filter_by_pattern(texts, "[@0-9]"):
        for kind, pattern in _STRICT_PATTERNS.items():
            for match in (
                pattern.finditer(text) if kind != "email" or "@" in text else ()
            ):
                if match[1] and _is_valid(kind, match[1]):
                    yield row, Span(kind, *match.span())


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield (row index, candidate) for each potential PII match. Candidates may overlap."""
    for kind, (prefilter, pattern, _) in _CANDIDATE_PATTERNS.items():
        for row, text in filter_by_pattern(texts, prefilter):
            for match in re.finditer(pattern, text):
                start, end = match.span(1)
                before = _WORD_PATTERN.findall(
                    text[max(start - _CONTEXT_CHARS, 0) : start].lower()
                )[-_CONTEXT_WORDS:]
                after = _WORD_PATTERN.findall(text[end : end + _CONTEXT_CHARS].lower())[
                    :_CONTEXT_WORDS
                ]
                yield row, Candidate(
                    kind,
                    start,
                    match[1],
                    _WORD_PATTERN.findall(match[1].lower()),
                    before,
                    after,
                )


def usual_form(candidate: Candidate) -> int:
    """Regex: vote negative on a known false positive, otherwise positive if the value has its standard format."""
    if _FALSE_POSITIVE_PATTERN.fullmatch(candidate.value):
        return -1
    return int(
        bool(re.fullmatch(_CANDIDATE_PATTERNS[candidate.kind][2], candidate.value))
    )


def valid_number(candidate: Candidate) -> int:
    """Regex: vote negative if a number fails range or checksum validation, and positive if it passes a checksum."""
    if candidate.kind not in ("ip", "card", "national_id", "iban"):
        return 0
    return (
        int(candidate.kind in ("card", "iban"))
        if _is_valid(candidate.kind, candidate.value)
        else -1
    )


def listed_start(candidate: Candidate) -> int:
    """Gazetteer: vote positive if a person's name starts with a known given name, or a card with a network prefix."""
    if candidate.kind == "name":
        return int(
            candidate.words[0] in gazetteers.GIVEN_NAMES and not impersonal(candidate)
        )
    return int(
        candidate.kind == "card"
        and candidate.value.startswith(gazetteers.CARD_PREFIXES)
    )


def listed_end(candidate: Candidate) -> int:
    """Gazetteer: vote positive if the value ends with a known family name, street type or top-level domain."""
    suffixes = {
        "name": gazetteers.FAMILY_NAMES,
        "address": gazetteers.STREET_TYPES,
        "email": gazetteers.TOP_LEVEL_DOMAINS,
    }
    return int(
        any(word in suffixes.get(candidate.kind, ()) for word in candidate.words[-1:])
    )


def impersonal(candidate: Candidate) -> int:
    """Gazetteer: vote negative if a name contains or precedes a non-person word, or starts with a title or keyword."""
    if candidate.kind != "name":
        return 0
    starts_with_cue = (
        candidate.words[0] in gazetteers.TITLES | gazetteers.CONTEXT_KEYWORDS["name"]
    )
    return -int(
        starts_with_cue
        or not gazetteers.NON_PERSON_WORDS.isdisjoint(
            candidate.words + candidate.after[:1]
        )
    )


def nearest_cue(candidate: Candidate) -> int:
    """Context: vote positive or negative based on the nearest preceding context keyword."""
    for word in reversed(candidate.before):
        if (
            word in gazetteers.CONTEXT_KEYWORDS[candidate.kind]
            or word in gazetteers.NEGATIVE_CONTEXT_KEYWORDS
        ):
            return -1 if word in gazetteers.NEGATIVE_CONTEXT_KEYWORDS else 1
    return 0


def titled(candidate: Candidate) -> int:
    """Context: vote positive if a name follows an honorific."""
    return int(
        candidate.kind == "name"
        and not gazetteers.TITLES.isdisjoint(candidate.before[-1:])
    )


def unannounced(candidate: Candidate) -> int:
    """Context: vote negative on a negative cue, or if there is no cue and the value alone does not indicate PII."""
    if context_vote := titled(candidate) or nearest_cue(candidate):
        return min(context_vote, 0)
    if candidate.kind == "name":
        return -int(not (listed_start(candidate) and listed_end(candidate)))
    return -int(usual_form(candidate) <= 0 and valid_number(candidate) <= 0)


LABELING_FUNCTIONS = (
    usual_form,
    valid_number,
    listed_start,
    listed_end,
    impersonal,
    nearest_cue,
    titled,
    unannounced,
)


def _is_valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    match kind:
        case "ip":
            return all(
                re.fullmatch("0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])", octet)
                for octet in value.split(".")
            )
        case "card":
            return 14 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 10 <= len(digits) <= 15
        case "national_id":
            return not re.match("000|666|9|...00|.....0000", digits)
        case "iban":
            iban = value.replace(" ", "")
            return (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            )
    return True


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
