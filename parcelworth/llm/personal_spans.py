"""Candidate PII span detection and the weak supervision labeling functions that vote on spans."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from parcelworth.llm.gazetteers import (
    CARD_PREFIXES,
    NEGATIVE_CONTEXT_KEYWORDS,
    CONTEXT_KEYWORDS,
    GIVEN_NAMES,
    NAME_STOPWORDS,
    RESERVED_NETWORKS,
    ROLE_MAILBOXES,
    STREET_TYPES,
    SURNAMES,
    TOLL_FREE_CODES,
    TOP_LEVEL_DOMAINS,
)

PII_TYPES = ("email", "ip", "card", "phone", "national_id", "name", "address")
FOR, ABSTAIN, AGAINST = 1, 0, -1
_CONTEXT_WORDS, _CONTEXT_CHARACTERS = 3, 48


class Candidate(NamedTuple):
    """A span with code point offsets (end exclusive). `certain` spans need no classifier."""

    kind: str
    start: int
    end: int
    certain: bool
    text: str
    words: list[str]
    words_before: list[str]


class PatternDetector(NamedTuple):
    """A regex run only on texts that match `trigger`. Matches that pass `check` are certain."""

    kind: str
    trigger: str
    pattern: str
    check: Callable[[str], bool] | None = None


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


# Group 1 captures the span. Every pattern runs in linear time: when a run of characters fails to
# match, a fallback alternative or a lookbehind prevents retrying at each position in that run.
DETECTORS = (
    PatternDetector(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+",
        check=bool,
    ),
    PatternDetector(
        "ip", "[0-9]", r"(?<![0-9])([0-9]++(?:\.[0-9]++){3})", check=is_ip_address
    ),
    PatternDetector(
        "card", "[0-9]", r"([0-9](?:[\x20-]?[0-9])++)", check=is_card_number
    ),
    PatternDetector(
        "phone", "[0-9]", r"(\+[0-9][\x20().0-9-]+[0-9])", check=is_phone_number
    ),
    PatternDetector(
        "email",
        r" \[at\] ",
        r"(?<![\w.+-])([\w.+-]++ \[at\] [\w-]++(?:(?:\.| \[dot\] )[\w-]++)++)",
    ),
    PatternDetector(
        "phone",
        "[0-9]",
        r"(?<![\w(])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b",
    ),
    PatternDetector(
        "card",
        "[0-9]",
        r"(?<![0-9])([0-9]{4}([ -]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4})(?![0-9])",
    ),
    PatternDetector(
        "national_id", "[0-9]", r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"
    ),
    PatternDetector(
        "address", "[0-9]", r"(?<![\w.-])([0-9]{1,5}(?: [A-Z][a-z]++){2,4})\b"
    ),
)
# The lookahead allows overlapping pairs, as in "Dear Jane Doe".
_CAPITALISED_PAIR = r"[A-Z](?<!\w.)[a-z]++(?=( [A-Z][a-z]++)\b)"


def find_candidates(text: str) -> list[Candidate]:
    """Return all certain spans in a text, plus the uncertain spans that do not overlap them."""
    spans = dict.fromkeys(_iter_spans(text))
    certain_mask = bytearray(len(text) if spans else 0)
    for _, start, end, is_certain in spans:
        if is_certain:
            certain_mask[start:end] = b"\x01" * (end - start)
    return [
        _build_candidate(text, kind, start, end, is_certain)
        for kind, start, end, is_certain in spans
        if is_certain or certain_mask.find(1, start, end) < 0
    ]


def _iter_spans(text: str) -> Iterator[tuple[str, int, int, bool]]:
    triggers = {detector.trigger for detector in DETECTORS}
    matched_triggers = {trigger for trigger in triggers if re.search(trigger, text)}
    for kind, trigger, pattern, validator in DETECTORS:
        for match in re.finditer(pattern, text) if trigger in matched_triggers else ():
            # Skip digit sequences that are too short to be even a candidate card number.
            if match[1] and (kind != "card" or len(match[1]) >= 13):
                yield kind, *match.span(1), bool(validator and validator(match[1]))
    for match in re.finditer(_CAPITALISED_PAIR, text):
        if match[0] != match[1][1:]:
            yield "name", match.start(), match.end(1), False


def _build_candidate(
    text: str, kind: str, start: int, end: int, is_certain: bool
) -> Candidate:
    words_before = _tokenize_lowercase(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    )[-_CONTEXT_WORDS:]
    span_text = text[start:end]
    return Candidate(
        kind,
        start,
        end,
        is_certain,
        span_text,
        _tokenize_lowercase(span_text),
        words_before,
    )


def _tokenize_lowercase(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


# The usual format of each PII type. Names, addresses and digit-only spans have no distinctive format.
FORMAT_PATTERNS = {
    "email": r"[^@ ]{1,64}(@| \[at\] ).{1,255}[. ][A-Za-z]{2,24}",
    "ip": r"((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.|$)){4}",
    "card": r"[0-9]{4}([ -])([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
    "phone": r"(\+[0-9]{1,3}[ .-]?)?\(?[1-9][0-9]{0,3}\)?([ .-]?[0-9]{2,4}){2,4}",
    "national_id": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
}


def by_layout(span: Candidate) -> int:
    if span.kind not in FORMAT_PATTERNS or span.text.isdigit():
        return ABSTAIN
    return FOR if re.fullmatch(FORMAT_PATTERNS[span.kind], span.text) else AGAINST


def by_check(span: Candidate) -> int:
    if span.certain or (span.kind == "card" and is_card_number(span.text)):
        return FOR
    return (
        AGAINST if span.kind in ("ip", "card") or span.text.startswith("+") else ABSTAIN
    )


def by_known_start(span: Candidate) -> int:
    if span.kind == "card":
        return FOR if span.text.startswith(CARD_PREFIXES) else AGAINST
    if span.kind == "name":
        return FOR if span.words[0] in GIVEN_NAMES else AGAINST
    return ABSTAIN


def by_known_end(span: Candidate) -> int:
    suffixes_by_kind = {
        "email": TOP_LEVEL_DOMAINS,
        "name": SURNAMES,
        "address": STREET_TYPES,
    }
    if span.kind not in suffixes_by_kind:
        return ABSTAIN
    return AGAINST if suffixes_by_kind[span.kind].isdisjoint(span.words[-1:]) else FOR


def by_impersonal_entry(span: Candidate) -> int:
    is_non_personal = (
        (span.kind == "email" and not ROLE_MAILBOXES.isdisjoint(span.words[:1]))
        or (span.kind == "ip" and span.text.startswith(RESERVED_NETWORKS))
        or (
            span.kind == "phone"
            and extract_digits(span.text)[-10:-7] in TOLL_FREE_CODES
        )
        or (span.kind == "name" and not NAME_STOPWORDS.isdisjoint(span.words))
    )
    return AGAINST if is_non_personal else ABSTAIN


def by_cue(span: Candidate) -> int:
    return ABSTAIN if CONTEXT_KEYWORDS[span.kind].isdisjoint(span.words_before) else FOR


def by_counter_cue(span: Candidate) -> int:
    return (
        ABSTAIN if NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(span.words_before) else AGAINST
    )


# Two labeling functions use patterns, three use gazetteers and two use context keywords.
LABELING_FUNCTIONS = (
    by_layout,
    by_check,
    by_known_start,
    by_known_end,
    by_impersonal_entry,
    by_cue,
    by_counter_cue,
)
