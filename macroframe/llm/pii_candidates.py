"""Generate candidate PII spans and extract their numeric features.

The generators favor recall, so their matches overlap and include false positives such as dates, versions and order
numbers. All of them run in time linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
CONTEXT_CHARS = 32

Finder = Callable[[str], Iterator[tuple[int, int]]]


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(number: str) -> bool:
    doubled = number[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, number[::-2] + doubled)) % 10 == 0


def _is_card(value: str) -> bool:
    return 13 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    return all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in re.findall("[0-9]+", value)
    )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _is_ssn(value: str) -> bool:
    return bool(
        re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", extract_digits(value))
    )


def _has_letter_ending(value: str) -> bool:
    return value[-2:].isalpha()


def _make_regex_finder(pattern: str) -> Finder:
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(match.lastindex or 0) for match in compiled.finditer(text)
    )


_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Scanning left from each domain avoids a quadratic search for the local part in long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else start + 1


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that finds and validates candidates for one kind of PII.

    ``find`` runs only on texts that match the RE2 prefilter ``trigger``, and ``is_valid`` validates each match.
    Valid matches from a ``strict`` generator are marked ``certain`` and are redacted regardless of the model's score.
    """

    kind: str
    trigger: str
    find: Finder
    is_valid: Callable[[str], bool]
    strict: bool = False


_DIGIT = "[0-9]"
_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| @ | AT )"
_DOT = r"(?: ?[\[(](?:dot|DOT|\.)[\])] ?| dot | DOT |\.)"
_LEFT_BOUNDARY = r"(?<![\w+.-])"

GENERATORS = (
    CandidateGenerator("email", "@", _find_emails, bool, strict=True),
    CandidateGenerator(
        "ip",
        _DIGIT,
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        strict=True,
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        _make_regex_finder(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        strict=True,
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        strict=True,
    ),
    CandidateGenerator(
        "email",
        _AT,
        _make_regex_finder(
            rf"{_LEFT_BOUNDARY}[\w.+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++)++"
        ),
        _has_letter_ending,
    ),
    CandidateGenerator(
        "ip",
        r"\[\.\]",
        _make_regex_finder(r"\b[0-9]{1,3}(?:(?:\[\.\]|\.)[0-9]{1,3}){3}\b"),
        _is_ipv4,
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]{0,4}:",
        _make_regex_finder(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b"),
        _is_ipv6,
    ),
    # The lookahead allows overlapping matches, so a card number is found even when it is next to other digits.
    CandidateGenerator(
        "card",
        _DIGIT,
        _make_regex_finder(r"\b(?=([0-9]{4}(?:[ .-]?[0-9]{4}){3})\b)"),
        _is_card,
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        _make_regex_finder(
            rf"{_LEFT_BOUNDARY}(?:\([0-9]{{2,5}}\) ?|[0-9]{{2,5}}[ ./-]?)[0-9]{{2,8}}(?:[ .-][0-9]{{2,5}}){{0,4}}\b"
        ),
        _is_phone,
    ),
    CandidateGenerator(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _make_regex_finder(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _is_iban,
    ),
    CandidateGenerator(
        "ssn",
        _DIGIT,
        _make_regex_finder(r"\b[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"),
        _is_ssn,
    ),
)

# The shortest span worth redacting is an email address like a@b.c.
_MIN_CHARS = 5


class Candidate(NamedTuple):
    row: int
    start: int
    end: int
    kind: str
    certain: bool


def generate_candidates(texts: pa.Array) -> tuple[list[Candidate], np.ndarray]:
    """Return the candidate spans (code point offsets, exclusive end) and a matrix with one feature row per span."""
    triggers = {generator.trigger for generator in GENERATORS}
    matched_rows = _find_matching_rows("|".join(triggers), texts)
    subset = texts.take(matched_rows)
    values = subset.to_pylist()
    trigger_rows = {
        trigger: _find_matching_rows(trigger, subset) for trigger in triggers
    }

    candidates, features = [], []
    for generator_index, generator in enumerate(GENERATORS):
        one_hot = [i == generator_index for i in range(len(GENERATORS))]
        for row in trigger_rows[generator.trigger]:
            text = values[row]
            for start, end in generator.find(text):
                if end - start >= _MIN_CHARS:
                    valid = generator.is_valid(value := text[start:end])
                    candidates.append(
                        Candidate(
                            int(matched_rows[row]),
                            start,
                            end,
                            generator.kind,
                            valid and generator.strict,
                        )
                    )
                    features.append(
                        [
                            *one_hot,
                            valid,
                            *_format(value),
                            *_extract_context_features(
                                text, start, end, generator.kind
                            ),
                        ]
                    )
    return candidates, np.array(features, np.float32)


def _find_matching_rows(pattern: str, texts: pa.Array) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )


def _format(value: str) -> list[int]:
    digits = extract_digits(value)
    group_lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    features = [
        len(value),
        len(digits),
        len(set(digits)),
        int(digits[:1] or -1),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
    ]
    return [*features, max(group_lengths), *map(value.count, " -.(:/")]


# Context keywords that indicate each kind of PII, followed by keywords that indicate non-PII numbers.
_CUES = {
    "email": re.compile(r"mail|contact|write|reach|kontakt|courriel|correo"),
    "ip": re.compile(r"\bip|host|address|client|login|connect"),
    "card": re.compile(r"card|visa|amex|pay|karte|carte|tarjeta"),
    "phone": re.compile(r"\bt[eé]l|phone|call|fax|mobil|móvil|anruf|appel|llam"),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta"),
    "ssn": re.compile(r"ssn|social|taxpayer"),
}
_OTHER_CUES = re.compile(
    r"order|invoice|serial|tracking|version|build|release|isbn|\bref|\bid\b|item|total|price|date"
)


def _extract_context_features(text: str, start: int, end: int, kind: str) -> list[int]:
    before = text[max(0, start - CONTEXT_CHARS) : start].lower()
    after = text[end : end + CONTEXT_CHARS].lower()
    cues = [
        bool(pattern.search(context))
        for pattern in (_CUES[kind], _OTHER_CUES)
        for context in (before, after)
    ]
    return [
        *cues,
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:2])),
    ]


def _character_class(character: str) -> int:
    """Encode a character as an ordinal feature, from likely delimiter to likely continuation of a value.

    0 is empty or whitespace, 1 a letter, 2 any other character, 3 a connector and 4 a digit.
    """
    if not character.strip():
        return 0
    return (
        4
        if character.isdigit()
        else 3 if character in "-/_+#" else 1 if character.isalpha() else 2
    )
