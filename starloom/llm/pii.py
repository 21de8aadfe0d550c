"""Detect and mask PII: regexes find candidate spans, validators confirm them and context words adjust their scores.

Every pattern runs in linear time, even on long runs of letters or digits.
"""

import ipaddress
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from starloom.functions import ColumnOrName
from starloom.llm.workers import map_texts

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release revision serial sku tracking version".split()
)

_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_WORD = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `hint` is an RE2 prefilter that must match within every match of `pattern`; texts without it are
    skipped. A valid match gets the base `score`, boosted if a `context` word is nearby.

    A pattern that greedily consumes a run of digits fails validation when two numbers are adjacent. If
    `within` names an earlier kind, only that kind's invalid matches are searched, with overlaps allowed.
    """

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    context: str
    within: str | None = None


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(match: str) -> bool:
    account = match.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
        == 1
    )


def _is_card(match: str) -> bool:
    return (
        len(match) >= 16
        and 16 <= len(_extract_digits(match)) <= 19
        and passes_luhn(match)
    )


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_routing_number(match: str) -> bool:
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(match), cycle((3, 7, 1)))
        )
        % 10
        == 0
    )


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
# Four-digit prefixes of the major card networks. These do not match years (19xx or 20xx).
_CARD_ISSUER = "(?:2[2-7]|35|4[0-9]|5[1-5]|6[0-9])[0-9]{2}"
_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_ADDRESS_WORDS = "address client host ip login server"

# These score high enough to be reported regardless of context.
BASE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        # Anchoring to the start of a run of these characters, or the end of the previous match, loses no matches.
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_valid=bool,
        score=0.9,
        context="contact correo courriel email mail",
    ),
    Recognizer(
        "ip",
        r"\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.75,
        _ADDRESS_WORDS,
    ),
    Recognizer(
        "card",
        "(?:[0-9][ -]?){15}",
        "[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.8,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.75, _PHONE_WORDS
    ),
)
# Recognizers with a base score below `MIN_SCORE` only report matches near one of their context words.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        kind="adjoining_card",
        hint="(?:[0-9][ -]?){15}",
        pattern=rf"(?<![0-9])(?:[0-9]{{16,19}}|{_CARD_ISSUER}([ -])[0-9]{{4}}(?:\1[0-9]{{4}}){{2}})(?![0-9])",
        is_valid=passes_luhn,
        score=0.6,
        context=_CARD_WORDS,
        within="card",
    ),
    Recognizer(
        kind="adjoining_phone",
        hint=r"\+[0-9]",
        pattern=r"\+[1-9](?:[ ().-]{0,2}[0-9]){7,14}(?![0-9])",
        is_valid=bool,
        score=0.6,
        context=_PHONE_WORDS,
        within="phone",
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        rf"\b(?:{_IBAN})\b",
        passes_mod_97,
        0.9,
        "account bank iban konto",
    ),
    Recognizer(
        kind="ipv6",
        hint=":[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        is_valid=_is_ipv6,
        score=0.6,
        context=_ADDRESS_WORDS,
    ),
    Recognizer(
        kind="short_card",
        hint="(?:[0-9][ -]?){13}",
        pattern=r"(?<!\w|[0-9][ -])[34](?:[ -]?[0-9]){12,14}(?!\w|[ -][0-9])",
        is_valid=passes_luhn,
        score=0.4,
        context=_CARD_WORDS,
    ),
    Recognizer(
        kind="national_phone",
        hint="[0-9]{3}[ .-][0-9]{4}",
        pattern=r"(?<![\w+]|[0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        is_valid=bool,
        score=0.4,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        kind="ssn",
        hint="-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_valid=_is_social_security_number,
        score=0.4,
        context="security social ssn taxpayer",
    ),
    Recognizer(
        "bank_routing",
        "[0-9]{9}",
        r"\b[0-9]{9}\b",
        _is_routing_number,
        0.25,
        "aba bank routing transit",
    ),
)


def find_pii_spans(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in the full text as an array of `kind`, `start`, `end` and `score` (0 to 1) structs.

    Offsets are zero-based code point indices, and `end` is exclusive. Spans are ordered by recognizer,
    then by start. Each kind reports its leftmost non-overlapping matches, and an invalid match is not
    retried in a shorter form. PII found inside an invalid match is reported as an `adjoining_*` kind,
    with overlapping matches merged into one span. Null or empty text has no spans.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = dict(_find_in_batch(texts, recognizers, min_score))
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], pa.list_(_SPAN)
        )

    return map_texts(
        text,
        find_spans,
        "array<struct<kind: string, start: long, end: long, score: double>>",
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the `spans` from `find_pii_spans` for every row, including duplicates and null IDs."""
    return docs.select(
        "doc_id", find_pii_spans("text", recognizers, min_score).alias("spans")
    )


def mask_pii(
    text: ColumnOrName,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each PII span with a placeholder such as `[EMAIL]`, or return null if the text has no spans.

    Overlapping spans are merged and replaced with the first span's placeholder.
    """

    def mask(texts: pa.Array) -> pa.Array:
        masked = {
            row: _mask(texts[row].as_py(), spans)
            for row, spans in _find_in_batch(texts, recognizers, min_score)
        }
        return pa.array([masked.get(row) for row in range(len(texts))], pa.string())

    return map_texts(text, mask, "string")


def _find_in_batch(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> Iterator[tuple[int, list[Span]]]:
    prefilter = "|".join(recognizer.hint for recognizer in recognizers)
    rows = np.flatnonzero(pc.match_substring_regex(texts, prefilter))
    candidates = texts.take(rows)
    hint_masks = zip(
        *(
            pc.match_substring_regex(candidates, recognizer.hint).to_pylist()
            for recognizer in recognizers
        )
    )
    compiled = [
        (recognizer, regex.compile(recognizer.pattern)) for recognizer in recognizers
    ]
    for row, text, hint_mask in zip(rows.tolist(), candidates.to_pylist(), hint_masks):
        if spans := _find_in_text(text, compress(compiled, hint_mask), min_score):
            yield row, spans


def _find_in_text(
    text: str, compiled: Iterable[tuple[Recognizer, regex.Pattern]], min_score: float
) -> list[Span]:
    spans, invalid_ranges = [], defaultdict(list)
    for recognizer, pattern in compiled:
        search_ranges = (
            invalid_ranges[recognizer.within] if recognizer.within else [(0, len(text))]
        )
        searches = (
            pattern.finditer(text, *bounds, overlapped=bool(recognizer.within))
            for bounds in search_ranges
        )
        for match in chain.from_iterable(searches):
            if not recognizer.is_valid(match[0]):
                invalid_ranges[recognizer.kind].append(match.span())
            elif (score := _score_match(recognizer, text, *match.span())) >= min_score:
                _add_span(spans, Span(recognizer.kind, *match.span(), score))
    return spans


def _add_span(spans: list[Span], span: Span) -> None:
    if spans and (last := spans[-1]).kind == span.kind and span.start < last.end:
        spans[-1] = last._replace(
            end=max(last.end, span.end), score=max(last.score, span.score)
        )
    else:
        spans.append(span)


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    """Adjust the recognizer's base score using the context words around a match.

    Only whole words count, so the window extends one extra character on each side and any word that
    reaches that character is ignored.
    """
    window_start = start - CONTEXT_CHARS - 1
    window_end = end + CONTEXT_CHARS + 1
    words = [
        *_WORD.finditer(text, max(window_start, 0), start),
        *_WORD.finditer(text, end, window_end),
    ]
    context_words = {
        word[0].lower()
        for word in words
        if window_start < word.start() and word.end() < window_end
    }
    boost = 0 if context_words.isdisjoint(recognizer.context.split()) else CONTEXT_BOOST
    penalty = 0 if context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS) else CONTEXT_PENALTY
    return round(min(max(recognizer.score + boost - penalty, 0.0), 1.0), 6)


def _mask(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
