"""Parsers that expand an anchor into a PII span and validate it.

Each parser takes the text, the anchor's start and end, and the minimum offset it may expand to. It
returns the parsed span and its validity, or ``None`` if nothing matched. Patterns are only matched
around the anchor, which avoids repeatedly rescanning the same text.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple


class ParseResult(NamedTuple):
    """A parsed span, with an exclusive end, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]


class Detector(NamedTuple):
    """A PII kind with its anchor strings and parser."""

    kind: str
    anchors: tuple[str, ...]
    parse: Parser


_ALPHANUMERIC = string.ascii_letters + string.digits
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IPV4_SUFFIX = re.compile(r"(?:\.[0-9]+){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_AND_PASSWORD = re.compile(r"[^\s/:@]+:[^\s/@]+(?=@)")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_HOUSE_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][a-z'.]*|[0-9]+[a-z]{2})){1,3}\Z"
)
# Separates a keyword from its value: optional words like "number" or "is", then delimiters.
_KEYWORD_SUFFIX = r"""(?i:[ _](?:number|no\.?|id))?(?: is)?["' :#=]{1,5}"""
_MAX_STREET_LENGTH = 64


def _expand_left(text: str, start: int, min_start: int, allowed_chars: str) -> int:
    while start > min_start and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_email(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    span_start = _expand_left(text, start, min_start, _ALPHANUMERIC + "._%+-")
    domain = span_start < start and _DOMAIN.match(text, end)
    return ParseResult(span_start, domain.end()) if domain else None


def _parse_ipv4(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    span_start = _expand_left(text, start, min_start, string.digits)
    if not (suffix := span_start < start and _IPV4_SUFFIX.match(text, start)):
        return None
    octets = (
        octet.lstrip("0").zfill(3)
        for octet in text[span_start : suffix.end()].split(".")
    )
    return ParseResult(
        span_start,
        suffix.end(),
        all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    if not (match := _GROUPED_DIGITS.match(text, start)):
        return None
    digits = _extract_digits(match[0])
    return ParseResult(*match.span(), 12 <= len(digits) <= 19 and passes_luhn(digits))


def _parse_phone(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    match = _INTERNATIONAL_NUMBER.match(text, start)
    return match and ParseResult(
        *match.span(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_url_credentials(
    text: str, start: int, end: int, min_start: int
) -> ParseResult | None:
    match = _USER_AND_PASSWORD.match(text, end)
    return match and ParseResult(*match.span())


def _parse_ipv6(text: str, start: int, end: int, min_start: int) -> ParseResult:
    span_start = _expand_left(text, start, min_start, string.hexdigits + ":")
    span_end = _HEX_GROUPS.match(text, start).end()
    groups = [group for group in text[span_start:span_end].split(":") if group]
    is_delimited = not (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    try:
        valid = (
            is_delimited
            and len(groups) > 2
            and bool(ipaddress.IPv6Address(text[span_start:span_end]))
        )
    except ValueError:
        valid = False
    return ParseResult(span_start, span_end, valid)


def _parse_iban(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
    """Parse the longest valid IBAN, anchored on its second letter and first check digit."""
    span_start = start - 1
    starts_word = (
        span_start >= min_start and not text[span_start - 1 : span_start].isalnum()
    )
    if not (match := starts_word and _IBAN.match(text, span_start)):
        return None
    for span_end in range(match.end(), span_start + 14, -1):
        iban = text[span_start:span_end].replace(" ", "")
        ends_word = (
            text[span_end - 1] != " " and not text[span_end : span_end + 1].isalnum()
        )
        digits = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
        if ends_word and len(iban) >= 15 and int(digits) % 97 == 1:
            return ParseResult(span_start, span_end)
    return None


def _parse_street_address(
    text: str, start: int, end: int, min_start: int
) -> ParseResult | None:
    match = _HOUSE_AND_STREET.search(
        text, max(min_start, start - _MAX_STREET_LENGTH), start
    )
    return (
        ParseResult(match.start(), end)
        if match and not text[end : end + 1].isalnum()
        else None
    )


def _make_keyword_parser(value_pattern: str) -> Parser:
    """Build a parser that matches ``value_pattern`` after a keyword at the start of a word."""
    pattern = re.compile(f"{_KEYWORD_SUFFIX}({value_pattern})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, min_start: int) -> ParseResult | None:
        match = not text[start - 1 : start].isalnum() and pattern.match(text, end)
        return ParseResult(*match.span(1)) if match else None

    return parse


def _pairs(prefixes: Iterable[str], suffixes: str) -> tuple[str, ...]:
    return tuple(prefix + suffix for prefix in prefixes for suffix in suffixes)


def _keyword_variants(*words: str) -> tuple[str, ...]:
    case_funcs = (str.lower, str.upper, str.title, str.capitalize)
    return tuple(
        dict.fromkeys(case_func(word) for word in words for case_func in case_funcs)
    )


# Detectors for PII kinds that can be identified by format alone.
BASE_DETECTORS = (
    Detector("email", ("@",), _parse_email),
    Detector("ip", _pairs(".", string.digits), _parse_ipv4),
    Detector("card", tuple(string.digits), _parse_card),
    Detector("phone", _pairs("+", string.digits), _parse_phone),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector("credentials", ("://",), _parse_url_credentials),
    Detector("ipv6", _pairs(":", string.hexdigits), _parse_ipv6),
    Detector("iban", _pairs(string.ascii_uppercase, string.digits), _parse_iban),
    Detector(
        "address",
        (
            " Street",
            " St.",
            " Avenue",
            " Ave",
            " Road",
            " Rd",
            " Boulevard",
            " Lane",
            " Drive",
        ),
        _parse_street_address,
    ),
    Detector(
        "account",
        _keyword_variants("account", "acct", "routing"),
        _make_keyword_parser("[0-9](?:-?[0-9]){5,19}"),
    ),
    Detector(
        "ssn",
        _keyword_variants("ssn", "social security"),
        _make_keyword_parser(
            "(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
        ),
    ),
    Detector(
        "local_phone",
        _keyword_variants("tel", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(r"\(?[0-9](?:[ ).-]{0,2}[0-9]){6,11}"),
    ),
    Detector(
        "secret",
        _keyword_variants(
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "api key",
            "bearer",
        ),
        _make_keyword_parser(
            r"(?=[A-Za-z_+/.-]{0,64}[0-9])[A-Za-z0-9_+/.-]{11,}[A-Za-z0-9]"
        ),
    ),
)
