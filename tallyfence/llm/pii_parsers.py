"""Parsers that expand an anchor match into a PII span.

Each parser takes the text, the anchor's start and end, and ``floor``, the lowest offset a match may
start at. It returns the parsed span and whether it is valid, or None if there is no match.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple


class ParseResult(NamedTuple):
    """The span consumed by a parser, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


Parser = Callable[[str, int, int, int], ParseResult | None]

_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_IPV6_CHAR_RUN = re.compile(r"[0-9A-Fa-f:]*")
_URL_CREDENTIALS = re.compile(r"([^\s/:@]+:[^\s/@]+)@")
_LABEL = r"(?i:\s(?:number|no\.?|id))?(?:\sis)?[\s:#=]{1,4}"
_IBAN = re.compile(_LABEL + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT = re.compile(_LABEL + r"([0-9](?:[ -]?[0-9]){5,19})(?![0-9])")
_NATIONAL_ID = re.compile(
    _LABEL + r"((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?[0-9]{4})\b"
)
_LOCAL_PHONE = re.compile(_LABEL + r"(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})(?![0-9])")
_SECRET_ASSIGNMENT = re.compile(r"""["']?\s?[:=]\s?["']?([^\s"',;]{6,}+)""")
_KEY_BODY = re.compile(r"[A-Za-z0-9_-]{16,}+")
_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4} \Z"
)
_ADDRESS_LOOKBACK_CHARS = 80


def email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email address around an at-sign, requiring a local part and a dotted domain."""
    span_start = _scan_left(text, start, floor, _LOCAL_PART)
    domain = _DOMAIN.match(text, end)
    return (
        ParseResult(span_start, domain.end()) if domain and span_start < start else None
    )


def ip(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IPv4 address starting at a digit; valid if no octet exceeds 255."""
    if match := _DOTTED_QUAD.match(text, start):
        octets = [part.lstrip("0") for part in match[0].split(".")]
        return ParseResult(
            *match.span(), all((len(part), part) <= (3, "255") for part in octets)
        )
    return None


def card(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a card number starting at a digit; valid if 13 to 19 digits pass the Luhn check."""
    if match := _DIGIT_GROUPS.match(text, start):
        digits = _extract_digits(match[0])
        return ParseResult(
            *match.span(), 13 <= len(digits) <= 19 and _passes_luhn(digits)
        )
    return None


def phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an international phone number starting at a plus sign; valid with 9 to 15 digits."""
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and ParseResult(
        *match.span(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an IPv6 address around a colon; valid if well formed with at least three groups."""
    span_start = _scan_left(text, start, floor, _IPV6_CHARS)
    span_end = _IPV6_CHAR_RUN.match(text, end).end()
    address = text[span_start:span_end]
    is_delimited = not (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    n_groups = sum(map(bool, address.split(":")))
    return ParseResult(
        span_start, span_end, is_delimited and n_groups >= 3 and _is_ipv6(address)
    )


def street(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a house number and capitalised street name ending in a suffix such as "Street"."""
    if not text[start].isupper() or text[end : end + 1].isalnum():
        return None
    match = _ADDRESS_PREFIX.search(
        text, max(start - _ADDRESS_LOOKBACK_CHARS, floor), start
    )
    return match and ParseResult(match.start(), end)


def iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the longest account number with valid check digits after the keyword "IBAN"."""
    if match := _IBAN.match(text, end):
        span_start, span_end = match.span(1)
        for stop in range(span_end, span_start + 14, -1):
            code = text[span_start:stop].replace(" ", "")
            number = int("".join(str(int(char, 36)) for char in code[4:] + code[:4]))
            if (
                number % 97 == 1
                and text[stop - 1] != " "
                and not text[stop : stop + 1].isalnum()
            ):
                return ParseResult(span_start, stop)
    return None


def assigned_secret(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the value assigned to a keyword such as "password"; valid if it contains a digit."""
    match = _SECRET_ASSIGNMENT.match(text, end)
    return match and ParseResult(*match.span(1), bool(_extract_digits(match[1])))


def prefixed_key(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an access key with a known prefix; valid unless its body is all lowercase letters."""
    match = _KEY_BODY.match(text, end)
    return match and ParseResult(
        start, match.end(), not (match[0].isalpha() and match[0].islower())
    )


def _make_anchored_parser(pattern: re.Pattern) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> ParseResult | None:
        match = pattern.match(text, end)
        return match and ParseResult(*match.span(1))

    return parse


login = _make_anchored_parser(_URL_CREDENTIALS)
account = _make_anchored_parser(_ACCOUNT)
national_id = _make_anchored_parser(_NATIONAL_ID)
local_phone = _make_anchored_parser(_LOCAL_PHONE)


def _scan_left(text: str, start: int, floor: int, allowed: frozenset[str]) -> int:
    while start > floor and text[start - 1] in allowed:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True
