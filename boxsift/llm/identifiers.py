"""Parsers that expand an anchor match to the full span of an identifier.

Each parser takes `text` with ASCII letters lowercased, the anchor's start (`place`) and end (`after`) offsets,
and `min_start`, the earliest offset at which the span may start. It returns `(start, end, is_valid)`, or None
if the surrounding text does not match the identifier's format. Parsers never backtrack over a run of
characters, so running time is linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Callable
from typing import NamedTuple

ParseResult = tuple[int, int, bool] | None

DIGITS = frozenset(string.digits)
ALPHANUMERIC = DIGITS | frozenset(string.ascii_lowercase)
DOMAIN_LABEL_CHARS = ALPHANUMERIC | {"-"}
LOCAL_PART_CHARS = ALPHANUMERIC | frozenset("._%+-")
PHONE_CHARS = DIGITS | frozenset(" ().-")
IPV6_CHARS = DIGITS | frozenset("abcdef:")
URL_AUTHORITY_CHARS = ALPHANUMERIC | frozenset("._~%!$&*+=:@-")
URL_PATH_CHARS = URL_AUTHORITY_CHARS | frozenset("/?#;")
SECRET_CHARS = ALPHANUMERIC | frozenset("_+/=.!@#$%^&*-")
QUOTES = frozenset("\"'")
ASSIGNMENT_CHARS = QUOTES | frozenset(" :=")
MAX_IPV6_LENGTH = 39

NON_DIGITS = re.compile(r"[^0-9]")
NUMBER_LABEL = re.compile(r"\.?(?: (?:number|no\.?|id))?[ :#]{1,3}")
HOUSE_AND_STREET = re.compile(r"(?<![\w.,-])[0-9]{1,5}(?: [^\W\d]{2,20}){1,2}\Z")
IBAN_HEAD = re.compile(r"[a-z]{2}[0-9]{2}")
SOCIAL_SECURITY_NUMBER = re.compile(
    r"(?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4}"
)


def _scan_forward(
    text: str, place: int, allowed: frozenset[str], most: int | None = None
) -> int:
    stop = len(text) if most is None else min(len(text), place + most)
    while place < stop and text[place] in allowed:
        place += 1
    return place


def _scan_backward(
    text: str, place: int, allowed: frozenset[str], min_start: int
) -> int:
    while place > min_start and text[place - 1] in allowed:
        place -= 1
    return place


def _scan_delimited_runs(
    text: str, place: int, allowed: frozenset[str], delimiters: str, most: int = -1
) -> tuple[int, int]:
    """Scan up to `most` runs of allowed characters separated by single delimiters. Return the end offset and count."""
    end, n_runs = place, 0
    while n_runs != most and (after := _scan_forward(text, place, allowed)) > place:
        end, n_runs, place = after, n_runs + 1, after + 1
        if after == len(text) or text[after] not in delimiters:
            break
    return end, n_runs


def _starts_word(text: str, place: int) -> bool:
    return place == 0 or not text[place - 1].isalnum()


def _find_value_start(text: str, place: int, after: int) -> int | None:
    """Return the start offset of the value after a label such as "account no.: ", or None if there is no label."""
    label = NUMBER_LABEL.match(text, after)
    return label.end() if label and _starts_word(text, place) else None


def passes_luhn(digits: str) -> bool:
    """Return True if the card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def email(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse an email address: a local part before the anchor and a domain of at least two labels after it."""
    start = _scan_backward(text, place, LOCAL_PART_CHARS, min_start)
    end, n_labels = _scan_delimited_runs(text, after, DOMAIN_LABEL_CHARS, ".")
    return (start, end, True) if start < place and n_labels > 1 else None


def ipv4(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse a dotted-quad IPv4 address. Valid if no octet exceeds 255."""
    start = _scan_backward(text, place, DIGITS, min_start)
    end, n_octets = _scan_delimited_runs(text, start, DIGITS, ".", 4)
    octets = (octet.lstrip("0").zfill(3) for octet in text[start:end].split("."))
    return (
        (start, end, all(len(octet) == 3 and octet <= "255" for octet in octets))
        if n_octets == 4
        else None
    )


def card(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse a card number, allowing single spaces or hyphens. Valid with 14 to 19 digits that pass the Luhn check."""
    end, _ = _scan_delimited_runs(text, place, DIGITS, " -")
    digits = NON_DIGITS.sub("", text[place:end])
    return place, end, 14 <= len(digits) <= 19 and passes_luhn(digits)


def phone(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse a phone number with a leading plus sign and common separators. Valid with 10 to 15 digits."""
    end = _scan_backward(
        text, _scan_forward(text, after, PHONE_CHARS), PHONE_CHARS - DIGITS, after
    )
    return place, end, 10 <= len(NON_DIGITS.sub("", text[place:end])) <= 15


def local_phone(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse a phone number without a country code after a keyword. Valid with 7 to 15 digits."""
    if (start := _find_value_start(text, place, after)) is None:
        return None
    end = _scan_backward(
        text, _scan_forward(text, start, PHONE_CHARS), PHONE_CHARS - DIGITS, start
    )
    return start, end, 7 <= len(NON_DIGITS.sub("", text[start:end])) <= 15


def ipv6(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse an IPv6 address around a colon. Valid if well formed, on word boundaries and with at least three groups."""
    start = _scan_backward(text, place, IPV6_CHARS, min_start)
    end = _scan_forward(text, after, IPV6_CHARS)
    is_standalone = _starts_word(text, start) and not text[end : end + 1].isalnum()
    if (
        not is_standalone
        or end - start > MAX_IPV6_LENGTH
        or sum(map(bool, text[start:end].split(":"))) < 3
    ):
        return start, end, False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return start, end, True


def login_url(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse a URL that has a scheme and user info before the host."""
    host_end = _scan_forward(text, after, URL_AUTHORITY_CHARS)
    user, _, host = text[after:host_end].rpartition("@")
    if not user or not host:
        return None
    return (
        place,
        _scan_backward(
            text,
            _scan_forward(text, host_end, URL_PATH_CHARS),
            frozenset(".!?:;"),
            after,
        ),
        True,
    )


def handle(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse an @handle. Valid with a username of 3 to 30 characters, after a space or at the start of the text."""
    end = _scan_forward(text, after, ALPHANUMERIC | {"_"})
    is_username = (
        3 <= end - after <= 30
        and not text[after:end].isdigit()
        and text[end : end + 1] != "("
    )
    return place, end, is_username and (place == 0 or text[place - 1] == " ")


def street(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse a street address: a house number and a one- or two-word name before a suffix such as "street"."""
    prefix = HOUSE_AND_STREET.search(text, max(min_start, place - 50), place)
    return (
        (prefix.start(), after, not text[after : after + 1].isalnum())
        if prefix
        else None
    )


def iban(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse an IBAN after a keyword, taking the fewest groups that total 15 to 34 characters and pass mod-97."""
    if (start := _find_value_start(text, place, after)) is None or not IBAN_HEAD.match(
        text, start
    ):
        return None
    for n_groups in range(1, 10):
        end, _ = _scan_delimited_runs(text, start, ALPHANUMERIC, " ", n_groups)
        code = text[start:end].replace(" ", "")
        if (
            15 <= len(code) <= 34
            and int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97
            == 1
        ):
            return start, end, True
    return None


def account(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse an account number after a keyword. Valid with 6 to 20 digits."""
    if (start := _find_value_start(text, place, after)) is None:
        return None
    end, _ = _scan_delimited_runs(text, start, DIGITS, " -")
    return start, end, 6 <= len(NON_DIGITS.sub("", text[start:end])) <= 20


def social_security(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse a nine-digit SSN after a keyword. Valid if the area, group and serial numbers are in assignable ranges."""
    if (start := _find_value_start(text, place, after)) is None:
        return None
    end, _ = _scan_delimited_runs(text, start, DIGITS, "-")
    return start, end, SOCIAL_SECURITY_NUMBER.fullmatch(text, start, end) is not None


def secret(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse the value assigned to a keyword such as "password". Valid with 8 or more characters including a digit."""
    start = _scan_forward(text, after, ASSIGNMENT_CHARS, most=6)
    if not _starts_word(text, place) or text[after:start].strip(" \"'") not in (
        ":",
        "=",
        ":=",
    ):
        return None
    end = _scan_forward(text, start, SECRET_CHARS)
    if text[end : end + 1] not in QUOTES:
        end = _scan_backward(text, end, frozenset("."), start)
    return start, end, end - start >= 8 and not DIGITS.isdisjoint(text[start:end])


def access_key(text: str, place: int, after: int, min_start: int) -> ParseResult:
    """Parse a cloud access key: a 20-character word that starts with a known prefix."""
    end = _scan_forward(text, after, ALPHANUMERIC)
    return place, end, end - place == 20 and _starts_word(text, place)


class Rule(NamedTuple):
    """A detection rule: the identifier type, the lowercase anchor strings that trigger it, and its parser."""

    kind: str
    anchors: tuple[str, ...]
    parse: Callable[[str, int, int, int], ParseResult]


# Identifier types that are detected by format alone.
BASE_RULES = (
    Rule("email", ("@",), email),
    Rule("ip", tuple(f"{digit}." for digit in string.digits), ipv4),
    Rule("card", tuple(string.digits), card),
    Rule("phone", tuple(f"+{digit}" for digit in string.digits), phone),
)
RULES = (
    *BASE_RULES,
    Rule("masked_email", ("[at]", "(at)", " [at] ", " (at) "), email),
    Rule("ipv6", (":",), ipv6),
    Rule(
        "login_url",
        ("http://", "https://", "ftp://", "ssh://", "mysql://", "postgresql://"),
        login_url,
    ),
    Rule("handle", ("@",), handle),
    Rule("street", (" street", " avenue", " road", " boulevard"), street),
    Rule("local_phone", ("tel", "telephone", "phone", "mobile", "fax"), local_phone),
    Rule("iban", ("iban",), iban),
    Rule("account", ("account", "acct"), account),
    Rule("ssn", ("ssn", "social security"), social_security),
    Rule(
        "secret", ("password", "passwd", "secret", "token", "api_key", "apikey"), secret
    ),
    Rule("access_key", ("akia",), access_key),
)
