"""Detection and redaction of personally identifiable information (PII) using anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, colons, schemes and cue words. A small
deterministic parser then expands each anchor to a candidate and validates it. Each parser resumes after its last
candidate, valid or not, so spans of the same kind never overlap and the runtime is linear in the text length.

``email``    a local part, an at-sign and a domain of two or more labels
``ip``       four dot-separated numbers up to 255
``card``     13 to 19 digits that pass the Luhn check, optionally separated by single spaces or hyphens
``phone``    a plus sign and 9 to 15 digits, optionally with spaces, parentheses, dots and hyphens
``url``      a URL that contains credentials, or whose path or query identifies a user or a session
``ipv6``     a valid IPv6 address of three or more groups
``contact``  a phone number without a plus sign after a cue word, or an email address obfuscated with ``[at]``
``street``   a house number and a capitalised name before a word such as ``Street``, or a number after ``-straße``
``account``  after a cue word: an IBAN with a valid checksum, a social security number or another account number
``secret``   the value assigned to a password, key or token
"""

import ipaddress
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, transform

from newslens.functions.columns import ColumnOrName
from newslens.llm.batches import batch_udf

# The kinds detected by format alone, and all kinds in span output order.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "ipv6", "contact", "street", "account", "secret")

_DIGITS = string.digits
_ALPHANUMERIC = string.ascii_letters + _DIGITS
_ACCOUNT_CUES = (
    "account",
    "acct",
    "passport",
    "customer id",
    "konto",
    "kontonummer",
    "compte",
    "cuenta",
)
_SECRET_CUES = (
    "password",
    "passwd",
    "secret",
    "token",
    "apikey",
    "api key",
    "api_key",
    "api-key",
    "access_key",
)
_PHONE_CUES = ("tel", "telephone", "phone", "mobile", "fax", "telefon", "telefono")
_OBFUSCATED_ATS = ("[at]", "(at)")
_OBFUSCATED_DOTS = (".", "[dot]", "(dot)", " [dot] ", " (dot) ")
_STREET_CUES = ("street", "avenue", "road", "boulevard", "lane")
# Anchors are matched against a copy of the text with each non-ASCII character replaced by a question mark.
_STREET_ENDINGS = ("stra?e ", "strasse ")
_MAX_STREET_WORDS = 3
# Words allowed between a cue and its number, and URL substrings that identify a person.
_FILLERS = ("no", "nr", "num", "number", "id", "is")
_PERSONAL_URL_PARTS = (
    "/~",
    "/user/",
    "/users/",
    "/profile/",
    "user=",
    "username=",
    "email=",
    "token=",
    "session=",
)


class Span(NamedTuple):
    """A PII match with 0-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start (``at``) and end (``after``), and the previous candidate's end
# (``floor``). It returns a candidate as (start, end, is_valid).
_Candidate = tuple[int, int, bool]
_Parser = Callable[[str, int, int, int], _Candidate]


def _skip_chars(text: str, at: int, chars: str) -> int:
    while at < len(text) and text[at] in chars:
        at += 1
    return at


def _skip_chars_backward(text: str, at: int, floor: int, chars: str) -> int:
    while at > floor and text[at - 1] in chars:
        at -= 1
    return at


def _find_group_ends(
    text: str, at: int, chars: str, separators: str, max_groups: int | None = None
) -> list[int]:
    """Return the end offsets of up to ``max_groups`` consecutive runs of ``chars``, delimited by single separators."""
    ends = []
    while len(ends) != max_groups and (end := _skip_chars(text, at, chars)) > at:
        ends.append(end)
        if end == len(text) or text[end] not in separators:
            break
        at = end + 1
    return ends


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _parse_email(text: str, at: int, after: int, floor: int) -> _Candidate:
    start = _skip_chars_backward(text, at, floor, _ALPHANUMERIC + "._%+-")
    label_ends = _find_group_ends(text, after, _ALPHANUMERIC + "-", ".")
    return (
        (start, label_ends[-1], True)
        if start < at and len(label_ends) > 1
        else (at, at, False)
    )


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> _Candidate:
    ends = _find_group_ends(text, at, _DIGITS, ".", 4)
    if len(ends) < 4:
        return at, ends[0], False
    octets = [part.lstrip("0") for part in text[at : ends[-1]].split(".")]
    return at, ends[-1], all((len(octet), octet) <= (3, "255") for octet in octets)


def _parse_card(text: str, at: int, after: int, floor: int) -> _Candidate:
    end = _find_group_ends(text, at, _DIGITS, " -")[-1]
    digits = _extract_digits(text[at:end])[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return at, end, 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_phone(text: str, at: int, after: int, floor: int) -> _Candidate:
    end = _skip_chars_backward(
        text, _skip_chars(text, after, _DIGITS + " ().-"), after, " ().-"
    )
    return at, end, 9 <= len(_extract_digits(text[at:end])) <= 15


def _parse_url(text: str, at: int, after: int, floor: int) -> _Candidate:
    start = _skip_chars_backward(text, at, floor, _ALPHANUMERIC + "+")
    end = _skip_chars_backward(
        text,
        _skip_chars(text, after, _ALPHANUMERIC + "-._~:/?#@!$&*+,;=%"),
        after,
        ".,;:!?",
    )
    address = text[after:end].lower()
    has_pii = "@" in address.partition("/")[0] or any(
        part in address for part in _PERSONAL_URL_PARTS
    )
    return start, end, start < at and has_pii


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> _Candidate:
    start = _skip_chars_backward(text, at, floor, string.hexdigits)
    end = _skip_chars(text, after, string.hexdigits + ":")
    address = text[start:end]
    in_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    if (
        in_word
        or len(address.replace(":", " ").split()) < 3
        or not _extract_digits(address)
    ):
        return start, end, False
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return start, end, False
    return start, end, True


def _parse_obfuscated_email(text: str, at: int, after: int, floor: int) -> _Candidate:
    local_end = _skip_chars_backward(text, at, floor, " ")
    start = _skip_chars_backward(text, local_end, floor, _ALPHANUMERIC + "._%+-")
    label_ends = []
    label_start = _skip_chars(text, after, " ")
    while (end := _skip_chars(text, label_start, _ALPHANUMERIC + "-")) > label_start:
        label_ends.append(end)
        label_start = end + next(
            (
                len(dot)
                for dot in _OBFUSCATED_DOTS
                if text[end : end + len(dot)].lower() == dot
            ),
            0,
        )
    return (
        (start, label_ends[-1], True)
        if start < local_end and len(label_ends) > 1
        else (at, at, False)
    )


def _parse_street_after_number(
    text: str, at: int, after: int, floor: int
) -> _Candidate:
    start = at
    if text[at].isupper() and not text[after : after + 1].isalpha():
        for num_words in range(_MAX_STREET_WORDS + 1):
            if start <= floor or text[start - 1] != " ":
                break
            end = start - 1
            start = _skip_chars_backward(text, start - 1, floor, _ALPHANUMERIC)
            if num_words and _is_house_number(text[start:end]):
                return start, after, True
            if not (text[start].isupper() or text[start].isdigit()):
                break
    return at, at, False


def _parse_street_before_number(
    text: str, at: int, after: int, floor: int
) -> _Candidate:
    start = at
    end = _skip_chars(text, after, _ALPHANUMERIC)
    while start > floor and (text[start - 1].isalpha() or text[start - 1] == "-"):
        start -= 1
    is_valid = (
        start < at and text[start].isupper() and _is_house_number(text[after:end])
    )
    return (start, end, True) if is_valid else (at, at, False)


def _is_house_number(word: str) -> bool:
    """Check for up to five digits and an optional letter, rejecting likely years as in "the 1929 Wall Street crash"."""
    number = word[:-1] if word[-1:].isalpha() else word
    return number.isdigit() and len(number) <= 5 and not 1800 <= int(number) < 2100


def _find_number_start(text: str, at: int, after: int) -> int:
    """Return the start offset of the number after a cue, or ``len(text)`` if the cue is part of a longer word."""
    if text[at - 1 : at].isalpha() or text[after : after + 1].isalpha():
        return len(text)
    start = _skip_chars(text, after, " :#=_")
    while (
        text[start : (end := _skip_chars(text, start, string.ascii_letters))].lower()
        in _FILLERS
    ):
        start = _skip_chars(text, end, " :#=.")
    return start


def _parse_local_phone(text: str, at: int, after: int, floor: int) -> _Candidate:
    start = _find_number_start(text, at, after + text.startswith(".", after))
    if start == len(text) or text[start] not in _DIGITS + "(":
        return at, at, False
    end = _skip_chars_backward(
        text, _skip_chars(text, start, _DIGITS + " ()./-"), start, " ()./-"
    )
    return start, end, 7 <= len(_extract_digits(text[start:end])) <= 15


def _parse_iban(text: str, at: int, after: int, floor: int) -> _Candidate:
    start = _find_number_start(text, at, after)
    for end in reversed(
        _find_group_ends(text, start, string.ascii_uppercase + _DIGITS, " ", 9)
    ):
        iban = text[start:end].replace(" ", "")
        is_well_formed = (
            15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            is_well_formed
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return start, end, True
    return at, at, False


def _parse_ssn(text: str, at: int, after: int, floor: int) -> _Candidate:
    start = _find_number_start(text, at, after)
    end = [start, *_find_group_ends(text, start, _DIGITS, " -", 3)][-1]
    number = "".join(map(str, _extract_digits(text[start:end])))
    in_valid_range = (
        "000" < number[:3] < "900"
        and number[:3] != "666"
        and number[3:5] != "00"
        and number[5:] != "0000"
    )
    return (
        (start, end, True) if len(number) == 9 and in_valid_range else (at, at, False)
    )


def _parse_account(text: str, at: int, after: int, floor: int) -> _Candidate:
    start = _find_number_start(text, at, after)
    end = [start, *_find_group_ends(text, start, _ALPHANUMERIC, "-", 8)][-1]
    return (
        (start, end, True)
        if end - start <= 34 and len(_extract_digits(text[start:end])) >= 6
        else (at, at, False)
    )


def _parse_secret(text: str, at: int, after: int, floor: int) -> _Candidate:
    separator_pos = _skip_chars(text, after, " \"'")
    if not text.startswith((":", "="), separator_pos):
        return at, at, False
    start = _skip_chars(text, separator_pos + 1, " \"'")
    end = _skip_chars_backward(
        text, _skip_chars(text, start, _ALPHANUMERIC + "!#$%&*+-./=?@^_~"), start, "."
    )
    return start, end, end - start >= 8 and bool(_extract_digits(text[start:end]))


class Scanner:
    """A PII scanner backed by an Aho-Corasick automaton that maps each anchor to its parsers."""

    def __init__(self):
        parsers_by_anchor: dict[str, list[tuple[str, _Parser]]] = {
            "@": [("email", _parse_email)],
            "://": [("url", _parse_url)],
            ":": [("ipv6", _parse_ipv6)],
            "iban": [("account", _parse_iban)],
            **{
                digit: [("ip", _parse_ipv4), ("card", _parse_card)] for digit in _DIGITS
            },
            **{f"+{digit}": [("phone", _parse_phone)] for digit in _DIGITS},
            **{cue: [("contact", _parse_local_phone)] for cue in _PHONE_CUES},
            **{cue: [("contact", _parse_obfuscated_email)] for cue in _OBFUSCATED_ATS},
            **{cue: [("street", _parse_street_after_number)] for cue in _STREET_CUES},
            **{
                cue: [("street", _parse_street_before_number)]
                for cue in _STREET_ENDINGS
            },
            **{cue: [("account", _parse_ssn)] for cue in ("ssn", "social security")},
            **{cue: [("account", _parse_account)] for cue in _ACCOUNT_CUES},
            **{cue: [("secret", _parse_secret)] for cue in _SECRET_CUES},
        }
        self._automaton = ahocorasick.Automaton()
        for anchor, parsers in parsers_by_anchor.items():
            self._automaton.add_word(anchor, (len(anchor), parsers))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in ``text``, sorted in ``KINDS`` order and then by start offset."""
        matches, last_end = [], dict.fromkeys(KINDS, 0)
        # Unlike str.lower, this preserves code point offsets.
        ascii_lower = text.encode("ascii", "replace").lower().decode()
        for last_index, (anchor_length, parsers) in self._automaton.iter(ascii_lower):
            at = last_index + 1 - anchor_length
            for kind, parse in parsers:
                if at >= last_end[kind]:
                    start, last_end[kind], is_valid = parse(
                        text, at, last_index + 1, last_end[kind]
                    )
                    if is_valid:
                        matches.append(Span(kind, start, last_end[kind]))
        return sorted(matches, key=lambda span: (KINDS.index(span.kind), span.start))


def find_spans(text: ColumnOrName) -> Column:
    """Return an array of ``Span`` structs for the full text, empty for null. Spans of different kinds may overlap."""
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(Scanner().spans, texts.fill_null("").to_pylist()), pa.list_(span_type)
        )

    return batch_udf(
        scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>"
    )(text)


def filter_spans(spans: ColumnOrName, *kinds: str) -> Column:
    """Filter ``spans`` to the given ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *[span[name] for name in Span._fields])
        ),
        ",",
    )


def redact(text: ColumnOrName, kinds: Sequence[str] = KINDS) -> Column:
    """Replace each span of the given ``kinds`` with a placeholder such as ``[EMAIL]``, preserving nulls and other text.

    Overlapping spans merge into one placeholder, named after the span that starts first; ties go to the longest.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = Scanner()
        return pa.array(
            [
                text and _mask_spans(text, scanner.spans(text), kinds)
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    return batch_udf(redact_batch, "string")(text)


def _mask_spans(text: str, spans: list[Span], kinds: Sequence[str]) -> str:
    parts, last_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if kind in kinds:
            if start >= last_end:
                parts += [text[last_end:start], f"[{kind.upper()}]"]
            last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
