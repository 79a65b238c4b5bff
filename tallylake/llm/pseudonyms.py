"""Format-preserving pseudonymization of personally identifiable information (PII).

Each detected value that passes format validation is replaced with another valid value of the same format, using
a keyed Feistel permutation. The mapping is deterministic and one-to-one across documents, so records can still
be linked. It requires no lookup table or shuffle and is reversible with the key.

====================  ====================================  ==========================================
Kind                  Validation                            Preserved
====================  ====================================  ==========================================
``secret``            assigned to a name such as ``token``  length, character class at each position
``api_key``           known provider prefix                 as for ``secret``, plus the prefix
``email``             pattern match                         as for ``secret``, plus top-level domain
``iban``              mod-97 checksum                       country code, spacing, valid checksum
``card``              13 to 19 digits, Luhn check           first digit, spacing, valid Luhn digit
``date``              valid date from 1900 to 2099          format
``written_date``      as above, with an English month name  format, day and month widths
``social_security``   issued US SSN ranges                  format
``cpf``               Brazilian CPF check digits            format, valid check digits
``dni``               Spanish DNI check letter              format, valid check letter
``ipv4``, ``ipv6``    components in range                   width of each component
``phone``             8 to 15 digits                        punctuation, first digit after a plus sign
====================  ====================================  ==========================================

Names and street addresses have no format to validate and are not detected. Written dates can only be linked
within the same format, and the length of the month name reveals May, August and September.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallylake.llm.arrays import slice_by_text_bytes
from tallylake.llm.feistel import Permutation
from tallylake.llm.frames import limit_arrow_batch_size

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
BLOCK_CHARS = 512

_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]
# Spanish DNI check letters, indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# API key prefixes of widely used services.
_KEY_PREFIX = re.compile(
    "AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abp]-"
)
# One named group per PII kind. If two match at the same position, the earlier group takes precedence.
PII_CANDIDATE_PATTERN = re.compile(
    r"""
    (?<![A-Za-z0-9]) (?:
        (?i:api[_-]?key|access[_-]?key|token|secret|password) ["']? [ ]{0,3} [:=] [ ]{0,3} ["']?
            (?P<secret> [A-Za-z0-9_+/-]{12,} )
      | (?P<email> (?<!\w) \w[\w.%+'-]{0,63} @ (?:[\w-]{1,63}\.){1,8} [A-Za-z]{2,24} )
      | (?P<api_key> (?:KEY_PREFIX) (?=[A-Za-z0-9_-]{0,64}[A-Za-z0-9]{16}) [A-Za-z0-9_-]{16,} )
      | (?P<iban> [A-Z]{2}[0-9]{2} (?: [A-Z0-9]{11,30} | (?:[ ][A-Z0-9]{4}){2,7} (?:[ ][0-9]{1,3})? ) )
      | (?P<card> [0-9]{13,19} | [0-9]{4} (?:[ -][0-9]{4}){3} | [0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5} )
      | (?P<date> [0-9]{4}-[0-9]{2}-[0-9]{2} (?:T[0-9]{2})? | [0-9]{4}/[0-9]{2}/[0-9]{2}
                | [0-9]{2}\.[0-9]{2}\.[0-9]{4} | [0-9]{2}/[0-9]{2}/[0-9]{4} )
      | (?P<written_date> (?: [0-9]{1,2} [ -] (?:MONTH) [ -] | (?:MONTH) [ ] [0-9]{1,2} , [ ] ) [0-9]{4} )
      | (?P<social_security> [0-9]{3}-[0-9]{2}-[0-9]{4} )
      | (?P<cpf> [0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2} )
      | (?P<dni> [0-9]{8} -? [A-Z] )
      | (?P<ipv4> (?<![0-9]\.) (?:[0-9]{1,3}\.){3}[0-9]{1,3} (?!\.[0-9]) )
      | (?P<ipv6> (?<!:) (?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4} (?!:) )
      | (?P<phone> (?:\+1[ .-]?)? (?:\([0-9]{3}\)[ ]?|[0-9]{3}[.-]) [0-9]{3}[ .-][0-9]{4}
                 | \+1 (?:[ .-]?[0-9]){10}
                 | \+[2-9] (?:\)?[ .-]?\(?[0-9]){7,14} )
    ) (?![A-Za-z0-9])
    """.replace("KEY_PREFIX", _KEY_PREFIX.pattern).replace(
        "MONTH", "|".join(_MONTHS + _SHORT_MONTHS)
    ),
    re.VERBOSE,
)
# Line-level prefilter: PII values never span lines, and each contains a match for this pattern.
_PII_PREFILTER = re.compile(f"[0-9@]|{_KEY_PREFIX.pattern}")
_ALPHANUMERIC = (digits, ascii_lowercase, ascii_uppercase)
# Hex letters have their own alphabets so that hexadecimal values remain hexadecimal.
_HEX_AWARE = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
)
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_ISSUED_AREAS = [area for area in range(1, 900) if area != 666]
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_RESULT_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``pii_spans`` with the kind, start and end of each replacement.

    Offsets are in code points and apply to both input and output, since length is preserved. Rows are processed
    independently, without truncation or deduplication. Null and empty texts are unchanged and have no spans.
    """
    return _replace_pii(docs, Permutation(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _replace_pii(docs, Permutation(key, backward=True))


def _replace_pii(docs: DataFrame, permutation: Permutation) -> DataFrame:
    def replace_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Replace PII, returning null for unchanged texts to avoid sending them back to the JVM."""
        for batch in batches:
            for rows in slice_by_text_bytes(batch):
                candidate_mask = pc.match_substring_regex(
                    batch[rows], _PII_PREFILTER.pattern
                ).to_pylist()
                texts = (
                    text.as_py() if matched else ""
                    for text, matched in zip(batch[rows], candidate_mask)
                )
                results = (replace_values(text, permutation) for text in texts)
                yield pa.array(
                    [(text if spans else None, spans) for text, spans in results],
                    _RESULT_TYPE,
                )

    result = F.arrow_udf(replace_in_batches, from_arrow_type(_RESULT_TYPE))("text")
    columns = {"text": F.coalesce(result["text"], "text"), "pii_spans": result["spans"]}
    return limit_arrow_batch_size(docs).withColumns(columns)


def replace_values(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Permute each valid PII value and return the new text with the ``(kind, start, end)`` spans."""
    pieces = []
    spans = []
    copied_to = 0
    search_end = 0
    while prefilter_match := _PII_PREFILTER.search(text, search_end):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        search_end = line_end if (line_end := text.find("\n", pos)) >= 0 else len(text)
        while match := PII_CANDIDATE_PATTERN.search(text, pos, search_end):
            kind = match.lastgroup
            if (pseudonym := _FORMAT_HANDLERS[kind](match[kind], permutation)) is None:
                pos = match.start() + 1
                continue
            start, pos = match.span(kind)
            pieces += [text[copied_to:start], pseudonym]
            spans.append((kind, start, copied_to := pos))
    return "".join([*pieces, text[copied_to:]]), spans


def _permute_secret(value: str, permutation: Permutation) -> str | None:
    return (
        _permute_in_blocks(value, _HEX_AWARE, permutation, "secret")
        if _extract_digits(value)
        else None
    )


def _permute_api_key(value: str, permutation: Permutation) -> str:
    prefix = _KEY_PREFIX.match(value)[0]
    return prefix + _permute_in_blocks(
        value[len(prefix) :], _ALPHANUMERIC, permutation, f"api_key.{prefix}"
    )


def _permute_in_blocks(
    value: str, alphabets: Sequence[str], permutation: Permutation, tweak: str
) -> str:
    """Permute a value of any length in linear time, using a separate tweak for each block.

    The remainder is merged into the last block because on its own it could be short enough to guess.
    """
    bounds = [
        0,
        *range(BLOCK_CHARS, len(value) - BLOCK_CHARS + 1, BLOCK_CHARS),
        len(value),
    ]
    return "".join(
        permutation.characters(
            value[start:end], alphabets, f"{tweak}#{block}" if block else tweak
        )
        for block, (start, end) in enumerate(pairwise(bounds))
    )


def _permute_email(value: str, permutation: Permutation) -> str:
    """Permute an address ignoring ASCII case, then restore the case, so case variants remain linkable."""
    name, dot, tld = value.rpartition(".")
    lowercased = "".join(
        char.lower() if char in ascii_uppercase else char for char in name
    )
    alphabets = {
        digits,
        ascii_lowercase,
        *(_script_alphabet(char) for char in name if not char.isascii()),
    }
    permuted = permutation.characters(
        lowercased, sorted(alphabets), f"email.{tld.lower()}"
    )
    return (
        "".join(
            new.upper() if old in ascii_uppercase else new
            for old, new in zip(name, permuted)
        )
        + dot
        + tld
    )


def _script_alphabet(char: str) -> str:
    """Return the alphanumeric characters in the block of 128 code points containing ``char``."""
    block_start = ord(char) // 128 * 128
    return "".join(filter(str.isalnum, map(chr, range(block_start, block_start + 128))))


def _permute_iban(value: str, permutation: Permutation) -> str | None:
    def compute_checksum(account: str) -> str:
        return f"{98 - int(''.join(str(int(char, 36)) for char in account + value[:2] + '00')) % 97:02}"

    if compute_checksum(value[4:].replace(" ", "")) != value[2:4]:
        return None
    account = permutation.characters(value[4:], _ALPHANUMERIC, f"iban.{value[:2]}")
    return value[:2] + compute_checksum(account.replace(" ", "")) + account


def _permute_card_number(value: str, permutation: Permutation) -> str | None:
    number = _extract_digits(value)
    if number[0] == "0" or luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + permutation.characters(
        number[1:-1], [digits], f"card.{number[0]}"
    )
    return _replace_digits(value, payload + luhn_check_digit(payload))


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit to append to ``payload``."""
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(payload))
        )
        % 10
    )


def _permute_numeric_date(value: str, permutation: Permutation) -> str | None:
    """Permute a numeric date. Ambiguous dates are parsed day-first; unambiguously month-first dates stay so."""
    year_first = not value[4].isdigit()
    parts = [int(part) for part in re.split("[-./]", value[:10])]
    year, month, day = parts if year_first else reversed(parts)
    month_first = month > 12 and value[2] == "/"
    if month_first:
        month, day = day, month
    permuted = _permute_calendar_day(
        year, month, day, permutation, lambda d: d.day > 12 or not month_first
    )
    date_format = "%Y%m%d" if year_first else "%m%d%Y" if month_first else "%d%m%Y"
    return (
        permuted
        and _replace_digits(value[:10], permuted.strftime(date_format)) + value[10:]
    )


def _permute_written_date(value: str, permutation: Permutation) -> str | None:
    """Permute a date with a month name. May maps to itself because it is both a full and an abbreviated name."""
    name, (day, year) = re.search("[A-Za-z]+", value)[0], re.findall("[0-9]+", value)
    names = _MONTHS if name in _MONTHS else _SHORT_MONTHS
    allowed_months = {
        month
        for month in names
        if len(month) == len(name) and (month in _MONTHS) == (name in _MONTHS)
    }

    def matches_format(candidate: date) -> bool:
        return names[candidate.month - 1] in allowed_months and (
            candidate.day < 10
        ) == (int(day) < 10)

    permuted = _permute_calendar_day(
        int(year), names.index(name) + 1, int(day), permutation, matches_format
    )
    return permuted and _replace_digits(
        value.replace(name, names[permuted.month - 1]),
        f"{permuted.day:0{len(day)}}{permuted.year}",
    )


def _permute_calendar_day(
    year: int,
    month: int,
    day: int,
    permutation: Permutation,
    predicate: Callable[[date], bool],
) -> date | None:
    """Permute a date, cycle-walking until ``predicate`` holds. Return ``None`` if invalid or out of range."""
    try:
        candidate = date(year, month, day)
    except ValueError:
        return None
    if not FIRST_DAY <= candidate <= LAST_DAY:
        return None
    ordinals = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
    while True:
        candidate = date.fromordinal(
            *_permute_choices([candidate.toordinal()], [ordinals], permutation, "date")
        )
        if predicate(candidate):
            return candidate


def _permute_ssn(value: str, permutation: Permutation) -> str | None:
    ranges = [_ISSUED_AREAS, range(1, 100), range(1, 10_000)]
    parts = _permute_choices(
        [int(part) for part in value.split("-")], ranges, permutation, "social_security"
    )
    return parts and "{:03}-{:02}-{:04}".format(*parts)


def _permute_cpf(value: str, permutation: Permutation) -> str | None:
    def append_check_digits(payload: str) -> str:
        for _ in range(2):
            payload += str(
                -sum(
                    int(digit) * weight
                    for weight, digit in enumerate(reversed(payload), 2)
                )
                % 11
                % 10
            )
        return payload

    number = _extract_digits(value)
    if append_check_digits(number[:9]) != number:
        return None
    return _replace_digits(
        value, append_check_digits(permutation.characters(number[:9], [digits], "cpf"))
    )


def _dni(value: str, permutation: Permutation) -> str | None:
    if _DNI_LETTERS[int(value[:8]) % 23] != value[-1]:
        return None
    number = permutation.characters(value[:8], [digits], "dni")
    return number + value[8:-1] + _DNI_LETTERS[int(number) % 23]


def _ipv4(value: str, permutation: Permutation) -> str | None:
    octets = value.split(".")
    parts = _permute_choices(
        [int(octet) for octet in octets],
        [_OCTETS[len(octet)] for octet in octets],
        permutation,
        "ipv4",
    )
    return parts and ".".join(map(str, parts))


def _ipv6(value: str, permutation: Permutation) -> str | None:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return (
        permutation.characters(value, _HEX_AWARE, "ipv6")
        if _extract_digits(value)
        else None
    )


def _phone(value: str, permutation: Permutation) -> str:
    number = _extract_digits(value)
    prefix_len = int(value.startswith("+"))
    return _replace_digits(
        value,
        number[:prefix_len]
        + permutation.characters(number[prefix_len:], [digits], "phone"),
    )


def _permute_choices(
    values: Sequence[int],
    domains: Sequence[Sequence[int]],
    permutation: Permutation,
    tweak: str,
) -> list[int] | None:
    """Permute the values as one mixed-radix integer. Return ``None`` if any value is outside its domain."""
    rank, size = 0, 1
    for value, domain in zip(values, domains):
        if value not in domain:
            return None
        rank = rank * len(domain) + domain.index(value)
        size = size * len(domain)
    rank = permutation.number(rank, size, tweak)
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(template: str, number: str) -> str:
    digit_iter = iter(number)
    return re.sub("[0-9]", lambda _: next(digit_iter), template)


_FORMAT_HANDLERS = {
    "secret": _permute_secret,
    "api_key": _permute_api_key,
    "email": _permute_email,
    "iban": _permute_iban,
    "card": _permute_card_number,
    "date": _permute_numeric_date,
    "written_date": _permute_written_date,
    "social_security": _permute_ssn,
    "cpf": _permute_cpf,
    "dni": _dni,
    "ipv4": _ipv4,
    "ipv6": _ipv6,
    "phone": _phone,
}
