"""Format-preserving pseudonymisation of personal data (PII).

Candidates are matched by regex and validated by check digit, range or calendar rules. Each value
is then ranked among all valid values of its format, and a keyed Feistel network permutes that
rank. Pseudonyms are therefore valid in the original format, consistent across documents without
a lookup table or shuffle, collision-free, and reversible with the key.
"""

from __future__ import annotations

import calendar
import hmac
import logging
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from ledgermill.llm.corpus import read_table, unpack_row, pack_row

log = logging.getLogger(__name__)

# Spark redacts settings with `secret` in their names from its logs.
KEY_SETTING = "spark.ledgermill.pseudonyms.secret"
_DEMO_KEY = "a public key that is fit for trial runs only"

_ROUNDS = 10
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_MONTHS = "January February March April May June July August September October November December".split()
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_ALPHABETS = {
    char: alphabet
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for char in alphabet
}

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_REWRITE_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of the integers in [0, size) for any size. Set `inverse` to reverse it.

    See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
    """

    key: bytes
    inverse: bool = False

    def of_number(self, number: int, size: int) -> int:
        """Apply the Feistel network on a square domain, cycle-walking to a result below `size`."""
        modulus = math.isqrt(size - 1) + 1
        while True:
            halves = list(divmod(number, modulus))
            for round_idx in (
                reversed(range(_ROUNDS)) if self.inverse else range(_ROUNDS)
            ):
                message = f"{size}:{round_idx}:{halves[1 - round_idx % 2]}".encode()
                shift = int.from_bytes(hmac.digest(self.key, message, "sha512"))
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + (-shift if self.inverse else shift)
                ) % modulus
            if (number := halves[0] * modulus + halves[1]) < size:
                return number

    def of_parts(self, parts: Sequence, domains: Sequence[Sequence]) -> list:
        """Permute the parts as one mixed-radix number, keeping each part within its domain."""
        rank = 0
        for part, domain in zip(parts, domains):
            rank = rank * len(domain) + domain.index(part)
        rank = self.of_number(rank, math.prod(map(len, domains)))
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def of_text(self, text: str) -> str:
        """Permute only ASCII digits and letters, preserving each character's class and case."""
        parts = [char for char in text if char in _ALPHABETS]
        permuted = iter(self.of_parts(parts, [_ALPHABETS[part] for part in parts]))
        return "".join(next(permuted) if char in _ALPHABETS else char for char in text)


def _luhn_digit(digits: str) -> str:
    doubled = [int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(digits))]
    return str(-sum(value // 10 + value % 10 for value in doubled) % 10)


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _rewrite_card(text: str, permute: Permutation) -> str | None:
    """Permute a card number, keeping the leading industry digit and recomputing the check digit."""
    if _luhn_digit(_extract_digits(text[:-1])) != text[-1]:
        return None
    body = text[0] + permute.of_text(text[1:-1])
    return body + _luhn_digit(_extract_digits(body))


def _rewrite_iban(text: str, permute: Permutation) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = "".join(
            str(int(char, 36)) for char in account.replace(" ", "") + text[:2]
        )
        return f"{98 - int(number) * 100 % 97:02}"

    if compute_check_digits(text[4:]) != text[2:4]:
        return None
    account = permute.of_text(text[4:])
    return text[:2] + compute_check_digits(account) + account


def _rewrite_ssn(text: str, permute: Permutation) -> str | None:
    parts = [int(part) for part in text.split("-")]
    if any(part not in domain for part, domain in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permute.of_parts(parts, _SSN_PARTS))


def _rewrite_phone(text: str, permute: Permutation) -> str | None:
    """Permute only the last ten digits, so pseudonyms match with or without a country code."""
    digit_positions = [i for i, char in enumerate(text) if char.isdigit()]
    if not 8 <= len(digit_positions) <= 15:
        return None
    start = digit_positions[max(len(digit_positions) - 10, int(text.startswith("+")))]
    return text[:start] + permute.of_text(text[start:])


def _rewrite_ip_address(text: str, permute: Permutation) -> str | None:
    octets = [int(octet) for octet in text.split(".")]
    domains = [_OCTETS_BY_WIDTH[len(octet)] for octet in text.split(".")]
    if any(octet not in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, permute.of_parts(octets, domains)))


def _rewrite_email(text: str, permute: Permutation) -> str:
    local_part, _, host = text.partition("@")
    return f"{permute.of_text(local_part)}@{host}"


def _make_date_rewriter(
    date_format: str,
) -> tuple[str, Callable[[str, Permutation], str | None]]:
    """Return the regex and rewrite function for a date format. All formats use one permutation."""
    field_patterns = {
        "Y": r"\d{4}",
        "m": r"\d\d",
        "d": r"\d\d",
        "e": r"\d\d?",
        "B": "|".join(_MONTHS),
    }
    escaped = date_format.replace(".", r"\.")
    named_pattern = escaped.format_map(
        {name: f"(?P<{name}>{pattern})" for name, pattern in field_patterns.items()}
    )

    def rewrite(text: str, permute: Permutation) -> str | None:
        groups = re.fullmatch(named_pattern, text).groupdict()
        year = int(groups["Y"])
        day = int(groups.get("d") or groups["e"])
        month = int(groups["m"]) if "m" in groups else _MONTHS.index(groups["B"]) + 1
        if not (_FIRST_DAY.year <= year <= _LAST_DAY.year and 1 <= month <= 12):
            return None
        if not 1 <= day <= calendar.monthrange(year, month)[1]:
            return None
        day_offset = (date(year, month, day) - _FIRST_DAY).days
        new_date = _FIRST_DAY + timedelta(
            permute.of_number(day_offset, (_LAST_DAY - _FIRST_DAY).days + 1)
        )
        return date_format.format(
            Y=new_date.year,
            m=f"{new_date.month:02}",
            d=f"{new_date.day:02}",
            e=new_date.day,
            B=_MONTHS[new_date.month - 1],
        )

    return re.sub(r"\?P<\w>", "?:", named_pattern) + r"(?:\b|(?=T\d))", rewrite


# Entries are (kind, regex, rewrite function). The function returns None for an invalid value.
_FORMATS = (
    (
        "email",
        r"[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
        _rewrite_email,
    ),
    (
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)\b",
        _rewrite_iban,
    ),
    (
        "card",
        r"[2-6](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{4,5})\b",
        _rewrite_card,
    ),
    ("ip_address", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}\b(?!\.\d)", _rewrite_ip_address),
    ("ssn", r"\d{3}-\d\d-\d{4}\b", _rewrite_ssn),
    (
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b",
        _rewrite_phone,
    ),
    ("phone", r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d\b", _rewrite_phone),
    ("date", *_make_date_rewriter("{Y}-{m}-{d}")),
    ("date", *_make_date_rewriter("{Y}/{m}/{d}")),
    ("date", *_make_date_rewriter("{m}/{d}/{Y}")),
    ("date", *_make_date_rewriter("{d}.{m}.{Y}")),
    ("date", *_make_date_rewriter("{B} {e}, {Y}")),
    ("date", *_make_date_rewriter("{e} {B} {Y}")),
)
_CANDIDATE_PATTERN = re.compile(
    rf"(?<!\w)(?:{'|'.join(f'({pattern})' for _, pattern, _ in _FORMATS)})", re.ASCII
)
_PREFILTER_PATTERN = re.compile("[0-9@]")


def rewrite_text(
    text: str | None, permute: Permutation
) -> tuple[str | None, list[tuple]]:
    """Return the text with valid matches pseudonymised, and a (kind, start, end) span for each."""
    if not text or not _PREFILTER_PATTERN.search(text):
        return text, []
    parts = []
    spans = []
    last_end = 0
    offset = 0
    pos = 0
    while match := _CANDIDATE_PATTERN.search(text, pos):
        kind, _, rewrite = _FORMATS[match.lastindex - 1]
        if (replacement := rewrite(match[0], permute)) is None:
            # A valid value may start inside this match, e.g. a card in groups of four after a year.
            pos = match.start() + 1
            continue
        parts += text[last_end : match.start()], replacement
        spans.append(
            (kind, match.start() + offset, match.start() + offset + len(replacement))
        )
        offset += len(replacement) - len(match[0])
        pos = last_end = match.end()
    return "".join(parts) + text[last_end:], spans


def pseudonymise(docs: DataFrame, key: bytes, *, inverse: bool = False) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add their `spans` as 0-based code point offsets.

    Covers payment cards, IBANs, social security and phone numbers, IPv4 addresses, dates from
    1900 to 2099, and the local part of email addresses. With `inverse`, the same key restores the
    originals, unless a pseudonym happens to form a valid value with the digits just before it.
    A value maps to itself with probability 1/N, where N is the domain size of its format.

    Null or empty text is returned unchanged, with no spans. Rows are processed independently, so
    null ids, duplicate rows and empty input need no special handling. An existing `spans` column
    is overwritten, and all other columns pass through.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    permute = Permutation(key, inverse)

    @arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [rewrite_text(text.as_py(), permute) for text in texts],
            _REWRITE_RESULT_TYPE,
        )

    rewritten = docs.select(pack_row(), rewrite_udf("text").alias("new"))
    return unpack_row(rewritten, text=col("new.text"), spans=col("new.spans"))


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the documents table with the key in `spark.ledgermill.pseudonyms.secret`."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        log.warning("%s is not set, so anyone can undo these pseudonyms", KEY_SETTING)
    docs = read_table(spark, data_dir, "documents")
    return pseudonymise(docs, (key or _DEMO_KEY).encode()).select(
        "doc_id", "text", F.size("spans").cast("long").alias("n_replaced"), "spans"
    )
