"""Personal numbers, dates and addresses in texts, replaced by keyed pseudonyms of the same format."""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import ipaddress
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakelayers.llm.textarrays import with_results

ROUNDS = 8
# Not secret: for trials only.
EXAMPLE_KEY = b"an example key"
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

FOUND = re.compile(r"""
    (?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
  | (?P<secret>(?<=[=:\s"'])(?=[0-9]*[a-f])[0-9a-f]{16,128}(?![0-9A-Za-z]))
  | (?P<iban>(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?(?![0-9A-Za-z]))
  | (?P<ipv6>(?<![0-9A-Za-z:.])(?=[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{4,39}(?![0-9A-Za-z:]))
  | (?P<access>(?<![0-9A-Za-z])AKIA[0-9A-Z]{16}(?![0-9A-Za-z]))
  | (?<![0-9A-Za-z.+-])(?:
        (?P<ip>(?<![Vv]ersion[ ])(?<![Rr]elease[ ])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9]))
      | (?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])|[0-9]{2}/[0-9]{2}/[0-9]{4}(?![0-9]))
      | (?P<social>[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-]))
      | (?P<phone>(?:
            (?:1[ .-])?(?:\([0-9]{3}\)[ ]?|[0-9]{3}(?P<x>[ .-]))[0-9]{3}(?(x)(?P=x)|[ .-])[0-9]{4}
          | 0[1-9](?P<y>[ .-])[0-9]{2}(?:(?P=y)[0-9]{2}){3}
          | (?=\(?0(?:[ /)-]{0,2}[0-9]){8,10}(?![0-9]))(?:\(0[1-9][0-9]{0,3}\)[ ]?|0[1-9][0-9]{0,3}[ /-])[0-9]{3,8}(?:[ -][0-9]{2,4}){0,2}
        )(?![0-9]|[.-][0-9]))
    )
  | (?:(?<![0-9A-Za-z.+-])|(?<=[0-9]-))(?P<card>[0-9](?:[ -]?[0-9]){12,18}(?![0-9]))
  | (?P<international>(?<![0-9A-Za-z])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9]))
""", re.X)

# Card numbers as they are printed: undivided, or in groups of 4 or of 4, 6 and the rest.
PRINTED = re.compile(r"[2-6][0-9]{3}(?P<gap>[ -]?)(?:[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{1,4}(?:(?P=gap)[0-9]{1,3})??|[0-9]{6}(?P=gap)[0-9]{4,5})(?![0-9])")
# The rest of a group of digits that begins no value; the next group may begin one.
PASSED = re.compile("[0-9]*")

# Every value has one of these; most texts have none.
SIGN = re.compile("[0-9@]|AKIA|::")

_LOWER, _UPPER, _DIGITS, _HEX = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "0123456789abcdef"


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """Another number below size; one-to-one for each key, kind and size.

    A Feistel network permutes the numbers of just enough bits; it is applied again until the
    result is below size.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            seed = b"%d|%d|%s|" % (k, size, kind.encode()) + right.to_bytes(width, "little")
            digest = b"".join(hashlib.blake2b(seed, key=key, person=b"%d" % n, digest_size=64).digest() for n in range(width // 64 + 1))
            left, right = right, left ^ int.from_bytes(digest, "little") & mask
        value = left << half | right
        if value < size:
            return value


def _like(text: str, key: bytes, kind: str, alphabets: tuple[str, ...]) -> str:
    """text with each character of an alphabet replaced by one of the same alphabet."""
    own = [next((a for a in alphabets if c in a), None) for c in text]
    value, size = 0, 1
    for c, a in zip(text, own):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    if size == 1:
        return text
    value, out = permuted(value, size, key, kind), []
    for c, a in zip(reversed(text), reversed(own)):
        if a:
            value, at = divmod(value, len(a))
            c = a[at]
        out.append(c)
    return "".join(reversed(out))


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid."""
    doubled = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-doubled % 10)


def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a value of this kind; null if it isn't valid."""
    if kind == "email":
        name, domain = text.rsplit("@", 1)
        return _like(name, key, kind, (_DIGITS, _LOWER, _UPPER)) + "@" + domain
    if kind == "secret":
        return _like(text, key, kind, (_HEX,)) if any(c in _DIGITS for c in text) else None
    if kind == "access":
        return text[:4] + _like(text[4:], key, kind, (_DIGITS + _UPPER,))
    if kind == "ip":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permuted(int.from_bytes(bytes(parts)), 1 << 32, key, kind).to_bytes(4)))
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return None
        # A single group, as in ::1, names no machine of its own.
        return _like(text, key, kind, (_HEX.upper() if text == text.upper() else _HEX,)) if len(re.findall("[^:]+", text)) > 1 else None
    if kind == "iban":
        # The country stays; its check digits follow from the rest.
        rest = _like(text[4:], key, text[:2], (_DIGITS, _UPPER))
        return f"{text[:2]}{98 - _account_number(text[:2] + '00' + rest) % 97:02d}{rest}"
    if kind == "date":
        # Month first only where the day can't be: those dates are permuted among themselves.
        month_first = text[2] == "/" and int(text[3:5]) > 12
        style = "%Y-%m-%d" if text[4] == "-" else "%m/%d/%Y" if month_first else "%d/%m/%Y"
        try:
            day = dt.datetime.strptime(text, style).date()
        except ValueError:
            return None
        if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
            return None
        while True:
            day = dt.date.fromordinal(FIRST_DAY + permuted(day.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind))
            if day.day > 12 or not month_first:
                return day.strftime(style)
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        if _check_digit(digits[:-1]) != digits[-1]:
            return None
        fresh = iter((body := _like(digits[:-1], key, kind, (_DIGITS,))) + _check_digit(body))
        return re.sub("[0-9]", lambda _: next(fresh), text)
    if kind == "international":
        if not 8 <= len(digits) <= 15:
            return None
        code = re.match(r"\+[0-9]{1,3}(?=[ .-])|\+[0-9]", text)[0]
        return code + _like(text[len(code):], key, "phone", (_DIGITS,))
    return _like(text, key, kind, (_DIGITS,))


def _account_number(text: str) -> int:
    """What an IBAN's check digits are computed from; it leaves 1 when divided by 97."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4]))


def _iban_end(text: str, start: int, end: int) -> int | None:
    """The end of the IBAN at start; capital words may follow it."""
    ends = (end, *(k for k in range(end - 1, start + 14, -1) if text[k] == " "))
    return next((k for k in ends if _account_number(text[start:k]) % 97 == 1), None)


def _valid_card(text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    return len(digits) >= 13 and _check_digit(digits[:-1]) == digits[-1]


def _printed_card(text: str, start: int) -> int | None:
    """The end of the card number in printed form that begins at start."""
    m = PRINTED.match(text, start)
    return m.end() if m and _valid_card(m[0]) else None


def _card_end(text: str, start: int, end: int) -> int | None:
    """The end of the card number that begins a run of digits, which may hold other numbers too."""
    if found := _printed_card(text, start):
        return found
    gaps = [k for k in range(start, end) if text[k] in " -"]
    if any(_printed_card(text, k + 1) for k in gaps):
        return None
    return next((k for k in (end, *reversed(gaps)) if _valid_card(text[start:k])), None)


def replaced(text: str, key: bytes) -> tuple[str, int]:
    """text with its personal values replaced, and their number."""
    out, done, at, count = [], 0, 0, 0
    while m := FOUND.search(text, at):
        start, end = m.span()
        if m.lastgroup == "card":
            end = _card_end(text, start, end)
        elif m.lastgroup == "iban":
            end = _iban_end(text, start, end)
        new = end and _cached(m.lastgroup, text[start:end], key)
        if new is None:
            # Other values may lie in what only looked like a longer one.
            at = PASSED.match(text, start + 1).end() if m.lastgroup in ("card", "international") else start + 4 if m.lastgroup == "iban" else m.end()
            continue
        out += text[done:start], new
        done = at = end
        count += 1
    return "".join([*out, text[done:]]), count


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """docs with personal values in text replaced, and n_replaced, their number.

    These are e-mail addresses (their domain stays), telephone (with country code, or national in groups), payment card and social security numbers,
    account numbers (IBAN), IP addresses of both versions, dates, access keys and hexadecimal secrets. Card and account numbers must have the right check digits, and are found beside other numbers too; dates must
    exist and lie in 1900 to 2099, parts of IP addresses be 255 at most; others stay as they are. The
    pseudonym of a value has its format, is valid again, and is the same in every document, so
    documents stay linked; no two values of a format share one. Who has the key can turn them
    back. key has up to 64 bytes. A null text stays null.
    """
    def compute(batch: pa.RecordBatch) -> list:
        texts, counts = [], []
        for text in batch.column("text").to_pylist():
            new, count = replaced(text, key) if text and SIGN.search(text) else (text, 0)
            texts.append(new)
            counts.append(count)
        return [pa.array(texts, pa.string()), pa.array(counts, pa.int64())]

    kept = [c for c in docs.columns if c.lower() != "n_replaced"]
    return with_results(docs, compute, "text string, n_replaced long").select(*kept, "n_replaced")


@functools.lru_cache(100_000)
def _cached(kind: str, text: str, key: bytes) -> str | None:
    return pseudonym(kind, text, key)


def document_pseudonyms(spark: SparkSession, sf_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with pseudonyms in place of personal values."""
    return pseudonymise(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), key or EXAMPLE_KEY)
