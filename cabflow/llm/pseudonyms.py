"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

A value found in a text is validated, taken apart into the digits or letters
that may change, and permuted by a Feistel network whose rounds depend on a
secret key. The result has the same length, separators and check digits, and
equal values get equal pseudonyms in every document, so records stay linked.
With the key the permutation can be inverted.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import prepare, text_column

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)

LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALPHANUMERIC = "0123456789" + LETTERS
HEX = "0123456789abcdef"


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``.

    An alternating Feistel network works on two digits of base ceil(sqrt(size));
    results at or above ``size`` are permuted again until they fall below.
    """
    if size < 2:
        return value
    side = int((size - 1) ** 0.5) + 1
    while side * side < size:
        side += 1
    steps = range(ROUNDS)[:: -1 if back else 1]
    while True:
        left, right = divmod(value, side)
        for i in steps:
            mixed = int.from_bytes(hashlib.blake2b(f"{kind}/{size}/{i}/{left if i % 2 else right}".encode(), key=key, digest_size=16).digest(), "little")
            shift = -mixed if back else mixed
            if i % 2:
                right = (right + shift) % side
            else:
                left = (left + shift) % side
        value = left * side + right
        if value < size:
            return value


def permute_signs(text: str, alphabet: str, key: bytes, kind: str, back: bool = False) -> str:
    """Permute a string over an alphabet within its length."""
    base, number = len(alphabet), 0
    for sign in text:
        number = number * base + alphabet.index(sign)
    number = permute(number, base ** len(text), key, kind, back)
    out = []
    for _ in text:
        number, digit = divmod(number, base)
        out.append(alphabet[digit])
    return "".join(reversed(out))


def with_digits(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    following = iter(digits)
    return "".join(next(following) if sign.isdigit() else sign for sign in shape)


def digits_of(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


def card(text: str, key: bytes, back: bool = False) -> str | None:
    """13 to 19 digits with a valid check digit; the issuer's first digit stays."""
    digits = digits_of(text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = digits[0] + permute_signs(digits[1:-1], "0123456789", key, "card", back)
    return with_digits(text, body + luhn_digit(body))


def bank_account(text: str, key: bytes, back: bool = False) -> str | None:
    """An IBAN whose remainder is valid; country and letters stay, the check digits follow."""
    plain = text.replace(" ", "")
    remainder = lambda s: int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97
    if not 15 <= len(plain) <= 34 or remainder(plain) != 1:
        return None
    body = with_digits(plain[4:], permute_signs(digits_of(plain[4:]), "0123456789", key, "account", back))
    check = f"{98 - remainder(plain[:2] + '00' + body):02d}"
    following = iter(plain[:2] + check + body)
    return "".join(sign if sign == " " else next(following) for sign in text)


def phone(text: str, key: bytes, back: bool = False) -> str | None:
    """A number of 10 to 15 digits; the country code stays."""
    digits = digits_of(text)
    if not 10 <= len(digits) <= 15:
        return None
    country = len(digits) - 10 if text.startswith("+") else 0
    return with_digits(text, digits[:country] + permute_signs(digits[country:], "0123456789", key, "phone", back))


def social_number(text: str, key: bytes, back: bool = False) -> str | None:
    """Three, two and four digits, none of the groups all zero."""
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    areas = [a for a in range(1, 900) if a != 666]
    number = permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, "social", back)
    rest, serial = divmod(number, 9999)
    area, group = divmod(rest, 99)
    return f"{areas[area]:03d}-{group + 1:02d}-{serial + 1:04d}"


def address(text: str, key: bytes, back: bool = False) -> str | None:
    """An IPv4 address."""
    try:
        number = int(ipaddress.IPv4Address(text))
    except ValueError:
        return None
    return str(ipaddress.IPv4Address(permute(number, 1 << 32, key, "address", back)))


@functools.cache
def days_written_alike(short_month: bool, short_day: bool) -> list[date]:
    """All days whose month and day have one digit, or two, when written without zeros."""
    every = (FIRST_DAY + timedelta(i) for i in range((LAST_DAY - FIRST_DAY).days + 1))
    return [d for d in every if (d.month < 10) == short_month and (d.day < 10) == short_day]


def day(text: str, key: bytes, back: bool = False) -> str | None:
    """A calendar date, year first or last; impossible dates are no dates.

    A month or day below ten stays below ten, so that a date keeps its width
    and its pseudonym however it is written.
    """
    sign = next(c for c in text if not c.isdigit())
    parts = text.split(sign)
    year_first = len(parts[0]) == 4
    year, month, number = map(int, parts if year_first else parts[::-1])
    swapped = not year_first and month > 12
    if swapped:  # month before day
        month, number = number, month
    try:
        found = date(year, month, number)
    except ValueError:
        return None
    if not FIRST_DAY <= found <= LAST_DAY:
        return None
    alike = days_written_alike(month < 10, number < 10)
    new = alike[permute(bisect.bisect_left(alike, found), len(alike), key, "day", back)]
    order = (new.year, new.month, new.day) if year_first else (new.month, new.day, new.year) if swapped else (new.day, new.month, new.year)
    return sign.join(f"{value:0{len(part)}d}" for value, part in zip(order, parts))


def mail(text: str, key: bytes, back: bool = False) -> str | None:
    """The letters and digits before the @ sign; the domain stays."""
    name, at, domain = text.partition("@")
    plain = "".join(c for c in name.lower() if c in ALPHANUMERIC)
    if not plain:
        return None
    following = iter(permute_signs(plain, ALPHANUMERIC, key, "mail", back))
    return "".join(next(following) if c.lower() in ALPHANUMERIC else c for c in name) + at + domain


def secret(text: str, key: bytes, back: bool = False) -> str | None:
    """A hexadecimal token of 32 digits or more."""
    new = permute_signs(text.lower(), HEX, key, "secret", back)
    return new.upper() if text.isupper() else new


# What a value looks like, before it is validated. Order decides where two fit.
# A card number may stand anywhere in a run of digit groups, so its pattern takes the whole run.
# Dots count as separators between groups of four digits alone, so a fraction isn't joined with what stands before its point.
KINDS: dict[str, tuple[str, Callable[..., str | None]]] = {
    "mail": (r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", mail),
    "secret": (r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])", secret),
    "account": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", bank_account),
    "address": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", address),
    "day": (r"(?<![0-9/.-])(?:[0-9]{4}([/.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([/.-])[0-9]{1,2}\2[0-9]{4})(?![0-9]|[/.-][0-9])", day),
    "social": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])", social_number),
    "card": (r"(?<![0-9])[0-9](?:(?:[ \u00a0\u202f-]|(?<=[0-9]{4})(?<![0-9]{5})\.(?=[0-9]{4}(?![0-9])))?[0-9]){12,}", card),
    "phone": (r"\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])|(?<![0-9(])\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])|(?<![0-9-])[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9]|-[0-9])|(?<![0-9-])0[0-9]{2,4}[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9]|-[0-9])", phone),
}


def numbered(patterns: list[tuple[str, str]]) -> re.Pattern:
    """One pattern with a named group for each kind; references inside are renumbered."""
    parts, before = [], 0
    for kind, pattern in patterns:
        shifted = re.sub(r"\\([12])", lambda m: f"\\{int(m[1]) + before + 1}", pattern)
        parts.append(f"(?P<{kind}>{shifted})")
        before += 1 + re.compile(pattern).groups
    return re.compile("|".join(parts))


VALUE = numbered([(kind, pattern) for kind, (pattern, _) in KINDS.items() if kind != "card"])
DIGIT_RUN, DIGIT_GROUP = re.compile(KINDS["card"][0]), re.compile("[0-9]+")

# Every value holds a digit or an @ sign (a hexadecimal token of letters alone is no token).
HINT = re.compile("[0-9@]")


@functools.lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    return KINDS[kind][1](value, key)


def card_places(text: str) -> list[tuple[int, int]]:
    """Where valid card numbers stand, from the start of one digit group to the end of another.

    Where two overlap, the one of 16 digits goes first, then the one of fewer groups.
    """
    places = []
    for run in DIGIT_RUN.finditer(text):
        groups, fitting = [m.span() for m in DIGIT_GROUP.finditer(text, *run.span())], []
        for i, (start, _) in enumerate(groups):
            digits = ""
            for j in range(i, len(groups)):
                digits += text[slice(*groups[j])]
                if len(digits) > 19:
                    break
                if len(digits) >= 13 and luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1:
                    fitting.append((len(digits) != 16, j - i, i, j, start, groups[j][1]))
        used: set[int] = set()
        for _, _, i, j, start, end in sorted(fitting):
            if used.isdisjoint(range(i, j + 1)):
                used.update(range(i, j + 1))
                places.append((start, end))
    return places


def replace_values(text: str, key: bytes) -> tuple[str, int]:
    """The text with its valid values replaced, and how many there were.

    Card numbers are looked for in what the other kinds leave, and then the
    other kinds once more, next to the card numbers found.
    """
    if not HINT.search(text):
        return text, 0
    found: list[tuple[int, int, str]] = []

    def covered(match: re.Match) -> str:
        new = pseudonym(match.lastgroup, match[0], key)
        if new is None:
            return match[0]
        found.append((*match.span(), new))
        return "\0" * len(match[0])

    left = VALUE.sub(covered, text)
    cards = card_places(left)
    for start, end in cards:
        found.append((start, end, pseudonym("card", text[start:end], key)))
        left = left[:start] + "\0" * (end - start) + left[end:]
    if cards:
        VALUE.sub(covered, left)
    parts, at = [], 0
    for start, end, new in sorted(found):
        parts += text[at:start], new
        at = end
    return "".join(parts) + text[at:], len(found)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms for personal values, and a column ``replaced``.

    All columns stay; ``text`` changes, ``n_chars``, if there, follows it, and
    ``replaced`` (which takes the place of a column of that name) counts the
    values. A NULL text stays NULL with 0 replaced. Repeated rows get equal
    results, and an empty table stays empty. Numbers that fail their check
    (card and account numbers, dates) stay as they are.
    """
    prepare(docs.sparkSession)
    secret_key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("text string, replaced int")
    def changed(texts):
        import pandas as pd

        rows = [(None, 0) if text is None else replace_values(text, secret_key) for text in texts]
        return pd.DataFrame(rows, columns=["text", "replaced"])

    # Texts without any sign of a value need no Python.
    hinted = F.col("text").rlike("[0-9@]")
    done = docs.drop("replaced").withColumn("replaced", changed(F.when(hinted, text_column(docs))))
    new = {"text": F.coalesce(F.col("replaced.text"), F.col("text")), "replaced": F.coalesce(F.col("replaced.replaced"), F.lit(0))}
    done = done.withColumns(new)
    return done.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done
