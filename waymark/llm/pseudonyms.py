"""Replace personal numbers, dates and addresses by others of the same form.

A keyed Feistel network permutes all values of a form among themselves: payment cards get
another valid card number of the same length, dates another calendar date, and so on.
Equal values get equal pseudonyms in every document, however they are written, so records
stay linked. Who has the key can undo it; nobody else can.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # to the end of 2099

#: What may be personal: each kind with its form, in the order in which they are tried at a place.
_FORMS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "date": r"\d{4}-\d{2}-\d{2}|\d{2}(?P<mark>[./-])\d{2}(?P=mark)\d{4}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "social": r"\d{3}-\d{2}-\d{4}",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}",
    "card": r"\d(?:[ -]?\d){12,18}",
}
_START, _END = r"(?<![A-Za-z0-9+@])", r"(?![A-Za-z0-9@])"
#: A time may follow a date, as in 2024-01-31T10:00.
_ENDS = {"date": r"(?![A-SU-Za-z0-9@]|T(?!\d\d))"}
_EACH = {form: re.compile(f"{_START}(?:{pattern}){_ENDS.get(form, _END)}") for form, pattern in _FORMS.items()}
_ANY = re.compile(_START + "(?:" + "|".join(f"(?:{pattern}){_ENDS.get(form, _END)}" for form, pattern in _FORMS.items()) + ")")
#: A text with none of these holds nothing to replace.
_HINT = re.compile(r"[0-9@]")


def permute(value: int, size: int, key: bytes, form: str, undo: bool = False) -> int:
    """Map a number below ``size`` to another one, each to a different one."""
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)

    def shift(turn: int, half: int) -> int:
        return int.from_bytes(blake2b(f"{form}/{size}/{turn}/{half}".encode(), key=key, digest_size=16).digest())

    while True:
        left, right = divmod(value, right_size)
        for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            sign = -1 if undo else 1
            if turn % 2:
                right = (right + sign * shift(turn, left)) % right_size
            else:
                left = (left + sign * shift(turn, right)) % left_size
        value = left * right_size + right
        if value < size:  # else outside the form: permute again until back inside
            return value


def _luhn_digit(digits: str) -> str:
    """The check digit that follows these digits."""
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_number(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text))


def _refilled(text: str, characters: str, digits: bool = True) -> str:
    """The text with its digits (or letters and digits) replaced one by one, the rest in place."""
    new = iter(characters)
    return "".join(next(new) if (c.isdigit() if digits else c.isalnum()) else c for c in text)


class Pseudonyms:
    """The pseudonyms under one key."""

    def __init__(self, key: bytes, undo: bool = False):
        self.key, self.undo = key, undo
        self.of = lru_cache(100_000)(self._of)

    def _digits(self, digits: str, form: str) -> str:
        return str(permute(int(digits), 10 ** len(digits), self.key, form, self.undo)).zfill(len(digits))

    def _spelled(self, text: str, form: str) -> str:
        """Permute letters and digits: each stays a letter of its case or a digit."""
        sizes = [10 if c.isdigit() else 26 for c in text if c.isalnum()]
        firsts = ["0" if c.isdigit() else "A" if c.isupper() else "a" for c in text if c.isalnum()]
        value, size = 0, 1
        for c, n, first in zip((c for c in text if c.isalnum()), sizes, firsts):
            value, size = value * n + ord(c) - ord(first), size * n
        value = permute(value, size, self.key, form, self.undo)
        new = []
        for n, first in zip(reversed(sizes), reversed(firsts)):
            value, rest = divmod(value, n)
            new.append(chr(ord(first) + rest))
        return _refilled(text, "".join(reversed(new)), digits=False)

    def _of(self, form: str, text: str) -> str | None:
        """The pseudonym of a value; None if it is not a valid one of its form."""
        digits = re.sub(r"\D", "", text)
        if form == "card":
            if _luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
                return None
            payload = self._digits(digits[:-1], form)
            return _refilled(text, payload + _luhn_digit(payload))
        if form == "date":
            parts = re.split(r"\D", text)
            for order in ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
                try:
                    day = dt.date(*(int(parts[k]) for k in order)).toordinal() - _FIRST_DAY
                except ValueError:
                    continue
                if 0 <= day < _DAYS:
                    new = dt.date.fromordinal(permute(day, _DAYS, self.key, form, self.undo) + _FIRST_DAY)
                    fields = {order[0]: f"{new.year:04}", order[1]: f"{new.month:02}", order[2]: f"{new.day:02}"}
                    return _refilled(text, "".join(fields[k] for k in range(3)))
            return None
        if form == "ip":
            octets = [int(x) for x in text.split(".")]
            if max(octets) > 255:
                return None
            return ".".join(map(str, permute(int.from_bytes(octets), 1 << 32, self.key, form, self.undo).to_bytes(4)))
        if form == "social":
            return None if digits[:3] in ("000", "666") or digits[3:5] == "00" or digits[5:] == "0000" else _refilled(text, self._digits(digits, form))
        if form == "phone":
            if not 8 <= len(digits) <= 15:
                return None
            code = re.match(r"\+(\d+)[ .(-]", text)
            kept = code[1] if code else ""
            return _refilled(text, kept + self._digits(digits[len(kept) :], form))
        if form == "iban":
            plain = text.replace(" ", "")
            if not 15 <= len(plain) <= 34 or _iban_number(plain[4:] + plain[:4]) % 97 != 1:
                return None
            account = self._spelled(plain[4:], form)
            return _refilled(text, f"{plain[:2]}{98 - _iban_number(account + plain[:2] + '00') % 97:02}{account}", digits=False)
        name, _, host = text.partition("@")
        return f"{self._spelled(name, form)}@{host}"

    def _value_at(self, text: str, start: int) -> tuple[int, str] | None:
        """Where the longest valid value of the first form that has one here ends, and its pseudonym."""
        for form, pattern in _EACH.items():
            end = len(text)
            while found := pattern.match(text, start, end):
                if (new := self.of(form, found[0])) is not None:
                    return found.end(), new
                # What follows the value may look like a part of it: end at the separator before.
                end = found.end() - 1
                while end > start and (text[end].isalnum() or text[end] == "@"):
                    end -= 1
        return None

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many."""
        parts, done, at, count = [], 0, 0, 0
        while found := _ANY.search(text, at):
            value = self._value_at(text, found.start())
            if value is None:
                at = found.start() + 1
                continue
            parts += text[done : found.start()], value[1]
            done = at = value[0]
            count += 1
        return "".join(parts) + text[done:], count


def _replacer(key: bytes, undo: bool) -> Callable:
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonyms(key, undo)
        for batch in batches:
            texts, counts = [], []
            for value in batch.column(0):
                text = value.as_py()
                new, count = pseudonyms.replace(text) if text and _HINT.search(text) else (text, 0)
                texts.append(new)
                counts.append(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch.schema.field(0).type), pa.array(counts, pa.int64()), *batch.columns[1:]],
                names=["text", "n_replaced", *batch.schema.names[1:]],
            )

    return replace


def pseudonymised(documents: DataFrame, key: str, text: str = "text", undo: bool = False) -> DataFrame:
    """The documents with pseudonyms in ``text``, and ``n_replaced``, how many each has.

    Replaced are e-mail names, IBANs, dates from 1900 to 2099, IPv4 addresses, social
    security and phone numbers and payment cards, if they are valid. Host names, country
    codes and separators stay. ``undo`` turns pseudonyms back, except where one happens to form
    another valid value with digits right beside it. Null and empty texts stay as they are; a
    column of the name ``n_replaced`` is replaced.
    """
    others = [c for c in documents.columns if c not in (text, "n_replaced")]
    own = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(1).alias("none"))
    rows = documents.select(F.col(f"`{text}`").alias("text"), own.alias("own"))
    schema = rows.select("text", F.lit(0).cast("bigint").alias("n_replaced"), "own").schema
    found = rows.mapInArrow(_replacer(key.encode(), undo), schema)
    return found.select(
        *[F.col("text").alias(c) if c == text else F.col(f"own.`{c}`").alias(c) for c in documents.columns if c != "n_replaced"],
        "n_replaced",
    )


def pseudonymous_documents(spark, tables: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms.

    The key comes from the setting ``waymark.pseudonym.key``. Without it the key is a public
    one, which hides values from readers of the texts only.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return pseudonymised(documents, spark.conf.get("waymark.pseudonym.key", "public"))
