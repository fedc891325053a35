"""Replace personal numbers, dates, addresses and secrets by pseudonyms of the same format.

A value is a row of parts, each from a pool of possible parts: a digit, a letter, an octet, a month.  So it has a number
among all values of its format.  A keyed Feistel network permutes those numbers, and the permuted number is written in
the same format again.  Only valid values are replaced, and only by valid ones: card numbers keep a correct check
digit, dates stay calendar dates.

The same value gets the same pseudonym in every document, so links between documents survive; different values never
share one, and no value is its own pseudonym.  Without the key the values can't be recovered.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache
from math import prod

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 8
_BLOCK_PARTS = 128
Parts = list[tuple[str, Sequence[str]]]

_SHORTEST_ACCOUNT = 15


@lru_cache(maxsize=10_000)
def _pool(character: str) -> str:
    """The letters or digits of the same script and case; other characters have only themselves."""
    kind, first = unicodedata.category(character), ord(character) & ~127
    if kind[0] not in "LN":
        return character
    return "".join(c for c in map(chr, range(first, first + 128)) if unicodedata.category(c) == kind)


def _numbers(first: int, last: int, width: int) -> list[str]:
    """The numbers that have ``width`` digits when written with leading zeros if need be."""
    return [f"{n:0{width}}" for n in range(first, last + 1) if len(f"{n:0{width}}") == width]


def _characters(value: str) -> Parts:
    """Every digit and letter may become another one of its kind."""
    return [(c, _pool(c)) for c in value]


def _with_fixed(prefix: str, value: str) -> Parts:
    return [(prefix, [prefix]), *_characters(value[len(prefix):])]


def _email(value: str) -> Parts:
    name, at, domain = value.partition("@")
    return [*_characters(name), (at + domain, [at + domain])]


def _phone(value: str) -> Parts:
    return _with_fixed(re.match(r"(\+\d{1,3}(?=\D)|\+\d\d)?", value)[0], value)


def _octets(value: str) -> Parts:
    octets = [str(n) for n in range(256)]
    return [(part, ["."] if part == "." else [o for o in octets if len(o) == len(part)]) for part in re.split(r"(\.)", value)]


def _date(value: str) -> Parts:
    fields = re.split(r"(\D)", value)
    years = _numbers(1900, 2099, 4)
    if len(fields[0]) == 4:
        ranges = [years, None, (1, 12), None, (1, 31)]
    elif int(fields[2]) > 12:  # the month comes first
        ranges = [(1, 12), None, (13, 31), None, years]
    else:
        ranges = [(1, 31), None, (1, 12), None, years]
    return [(field, [field] if pool is None else pool if pool is years else _numbers(*pool, len(field)))
            for field, pool in zip(fields, ranges)]


def _social(value: str) -> Parts:
    areas = [n for n in _numbers(1, 899, 3) if n != "666"]
    return [(value[:3], areas), ("-", "-"), (value[4:6], _numbers(1, 99, 2)), ("-", "-"), (value[7:], _numbers(1, 9999, 4))]


def _secret(value: str) -> Parts:
    if re.fullmatch(r"[0-9a-f]+", value):
        return [(c, "0123456789abcdef") for c in value]
    return _with_fixed("AKIA" if value.startswith("AKIA") else "", value)


def _checks_out(value: str) -> bool:
    """The check digit of card numbers: every second digit from the right counts double."""
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def _is_date(value: str) -> bool:
    a, b, c = map(int, re.split(r"\D", value))
    year, month, day = (a, b, c) if a > 31 else (c, a, b) if b > 12 else (c, b, a)
    try:
        return 1900 <= dt.date(year, month, day).year < 2100
    except ValueError:
        return False


def _is_account(value: str) -> bool:
    """The check of international bank account numbers: 1 modulo 97, with letters as numbers from 10."""
    plain = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _always(value: str) -> bool:
    return True


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What to look for, in this order at each place; how to take it apart; when it is valid.
KINDS: dict[str, tuple[str, Callable[[str], Parts], Callable[[str], bool]]] = {
    "email": (r"(?<![\w.%+-])(?P<email>[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", _email, _always),
    "secret": (r"(?:(?i:password|passwd|secret|token|api_?key)\s?[=:]\s?[\"']?|\b(?=AKIA[A-Z0-9]{16}\b))"
               r"(?P<secret>[^\s\"']{6})", _secret, _always),
    "account": (r"\b(?P<account>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
                lambda v: _with_fixed(v[:2], v), _is_account),
    "phone": (r"(?<![\w+])(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\b\d{3}[.-])\d{3}[ .-]?\d{4}"
              r"|\+\d{1,3}(?:[ .-]\d{2,8}){2,4}|\+\d{8,15})(?!\d)", _phone, _always),
    "address": (rf"(?<![\w.])(?P<address>{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)", _octets, _always),
    "date": (r"(?<![\w.-])(?P<date>\d{4}-\d\d-\d\d|\d\d?(?P<point>[./])\d\d?(?P=point)\d{4})(?![\d-])", _date, _is_date),
    "social": (r"(?<![\w-])(?P<social>(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4})(?![\w-])", _social, _always),
    "card": (r"(?<!\w)(?P<card>\d{13,19}|\d{4}(?P<by>[ -])\d{4}(?P=by)\d{4}(?P=by)\d{4}|\d{4}(?P<of>[ -])\d{6}(?P=of)\d{5})(?!\w)",
             _characters, _checks_out),
}
_FIND = re.compile("|".join(pattern for pattern, _, _ in KINDS.values()))
#: What a secret begins with is found by ``KINDS``; it goes on as long as this.
_STRETCH, _TO_LAST_DIGIT = re.compile(r"[^\s\"']*"), re.compile(r".*\d", re.DOTALL)


class Permutation:
    """A keyed permutation of the numbers below ``size``."""

    def __init__(self, key: str, purpose: str, size: int):
        self.size, self.half = size, max(1, ((size - 1).bit_length() + 1) // 2)
        self.seed = f"{key}/{purpose}/{size}/".encode()

    def _pass(self, value: int, rounds: Sequence[int]) -> int:
        mask = (1 << self.half) - 1
        left, right = value >> self.half, value & mask
        for i in rounds:
            digest = hashlib.shake_256(self.seed + b"%d/%d" % (i, right)).digest(self.half // 8 + 1)
            left, right = right, left ^ (int.from_bytes(digest) & mask)
        return right << self.half | left

    def _walk(self, value: int, rounds: Sequence[int]) -> int:
        """The network permutes a power of four; going on from numbers beyond ``size`` permutes those below it."""
        value = self._pass(value, rounds)
        while value >= self.size:
            value = self._pass(value, rounds)
        return value

    def forward(self, value: int) -> int:
        return self._walk(value, range(_ROUNDS))

    def back(self, value: int) -> int:
        return self._walk(value, range(_ROUNDS - 1, -1, -1))


def _another(parts: Parts, purpose: str, key: str, valid: Callable[[str], bool]) -> str:
    """Another valid value with the same pools, or the same if it is the only one."""
    number = 0
    for part, pool in parts:
        number = number * len(pool) + pool.index(part)
    permutation = Permutation(key, purpose, prod(len(pool) for _, pool in parts))
    # All values stand in a secret order, and each is replaced by the next valid one.
    place = permutation.forward(number)
    while True:
        place = (place + 1) % permutation.size
        number, out = permutation.back(place), []
        for _, pool in reversed(parts):
            number, i = divmod(number, len(pool))
            out.append(pool[i])
        if valid(new := "".join(reversed(out))):
            return new


@lru_cache(maxsize=10_000)
def pseudonym(value: str, kind: str, key: str) -> str:
    """Another valid value of the same format.  A value that is the only one of its format stays.

    Long secrets and names are replaced in blocks, each with a permutation of its own.
    """
    _, take_apart, valid = KINDS[kind]
    parts = take_apart(value)
    blocks = range(0, len(parts), _BLOCK_PARTS)
    return "".join(_another(parts[i:i + _BLOCK_PARTS], f"{kind}/{i}" if i else kind, key, valid) for i in blocks)


def _valid_start(value: str, kind: str) -> str:
    """The value if it is valid, or the account that it starts with: words in capitals after one look like more of it."""
    while value and not KINDS[kind][2](value):
        value = value.rpartition(" ")[0] if kind == "account" else ""
        if len(value.replace(" ", "")) < _SHORTEST_ACCOUNT:
            return ""
    return value


class _Stretches:
    """The unbroken stretches of a text that follow words such as ``password=``; each is looked at once."""

    def __init__(self, text: str):
        self.text, self.end, self.last_digit = text, 0, 0

    def secret(self, start: int, needs_digit: bool) -> str:
        """The rest of the stretch from ``start``; nothing if it needs a digit and has none."""
        if start >= self.end:
            self.end = _STRETCH.match(self.text, start).end()
            digits = _TO_LAST_DIGIT.match(self.text, start, self.end)
            self.last_digit = digits.end() if digits else start
        return "" if needs_digit and start >= self.last_digit else self.text[start:self.end]


def _replace_values(text: str, key: str) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kinds of the values replaced."""
    out, kinds, done, at, stretches = [], [], 0, 0, _Stretches(text)
    while match := _FIND.search(text, at):
        kind = next(k for k in KINDS if match[k] is not None)
        start, value = match.span(kind)[0], match[kind]
        if kind == "secret":
            value = stretches.secret(start, needs_digit=match.start() < start)
            if not value:
                at = match.start() + 1
                continue
        value = _valid_start(value, kind)
        at = start + len(value) if value else match.end()
        new = value and pseudonym(value, kind, key)
        if new != value:
            kinds.append(kind)
            out += [text[done:start], new]
            done = at
    return "".join([*out, text[done:]]), kinds


def pseudonymise(text: Column, key: str) -> Column:
    """A struct of ``text``, with pseudonyms, and ``kinds``, the kind of each value replaced, in order.

    Kinds are those of ``KINDS``: e-mail addresses (their names), passwords and keys, bank accounts, telephone numbers,
    network addresses, dates, social security numbers and payment cards.  Everything else, the length of the text
    included, stays as it is.  Null stays null.
    """
    @F.arrow_udf("text string, kinds array<string>")
    def rewrite(texts: pa.Array) -> pa.Array:
        new, found = [], []
        for value in texts:
            changed, kinds = _replace_values(value.as_py() or "", key)
            new.append(changed or None)
            found.append(kinds)
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(found, pa.list_(pa.string()))],
                                          names=["text", "kinds"])

    # Every value has a digit or an @; other texts needn't leave the JVM.
    new = rewrite(F.when(text.rlike("[0-9@]"), text))
    return F.struct(F.coalesce(new["text"], text).alias("text"), new["kinds"].alias("kinds"))
