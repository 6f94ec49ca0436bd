"""Format-preserving pseudonyms for personal data in texts.

Validated values are replaced by others of the same format: card numbers stay valid card
numbers, addresses stay addresses, dates stay dates.  A value is numbered within the set of all
values of its format, and a keyed Feistel network permutes that set.  Equal values therefore get
equal pseudonyms in every document, whatever their punctuation, and whoever has the key can undo them.
Only a number with other digits a space or hyphen away may get another one, if the first could be misread there.
"""

from __future__ import annotations

import datetime as dt
import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permute(x: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """The place of ``x`` under the keyed permutation of 0 .. size - 1 for values of one kind.

    The number is split in two halves that are shifted by turns, each by a keyed hash of
    the other.  The halves may span a slightly larger range; a result outside the
    size is permuted again, which keeps the mapping one to one.
    """
    a = isqrt(max(0, size - 1)) + 1
    b = -(-size // a)
    step = -1 if undo else 1
    while True:
        high, low = divmod(x, a)
        for turn in range(ROUNDS)[::step]:
            other = low if turn % 2 else high
            digest = blake2b(f"{kind}/{size}/{turn}/{other}".encode(), key=key, digest_size=32).digest()
            shift = step * int.from_bytes(digest)
            if turn % 2:
                high = (high + shift) % b
            else:
                low = (low + shift) % a
        x = high * a + low
        if x < size:
            return x


def _symbols(chars: str, sets: list[str], key: bytes, kind: str, undo: bool) -> str:
    """Permute a string whose i-th character may be any of ``sets[i]``."""
    x, size = 0, 1
    for c, s in zip(chars, sets):
        x, size = x * len(s) + s.index(c), size * len(s)
    x, out = permute(x, size, key, kind, undo), []
    for s in reversed(sets):
        x, place = divmod(x, len(s))
        out.append(s[place])
    return "".join(reversed(out))


def _refill(value: str, chars: str, new: str) -> str:
    """``value`` with its letters and digits replaced in order, punctuation and capitals kept."""
    fresh = iter(new)
    return "".join((n.upper() if c.isupper() else n) if c in chars and (n := next(fresh)) else c for c in value)


def _digits(value: str) -> str:
    return "".join(c for c in value if c in string.digits)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = (sum(divmod(2 * int(c), 10)) if i % 2 == 0 else int(c) for i, c in enumerate(reversed(digits)))
    return str(-sum(doubled) % 10)


def _is_card(value: str) -> bool:
    digits = _digits(value)
    return luhn_digit(digits[:-1]) == digits[-1]


def _card(value: str, key: bytes, undo: bool) -> str:
    digits = _digits(value)
    body = _symbols(digits[:-1], [string.digits] * (len(digits) - 1), key, "card", undo)
    return _refill(value, string.digits, body + luhn_digit(body))


def _card_places(run: str) -> list[tuple[int, int, int]]:
    """Start, end and rank of all whole digit groups that can be a card number; the best rank is 0.

    Undivided numbers come first, then usual layouts.  Groups of one or two digits
    only belong to a number that fills the whole run: beside others they are dates and the like.
    """
    groups, places = [m.span() for m in re.finditer(r"\d+", run)], []
    for i, (start, _) in enumerate(groups):
        sizes: list[int] = []
        for first, end in groups[i:]:
            sizes.append(end - first)
            if sum(sizes) > 19:
                break
            if sum(sizes) >= 13 and (min(sizes) > 2 or len(sizes) == len(groups)):
                marks = set(run[start:end]) - set(string.digits)
                rank = 0 if len(sizes) == 1 else 1 if tuple(sizes) in CARD_GROUPS else 1 + len(marks) + (min(sizes) < 3)
                places.append((start, end, rank))
    return places


def _cards(run: str, places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The places of valid card numbers; of valid numbers that overlap, the one of the best rank."""
    covered, found = bytearray(len(run)), []
    for start, end, rank in sorted(places, key=_order):
        if not any(covered[start:end]) and _is_card(run[start:end]):
            covered[start:end] = b"x" * (end - start)
            found.append((start, end, rank))
    return found


def _order(place: tuple[int, int, int]) -> tuple[int, int, int]:
    start, end, rank = place
    return rank, start, -end


def _phone(value: str, key: bytes, undo: bool) -> str:
    """A country code stays, and so does whether the number begins with a zero."""
    digits, country, first = _digits(value), 0, string.digits
    if value[0] == "+":
        country = len(re.match(r"\+(\d{1,3})", value)[1])
    else:
        first = "0" if digits[0] == "0" else "123456789"
    national = _symbols(digits[country:], [first] + [string.digits] * (len(digits) - country - 1), key, "phone", undo)
    return _refill(value, string.digits, digits[:country] + national)


def _ip(value: str, key: bytes, undo: bool) -> str | None:
    octets = value.split(".")
    if any(int(o) > 255 or o != str(int(o)) for o in octets):
        return None
    x = 0
    for o in octets:
        x = x * 256 + int(o)
    x = permute(x, 1 << 32, key, "ip", undo)
    return ".".join(str(x >> shift & 255) for shift in (24, 16, 8, 0))


def _social(value: str, key: bytes, undo: bool) -> str | None:
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    x = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    x, serial = divmod(permute(x, len(areas) * 99 * 9999, key, "social", undo), 9999)
    return f"{areas[x // 99]:03d}-{x % 99 + 1:02d}-{serial + 1:04d}"


def _date(value: str, key: bytes, undo: bool) -> str | None:
    """Year first, or day, month, year; a date that only exists month first is read so.

    Its pseudonym is written month first too, unless that could be read day first.
    """
    parts = re.split(r"\D", value)
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0) if int(parts[1]) <= 12 else (2, 0, 1)
    try:
        day = dt.date(*(int(parts[i]) for i in order)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    new = dt.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", undo))
    if order == (2, 0, 1) and new.day <= 12:  # would be read day first
        order = (2, 1, 0)
    numbers, mark = dict(zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"))), re.search(r"\D", value)[0]
    return mark.join(numbers[i] for i in range(3))


def _mail(value: str, key: bytes, undo: bool) -> str:
    name, _, domain = value.partition("@")
    return f"{_word(name, key, 'mail', undo)}@{domain}"


def _secret(value: str, key: bytes, undo: bool) -> str:
    start = re.match(r"AKIA|\w+\s*[=:]\s*[\"']?", value).end()
    return value[:start] + _word(value[start:], key, "secret", undo)


def _word(value: str, key: bytes, kind: str, undo: bool) -> str:
    """Letters become letters and digits digits; hexadecimal numbers stay hexadecimal."""
    chars = [c for c in value if c in string.ascii_letters + string.digits]
    if re.fullmatch(r"[0-9a-f]{16,}", value):
        sets = ["0123456789abcdef"] * len(chars)
    else:
        sets = [string.digits if c in string.digits else string.ascii_lowercase for c in chars]
    return _refill(value, string.ascii_letters + string.digits, _symbols("".join(chars).lower(), sets, key, kind, undo))


#: Kinds in the order in which they are tried at each place of a text.
KINDS: dict[str, tuple[str, Callable]] = {
    "mail": (r"(?<![\w.+%-])[\w.+%-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+", _mail),
    "secret": (r"\bAKIA[0-9A-Z]{16}\b|\b(?:token|password|passwd|secret|api_key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_-]{8,200}", _secret),
    "ip": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _ip),
    "date": (r"(?<![\d./-])(?:\d{4}(?P<y>[-/.])\d{1,2}(?P=y)\d{1,2}|\d{1,2}(?P<d>[-/.])\d{1,2}(?P=d)\d{4})(?![-/]?\d)", _date),
    "social": (r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social),
}
PERSONAL = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
#: Digit groups, one space or hyphen apart, that are long enough for a card number.
RUN = re.compile(r"\d(?:[ -]?\d){12,}")
#: Usual groups of card numbers.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 5), (4, 4, 4, 4, 3)}
#: Phone numbers that are marked as such, or in the layout 3-3-4, may have another number a space away.
#: Other groups count if no number follows; runs as long as card numbers are none.  French numbers come
#: in pairs and German ones with a long last part, after a country code or a zero.
PHONE = re.compile(
    r"(?<!\w)(?:(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|\(\d{2,4}\))[ .-]\d{3,4}[ .-]\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?![.-]?\d)"
    r"|(?<!\w)\+\d{9,15}(?!\d)"
    r"|(?<!\w)\+\d{1,3}[ .-]?(?:\d(?:[ .-]\d{2}){4}|\d{2,4}[ ./-]\d{5,9})(?![.-]?\d)"
    r"|(?P<other>(?<!\d)(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d))"
    r"|(?<!\w)(?:\d{2,4}[ .-]\d{3,4}[ .-]\d{3,4}|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{5,9})(?![ .-]?\d)"
)
#: Phone numbers rank after all card numbers.
PHONE_RANK = 9
#: Texts without any of these hold nothing to replace.
HINT = re.compile(r"[0-9@]|password|secret|token|api_key")


def replace_personal(text: str | None, key: bytes, undo: bool = False) -> tuple[str | None, int]:
    """The text with pseudonyms, and how many values were replaced; ``undo`` turns them back."""
    if text is None or not HINT.search(text):
        return text, 0
    found: list[tuple[int, int, str]] = []

    # What one search has read is blotted out for the next, so that it is no neighbour to other numbers.
    def kinds(match: re.Match) -> str:
        new = next(change for kind, (_, change) in KINDS.items() if match[kind] is not None)(match[0], key, undo)
        if new is not None:
            found.append((*match.span(), new))
        return "x" * len(match[0])

    found += _numbers(PERSONAL.sub(kinds, text), key, undo)
    parts, at = [], 0
    for start, end, new in sorted(found):
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), len(found)


def _numbers(text: str, key: bytes, undo: bool) -> list[tuple[int, int, str]]:
    """Start, end and pseudonym of card and phone numbers.

    A pseudonym that would change which digits beside it form a card number is permuted
    again.  The same numbers are therefore found when undoing, which goes backwards.
    """
    places, cards = [], []

    def blot(match: re.Match) -> str:
        run, start = match[0], match.start()
        near = _card_places(run)
        places.extend((start + a, start + b, rank) for a, b, rank in near)
        chosen = sorted(_cards(run, near))
        cards.extend((start + a, start + b, rank) for a, b, rank in chosen)
        parts, at = [], 0
        for a, b, _ in chosen:
            parts += [run[at:a], "x" * (b - a)]
            at = b
        return "".join([*parts, run[at:]])

    rest = RUN.sub(blot, text)
    phones = [(*m.span(), PHONE_RANK) for m in PHONE.finditer(rest) if m["other"] is None and 9 <= len(_digits(m[0])) <= 15]
    if not cards and not phones:
        return []
    numbers, chars, out = [*cards, *phones], list(text), []
    for place in reversed(numbers) if undo else numbers:
        start, end, rank = place
        near = places[bisect_left(places, (start - 37,)) : bisect_left(places, (end,))]  # 19 digits have 18 marks
        better = [slice(a, b) for a, b, r in near if b > start and _order((a, b, r)) < _order(place)]
        before, value = [_is_card("".join(chars[s])) for s in better], "".join(chars[start:end])
        while True:
            value = (_phone if rank == PHONE_RANK else _card)(value, key, undo)
            chars[start:end] = value
            if all(_is_card("".join(chars[s])) == b for s, b in zip(better, before)):
                break
        out.append((start, end, value))
    return out


def pseudonymised(text: Column | str, key: str, undo: bool = False) -> Column:
    """``struct(text, replaced)`` of a text column; a null text stays null with 0 replaced.

    Texts keep all other characters.  E-mail addresses keep their domain and phone numbers
    their country code; numbers that fail their format's check are left alone.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [replace_personal(t if isinstance(t, str) else None, secret, undo) for t in texts]
            yield pd.DataFrame({
                "text": pd.Series([t for t, _ in found], dtype=object), "replaced": pd.Series([n for _, n in found], dtype="int32"),
            })

    return F.pandas_udf(replaced, "text string, replaced int")(text)
