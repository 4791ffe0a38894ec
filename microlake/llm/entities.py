"""Find personal data and secrets in a text and make keyed surrogates of the same type and form."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

_EXTENDED = [chr(c) for c in range(0x100, 0x250)]
_UPPER = "A-ZÀ-ÖØ-ÞΑ-ΩА-ЯЁ" + "".join(c for c in _EXTENDED if c.isupper())
_LOWER = "a-zß-öø-ÿά-ώа-яё" + "".join(c for c in _EXTENDED if c.islower())
_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Señora|Sra|Madame|Mme|Госпожа|Κυρία"
_MALE = "Mr|Sir|Herr|Señor|Sr|Monsieur|Господин|Κύριος"
# Capitals and apostrophes can stand inside a name, as in McDonald and O'Brien, but not the 's after it.
_NAME = f"[{_UPPER}](?:['’]?[{_UPPER}])*[{_LOWER}](?:['’]?[{_UPPER}]|[{_LOWER}])*"
_PART = rf"(?:[{_UPPER}](?:\. ?| )){{0,3}}{_NAME}"
# Common given names. With a capitalised word after them they are a name without any title.
_GIVEN_FEMALE = (
    "Alice|Amanda|Amelia|Ana|Andrea|Angela|Anna|Anne|Barbara|Camila|Carla|Carmen|Caroline|Catherine|"
    "Charlotte|Chloe|Christine|Clara|Claudia|Daniela|Deborah|Diana|Elena|Elizabeth|Emily|Emma|Eva|Fatima|"
    "Fernanda|Gabriela|Hannah|Helen|Ingrid|Isabella|Jane|Jennifer|Jessica|Joana|Julia|Karen|Katharina|"
    "Laura|Linda|Lisa|Lucia|Maria|Marie|Mary|Michelle|Monika|Nancy|Nicole|Olga|Olivia|Patricia|Paula|"
    "Rachel|Rebecca|Sandra|Sarah|Sofia|Sophie|Susan|Teresa|Ursula|Valentina|Veronica|Victoria|Yasmin")
_GIVEN_MALE = (
    "Adam|Ahmed|Alexander|Andrew|Anthony|Antonio|Ben|Benjamin|Bernd|Brian|Carlos|Charles|Christian|"
    "Christopher|Daniel|David|Diego|Edward|Eric|Felipe|Fernando|Francisco|Frank|Gabriel|George|Hans|Henry|"
    "Ivan|Jack|Jacob|James|Jean|Jeffrey|Joao|João|John|Jonathan|Jorge|Jose|José|Joseph|Juan|Klaus|Lars|"
    "Lucas|Luis|Manuel|Marco|Mario|Martin|Matthew|Michael|Miguel|Mohammed|Nicholas|Oliver|Patrick|Paul|"
    "Pedro|Peter|Philip|Pierre|Rafael|Richard|Robert|Samuel|Stefan|Steven|Thomas|Timothy|William|Wolfgang")
_NAME_OR_INITIAL = re.compile(f"{_NAME}|[{_UPPER}]")
_MENTION = re.compile(rf"(?<!\w)(?:{_NAME}|[{_UPPER}](?:[{_UPPER}]|['’](?=[{_UPPER}]{{2}}))+)(?!\w)")

PATTERN = re.compile("|".join([
    r"(?P<email>(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})",
    r"(?P<address>(?<![\d.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}"
    r"(?!\.?\d))",
    r"(?P<card>(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\d-]))",
    r"(?P<phone>\+\d{1,3}(?:[ .-]?\(\d{1,4}\)|[ .-]?\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d))",
    r"(?P<access>(?<![A-Za-z0-9])(?:AKIA|ASIA)[0-9A-Z]{16}(?![A-Za-z0-9]))",
    r"(?P<named>(?i:password|passwd|secret|token|api_?key)\s{0,2}[=:]\s{0,2}[\"']?)"
    r"(?P<secret>(?=[+/_.-]*[A-Za-z0-9])[A-Za-z0-9+/_.-]{6,})",
    rf"(?P<title>\b(?:(?P<female>{_FEMALE})|{_MALE})\b\.?\s)(?P<name>{_PART}(?:[ -]{_PART}){{0,2}})",
    # Places are named after saints.
    r"(?<!San )(?<!São )(?<!Santa )(?<!Saint )(?<!St )(?<!St\. )"
    rf"(?P<given>\b(?:(?P<given_female>{_GIVEN_FEMALE})|{_GIVEN_MALE})(?: [{_UPPER}]\.)? {_PART}(?:-{_NAME})?)",
]))

# Every entity needs one of these. Looking for them is much faster than trying the pattern at each
# place of a text that has none.
_SIGNS = (*"0123456789@=:", "AKIA", "ASIA", *_FEMALE.split("|"), *_MALE.split("|"))
_GIVEN = set(f"{_GIVEN_FEMALE}|{_GIVEN_MALE}".split("|"))
_BEFORE_CAPITAL = re.compile(rf"([{_UPPER}][{_LOWER}]+) (?=[{_UPPER}])")

# So many surrogates of a value's own form are tried.
SAME_FORM = 4

_SYLLABLES = {
    "latin": ("bdfgklmnprstvz", "aeiou", "a", "o"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", "а", "ин"),
    "greek": ("βγδκλμνπρστφ", "αεηιου", "α", "ος"),
}


class Entity(NamedTuple):
    """A place in a text. ``value`` is the same for all spellings of one entity."""

    start: int
    end: int
    kind: str
    value: str


def find_entities(text: str | None) -> Iterator[Entity]:
    """All entities of a text in order. Each word of a name is an entity, and so is every other
    mention of it in the text, so that a surname alone refers to the same person."""
    if not text or not any(sign in text for sign in _SIGNS) and _GIVEN.isdisjoint(
            _BEFORE_CAPITAL.findall(text)):
        return
    found = list(_marked_entities(text))
    kinds = {e.value: e.kind for e in reversed(found)
             if e.kind.endswith(" name") and e.end - e.start > 1}
    if not kinds:
        yield from found
        return
    mentions = [Entity(m.start(), m.end(), "", m[0].lower()) for m in _MENTION.finditer(text)
                if m[0].lower() in kinds]
    end = 0
    # Of two at one place, the marked entity comes first; a mention inside another entity is part of it.
    for e in sorted([*found, *mentions], key=lambda e: (e.start, not e.kind)):
        if e.kind:
            if e.value in kinds and e.kind.endswith(" name"):
                kinds[e.value] = e.kind
            yield e
        elif e.start >= end:
            yield e._replace(kind=kinds[e.value])
        end = max(end, e.end)


def _marked_entities(text: str) -> Iterator[Entity]:
    """The entities that their form or a title before them gives away."""
    for found in PATTERN.finditer(text):
        kind = found.lastgroup
        if kind in ("name", "given"):
            gender = "female" if found["female"] or found["given_female"] else "male"
            for word in _NAME_OR_INITIAL.finditer(found[kind]):
                start = found.start(kind) + word.start()
                script = ("cyrillic" if word[0][0] >= "Ѐ" else
                          "greek" if word[0][0] >= "Ͱ" else "latin")
                yield Entity(start, start + len(word[0]), f"{gender} {script} name",
                             word[0].lower())
        else:
            value = found[kind]
            if kind in ("card", "phone"):
                value = re.sub(r"\D", "", value)
            yield Entity(found.start(kind), found.end(kind), kind,
                         value.lower() if kind == "email" else value)


def _draws(key: bytes, *parts: object) -> Iterator[int]:
    """Endless keyed numbers below 2**16 that depend on ``parts`` alone."""
    turn = 0
    while True:
        block = blake2b(repr((*parts, turn)).encode(), key=key).digest()
        yield from (int.from_bytes(block[i:i + 2], "big") for i in range(0, len(block), 2))
        turn += 1


def _like(text: str, draws: Iterator[int]) -> str:
    """Digits for digits and letters for letters of the same case; hexadecimal stays so."""
    letters = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", text) else "abcdefghijklmnopqrstuvwxyz"
    out = []
    for c in text:
        if c.isdigit():
            out.append(str(next(draws) % 10))
        elif c.isalpha():
            letter = letters[next(draws) % len(letters)]
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    return "".join(out)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its right check digit."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """A stand-in for an entity value, of the same kind: the same for the same key and attempt.

    There may be more values of a form than other values it allows. After ``SAME_FORM`` attempts
    surrogates are therefore drawn from any network, or get longer with each attempt.
    """
    draws = _draws(key, kind, value, attempt)
    more = max(attempt - SAME_FORM + 1, 0)
    if kind == "email":
        name, _, domain = value.partition("@")
        host = next(_draws(key, "domain", domain, 0))
        return f"{_like(name + 'x' * more, draws)}@host{host}.example.com"
    if kind == "address":
        network = next((n for n in ("10.", "192.168.", "127.") if value.startswith(n) and not more), "")
        rest = 4 - network.count(".")
        return network + ".".join(str(1 + next(draws) % 223) for _ in range(rest))
    if kind == "card":
        body = value[0] + _like(value[1:-1], draws)
        fits = [d for d in "0123456789" if passes_luhn(body + d) == passes_luhn(value)]
        return body + fits[next(draws) % len(fits)]
    if kind == "phone":
        kept = max(len(value) - 10, 0)
        return value[:kept] + str(2 + next(draws) % 8) + _like(value[kept + 1:] + "0" * more, draws)
    if kind == "access":
        return value[:4] + _like(value[4:], draws)
    if kind.endswith(" name"):
        gender, script, _ = kind.split()
        consonants, vowels, female, male = _SYLLABLES[script]
        body = "".join(part[next(draws) % len(part)] for _ in range(3 + more)
                       for part in (consonants, vowels))
        return body + consonants[next(draws) % len(consonants)] + (
            female if gender == "female" else male)
    return _like(value + "x" * more, draws)


def in_form(replacement: str, original: str, kind: str) -> str:
    """``replacement`` written as ``original`` was: its digits spaced alike, its case kept."""
    if kind in ("card", "phone"):
        digits = iter(replacement)
        return "".join([*(next(digits) if c.isdigit() else c for c in original), *digits])
    if kind.endswith(" name"):
        if len(original) == 1:
            return replacement[0].upper()
        return replacement.upper() if original.isupper() else replacement.capitalize()
    if kind == "email" and original.isupper():
        return replacement.upper()
    return replacement
