"""Secrets in source code, configuration and prose.

Three known forms are found by pattern: assignments to well-known names, access keys and
long hexadecimal runs. Beyond those, assignments are read as a compiler would read them:
each gives a name and the literals that make up its value. A name that was given a
constant before stands for that constant's literals, also when joined with others. A
literal is reported when it ends up in a name that sounds sensitive and looks random
enough, so ``k = "x8...";  db_password = k`` reports the literal, not the last line.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds of spans, in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "literal"]
FOUND = "array<struct<kind:string,start:int,end:int,score:double>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SHORTEST = 12  # of an assigned value

_OPERATOR = re.compile(r":=|=>|[=:]")
# What stands before an operator, read backwards: perhaps a type, then the name.
_TARGET = re.compile(r"""(?:[ \t]*[\w.]*[A-Za-z_][ \t]*:)?[ \t]*["'\]]{0,2}([\w$.-]*[A-Za-z_$])""", re.ASCII)
_QUOTED = re.compile(
    r'''[ \t]*(?:"""((?:[^"\\]|\\.|"(?!""))*+)"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')''', re.DOTALL
)
_BARE = re.compile(r"""[ \t]*([\w$][^\s"'`,;(){}<>\[\]+]*+)""", re.ASCII)
_JOIN = re.compile(r"[ \t]*\+")
_PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----[^-]+")

# Parts of names that hold secrets, and how surely.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "apikey": 1.0, "accesskey": 1.0, "privatekey": 1.0, "authkey": 1.0, "encryptionkey": 1.0, "bearer": 0.8,
}
_AUTH = re.compile(r"(?<![A-Za-z])[Aa]uth(?![a-z])|(?<=[a-z])Auth(?![a-z])|(?<![A-Za-z])AUTH(?![A-Za-z])")  # not in "author"
# References to values elsewhere, masks, and words that stand for a value.
_PLACEHOLDER = re.compile(
    r"\$[{(]|^\$\w+$|%\(|x{12}|\*{3}|\.{3}"
    r"|(?<![A-Za-z0-9])(?:x{4,}|example|changeme|your|placeholder|redacted|dummy|none|null|true|false)(?![A-Za-z0-9])",
    re.IGNORECASE,
)


def name_score(name: str) -> float:
    """How surely a value of this name is a secret, from 0 to 1."""
    plain = re.sub(r"[^a-z]", "", name.lower())
    return max((score for part, score in SENSITIVE.items() if part in plain), default=0.6 if _AUTH.search(name) else 0.0)


_ENOUGH = 32  # bits of entropy of a value that surely is random
_EDGE = 12  # signs of a placeholder that may stand before or after a join
_FEW = 4096  # signs that usually show how random a value is
# Sizes and counts end here: joined constants can double with each line.
_MANY = 1 << 40
_SIGNS = [re.compile(kind) for kind in (r"[a-z]", r"[A-Z]", r"\d", r"[^A-Za-z\d]")]


def _bits(signs: Counter[str]) -> float:
    size = sum(signs.values())
    return -sum(n * math.log2(n / size) for n in signs.values())


class Looks(NamedTuple):
    """What the score of a value depends on. It stays small, however long the value is, and
    that of joined values follows from theirs."""

    size: int
    signs: Counter[str]  # how often each stands; of random values, those of a random part
    kinds: frozenset[int]
    spaced: bool
    placeholder: bool
    head: str
    tail: str

    @classmethod
    def of(cls, value: str) -> "Looks":
        for some in (value[:_FEW], value):  # the rest can't change what is random already
            signs = Counter(some)
            kinds = frozenset(i for i, kind in enumerate(_SIGNS) if kind.search(some))
            if len(some) == len(value) or (len(kinds) > 1 and _bits(signs) >= _ENOUGH):
                break
        return cls(len(value), signs, kinds, " " in value, bool(_PLACEHOLDER.search(value)), value[:_EDGE], value[-_EDGE:])

    def __add__(self, after: "Looks") -> "Looks":
        signs = self.signs
        if _bits(signs) < _ENOUGH:  # joining never lowers it
            signs = Counter({sign: min(n, _MANY) for sign, n in (signs + after.signs).items()})
        return Looks(
            min(self.size + after.size, _MANY), signs, self.kinds | after.kinds, self.spaced or after.spaced,
            self.placeholder or after.placeholder or bool(_PLACEHOLDER.search(self.tail + after.head)),
            (self.head + after.head)[:_EDGE], (self.tail + after.tail)[-_EDGE:],
        )

    def score(self) -> float:
        """How random the value looks, from 0 to 1: its entropy, less if all signs are alike."""
        if self.size < 8 or self.spaced or self.placeholder:
            return 0.0
        return min(1.0, _bits(self.signs) / _ENOUGH) * (1.0 if len(self.kinds) > 1 else 0.4)


class Assignment(NamedTuple):
    """An operator with the name before it."""

    start: int  # of the name
    name: str
    named: float  # how sensitive the name is
    operator: int
    value: int  # where the value begins


def _assignments(text: str) -> list[Assignment]:
    """Every operator that follows a name. A type may stand between them, and with it one
    more operator, so a name begins after the last but one."""
    found, last, before = [], 0, 0
    for operator in _OPERATOR.finditer(text):
        if target := _TARGET.match(text[before : operator.start()][::-1]):
            name = target[1][::-1]
            found.append(Assignment(operator.start() - target.end(), name, name_score(name), operator.start(), operator.end()))
        before, last = last, operator.end()
    return found


def assigned_literals(text: str, least: float) -> Iterator[tuple[int, int, float]]:
    """Start, end and score of literals that reach sensitive names.

    Values without quotes may hold further names and operators. The first name of such a run
    has all of it up to the next sensitive name, a later one what precedes the next name, so
    each sign is read a few times at most, however long the run."""
    # Parts of each value: places of literals, and numbers of earlier values. Values that are
    # joined again and again would outgrow any memory if they were written out.
    values: list[list[tuple[int, int] | int]] = []
    constants: dict[str, int] = {}
    sensitive: dict[int, float] = {}
    found = _assignments(text)
    secret = [len(text)] * (len(found) + 1)  # where the next sensitive name begins
    for i in range(len(found) - 1, -1, -1):
        secret[i] = found[i].start if found[i].named else secret[i + 1]
    done = run = 0
    for i, (start, name, named, operator, at) in enumerate(found):
        if operator < done or start < done:
            continue  # inside a value
        following = found[i + 1].operator if i + 1 < len(found) else len(text)
        parts: list[tuple[int, int] | int] = []
        quoted = False
        while True:
            if term := _QUOTED.match(text, at):
                at, quoted = term.end(), True
                parts.append(term.span(term.lastindex))
            elif at < run:  # further on in a run
                end = min(run, secret[i + 1] if named else found[i + 1].start if i + 1 < len(found) else run)
                if end > at and (text[at].isalnum() or text[at] in "_$"):
                    parts.append((at, end))
                break
            elif term := _BARE.match(text, at):
                begin, run = term.span(1)
                at, quoted = run, False
                known = constants.get(term[1]) if following >= run else None
                parts.append(known if known is not None else (begin, max(begin, min(run, secret[i + 1]))))
                if following < run:
                    break
            else:
                break
            if not (more := _JOIN.match(text, at)):
                break
            at = more.end()
        if not parts:
            continue
        # A bare word may be a type or a key with a value of its own: look at it again.
        done = at if quoted else done
        if named:
            sensitive[len(values)] = named
        constants[name] = len(values)
        values.append(parts)

    # Values come after those that they are made of.
    used = set(sensitive)
    for number in range(len(values) - 1, -1, -1):
        if number in used:
            used.update(part for part in values[number] if isinstance(part, int))
    looks: dict[int, Looks] = {}
    for number in sorted(used):
        looks[number] = reduce(Looks.__add__, (looks[p] if isinstance(p, int) else Looks.of(text[slice(*p)]) for p in values[number]))
    scores = {number: named * looks[number].score() for number, named in sensitive.items()}
    scores = {number: score for number, score in scores.items() if score >= least}
    for number in sorted(used, reverse=True):
        if number not in scores:
            continue
        for part in values[number]:
            if isinstance(part, int):
                scores[part] = max(scores[number], scores.get(part, 0.0))
            elif part[1] > part[0]:
                yield *part, round(scores[number], 4)


def find_in(text: str | None, least: float = 0.5) -> list[tuple[str, int, int, float]]:
    """All spans of one text: kind, start, end (exclusive, in code points) and score."""
    if not text:
        return []
    found = [("hex", m.start(), m.end(), 1.0) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), 1.0) for m in _ACCESS.finditer(text)]
    small = text.lower()
    if any(word in small for word in _ASSIGN_WORDS):
        found += [("assign", m.start(), m.end(), 1.0) for m in _ASSIGN.finditer(text) if len(m[2]) >= _SHORTEST]
    if "PRIVATE KEY-----" in text:
        found += [("literal", m.start(), m.end(), 1.0) for m in _PRIVATE_KEY.finditer(text)]
    if ("=" in text or ":" in text) and any(word in small for word in _NAME_STARTS):
        best: dict[tuple[int, int], float] = {}
        for a, b, score in assigned_literals(text, least):
            best[a, b] = max(score, best.get((a, b), 0.0))
        found += [("literal", a, b, score) for (a, b), score in best.items()]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


# A text without any of these has no sensitive name.
_NAME_STARTS = ("pass", "pwd", "secret", "token", "cred", "key", "bearer", "auth")


def find_secrets(text: Column | str, least: float = 0.5) -> Column:
    """The secrets in each text, by start: kind, start, end and score. ``least`` is the
    score that a literal needs. Null and empty texts have none."""

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for texts in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_in(t.as_py(), least)] for t in texts]
            yield pa.array(spans, kind)

    return found(text)


def redact(text: Column | str, mark: str = "[secret]", least: float = 0.5) -> Column:
    """Each text with its secrets replaced by ``mark``; nulls stay null."""

    def cut(value: str | None) -> str | None:
        spans = find_in(value, least)
        if not spans:
            return value
        parts, at = [], 0
        for _, start, end, _ in spans:
            if start >= at:
                parts += [value[at:start], mark]
            at = max(at, end)
        return "".join([*parts, value[at:]])

    @F.arrow_udf("string")
    def redacted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([cut(t.as_py()) for t in texts], pa.string())

    return redacted(text)
