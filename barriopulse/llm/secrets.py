"""Secrets in texts: exact patterns, and an assignment-aware reading of source code and configuration.

The reader finds assignments in the syntax of common languages and file formats. References between
names are followed, so a literal that reaches a sensitive name through constants
counts like one that is assigned to it. A literal is a secret when it is random enough for how sensitive that name is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")
Span = tuple[int, int, int, str | None]  # start, index in KINDS, end, the sensitive name of a literal

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Names that hold secrets, written without separators; and words in names that may.
SENSITIVE = re.compile(r"passw|passphrase|passcode|pwd|secret|credential|(api|access|private|signing|master|encryption)key|(access|auth|bearer|refresh|session)token")
SUSPICIOUS = frozenset(("auth", "key", "pass", "pin", "salt", "signature", "token"))
#: What texts must contain, in lower case, to hold a name of either kind.
HINTS = ("pass", "pwd", "secret", "credential", "key", "token", "auth", "pin", "salt", "signature")
#: Random bits that a literal needs, by how sensitive its name is.
BITS = {2: 12.0, 1: 50.0}
PLACEHOLDER = re.compile(r"(?i)(your|my|the|some)?[-_ ]*(change[-_ ]?me|example|placeholder|dummy|sample|password|passwd|secret|token|api[-_]?key|none|null|true|false|undefined|redacted)s?[-_ ]*(here)?|[<$%{*].*")

#: The left side of an assignment: a plain or quoted name, in brackets or not, with an optional type; or an opening XML tag.
TARGET = re.compile(
    r"""(?:(?<!\w)(?P<quote>["'])(?P<quoted>[^"'\s]+)(?P=quote)|(?<![\w$.-])[$.-]*+(?P<name>[^\W\d](?:[\w$.-]*[\w$])?))"""
    r"""\]?[ \t]*(?:(?::[ \t]*[^\W\d][\w.<>\[\]]*[ \t]*)?(?:=>|:=|=(?!=))|:(?![:/])|(?<=\w)>(?=[^<>\s]+</))[ \t]*(?:\\?\n[ \t]*)?"""
)
#: One part of the right side: a quoted literal, a reference to another name in braces, or anything up to a separator.
PART = re.compile(
    r"""[bfru]{0,2}(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|`(?P<back>[^`\n]*+)`)"""
    r"""|["']?\$?\{\{?[ \t]*(?P<braced>[^\W\d][\w.-]*)[ \t]*\}?\}["']?|\$?(?P<bare>[^\s"'`,;()\[\]{}<>#]+)"""
)
BETWEEN = re.compile(r"[ \t]*(?:\+|\.\.)[ \t]*(?:\\?\n[ \t]*)?")
NAME = re.compile(r"[^\W\d][\w.-]*")


@dataclass
class Assignment:
    """A name with the literals (start, end, quoted) and the names on its right side."""

    name: str
    literals: list[tuple[int, int, bool]] = field(default_factory=list)
    references: list[str] = field(default_factory=list)


def assignments(text: str) -> Iterator[Assignment]:
    """Assignments in the order of the text, in source code, JSON, YAML, XML, or files of settings."""
    at = 0
    while target := TARGET.search(text, at):
        found = Assignment(target["quoted"] or target["name"])
        at = target.end()
        while part := PART.match(text, at):
            at = part.end()
            if part["braced"]:
                found.references.append(part["braced"])
            elif part["bare"]:
                if NAME.fullmatch(part["bare"]):
                    found.references.append(part["bare"])
                found.literals.append((*part.span("bare"), False))
            else:
                found.literals.append((*part.span(part.lastgroup), True))
            if not (between := BETWEEN.match(text, at)):
                break
            at = between.end()
        yield found


def sensitivity(name: str) -> int:
    """2 for a name that holds a secret, 1 for one that may, else 0."""
    if SENSITIVE.search(re.sub(r"[\W_]", "", name).lower()):
        return 2
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)
    return int(any(word.lower() in SUSPICIOUS for word in words))


def random_bits(literal: str) -> float:
    """How many bits it takes to write the literal with its own frequencies of characters."""
    n = len(literal)
    return sum(times * math.log2(n / times) for times in Counter(literal).values())


def _is_secret(literal: str, quoted: bool, level: int) -> bool:
    if len(literal) < 6 or any(map(str.isspace, literal)) or PLACEHOLDER.fullmatch(literal):
        return False
    # Words without quotes, or under a name that only may be sensitive, are mostly plain language or other names.
    plain = not (any(map(str.isdigit, literal)) and any(map(str.isalpha, literal)))
    return not (plain and (level < 2 or not quoted)) and random_bits(literal) >= BITS[level]


def secret_literals(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and sensitive name of every literal that is a secret.

    A reference means the last assignment to that name before it, or the first one after it.
    """
    found = list(assignments(text))
    first: dict[str, int] = {}
    for i, each in enumerate(found):
        first.setdefault(each.name, i)
    latest: dict[str, int] = {}
    sources: list[list[int]] = []
    for i, each in enumerate(found):
        sources.append([j for name in each.references if (j := latest.get(name, first.get(name))) is not None])
        latest[each.name] = i
    seen: set[int] = set()
    for level in (2, 1):
        for i, each in enumerate(found):
            if sensitivity(each.name) != level:
                continue
            # All assignments that this name's value is made of; each is judged once, by the most sensitive name.
            reached = [i]
            while reached:
                j = reached.pop()
                if j in seen:
                    continue
                seen.add(j)
                reached += sources[j]
                literals = found[j].literals
                whole = "".join(text[start:end] for start, end, _ in literals)
                # A bare name that is assigned elsewhere is no literal.
                if literals and not (sources[j] and len(literals) == 1) and _is_secret(whole, literals[0][2], level):
                    yield from ((start, end, each.name) for start, end, _ in literals if start < end)


def find_spans(text: str) -> list[Span]:
    """All spans of a text by start, then kind. Spans of different kinds may overlap."""
    lowered = text.lower()
    spans: list[Span] = []
    if any(hint in lowered for hint in HINTS):
        spans += [(m.start(), 0, m.end(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(start, 3, end, name) for start, end, name in secret_literals(text)]
    spans += [(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda span: span[:3])


FOUND = "array<struct<kind:string,start:long,end:long,name:string>>"


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: kind, start, end (code points, end exclusive) and name of every span.

    Kinds: ``assign``, a sensitive name with its value; ``access``, an access key id; ``hex``, a long
    hexadecimal number; ``literal``, the value alone of an assignment that is a secret by the name it reaches,
    which ``name`` holds. They are sorted by start, then kind in this order. Texts are read whole. A null or empty text
    has none. An input column called ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [{"kind": KINDS[k], "start": start, "end": end, "name": name} for start, k, end, name in find_spans(value.as_py() or "")]
                for value in batch.column(batch.schema.get_field_index(text))
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("secrets", T.DataType.fromDDL(FOUND))]))
