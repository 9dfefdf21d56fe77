"""Secret scans: patterns, and literals assigned to sensitive names.

Source code and configuration are lexed into name-value pairs. Values are
literals, names, or a sum of both; a name stands for what was last assigned to
it before, or else for what is first assigned to it after. A literal is reported when it ends up in a target
whose name says that it is a secret and it looks like one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_OPERATOR = re.compile(r":=|=>|[:=]")
_TERM = re.compile(
    r"[ \t]*(?:\"((?:[^\"\\\n]|\\.)*)\"|'((?:[^'\\\n]|\\.)*)'|([^\s\"'`,;+(){}\[\]<>=:]+=*))"
)
_TYPE_NAME = re.compile(r"[ \t]*&?[A-Za-z_][\w.]*")
_UNION = re.compile(r"[ \t]*\|[ \t]*[\w.]+")
_TYPE_END = re.compile(r"[ \t]+=(?![=>])|=(?=[\"'])")
_BRACKET = re.compile(r"[-=]>|[\[\]<>\n]")
_PLUS = re.compile(r"[ \t]*\+")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_REFERENCE = re.compile(r"(?:\$\{?|process\.env\.|self\.|this\.)?([A-Za-z_]\w*)\}?")

#: Words of a target's name, and what each adds to the score of its literal.
SENSITIVE = {
    "password": 1.0,
    "passwd": 1.0,
    "pwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "credential": 1.0,
    "credentials": 1.0,
    "apikey": 1.0,
    "token": 0.8,
    "auth": 0.6,
    "private": 0.5,
    "key": 0.5,
    "access": 0.4,
    "api": 0.4,
}
MIN_SCORE = 1.5
MIN_CHARS = 8


def name_score(name: str) -> float:
    """How surely a name is that of a secret, 0 to 1."""
    return min(1.0, sum(SENSITIVE.get(w.lower(), 0.0) for w in _NAME_PART.findall(name)))


def literal_score(value: str) -> float:
    """How much a literal looks like a secret, 0 to 1: bits per character,
    and a digit or sign among the letters."""
    if len(value) < MIN_CHARS or any(c.isspace() for c in value):
        return 0.0
    n = len(value)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return min(1.0, bits / 3.5) * (1.0 if re.search(r"[^A-Za-z]", value) else 0.6)


def _name_before(text: str, end: int) -> str:
    """The name that ends there; of a subscript, as in ``a["name"]``, its quoted key."""
    while end and text[end - 1] in " \t":
        end -= 1
    if text[max(end - 2, 0) : end] in ('"]', "']"):
        start = text.rfind(text[end - 2], 0, end - 2)
        return text[start + 1 : end - 2] if start > 0 and text[start - 1] == "[" else ""
    if end and text[end - 1] in "\"'":
        end -= 1
    start = end
    while start and (text[start - 1].isalnum() or text[start - 1] in "_.-"):
        start -= 1
    return text[start:end]


def _terms(text: str, end: int) -> tuple[list[tuple[int, int, str, bool]], int]:
    """The terms of the value that starts there, and where it ends."""
    terms = []
    while term := _TERM.match(text, end):
        group = term.lastindex
        terms.append((*term.span(group), term[group], group < 3))
        end = term.end()
        plus = _PLUS.match(text, end)
        if plus is None:
            break
        end = plus.end()
    return terms, end


def _closing_brackets(text: str) -> dict[int, int]:
    """Where each square or angle bracket's partner ends; angle ones pair up within a line."""
    square, angle, found = [], [], {}
    for bracket in _BRACKET.finditer(text):
        if bracket[0] == "\n":
            angle.clear()
        elif bracket[0] in "[<":
            (square if bracket[0] == "[" else angle).append(bracket.start())
        elif len(bracket[0]) == 1 and (opened := square if bracket[0] == "]" else angle):
            found[opened.pop()] = bracket.end()
    return found


def _type_end(text: str, at: int, closing: dict[int, int]) -> int | None:
    """Where the value of "name: type = value" starts, given where the type does.

    A type is one or more names, each with any number of parameters in
    brackets, joined by vertical bars."""
    part = _TYPE_NAME.match(text, at)
    while part:
        end = closing.get(part.end(), part.end())
        part = _UNION.match(text, end)
        if part is None and (equals := _TYPE_END.match(text, end)):
            return equals.end()
    return None


def assignments(text: str) -> Iterator[tuple[str, list[tuple[int, int, str, bool]], bool]]:
    """Name, value, and whether the name is the type in ``name: type = value``.

    A value is a list of terms: start, end, text, quoted. A value after a type
    belongs to the name before it. It is given for the type as well, which may
    be a name after all, as in ``options: password = value``."""
    at, type_end, closing = 0, -1, _closing_brackets(text)
    while found := _OPERATOR.search(text, at):
        at = found.end()
        name = _name_before(text, found.start())
        if not name:
            continue
        typed = _type_end(text, at, closing) if found[0] == ":" else None
        if typed and (terms := _terms(text, typed)[0]):
            type_end = typed
            yield name, terms, False
            continue
        terms, end = _terms(text, at)
        if terms:
            is_type = at == type_end
            # A bare value can be the name of a further assignment, as in a=b=c.
            at = end if terms[-1][3] else at
            yield name, terms, is_type


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a target with a sensitive name."""
    names, values, places = [], [], defaultdict(list)
    for i, (name, terms, is_type) in enumerate(assignments(text)):
        names.append(name)
        values.append(terms)
        if not is_type:
            for key in {name, name.rpartition(".")[2]}:
                places[key].append(i)
    found = set()
    for i, name in enumerate(names):
        weight = name_score(name)
        if weight <= MIN_SCORE - 1:
            continue
        parts, todo, seen = [], [(i, term) for term in reversed(values[i])], {i}
        while todo:
            at, (start, end, value, quoted) = todo.pop()
            ref = None if quoted else _REFERENCE.fullmatch(value)
            given = places.get(ref[1]) if ref else None
            source = given[max(bisect_left(given, at) - 1, 0)] if given else i
            if source not in seen:
                seen.add(source)
                todo.extend((source, term) for term in reversed(values[source]))
            elif quoted or not ref or any(c.isdigit() for c in value):
                parts.append((start, end, value))
        # Later uses of the name need not follow its references again.
        values[i] = [(*part, True) for part in parts]
        if weight + literal_score("".join(p[2] for p in parts)) >= MIN_SCORE:
            found.update((start, end) for start, end, _ in parts if end > start)
    return sorted(found)


def find_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """Spans as start, kind (index into KINDS), end and start of the secret
    part, in order. Offsets are code points, ends exclusive."""
    spans = [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        spans += [
            (m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12
        ]
        spans += [(start, 3, end, start) for start, end in assigned_literals(text)]
    return sorted(spans)


def scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every text; returns ``id_col`` and ``spans``.

    ``spans`` is an array of (kind, start, end), by start and kind; it is
    empty for null, empty and clean texts. Every row gives one row, repeated
    ids included; other columns are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    id_col: batch["id"],
                    "spans": [
                        [{"kind": KINDS[k], "start": s, "end": e} for s, k, e, _ in find_secrets(t)]
                        for t in batch["text"]
                    ],
                }
            )

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(
        run, f"`{id_col}` {kind}, spans array<struct<kind: string, start: long, end: long>>"
    )


def redact_text(text: str, mark: str = "[SECRET]") -> str:
    """The text with the secret part of every span replaced by a mark."""
    out, at = [], 0
    for start, end in sorted((begin, end) for _, _, end, begin in find_secrets(text)):
        if start >= at:
            out += text[at:start], mark
        at = max(at, end)
    return "".join(out) + text[at:]


def redact(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every secret in a column; names and all other text stay, nulls
    stay null, and no row is dropped."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redact_text(t))

    return df.withColumn(text_col, clean(text_col))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of each pattern, a digest of the patterns' spans,
    and all spans as text."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        count("literal").alias("n_literal"),
    )
