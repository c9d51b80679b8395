"""Secrets in whole texts: known forms, and strings that look random.

Three patterns find assigned credentials, access keys and long hex strings. A
battery of tests finds the rest. Every long unbroken string is taken for hex,
base 32 or base 64 text by its letters; it stays a suspect if that alphabet's
characters and their kinds are as frequent as chance has it (chi-squared), change
as often (runs) and don't depend on the one before (serial correlation). Ordinary
long words must then be ruled out: the likelihood of the string as random over
that as ordinary writing is an e-value, which grows with its length, and the
suspects of a document are reported by the e-value form of Benjamini-Hochberg.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

KINDS = ("assign", "access", "hex", "random")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Encodings by what they are written in, and how many of their characters are
#: lower case, upper case, digits and signs.
ENCODINGS = (
    (re.compile(r"[0-9a-f]+"), (6, 0, 10, 0)),
    (re.compile(r"[0-9A-F]+"), (0, 6, 10, 0)),
    (re.compile(r"[A-Z2-7]+"), (0, 26, 6, 0)),
    (re.compile(r".+"), (26, 26, 10, 2)),
)
#: In ordinary writing a character is mostly of the kind of the one before it.
SAME_KIND = 0.85


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared(chi: float, free: int) -> float:
    """The chance of a larger value, by Wilson-Hilferty: the cube root of
    chi-squared over its freedom is about normal."""
    z = ((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    return math.erfc(z / math.sqrt(2)) / 2


def battery(token: str) -> tuple[float, float]:
    """The least p-value of the four tests for randomness, times four, and
    the log of the e-value against ordinary writing."""
    token = token.rstrip("=") or token
    sizes = next(s for pattern, s in ENCODINGS if pattern.fullmatch(token))
    total, n = sum(sizes), len(token)
    share = [s / total for s in sizes]
    kinds = [_kind(c) for c in token]
    counts = [kinds.count(k) for k in range(4)]
    # Kinds that chance gives less than one of are left to the e-value.
    tested = [k for k in range(4) if n * share[k] >= 1]
    chi = sum((counts[k] - n * share[k]) ** 2 / (n * share[k]) for k in tested)
    by_kind = _chi_squared(chi, max(1, len(tested) - 1))
    by_character = _chi_squared(max(0.0, total * sum(c * c for c in Counter(token).values()) / n - n), total - 1)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    often = 1 - sum(s * s for s in share)
    runs = _two_sided((changes - (n - 1) * often) / math.sqrt((n - 1) * often * (1 - often) + 1e-9))
    values = [ord(c) for c in token]
    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / spread if spread else 1.0
    correlation = _two_sided(serial * math.sqrt(n))
    evidence = 0.0
    for before, k in zip([0, *kinds], kinds):
        ordinary = SAME_KIND if k == before else (1 - SAME_KIND) / 3
        evidence += math.log(max(share[k], 1e-3)) - math.log(ordinary)
    return min(1.0, 4 * min(by_kind, by_character, runs, correlation)), evidence


def random_strings(text: str, reject: float = 0.01, false_share: float = 0.001) -> list[tuple[int, int]]:
    """Places of strings that pass for random, with at most ``false_share`` of
    them ordinary writing by expectation."""
    found = [(m.start(), m.end()) for m in UNBROKEN.finditer(text)]
    if not found:
        return []
    suspects = []
    for a, b in found:
        token = text[a:b]
        if token.isalpha() and (token[1:].islower() or token.isupper()):
            continue  # one kind of letter can't outweigh ordinary writing
        random, evidence = battery(token)
        if random >= reject:
            suspects.append((evidence, a, b))
    suspects.sort(reverse=True)
    kept = max((k for k, (e, _, _) in enumerate(suspects, 1) if e >= math.log(len(found) / (false_share * k))), default=0)
    return sorted((a, b) for _, a, b in suspects[:kept])


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, code points) of all secrets in a text,
    by start and then kind. Kinds may overlap each other."""
    spans = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = spans[:]
    spans += [(a, 3, b) for a, b in random_strings(text) if not any(s <= a and b <= e for s, _, e in known)]
    return [(KINDS[k], a, b) for a, k, b in sorted(spans)]


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with each secret (of an assignment, its value) replaced."""
    out, at = [], 0
    for kind, a, b in find_secrets(text):
        if kind == "assign":
            a = ASSIGN.match(text, a).start(2)
        if b > at:
            if a >= at:
                out += [text[at:a], mark]
            at = b
    return "".join(out) + text[at:] if out else text


def redact_column(text: Column, mark: str = "[secret]") -> Column:
    """Redacted texts; null stays null."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t, mark) for t in texts], dtype=object)

    return of(text.cast("string"))


def _joined(spans) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan every whole text; one row for each row of ``docs``.

    Returns ``doc_id``, how many secrets of each known form there are
    (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` (of their spans),
    ``spans`` (``kind:start:end``, comma-joined, with the random strings) and
    ``found`` (the same as an array). A null text counts as empty; ids may be
    null or repeat.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def scan(batches):
        for batch in batches:
            found = [find_secrets(t) for t in batch["text"]]
            base = [[s for s in spans if s[0] != "random"] for spans in found]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                **{f"n_{k}": [sum(s[0] == k for s in spans) for spans in base] for k in KINDS[:3]},
                "base_sha256": [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base],
                "spans": [_joined(spans) for spans in found],
                "found": [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found],
            })

    return rows.mapInPandas(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
                            "n_hex long, base_sha256 string, spans string, found array<struct<kind string, start int, end int>>")
