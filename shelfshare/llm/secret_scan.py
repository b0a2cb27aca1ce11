"""Credentials in texts: known forms, and strings too random to be words.

Known forms are assignments to names like ``password``, access key ids and
long hexadecimal strings.  The rest is found by entropy: within each longest
run of characters of one class, a window moves on by one character at a time,
its character counts are kept up to date, and the windows whose Shannon
entropy reaches the class's limit make up a span.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfshare.llm.words import slices

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20

WINDOW = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# Character classes with the entropy (bits a character) from which a window counts as random.
# Of random tokens of 20 letters and digits, 1.2 % stay below 3.65 bits (of 24 characters, 0.3 %).
CLASSES = (
    ("hex", re.compile(rf"[0-9a-fA-F]{{{WINDOW},}}"), 3.0),
    ("base64", re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"), 3.65),
)
# Words, and words and numbers with separators between them as in addresses, are no secrets.
_WORDS = re.compile(r"(?=[^A-Za-z]*[A-Za-z])[/_=-]*+(?:(?:[A-Za-z]++|[0-9]++)(?:[/_=-]++|\Z))*+")
# Letters without a break are random if neither case is rare: words joined by capitals have fewer of those.
_LETTERS = re.compile(rf"[A-Za-z]{{{WINDOW},}}")
RARE_CASE = 0.3
# Strings that look random and are none: UUIDs, alphabets, documented examples.  What stands beside them is still scanned.
ALLOWED = (
    r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])",
    "(?i)abcdefgh" + "".join(f"{c}?" for c in "ijklmnopqrstuvwxyz"),
    r"0123456789",
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    r"(?i)[a-z]*example[a-z]*",
)
_PART = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_spans(text: str, limit: float) -> Iterator[tuple[int, int]]:
    """Longest spans of ``text`` made of windows of ``WINDOW`` characters with ``limit`` bits a character or more."""
    counts: dict[str, int] = {}
    # The entropy is log2(window) less the mean of n * log2(n) over the counts n.
    total, most = 0.0, WINDOW * (math.log2(WINDOW) - limit) + 1e-9
    start = end = -1
    for at, char in enumerate(text):
        if at >= WINDOW:
            old = text[at - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            total += _PART[n - 1] - _PART[n]
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _PART[n + 1] - _PART[n]
        low = at - WINDOW + 1
        if low >= 0 and total <= most:
            if low > end:
                if end > 0:
                    yield start, end
                start = low
            end = at + 1
    if end > 0:
        yield start, end


def _beside(allowed: re.Pattern, run: str) -> Iterator[tuple[int, int]]:
    """The parts of ``run`` that ``allowed`` does not match."""
    at = 0
    for m in allowed.finditer(run):
        yield at, m.start()
        at = m.end()
    yield at, len(run)


class _Taken:
    """Spans of a text that do not overlap, kept in order."""

    def __init__(self, spans: Sequence[tuple[int, int]]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for a, b in sorted(spans):
            if self.ends and a < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], b)
            else:
                self.starts.append(a)
                self.ends.append(b)

    def meets(self, a: int, b: int) -> bool:
        """Whether a span has a character of ``text[a:b]``."""
        next_one = bisect_right(self.ends, a)
        return next_one < len(self.starts) and self.starts[next_one] < b

    def covers(self, a: int, b: int) -> bool:
        """Whether one span has all of ``text[a:b]``."""
        next_one = bisect_right(self.ends, a)
        return next_one < len(self.starts) and self.starts[next_one] <= a and b <= self.ends[next_one]

    def add(self, a: int, b: int) -> None:
        at = bisect_left(self.starts, a)
        self.starts.insert(at, a)
        self.ends.insert(at, b)


def _written(text: str, a: int, b: int) -> bool:
    """Whether ``text[a:b]`` looks like words and numbers."""
    if not _WORDS.fullmatch(text, a, b):
        return False
    for run in _LETTERS.finditer(text, a, b):
        capitals = sum(map(str.isupper, run[0])) / len(run[0])
        if RARE_CASE <= capitals <= 1 - RARE_CASE:
            return False
    return True


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything found in ``text``: assign, access and hex by form, entropy beyond them."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    taken = _Taken([(a, b) for a, b, _ in found])
    extra: list[tuple[int, int]] = []
    for m in _CANDIDATE.finditer(text):
        if _written(text, *m.span()) or taken.covers(*m.span()):
            continue
        for start, end in _beside(allowed, m[0]):
            for _, chars, limit in CLASSES:
                for run in chars.finditer(m[0], start, end):
                    for a, b in random_spans(run[0], limit):
                        a, b = a + m.start() + run.start(), b + m.start() + run.start()
                        if not _written(text, a, b) and not taken.meets(a, b):
                            taken.add(a, b)
                            extra.append((a, b))
    return found + [(a, b, "entropy") for a, b in extra]


def _listed(spans: Sequence[tuple[int, int, str]]) -> str:
    order = ("assign", "access", "hex", "entropy")
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], order.index(s[2]))))


def scan_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Every secret in every text.

    Returns one row per input row: ``doc_id``, ``n_assign``, ``n_access``,
    ``n_hex``, ``n_entropy``, ``base_sha256`` (digest of the spans found by form)
    and ``spans``, a comma-joined list of kind:start:end in characters, the end
    exclusive.  ``allowed`` are patterns of strings that entropy alone never
    reports, while the characters around them are scanned; known forms are reported in any case.  Null and empty texts have no
    spans.  Other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = re.compile("|".join(f"(?:{x})" if not x.startswith("(?i)") else f"(?i:{x[4:]})" for x in allowed) or r"(?!)", re.S)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = secret_spans(text or "", known)
                kinds = [kind for *_, kind in spans]
                base = _listed([s for s in spans if s[2] != "entropy"])
                rows.append((*(kinds.count(k) for k in ("assign", "access", "hex", "entropy")),
                             hashlib.sha256(base.encode()).hexdigest(), _listed(spans)))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()] * 2))],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_entropy", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_entropy long, base_sha256 string, spans string")
