"""Find secrets in texts: known key formats, and strings too random to be words.

Known formats are found by pattern.  Beyond them, every long run of key
characters is a candidate.  A window slides over it, its Shannon entropy kept
up to date by counts, and windows above the threshold of the candidate's
character class make up a span.  Allow-listed strings are never reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import row_function

# Patterns of known secrets and the least length of the named part.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_mixed", "entropy_letters")
WINDOW = 20
# Bits per character of a window.  Random hex digits reach about 3.3, random
# letters and digits about 4.1; words and counters stay below.  Long words come
# close to random letters, so these must also be spelt unlike words.
THRESHOLDS = {"entropy_hex": 2.9, "entropy_mixed": 3.6, "entropy_letters": 3.4}
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
_LETTERS = re.compile(r"[A-Za-z]{%d,}" % WINDOW)
_CAPITAL = re.compile(r"[a-z](?=[A-Z])")
# Strings that look random but are public: UUIDs, placeholders of manuals, and the alphabet.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i:.*(example|placeholder|changeme|dummy|abcdefghijkl).*)",
)
_BITS = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]


def _unlike_words(run: str) -> bool:
    """Whether capitals follow small letters more often than in joined words, or vowels are few."""
    return 5 * len(_CAPITAL.findall(run)) > len(run) or 4 * len(re.findall("[aeiouAEIOU]", run)) < len(run)


def _classed(run: str) -> list[tuple[str, int, str]]:
    """(character class, start, part) of what may be random in a candidate; nothing for plain words and numbers."""
    if not re.search(r"[A-Za-z]", run):
        return []
    if not re.search(r"\d", run):
        return [("entropy_letters", m.start(), m[0]) for m in _LETTERS.finditer(run) if _unlike_words(m[0])]
    return [("entropy_hex" if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", run) else "entropy_mixed", 0, run)]


def _not_allowed(run: str, allowed: tuple[str, ...]) -> list[tuple[int, str]]:
    """(start, part) of a candidate without what is allow-listed: a name or folder does not cover the key beside it."""
    def public(part: str) -> bool:
        return any(re.fullmatch(a, part) for a in allowed)

    if not public(run):
        return [(0, run)]
    parts = []
    for value in re.finditer(r"[^=]+", run):
        found = re.finditer(r"[^/_]+", value[0]) if public(value[0]) else [re.match(r".*", value[0])]
        parts += [(value.start() + m.start(), m[0]) for m in found if len(m[0]) >= WINDOW and not public(m[0])]
    return parts


def random_spans(run: str, least: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Spans covered by windows with at least ``least`` bits of entropy per character."""
    counts: dict[str, int] = {}
    spans: list[tuple[int, int]] = []
    bits = 0.0  # sum of c * log2(c) over the counts in the window
    for i, new in enumerate(run):
        if i >= window:
            c = counts[run[i - window]]
            counts[run[i - window]] = c - 1
            bits += _BITS[c - 1] - _BITS[c]
        c = counts.get(new, 0)
        counts[new] = c + 1
        bits += _BITS[c + 1] - _BITS[c]
        if i >= window - 1 and log2(window) - bits / window >= least:
            start = i - window + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def secrets_in(text: str | None, allowed: tuple[str, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, in code points, by start and then kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in found)
    starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    for m in _CANDIDATE.finditer(text):
        parts = [(kind, at + first, part) for at, rest in _not_allowed(m[0], allowed) for kind, first, part in _classed(rest)]
        for kind, at, part in parts:
            for start, end in random_spans(part, THRESHOLDS[kind]):
                start, end = start + m.start() + at, end + m.start() + at
                before = bisect_left(starts, end)
                if not before or reach[before - 1] <= start:
                    found.append((kind, start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(text: str | Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Array of structs kind, start and end for a text column; empty for null and empty texts."""
    scan = row_function(lambda value: secrets_in(value, allowed), "array<struct<kind: string, start: int, end: int>>")
    return scan(F.col(text) if isinstance(text, str) else text)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows with every secret in the text column replaced by ``mask``."""

    def masked(value):
        out, at = [], 0
        for _, start, end in secrets_in(value):
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join([*out, value[at:]]) if out else value

    return docs.withColumn(text, row_function(masked, "string")(F.col(text)))
