"""Regex-based detection of candidate secrets in text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.kernels.char_cnn import AFTER, BEFORE

# Maps each kind to (pattern, minimum value length); the capture group is the value.
# Rule matches are always reported.
RULE_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# These patterns produce many false positives, so the classifier decides which matches to report.
HEURISTIC_PATTERNS = {
    "block": (
        r"-----BEGIN [A-Z ]{1,40}-----\s{0,4}([A-Za-z0-9+/=\s]+[A-Za-z0-9+/=])",
        32,
    ),
    "login": (r"://[^\s/:@]{0,64}:([^\s/@]+)@", 3),
    "keyword": (
        r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)"
        r"""["']?(?: {0,8}[:=]>? {0,8}| is )["']?([^\s"',;]+)""",
        6,
    ),
    "token": (r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2})", 16),
}
CANDIDATE_KINDS = [*RULE_PATTERNS, *HEURISTIC_PATTERNS]

_WORD_OR_NUMBER_PATTERN = re.compile(r"[A-Z]?[a-z]+|[0-9]+")


class Candidate(NamedTuple):
    """A candidate secret in one row of a batch, with offsets in code points.

    For rule matches, `match_start` is the start of the full match, including any name that the
    value is assigned to. For other kinds it equals `start`.
    """

    row: int
    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str
    match_start: int


def find_candidates(
    texts: pa.Array, kinds: list[str] = CANDIDATE_KINDS
) -> Iterator[Candidate]:
    """Yield each kind's leftmost, non-overlapping matches of sufficient length, in row order."""
    patterns = {kind: (RULE_PATTERNS | HEURISTIC_PATTERNS)[kind] for kind in kinds}
    # Prefilter the texts with Arrow's regex engine, which is much faster than `re`.
    has_match = np.column_stack(
        [pc.match_substring_regex(texts, p) for p, _ in patterns.values()]
    )
    for row, kind_index in np.argwhere(has_match).tolist():
        text, kind = texts[row].as_py(), kinds[kind_index]
        pattern, min_length = patterns[kind]
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            is_word_or_number = kind == "token" and _WORD_OR_NUMBER_PATTERN.fullmatch(
                match[1]
            )
            if end - start >= min_length and not is_word_or_number:
                before = text[max(start - BEFORE, 0) : start]
                after = text[end : end + AFTER]
                match_start = match.start() if kind in RULE_PATTERNS else start
                yield Candidate(
                    row, kind, start, end, before, match[1], after, match_start
                )
