"""Regex rules for secret detection. Matches are reported regardless of the tagger's predictions."""

from __future__ import annotations

import re
from typing import NamedTuple


class Span(NamedTuple):
    """An end-exclusive match in code point offsets. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


class SecretRule(NamedTuple):
    """A regex whose only capture group is the secret, and the secret's minimum length."""

    pattern: re.Pattern
    min_length: int


_ASSIGNMENT_PREFIX = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
RULES = {
    "assign": SecretRule(
        re.compile(_ASSIGNMENT_PREFIX + r"([A-Za-z0-9+/_.=-]+)", re.ASCII), 8
    ),
    "access": SecretRule(re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": SecretRule(re.compile(r"([0-9a-f]{32,})"), 32),
}
# Union of all rule patterns, used as a fast single-pass prefilter that skips most texts.
COMBINED_PATTERN = "|".join(rule.pattern.pattern for rule in RULES.values())


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that meet its minimum length.

    Spans are sorted by start offset, then by rule order.
    """
    spans = [
        Span(kind, match.start(), match.end(), match.start(1))
        for kind, rule in RULES.items()
        for match in rule.pattern.finditer(text)
        if len(match[1]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span.start)
