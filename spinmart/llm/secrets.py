"""Detect credentials in text with a single pass per document and no shuffle.

An Aho-Corasick automaton searches for the keywords of all rules at once. A rule's regex runs only
anchored at a keyword hit, and tokens with an embedded checksum are reported only if it is valid.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from spinmart.llm.checksums import passes_base58check, passes_bech32, passes_crc32
from spinmart.llm.text import make_elementwise_udf, sanitize_text


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Matches must start with a keyword, ignoring case.

    The prefilter treats all hex digits as equal, so zeros in a keyword match any hex digits.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match[str]], bool] = bool


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16
    ),
    SecretRule("hex", ("0" * 32,), r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
)

# Token formats as documented by their issuers.
ISSUER_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36}\b",
        lambda match: passes_crc32(match[0]),
    ),
    SecretRule(
        "npm",
        ("npm_",),
        r"\bnpm_[A-Za-z0-9]{36}\b",
        lambda match: passes_crc32(match[0]),
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        r"\bAGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        lambda match: passes_bech32(match[0]),
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"\b[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        lambda match: passes_base58check(match[0]),
    ),
    SecretRule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s]{64,}+-----END \1-----",
    ),
)

_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else bytes([code]).lower()[0]
    for code in range(256)
)


def _normalize_text(text: str) -> str:
    """Normalize text for the automaton, with one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


def build_secret_scanner(
    rules: Sequence[SecretRule],
) -> Callable[[str], list[tuple[str, int, int]]]:
    """Build a scanner that returns (kind, start, end) spans sorted by start, then rule order."""
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    automaton = ahocorasick.Automaton()
    for rule_idx, rule in enumerate(rules):
        for keyword in map(_normalize_text, rule.keywords):
            automaton.add_word(
                keyword, [*automaton.get(keyword, []), (rule_idx, len(keyword))]
            )
    automaton.make_automaton()

    def scan(text: str) -> list[tuple[str, int, int]]:
        starts_by_rule = defaultdict(list)
        for last_idx, keyword_rules in automaton.iter(_normalize_text(text)):
            for rule_idx, length in keyword_rules:
                starts_by_rule[rule_idx].append(last_idx + 1 - length)
        spans = []
        for rule_idx, starts in starts_by_rule.items():
            match_end = 0
            for start in sorted(starts):
                if start >= match_end and (
                    match := patterns[rule_idx].match(text, start)
                ):
                    match_end = match.end()
                    if rules[rule_idx].accepts(match):
                        spans.append((start, rule_idx, match_end))
        return [
            (rules[rule_idx].kind, start, end) for start, rule_idx, end in sorted(spans)
        ]

    return scan


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = GENERIC_RULES + ISSUER_RULES
) -> DataFrame:
    """Add a `secrets` array of (kind, start, end) spans, in code points with an exclusive end.

    Matches of the same kind are leftmost and non-overlapping; a match that fails validation still
    consumes its text. Null or empty text yields no spans. Each row is scanned in full and
    independently, so duplicate rows are preserved and other columns do not affect the result.
    """
    scan_udf = make_elementwise_udf(
        build_secret_scanner(rules), "array<struct<kind: string, start: int, end: int>>"
    )
    return docs.withColumn("secrets", scan_udf(sanitize_text()))
