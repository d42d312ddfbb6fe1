"""Detect and redact credentials in text, source code and configuration.

Three regular expressions match common secret formats. In addition, assignments are parsed and
constants are propagated between variables, so that in ::

    part = "hunter2"
    db_password = part + "!x9"

both literals are detected, because both flow into a variable with a sensitive name.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanflow.llm.assignments import (
    URL_PASSWORD,
    Term,
    parse_assignments,
    normalize_name,
)
from loanflow.llm.batches import apply_row_udf, with_computed_column
from loanflow.llm.documents import with_edited_text
from loanflow.llm.spans import replace_spans

# (kind, regex whose last group captures the secret, minimum secret length)
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile(r"([0-9a-f]{32,})"), 32),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in PATTERNS)
KINDS = (*PATTERN_KINDS, "literal", "propagated")

# Sensitivity scores for words, or pairs of adjacent words, in an assignment target's name.
SENSITIVE_WORDS = {
    **dict.fromkeys(["password", "passwd", "passphrase", "secret"], 1.0),
    **dict.fromkeys(
        ["apikey", "accesskey", "privatekey", "signingkey", "encryptionkey"], 1.0
    ),
    **dict.fromkeys(
        ["pwd", "token", "credential", "credentials", "authorization"], 0.9
    ),
    **dict.fromkeys(["pass", "auth", "bearer", "salt"], 0.7),
    "key": 0.5,
}
# Name suffixes that indicate metadata about a secret rather than its value, e.g. ``password_file``.
METADATA_WORDS = frozenset(
    "count dir endpoint env error field file format header hint id label length message name path"
    " pattern policy prefix prompt size timeout ttl type uri url".split()
)
MIN_VALUE_CHARS = 6

_SENSITIVE_SUBSTRINGS = [
    word
    for word in SENSITIVE_WORDS
    if not any(other != word and other in word for other in SENSITIVE_WORDS)
]
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"[<\[{%].*[>\]}%]|\$\w+|(.)\1*+|none|null|true|false|todo|change_?me|(your|example)[\w -]*",
    re.IGNORECASE,
)
_IDENTIFIER = re.compile(r"[^\W\d]+(-[^\W\d]+)*\W*|\w+(\.[^\W\d]\w*)+")
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.-]")
]

_SECRETS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double, name: string>>"


class Secret(NamedTuple):
    """A detected secret's code point offsets and, if found by parsing, its sensitive target name."""

    kind: str
    start: int
    end: int
    score: float = 1.0
    name: str | None = None


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column: an array of `Secret`, sorted by start and then in `KINDS` order.

    A regex span covers the full match, so an ``assign`` includes both the name and the value.
    A ``literal`` is assigned directly to a sensitive name, and a ``propagated`` one through other
    variables; neither duplicates a value matched by a regex. Rows are scanned independently,
    without a shuffle. Null or empty text produces an empty array.
    """
    return docs.withColumn(
        "secrets",
        apply_row_udf(partial(_scan_text, min_score), _SECRETS_TYPE, col("text")),
    )


def redact_secrets(
    docs: DataFrame, min_score: float = 0.5, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the values detected by `find_secrets` with ``mask``, keeping names and all rows."""
    redacted = apply_row_udf(
        partial(_redact_text, min_score, mask), "string", col("text")
    )
    docs, redacted_col = with_computed_column(docs, redacted)
    return with_edited_text(docs, col(redacted_col)).drop(redacted_col)


def find_secrets_in_text(
    text: str, min_score: float = 0.5, values_only: bool = False
) -> list[Secret]:
    """Return the secrets in ``text``. With ``values_only``, ``assign`` spans exclude the name."""
    matches = [
        (kind, match.span(), match.span(match.lastindex))
        for kind, pattern, min_chars in PATTERNS
        for match in pattern.finditer(text)
        if len(match[match.lastindex]) >= min_chars
    ]
    secrets = [
        Secret(kind, *(value_span if values_only else full_span))
        for kind, full_span, value_span in matches
    ]
    lower_text = text.lower()
    if any(word in lower_text for word in _SENSITIVE_SUBSTRINGS) or URL_PASSWORD.search(
        text
    ):
        matched_spans = {value_span for _, _, value_span in matches}
        secrets += [
            secret
            for secret in _score_literals(text)
            if secret.score >= min_score
            and (secret.start, secret.end) not in matched_spans
        ]
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _scan_text(min_score: float, text: bytes) -> list[Secret]:
    return find_secrets_in_text(text.decode(errors="replace"), min_score)


def _redact_text(min_score: float, mask: str, content: bytes) -> str | None:
    text = content.decode(errors="replace")
    spans = [
        (secret.start, secret.end)
        for secret in find_secrets_in_text(text, min_score, values_only=True)
    ]
    return replace_spans(text, spans, mask) if spans else None


class _Constant(NamedTuple):
    """A resolved assignment: its literals and the indices of earlier constants it references."""

    name: str
    literals: list[Term]
    sources: list[int]
    n_chars: int


def _resolve_constants(text: str) -> list[_Constant]:
    """Resolve each name to its latest assignment. Lengths are capped at `MIN_VALUE_CHARS`."""
    constants, index_by_name = [], {}
    for name, terms in parse_assignments(text):
        literals, sources = [], []
        for term in terms:
            names = [normalize_name(part) for part in term.text.split("+")]
            if term.kind != "quoted" and all(part in index_by_name for part in names):
                sources += [index_by_name[part] for part in names]
            elif term.kind != "reference" and term.text:
                literals.append(term)
        n_chars = sum(len(literal.text) for literal in literals)
        n_chars += sum(constants[source].n_chars for source in sources)
        index_by_name[name] = len(constants)
        constants.append(
            _Constant(name, literals, sources, min(n_chars, MIN_VALUE_CHARS))
        )
    return constants


def _score_literals(text: str) -> Iterator[Secret]:
    """Yield each literal that flows into a sensitive name, scored by its most sensitive target."""
    constants = _resolve_constants(text)
    best_targets = [
        (
            (
                _score_name_sensitivity(constant.name)
                if constant.n_chars >= MIN_VALUE_CHARS
                else 0.0
            ),
            idx,
        )
        for idx, constant in enumerate(constants)
    ]
    for idx, constant in reversed(list(enumerate(constants))):
        sensitivity, target = best_targets[idx]
        for source in constant.sources:
            if sensitivity > best_targets[source][0]:
                best_targets[source] = sensitivity, target
        kind = "literal" if target == idx else "propagated"
        for literal in constant.literals if sensitivity else ():
            if score := sensitivity * _score_secret_likelihood(literal):
                yield Secret(
                    kind, literal.start, literal.end, score, constants[target].name
                )


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    bigrams = map(str.__add__, words, words[1:])
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *bigrams))


def _score_secret_likelihood(literal: Term) -> float:
    """Score how likely a literal is to be a secret rather than a placeholder, variable or prose."""
    if _PLACEHOLDER.fullmatch(literal.text):
        return 0.0
    if literal.kind == "bare" and _IDENTIFIER.fullmatch(literal.text):
        return 0.0
    n_classes = sum(
        bool(pattern.search(literal.text)) for pattern in _CHARACTER_CLASSES
    )
    is_long = len(literal.text) >= 20
    return (
        0.5
        if " " in literal.text and n_classes < 3
        else min(5, 2 + n_classes + is_long) / 5
    )
