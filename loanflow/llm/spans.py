"""Utilities for text spans, represented as half-open ``(start, end)`` intervals."""

from collections.abc import Iterable
from typing import AnyStr

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    result: list[Span] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = result[-1][0], max(result[-1][1], end)
        else:
            result.append((start, end))
    return result


def replace_spans(text: AnyStr, spans: Iterable[Span], replacement: AnyStr) -> AnyStr:
    """Merge ``spans`` and replace each resulting span of ``text`` with ``replacement``."""
    boundaries = [
        0,
        *(offset for span in merge_spans(spans) for offset in span),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
