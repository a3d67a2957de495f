"""Marked stretches of text: (kind, start, end) in characters, end exclusive."""

from __future__ import annotations

Span = tuple[str, int, int]


def in_order(spans: list[Span], kinds: list[str]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def read(text: str) -> list[Span]:
    parts = (item.split(":") for item in text.split(",") if item)
    return [(kind, int(start), int(end)) for kind, start, end in parts]


def overlaps(span: Span, others: list[Span]) -> bool:
    return any(span[1] < end and start < span[2] for _, start, end in others)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every marked stretch replaced by its kind, as in ``[EMAIL]``.

    Where stretches overlap, they are replaced together, by the first one's kind.
    """
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
