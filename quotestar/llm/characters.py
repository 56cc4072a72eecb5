"""Character arrays of many texts at once, for the models that score text by its letters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

#: Characters of a text handled as one piece, and of a group of pieces, which bound the memory of a task.
PIECE = 20_000
GROUP = 2_000_000
#: Slots that three-letter sequences are hashed to.
GRAM_BITS = 16


def pieces(texts: Iterable[str]) -> Iterator[tuple[int, int, str]]:
    """(row, offset, part) for every text, cut at spaces into parts of at most ``PIECE`` characters."""
    for row, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = at + PIECE
            if end < len(text):
                end = text.rfind(" ", at + 1, end) + 1 or end
            yield row, at, text[at:end]
            at = end


def groups(parts: Iterator[tuple[int, int, str]], most: int = GROUP) -> Iterator[list[tuple[int, int, str]]]:
    """Pieces of about ``most`` characters together.  Below ``GROUP`` characters they end only between texts."""
    held, size = [], 0
    for part in parts:
        if size >= most and part[1] == 0:
            yield held
            held, size = [], 0
        held.append(part)
        size += len(part[2])
        if size >= GROUP:
            yield held
            held, size = [], 0
    if held:
        yield held


@cache
def letters() -> np.ndarray:
    """Which code points of the basic plane are letters or marks within words."""
    return np.array([chr(c).isalpha() for c in range(0x10000)])


def code_points(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-case code points of all parts, one zero after each, and where each part starts."""
    lowered = [p.lower() if len(p.lower()) == len(p) else p for p in parts]
    joined = "\0".join(lowered) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
    return np.minimum(points, 0xFFFF), np.cumsum(lengths) - lengths


def grams(points: np.ndarray) -> np.ndarray:
    """Slot of the three-letter sequence around each position; non-letters must be zero already."""
    padded = np.concatenate(([0], points, [0])).astype(np.uint32)
    mixed = (padded[:-2] * np.uint32(0x9E3779B1)) ^ (padded[1:-1] * np.uint32(0x85EBCA77)) ^ (
        padded[2:] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - GRAM_BITS)
