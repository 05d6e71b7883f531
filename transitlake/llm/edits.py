"""Edit sequences that share their beginnings, so that many can be kept and compared at little cost.

A sequence is its last edit, linked to the one before. Every edit also knows the ones 1, 2, 4, ...
places back and a rolling hash of all letters up to it. Two sequences are compared by halving steps
to the end of their longest common prefix; that the prefixes are equal, not only their hashes, is
verified by walking back to the edit that they share.
"""

from __future__ import annotations

BASE = 257
MODULUS = (1 << 61) - 1


class Edit:
    """One letter after the edits in ``before``; without these, the beginning of all sequences."""

    __slots__ = ("letter", "length", "hash", "back")

    def __init__(self, before: Edit | None = None, letter: str = "") -> None:
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % MODULUS if before else 0
        back = [before] if before else []
        while back and len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])
        self.back = tuple(back)

    def spelled(self) -> str:
        """All letters in order."""
        letters, at = [], self
        while at.back:
            letters.append(at.letter)
            at = at.back[0]
        return "".join(reversed(letters))

    def first(self, length: int) -> Edit:
        """The sequence's beginning of some length."""
        at = self
        while at.length > length:
            at = at.back[(at.length - length).bit_length() - 1]
        return at


def _same(a: Edit, b: Edit) -> bool:
    """Whether two sequences of one length have equal letters."""
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    return True


def sorts_before(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` in the order of characters."""
    shared = min(a.length, b.length)
    x, y = a.first(shared), b.first(shared)
    if x.hash == y.hash:
        return a.length < b.length if _same(x, y) else a.spelled() < b.spelled()
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and x.back[k].hash != y.back[k].hash:
            x, y = x.back[k], y.back[k]
    return x.letter < y.letter if _same(x.back[0], y.back[0]) else a.spelled() < b.spelled()
