"""Policy patterns, where * is any text and ? any one character, compared with each other."""

from __future__ import annotations

from functools import lru_cache


@lru_cache(maxsize=1 << 16)
def covers(wide: str, narrow: str) -> bool:
    """Whether ``wide`` matches every text that ``narrow`` matches.

    Follows the places in ``wide`` that the texts of ``narrow`` can have reached, one bit a
    place. A character that ``wide`` doesn't name is the hardest for it, so that one stands
    for every ? and for every length of a *.
    """
    stars, anything, named = 0, 0, {}
    for i, char in enumerate(wide):
        if char == "*":
            stars |= 1 << i
        elif char == "?":
            anything |= 1 << i
        else:
            named[char] = named.get(char, 0) | 1 << i

    def past_stars(places: int) -> int:
        while (more := places | (places & stars) << 1) != places:
            places = more
        return places

    def after(places: int, char: str) -> int:
        return past_stars(places & stars | (places & (anything | named.get(char, 0))) << 1)

    reached = {past_stars(1)}
    for char in narrow:
        if char != "*":
            reached = {after(places, char if char != "?" else "") for places in reached}
            continue
        new = reached
        while new := {after(places, "") for places in new} - reached:
            reached = reached | new
    return all(places >> len(wide) & 1 for places in reached)


def all_covered(wide: list[str], narrow: list[str]) -> bool:
    """Whether each of ``narrow`` is covered by a single one of ``wide``."""
    return all(any(covers(w, n) for w in wide) for n in narrow)
