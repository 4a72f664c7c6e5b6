"""The same results by plain loops over all rows, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SPACE = " \t\n\v\f\r"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    own = words((text or "").translate(_LOWER))
    if len(own) < 5:
        return {tuple(own)} if own else set()
    return {tuple(own[i : i + 5]) for i in range(len(own) - 4)}


def near_duplicates(docs: dict[int, str | None], percent: int) -> dict[int, tuple[int, int, bool]]:
    """Size of the set, smallest linked id and whether it is the document's own."""
    sets = {i: shingle_set(text) for i, text in sorted(docs.items())}
    group = {i: i for i in sets}
    ids = list(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            one, two = sets[a], sets[b]
            if not one or not two or 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
                continue
            common = len(one & two)
            if 100 * common >= percent * (len(one) + len(two) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in ids}


def without_shared_lines(
    docs: dict[int, str | None], min_documents: int = 10
) -> dict[int, tuple[int, int, str]]:
    lines = {i: (text or "").split("\n") for i, text in docs.items()}
    key = lambda line: line.strip(SPACE).translate(_LOWER)
    found = Counter(k for own in lines.values() for k in {key(line) for line in own} if k)
    out = {}
    for i, own in lines.items():
        kept = [line for line in own if found[key(line)] < min_documents]
        out[i] = (len(own), len(own) - len(kept), sha256("\n".join(kept)))
    return out


def without_repeats(docs: dict[int, str | None], length: int = 20) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i, text in sorted(docs.items()):
        own = words(text)
        gone = set()
        for start in range(len(own) - length + 1):
            window = tuple(own[start : start + length])
            if window in seen:
                gone.update(range(start, start + length))
            seen.add(window)
        kept = [word for at, word in enumerate(own) if at not in gone]
        out[i] = (len(own), len(gone), sha256(" ".join(kept)))
    return out


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight, the excess over three times a source's size dealt again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    full: dict[str | None, float] = {}
    while True:
        free = [s for s in order if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        heft = sum(weight[s] for s in free)
        share = {s: left * weight[s] / heft for s in free}
        over = {s: 3.0 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    own = words(text)
    windows = defaultdict(list)
    for i in range(len(own) - 4):
        windows[tuple(own[i : i + 5])].append(i)
    repeated = {
        i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(own),
        sum(map(len, own)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(own) < 10 or 100 * len(repeated) > 20 * len(own),
    )
