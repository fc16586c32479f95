"""Plain Python versions of the corpus operators' exact results, one text at a time."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaks(text: str | None, items: list[tuple[int, str | None]], size: int = 10) -> tuple:
    words = ALPHANUMERIC.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, item_text in items:
        own = ALPHANUMERIC.findall((item_text or "").translate(LOWER))
        n = min(size, len(own))
        if not n:
            continue
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)}
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit)


def quality(text: str | None) -> tuple:
    text = text or ""
    words = SPACED.findall(text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def licenses(text: str | None) -> tuple:
    words = ALPHANUMERIC.findall((text or "").translate(LOWER))
    places = []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


SECRETS = (
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
)


def secrets(text: str | None) -> tuple:
    spans, counts = [], []
    for rank, (kind, pattern, holds) in enumerate(SECRETS):
        own = [m for m in pattern.finditer(text or "") if holds(m)]
        counts.append(len(own))
        spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in own]
    return (*counts, sha256(",".join(s for _, _, s in sorted(spans))))


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = SPACED.findall((text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and component per document; links at a similarity of 0.8 or more."""
    sets = {i: shingles(text) for i, text in texts.items()}
    label = {i: i for i in sets}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((root(a), root(b)))
                    label[y] = x
    return {i: (len(sets[i]), root(i)) for i in ids}


def vector_codes(vectors: dict[int, list[float] | None], labels: dict[int, int | None], parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[dict, list]:
    """Code, error and label error per usable vector, and the codebooks, in Python's whole numbers."""
    whole = {
        i: [math.floor(4096 * x) for x in v] for i, v in sorted(vectors.items()) if v and all(x is not None and math.isfinite(x) for x in v)
    }
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[own[p] for own in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for own in cut.values():
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [[sum(c) // len(own) for c in zip(*own)] if own else entry for own, entry in zip(members, book)]
    coded = {i: [nearest(own[p], books[p]) for p in range(parts)] for i, own in cut.items()}
    errors = {i: sum(e for e, _ in own) for i, own in coded.items()}
    by_label = Counter()
    for i, error in errors.items():
        by_label[labels[i]] += error
    return {i: ("".join(f"{k:02x}" for _, k in own), errors[i], by_label[labels[i]]) for i, own in coded.items()}, books


def lines_kept(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """Lines before, lines dropped and the text that is left."""
    holders: dict[str, set[int]] = {}

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    kept = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        left = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        kept[i] = len(lines), len(lines) - len(left), "\n".join(left)
    return kept


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spelling(counts: dict[str, int]) -> dict[str, tuple]:
    """Count, near words, form, the form's count and root of every word."""
    near = {w: [v for v in counts if abs(len(v) - len(w)) <= 1 and _one_edit(w, v)] for w in counts}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}
