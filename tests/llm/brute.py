"""Plain restatements of what the corpus operators return, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from functools import cache
from itertools import pairwise

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RUN = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def contamination(docs, items, size=10):
    """doc_id -> (n_words, n_hit, n_items, items_sha256)."""
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                own = windows.get(tuple(words[k:k + n]))
                if own:
                    hit |= set(range(k, k + n))
                    found |= own
        out[doc] = len(words), len(hit), len(found), sha(",".join(sorted(found)))
    return out


def repeats(docs, size=20):
    """doc_id -> (n_words, n_removed, kept_sha256)."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words, gone = RUN.findall(text or ""), set()
        for k in range(len(words) - size + 1):
            phrase = tuple(words[k:k + size])
            if phrase in seen:
                gone |= set(range(k, k + size))
            seen.add(phrase)
        out[doc] = len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def shingles(text, size):
    words = RUN.findall((text or "").translate(LOWER))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def near_duplicates(docs, size=3, percent=85):
    """doc_id -> (n_shingles, component_id), from every pair of documents that share a shingle."""
    sets = {doc: shingles(text, size) for doc, text in docs}
    places, shared = {}, Counter()
    for doc in sorted(sets):
        for one in sets[doc]:
            for other in places.setdefault(one, []):
                shared[other, doc] += 1
            places[one].append(doc)
    head = {doc: doc for doc in sets}

    def top(x):
        while head[x] != x:
            x = head[x]
        return x

    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((top(a), top(b)))
            head[high] = low
    return {doc: (len(sets[doc]), top(doc)) for doc in sets}


def base_phrases(docs, phrases):
    """doc_id -> (n_words, n_base, first_word, last_word, base_labels)."""
    out = {}
    for doc, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        found = [(k, label) for phrase, label in phrases.items() for k in range(len(words))
                 if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in found]
        out[doc] = (len(words), len(found), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted({label for _, label in found})))
    return out


def top_matches(vectors, k=20, every=20):
    """query_id -> [(vec_id, score)], best first."""
    rows = {i: [math.floor(64 * float(x)) for x in v] for i, v in vectors
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in rows:
        if q % every == 0:
            scores = [(-sum(a * b for a, b in zip(rows[q], v, strict=False)), i) for i, v in rows.items() if i != q]
            out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def repair(turns):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256) of one conversation.

    ``turns`` holds (turn, role, text) in order, without null roles and texts.
    """
    numbers = {t for t, _, _ in turns if t is not None}
    faults, seen = [], set()
    for _, role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]

    @cache
    def best(k, last, inserted=0):
        due = "a" if last == "u" else "u"
        options = [(0, "")] if k == len(turns) and last in ("", "a") else []

        def add(price, name, *place):
            cost, rest = best(*place)
            options.append((cost + price, name + rest))

        if inserted < 2:
            add(3, "I", k, due, inserted + 1)
        if k < len(turns):
            add(4, "D", k + 1, last)
            if faults[k] not in ("blank", "duplicate"):
                extra = 3 * (faults[k] == "truncated")
                if initials[k] and last + initials[k] in ("s", "u", "su", "ua", "au"):
                    add(extra, "K", k + 1, initials[k])
                add(extra + 3, "R", k + 1, due)
        return min(options, default=(math.inf, ""))

    cost, audit = best(0, "")
    lines, rows = [], iter(turns)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(rows)
        if edit in "IR":
            role = "assistant" if lines and lines[-1].startswith("u") else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)), cost, audit, sha("\n".join(lines)))


def hard_negatives(vectors, is_anchor):
    """Rows (anchor, positive, rank, negative, positive score, negative score) from (id, label, vector)."""
    rows = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, label, v in vectors
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, own) in rows.items():
        if is_anchor(anchor):
            scores = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i) for i, (_, v) in rows.items() if i != anchor)
            for best, positive in [x for x in scores if rows[x[1]][0] == label][:5]:
                fits = [(s, i) for s, i in scores if rows[i][0] != label and -30 * best <= -100 * s <= -90 * best]
                out |= {(anchor, positive, k, i, -best, -s) for k, (s, i) in enumerate(fits[:10], 1)}
    return out


def copies(docs):
    """Sorted rows (doc_id, keep_id, group_size, kept, text_sha256); ids are unique."""
    groups: dict = {}
    for doc, text in docs:
        groups.setdefault(text or "", []).append(doc)
    return sorted((d, max(own), len(own), d == max(own), sha(text)) for text, own in groups.items() for d in own)
