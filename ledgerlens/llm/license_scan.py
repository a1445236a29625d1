"""License notices in texts, found with ordered signature rules.

A rule is a pattern over a text's words, with a label, a priority and a
keyword.  Only rules whose keyword occurs in a text run on it.  Overlapping
detections are resolved in the order of priority, then length: one that lies
within a stronger detection is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import byte_texts

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that are reported wherever their words stand consecutively, whatever else overlaps them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Names that licences go by, and their versions.
NAMES = {
    "gpl": (("general public license", "gpl"), ("1", "2", "3")),
    "lgpl": (("lesser general public license", "library general public license", "lgpl"), ("2", "2 1", "3")),
    "agpl": (("affero general public license", "agpl"), ("1", "3")),
    "gfdl": (("free documentation license", "gfdl"), ("1 1", "1 2", "1 3")),
    "apache": (("apache license", "apache software license"), ("1", "1 1", "2", "2 0")),
    "mpl": (("mozilla public license", "mpl"), ("1 0", "1 1", "2 0")),
    "epl": (("eclipse public license",), ("1 0", "2 0")),
    "cddl": (("common development and distribution license", "cddl"), ("1 0", "1 1")),
    "cpl": (("common public license",), ("0 5", "1 0")),
    "eupl": (("european union public license", "european union public licence", "eupl"), ("1 0", "1 1", "1 2")),
    "osl": (("open software license",), ("1 0", "2 0", "2 1", "3 0")),
    "afl": (("academic free license",), ("1 2", "2 0", "2 1", "3 0")),
    "artistic": (("artistic license",), ("1 0", "2 0")),
    "boost": (("boost software license",), ("1 0",)),
    "ofl": (("open font license",), ("1 0", "1 1")),
    "lppl": (("latex project public license", "lppl"), ("1 0", "1 2", "1 3")),
    "odbl": (("open database license", "odbl"), ("1 0",)),
    "ms-pl": (("microsoft public license",), ()),
    "ms-rl": (("microsoft reciprocal license",), ()),
    "php": (("php license",), ("3 0", "3 01")),
    "psf": (("python software foundation license", "psf license"), ("2",)),
    "zlib": (("zlib license", "zlib libpng license"), ()),
    "isc": (("isc license",), ()),
    "mit": (("mit license", "expat license", "x11 license"), ()),
    "bsd": (("bsd license", "bsd style license", "2 clause bsd", "3 clause bsd", "4 clause bsd", "bsd 2 clause",
             "bsd 3 clause", "bsd 4 clause"), ()),
    "unlicense": (("the unlicense", "unlicense org"), ()),
    "postgresql": (("postgresql license",), ()),
}

#: Elements of Creative Commons licences, and their versions.
CC_ELEMENTS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
CC_WORDS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:s|atives?)(?: works?)?"}

#: Sentences of licence texts and notices: label, keyword, pattern.
SENTENCES = (
    ("mit", "granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost", "granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    # "mit" is also a German word, so it needs a neighbour that tells of a licence.
    ("mit", "mit", r"license identifier mit|licen[cs]ed under (?:the )?mit|mit (?:or|and) apache"
                   r"|(?:0|clause|later|only|isc|zlib|unlicense) (?:or|and) mit"),
    *((label, "identifier", f"license identifier {name}") for label, name in (
        ("isc", "isc"), ("zlib", "zlib"), ("unlicense", "unlicense"), ("postgresql", "postgresql"), ("ms-pl", "ms pl"),
        ("ms-rl", "ms rl"), ("epl-1.0", "epl 1 0"), ("epl-2.0", "epl 2 0"), ("boost-1.0", "bsl 1 0"), ("ofl-1.1", "ofl 1 1"),
        ("artistic-2.0", "artistic 2 0"), ("osl-3.0", "osl 3 0"), ("afl-3.0", "afl 3 0"), ("psf-2", "psf 2 0"))),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd", "contributors", r"neither the name of (?:[^ ]+ ){1,12}nor the names of its contributors"),
    ("gpl", "redistribute", r"this program is free software you can redistribute it and or modify it"),
    ("apache", "applicable", r"unless required by applicable law or agreed to in writing software distributed under"),
    ("zlib", "warranty", r"without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "waived", r"to the extent possible under law (?:[^ ]+ ){1,20}waived all copyright"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "proprietary", r"confidential and proprietary|proprietary and confidential"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|reproduction|distribution|use) (?:of|is)"),
    ("proprietary", "permission", r"may not be (?:copied|reproduced|distributed) without (?:[^ ]+ ){0,3}permission"),
    ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("copyright", "©", r"© (?:19|20)\d\d"),
)

CONFIDENCE = (1.0, 0.9, 0.7, 0.5)  # by priority; the last is that of a phrase alone


class Rule(NamedTuple):
    """A pattern over lower-case words joined by single spaces; lower priorities are stronger."""

    label: str
    keyword: bytes
    priority: int
    pattern: re.Pattern


@cache
def rules() -> tuple[Rule, ...]:
    """All rules: names with a version, sentences, names alone."""
    def rule(label: str, keyword: str, priority: int, pattern: str) -> Rule:
        return Rule(label, keyword.encode(), priority, re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()))

    named = [(label, max(name.split(), key=len), name, versions)
             for label, (names, versions) in NAMES.items() for name in names]
    named += [("cc-" + part.replace(" ", "-"), word, f"{before}{part}", CC_VERSIONS)
              for part in CC_ELEMENTS for word, before in (("cc", "cc "), ("creative", "creative commons "))]
    named += [("cc-" + part.replace(" ", "-"), "creative",
               " ".join(["creative commons", *(CC_WORDS[x] for x in part.split())]) + "(?: licen[cs]e)?", CC_VERSIONS)
              for part in CC_ELEMENTS]
    # "GPLv2" is one word, and so is the start of "LGPLv2.1".
    joined = [(f"{label}-{v.replace(' ', '.')}", f"{name}{mark}{v}") for label, (names, versions) in NAMES.items()
              for name in names if " " not in name for v in versions for mark in ("v", "")]
    return (*(rule(f"{label}-{v.replace(' ', '.')}", word, 0, rf"{name}(?: version| v)? v?{v}")
              for label, word, name, versions in named for v in versions),
            *(rule(label, name.split()[0], 0, name) for label, name in joined),
            *(rule(f"apache-{v.replace(' ', '.')}", "apache", 0, rf"apache(?: version| v)? v?{v}") for v in ("1 0", "1 1", "2 0")),
            *(rule(label, word, 1, pattern) for label, word, pattern in SENTENCES),
            *(rule(label, word, 2, name) for label, word, name, _ in named))


class Found(NamedTuple):
    """A detection; words are counted from 0, the last one is included."""

    label: str
    priority: int
    first: int
    last: int


def detect(words: list[bytes]) -> list[Found]:
    """Detections in a text's lower-case words that no stronger one contains, strongest first."""
    needed = {r.keyword for r in rules()}.intersection(words)
    if not needed:
        return []
    text, found = b" ".join(words), []
    begins = list(accumulate(len(w) + 1 for w in words))  # of the second word, the third and so on
    for rule in rules():
        if rule.keyword in needed:
            found += [Found(rule.label, rule.priority, bisect_right(begins, m.start()), bisect_right(begins, m.end()))
                      for m in rule.pattern.finditer(text)]
    kept: list[Found] = []
    firsts: list[int] = []  # ranges kept so far that no other contains, from left to right
    lasts: list[int] = []
    for one in sorted(found, key=lambda x: (x.priority, x.first - x.last, x.first, x.label)):
        before = bisect_right(firsts, one.first)
        if before and lasts[before - 1] >= one.last:
            continue
        kept.append(one)
        inside = slice(bisect_left(firsts, one.first), bisect_right(lasts, one.last))
        firsts[inside], lasts[inside] = [one.first], [one.last]
    return kept


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words stand consecutively."""
    out = []
    for phrase, label in phrases.items():
        parts = phrase.encode().split()
        rare = max(parts, key=len)
        shift = parts.index(rare)
        at = words.index(rare) if rare in words else None
        while at is not None:
            if at >= shift and words[at - shift:at - shift + len(parts)] == parts:
                out.append((at - shift, label))
            at = next((k for k in range(at + 1, len(words)) if words[k] == rare), None)
    return sorted(out)


def _scanned(batches: Iterable[pa.RecordBatch], phrases: dict[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in byte_texts(batch.column(1)):
            words = WORD.findall((text or b"").lower())
            places, found = phrase_places(words, phrases), detect(words)
            base = sorted({label for _, label in places})
            starts = [at for at, _ in places]
            rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(base),
                         ",".join(sorted({*base, *(f.label for f in found)})),
                         max([CONFIDENCE[f.priority] for f in found] + [CONFIDENCE[-1]] * bool(base), default=0.0),
                         [f._asdict() for f in found]))
        span = pa.list_(pa.struct([("label", pa.string()), ("priority", pa.int32()), ("first", pa.int64()),
                                   ("last", pa.int64())]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), span)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"])


def scan_licenses(texts: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """License labels of every row of ``texts`` (``doc_id``, ``text``; other columns are ignored).

    Words are runs of digits, letters and characters beyond ASCII, A-Z
    lower-cased.  Returns ``doc_id``, ``n_words``; of the ``phrases`` (phrase:
    label) the number of places, the smallest and largest first word and the
    labels; all ``labels``; ``score``, the confidence of the strongest finding;
    and ``detections`` with label, priority and word range.  Null and empty
    texts have no words and no labels, score 0 and null places.
    """
    given = PHRASES if phrases is None else phrases
    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _scanned(batches, given),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, detections array<struct<label string, priority int, first long, last long>>")
