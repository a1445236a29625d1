"""URL filter over a sorted array of 64-bit digests.

Every rule, a host with the start of a path, or a word of a host name, is
stored under the xxHash of its full string.  The sorted digests are shipped
once to every machine as a file that all its Python workers map into memory.
A batch of URLs is expanded to all the strings that could match, these are
looked up together by vectorised binary search, and each hit is confirmed
against the stored string, so a digest collision never decides.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Words of a host name that mark advertising, betting, pill and adult sites.
BLOCKED_WORDS = ("adult", "bet", "bets", "betting", "casino", "dating", "escort", "gambling", "jackpot", "lottery",
                 "pharma", "pills", "poker", "porn", "replica", "sex", "slots", "viagra", "warez", "xxx")
MOST_RULES = 10_000_000  # rules the driver builds a file from: 80 MB of digests and their strings
WORD_KEY = "word:"


def write_rules(folder: str, rules: dict[tuple[str, str], str], words: Iterable[str]) -> str:
    """Write the digest file and the strings behind it; return the common file name without ending.

    ``rules`` maps (host, path) to ``block`` or ``allow``.
    """
    keys = {f"{host}{path}": verdict for (host, path), verdict in rules.items()} | {f"{WORD_KEY}{w}": "block" for w in words}
    if len(keys) > MOST_RULES:
        raise ValueError(f"{len(keys)} rules; the file holds up to {MOST_RULES}")
    ordered = sorted((xxh64_intdigest(k), k, v) for k, v in keys.items())
    name = f"{folder}/{os.path.basename(folder)}"  # Spark knows shipped files by name, so each needs its own
    np.save(f"{name}.npy", np.array([d for d, _, _ in ordered], np.uint64))
    texts = pa.table({"key": pa.array([k for _, k, _ in ordered], pa.large_string()),
                      "verdict": pa.array([v for _, _, v in ordered], pa.string())})
    with pa.OSFile(f"{name}.arrow", "wb") as out, pa.ipc.new_file(out, texts.schema) as writer:
        writer.write_table(texts.combine_chunks())
    return name


class RuleArray:
    """The mapped digest file and strings of :func:`write_rules`."""

    def __init__(self, name: str):
        self.digests = np.load(f"{name}.npy", mmap_mode="r")
        table = pa.ipc.open_file(pa.memory_map(f"{name}.arrow")).read_all()
        self.keys, self.verdicts = table.column("key"), table.column("verdict")

    def find(self, keys: list[str]) -> list[str | None]:
        """Verdict stored for each string, None where there is none."""
        wanted = np.fromiter(map(xxh64_intdigest, keys), np.uint64, len(keys))
        low, high = (np.searchsorted(self.digests, wanted, side) for side in ("left", "right"))
        out: list[str | None] = [None] * len(keys)
        for k in np.flatnonzero(high > low):
            for at in range(low[k], high[k]):
                if self.keys[at].as_py() == keys[k]:
                    out[k] = self.verdicts[at].as_py()
        return out


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    for mark in "?#":
        rest = rest.split(mark, 1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(65, 91)}


def candidates(host: str, path: str, shapes: list[tuple[int, int]]) -> list[str]:
    """Strings of all rules that could fit, longest first; ``shapes`` are the rules' (host labels, path length)."""
    labels = host.split(".") if host else []
    found = {".".join(labels[-n:]) + path[:m] for n, m in shapes if n <= len(labels) and m <= len(path)}
    return sorted(found, key=lambda x: (-len(x), x))


def judge_urls(pages: DataFrame, rules: dict[tuple[str, str], str], words: Iterable[str] = BLOCKED_WORDS) -> DataFrame:
    """Verdict on the ``url`` of every row of ``pages`` (``page_id``, ``url``; other columns are ignored).

    A rule (host, path) fits its host and all subdomains if the URL's path
    starts with the rule's; the longest rule decides.  Without one, a URL is
    blocked if its host name has one of ``words``, and allowed otherwise.
    Null URLs and those without ``://`` have an empty host and path and are
    allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict``.
    """
    words = list(words)
    name = write_rules(tempfile.mkdtemp(prefix="url-rules-"), rules, words)
    for ending in (".npy", ".arrow"):
        pages.sparkSession.sparkContext.addFile(name + ending)  # Spark hands it to every executor, later ones too
    file = os.path.basename(name)
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path in rules})

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = RuleArray(SparkFiles.get(file + ".npy").removesuffix(".npy"))
        for batch in batches:
            parts = [split_url(u) for u in batch.column(1).to_pylist()]
            keys, owner = [], []
            for k, (host, path) in enumerate(parts):
                own = candidates(host, path, shapes)
                own += [WORD_KEY + w for w in host.replace(".", "-").split("-") if w]
                keys += own
                owner += [k] * len(own)
            rule: list[str | None] = [None] * len(parts)
            verdict: list[str | None] = [None] * len(parts)
            for k, key, found in zip(owner, keys, stored.find(keys), strict=True):
                if found and verdict[k] is None:
                    verdict[k] = found
                    rule[k] = None if key.startswith(WORD_KEY) else key
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
                 pa.array(rule, pa.string()), pa.array([v or "allow" for v in verdict], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        judged, "page_id long, host string, path string, rule string, verdict string")
