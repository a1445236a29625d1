"""Token counts with a digest cache.

A count depends only on the content and the tokenizer, so it is stored under
both digests.  A run joins the digests of its texts to the stored counts,
encodes one text for each digest that is missing, and appends the new counts.
A second run over the same or an overlapping corpus encodes only what is new.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.llm.text import byte_texts

CACHE = "digest binary, tokenizer string, n_tokens long"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """Byte of each character that byte-level vocabularies write for it: printable ones stand for themselves."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _plain_byte_level(spec: dict) -> bool:
    """Whether a tokenizer file describes byte-level BPE without any further step."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    return (spec.get("normalizer") is None and model.get("type", "BPE") == "BPE" and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space") and split.get("use_regex", True) and not model.get("ignore_merges")
            and not model.get("dropout")
            and not any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")))


@cache
def _library_counter(spec: str) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def token_counter(spec: str) -> Callable[[str], int]:
    """Function that counts a text's tokens, from the content of a ``tokenizers`` JSON file.

    No begin, end or other special tokens are added, special strings inside a
    text count as their tokens, and nothing is cut or padded.  Plain
    byte-level BPE runs in tiktoken, which gives the same tokens several times
    faster; all other files run in tokenizers.
    """
    described = json.loads(spec)
    if not _plain_byte_level(described):
        return _library_counter(spec)
    import tiktoken

    symbols = _byte_symbols()
    ranks = {bytes([b]): k for k, b in enumerate(symbols.values())}
    for merge in described["model"]["merges"]:
        pair = merge.split(" ") if isinstance(merge, str) else merge
        ranks.setdefault(bytes(symbols[c] for c in "".join(pair)), len(ranks))
    special = {t["content"]: len(ranks) + k for k, t in enumerate(described["added_tokens"])}
    encoding = tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def count(text: str) -> int:
        try:
            return len(encoding.encode(text, allowed_special="all"))
        except ValueError:  # a million white-space characters in a row exceed the pattern's stack
            return _library_counter(spec)(text)

    return count


def _encoded(batches: Iterable[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    count = token_counter(spec)
    for batch in batches:
        counts = [count(t.decode()) if t else 0 for t in byte_texts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])


def _stored(table: DataFrame, cache_path: str, tokenizer: str) -> DataFrame:
    """Counts of this tokenizer in the cache, one per digest; none if there is no cache yet."""
    spark = table.sparkSession
    try:
        found = spark.read.schema(CACHE).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE)
    return found.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(texts: DataFrame, tokenizer_file: str, cache_path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every row of ``texts`` (``doc_id``, ``text``; other columns are ignored).

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library that the
    driver can read; ``cache_path`` is a folder that all machines share.
    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens).  Null texts count as empty ones; repeated rows are kept.
    A run that is stopped leaves whole files in the cache, which the next run
    uses; counts that were stored twice are read once.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = hashlib.sha256(spec.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    rows = texts.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    missing = (rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
               .join(_stored(texts, cache_path, tokenizer), "digest", "left_anti"))
    sources = rows.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text", "digest").join(
        missing.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.col("digest").alias("wanted")), "doc_id")
    counted = sources.where("digest = wanted").select("digest", "text").mapInArrow(
        lambda batches: _encoded(batches, spec), "digest binary, n_tokens long")
    (counted.select("digest", F.lit(tokenizer).alias("tokenizer"), "n_tokens")
     .write.mode("append").parquet(cache_path))
    return (rows.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
            .join(_stored(texts, cache_path, tokenizer), "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
