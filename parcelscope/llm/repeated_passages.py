"""Remove passages that occur more than once in a corpus, by prefix-free parsing.

Every string of ``length`` bytes has one trigger: the position in it whose rolling hash is
smallest. Neighbouring strings mostly share their trigger, and all strings of one trigger
together form a phrase; phrases overlap by length - 1 bytes, so each string lies in exactly
one phrase. Equal strings have equal triggers, hence:

* a phrase whose trigger occurs once in the corpus holds no repeated string;
* a phrase that itself occurs again is repeated from end to end;
* only the other phrases of a trigger, one of each kind, form the dictionary whose suffixes
  are compared. They are ranked by digests of their first ``length`` bytes, which is as deep
  as the corpus order is needed here: first in blocks of neighbouring suffixes by the bytes
  that a block shares, then one by one within the blocks that occur again.

Copies therefore cost one comparison per distinct phrase, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import written

# Bytes that the rolling hash spans.
GRAM = 128
# Texts are parsed in pieces of this many string starts; positions in a piece fit POSITION_BITS.
POSITION_BITS = 20
PIECE = 1 << (POSITION_BITS - 1)
# Suffixes of a phrase that are first compared together.
BLOCK = 16
BASE = 0x9E3779B97F4A7C15


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for every position of a piece."""
    n = 1 << POSITION_BITS
    up, down = np.full(n, BASE, dtype=np.uint64), np.full(n, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


POWERS: list[np.ndarray] = []


def phrases(raw: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(start, n, lead, trigger)`` for each phrase: strings start at ``start`` …
    ``start + n - 1`` and share the rolling hash ``trigger`` at ``start + lead``. Texts
    shorter than ``length`` have none."""
    if not POWERS:
        POWERS.extend(_powers())
    up, down = POWERS
    width = length - GRAM + 1
    for begin in range(0, len(raw) - length + 1, PIECE):
        piece = np.frombuffer(raw, np.uint8, offset=begin, count=min(len(raw) - begin, PIECE + length - 1))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        grams = (sums[GRAM:] - sums[:-GRAM]) * down[: len(piece) - GRAM + 1]
        n = len(grams)
        mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        low = np.uint64((1 << POSITION_BITS) - 1)
        ranked = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
        ranked[:n] = (mixed & ~low) | np.arange(n, dtype=np.uint64)
        # Smallest of each run of `width` values, from the minima before and after block edges.
        blocks = ranked.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = n - width + 1
        trigger = (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & low).astype(np.int64)
        first = np.flatnonzero(np.diff(trigger, prepend=-1))
        sizes = np.diff(first, append=starts)
        lead, hashes = trigger[first] - first, grams[trigger[first]].view(np.int64)
        yield from zip((first + begin).tolist(), sizes.tolist(), lead.tolist(), hashes.tolist())


def _signed(digest: int) -> int:
    return digest - (1 << 63)


def phrase_rows(docs: DataFrame, key: str, text: Column, length: int) -> DataFrame:
    """The parse: ``key, start, n, lead, trigger, phrase`` (a digest of the phrase's bytes)."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [], [])
            for doc, text in zip(batch["key"], batch["text"]):
                raw = text.encode("utf-8", "replace")
                for start, n, lead, trigger in phrases(raw, length):
                    digest = _signed(xxhash.xxh3_64_intdigest(raw[start : start + n + length - 1]))
                    for column, value in zip(columns, (doc, start, n, lead, trigger, digest)):
                        column.append(value)
            yield pd.DataFrame(dict(zip(("key", "start", "n", "lead", "trigger", "phrase"), columns)))

    rows = docs.select(F.col(key).alias("key"), text.alias("text")).where(F.octet_length("text") >= length)
    return rows.mapInPandas(parse, "key long, start int, n int, lead int, trigger long, phrase long")


PHRASE = "key long, start int, n int, lead int, trigger long, single boolean"


def with_bytes(docs: DataFrame, chosen: DataFrame, key: str, text: Column, length: int) -> DataFrame:
    """The dictionary: the ``chosen`` phrases (columns of PHRASE) with their ``bytes``."""
    fields = [name.split()[0] for name in PHRASE.split(", ")]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, rows in zip(batch["key"], batch["text"], batch["phrases"]):
                raw = text.encode("utf-8", "replace")
                out += [(doc, *(r[f] for f in fields[1:]), raw[r["start"] : r["start"] + r["n"] + length - 1])
                        for r in rows]
            yield pd.DataFrame(out, columns=[*fields, "bytes"])

    per_doc = chosen.groupBy("key").agg(F.collect_list(F.struct(*fields[1:])).alias("phrases"))
    rows = docs.select(F.col(key).alias("key"), text.alias("text")).join(per_doc, "key")
    return rows.mapInPandas(look_up, PHRASE + ", bytes binary")


def block_rows(dictionary: DataFrame, length: int) -> DataFrame:
    """One row per block of at most BLOCK suffixes, counted back from the phrase's trigger:
    ``key, start`` (of the phrase), ``trigger, single, block``, its suffixes ``first`` …
    ``first + n - 1``, and two digests: of the bytes that all strings of the full block
    ``shared``, and of the ``whole`` block here."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, start, n, lead, trigger, single, raw in batch.itertuples(index=False):
                for block in range((lead - n + 1) // BLOCK, lead // BLOCK + 1):
                    last = lead - BLOCK * block
                    first, stop = max(last - BLOCK + 1, 0), min(last + 1, n)
                    shared = xxhash.xxh3_64_intdigest(raw[last : last + length - BLOCK + 1])
                    whole = xxhash.xxh3_64_intdigest(raw[first : stop + length - 1], seed=last - first)
                    out.append((doc, start, trigger, single, block, first, stop - first, _signed(shared), _signed(whole)))
            yield pd.DataFrame(out, columns=columns)

    kinds = "key long, start int, trigger long, single boolean, block int, first int, n int, shared long, whole long"
    columns = [kind.split()[0] for kind in kinds.split(", ")]
    rows = dictionary.select("key", "start", "n", "lead", "trigger", "single", "bytes")
    return rows.mapInPandas(digests, kinds)


def suffix_rows(dictionary: DataFrame, length: int) -> DataFrame:
    """``key, at, trigger, suffix, single`` for each string in the ``blocks`` of a phrase."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, start, trigger, single, raw, blocks in batch.itertuples(index=False):
                for block in blocks:
                    for i in range(block["first"], block["first"] + block["n"]):
                        suffix = _signed(xxhash.xxh3_64_intdigest(raw[i : i + length]))
                        out.append((doc, start + i, trigger, suffix, single))
            yield pd.DataFrame(out, columns=["key", "at", "trigger", "suffix", "single"])

    rows = dictionary.select("key", "start", "trigger", "single", "bytes", "blocks")
    return rows.mapInPandas(digests, "key long, at int, trigger long, suffix long, single boolean")


def occurring_again(rows: DataFrame, by: list[str], content: str) -> DataFrame:
    """The ``by`` values that more than one row has, and whether those rows are ``alike``,
    their ``content`` being the same. A written table."""
    groups = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("times"), (F.min(content) == F.max(content)).alias("alike")
    )
    return written(groups.where("times > 1").drop("times"), "repeats")


def repeated_ranges(docs: DataFrame, key: str, text: Column, length: int = 400) -> DataFrame:
    """``key, start, n``: strings of ``length`` bytes starting at ``start`` … ``start + n - 1``
    that also start anywhere else in the corpus. ``key`` is a unique, non-null integer."""
    parse = written(phrase_rows(docs, key, text, length), "phrases")
    found = written(parse.join(occurring_again(parse, ["trigger"], "phrase"), "trigger"), "phrases_to_compare")
    distinct = found.where("not alike").groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "start", "n", "lead")).alias("at")
    )
    distinct = written(distinct, "distinct_phrases")
    several = distinct.where("times > 1").select("trigger", "phrase")
    whole = found.where("alike").select("key", "start", "n").union(
        found.where("not alike").join(several, ["trigger", "phrase"]).select("key", "start", "n")
    )
    chosen = distinct.select("at.*", "trigger", (F.col("times") == 1).alias("single"))
    dictionary = written(with_bytes(docs, chosen, key, text, length), "dictionary")

    blocks, same_block = written(block_rows(dictionary, length), "suffix_blocks"), ["trigger", "block", "shared"]
    blocks = written(blocks.join(occurring_again(blocks, same_block, "whole"), same_block), "blocks_to_compare")
    settled = blocks.where("alike and single").select("key", (F.col("start") + F.col("first")).alias("start"), "n")
    per_phrase = blocks.where("not alike").groupBy("key", "start").agg(
        F.collect_list(F.struct("first", "n")).alias("blocks")
    )
    suffixes = written(suffix_rows(dictionary.join(per_phrase, ["key", "start"]), length), "suffixes")
    same_suffix = ["trigger", "suffix"]
    parts = suffixes.where("single").join(occurring_again(suffixes, same_suffix, "suffix"), same_suffix)
    return whole.union(settled).union(parts.select("key", F.col("at").alias("start"), F.lit(1).alias("n")))


def without_ranges(raw: bytes, ranges: list, length: int) -> tuple[bytes, int, int]:
    """``raw`` without the bytes of the strings in ``ranges``, how many went and in how many
    separate runs."""
    spans: list[list[int]] = []
    for start, n in sorted(ranges):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], start + n + length - 1)
        else:
            spans.append([start, start + n + length - 1])
    kept, end = [], 0
    for start, stop in spans:
        kept.append(raw[end:start])
        end = stop
    kept.append(raw[end:])
    return b"".join(kept), sum(b - a for a, b in spans), len(spans)


def deduplicated(docs: DataFrame, key: str, text: Column, length: int = 400) -> DataFrame:
    """``key, n_bytes, n_removed, n_spans, kept`` (the bytes left) for every row of ``docs``.

    Null and empty texts stay empty. All occurrences of a repeated passage go, the first
    one too. Removal may cut a multi-byte character, so the rest is binary. A text without key
    counts as an occurrence, but nothing is removed from it.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, ranges in zip(batch["key"], batch["text"], batch["ranges"]):
                raw = (text or "").encode("utf-8", "replace")
                found = [] if ranges is None else [(r["start"], r["n"]) for r in ranges]
                kept, removed, spans = without_ranges(raw, found, length)
                out.append((doc, len(raw), removed, spans, kept))
            yield pd.DataFrame(out, columns=["key", "n_bytes", "n_removed", "n_spans", "kept"])

    ranges = repeated_ranges(docs, key, text, length)
    per_doc = ranges.groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    rows = docs.select(F.col(key).alias("key"), text.alias("text")).join(written(per_doc, "repeated_ranges"), "key", "left")
    result = rows.mapInPandas(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("key", key)
