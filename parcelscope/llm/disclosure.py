"""Remove personal data, and the terms around it that would give it away.

E-mail and IP addresses, card and phone numbers are found by their form. Each distinct one
is an entity to protect. Masking it is not enough where other terms still point to it, such
as a nickname that only ever stands beside one address. How strongly a term reveals an
entity is their pointwise mutual information over all documents, as a share of the
information in the entity itself: 1 if every document with the term has the entity too, 0 if
the term says nothing about it. Terms near an entity are removed above one threshold and
generalised to their shape above a lower one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.decontamination import NOT_WORD, WORD
from parcelscope.llm.storage import written
from parcelscope.llm.text import LOWER, UPPER, ascii_lower

# Shares of an entity's information from which a term is generalised, or removed.
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
# Different surroundings in which a term must stand beside an entity to count as evidence, so
# that copies of one text prove nothing.
SURROUNDINGS = 3
# Words before and after an entity that may reveal it.
REACH = 10
# Texts whose findings are held by a Python worker at a time.
ROWS_AT_ONCE = 500

KINDS = ("email", "ip", "card", "phone", "generalised", "removed")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(WORD)
LOWERED = str.maketrans(UPPER, LOWER)
NOT_DIGIT = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of each e-mail address, IP address (parts up to 255), card number
    (16 to 19 digits with a valid check digit) and phone number (8 to 15 digits), in code
    points, by kind, then start. Matches of one kind never overlap; those of two kinds may."""
    found = []
    end = 0
    for host in MAIL_HOST.finditer(text):
        start = host.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < host.start():
            end = host.end()
            found.append(("email", start, end))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def surroundings(text: str, spans: Sequence[tuple[str, int, int]], reach: int) -> list[tuple[int, int, str, int, int]]:
    """``entity, place, term, start, end`` for up to ``reach`` terms before and after each
    span, as far as the next one. ``entity`` and ``place`` are hashes of the protected value
    and of the terms around it."""
    gaps, end = [], 0
    ordered = sorted((start, stop, text[start:stop]) for _, start, stop in spans)
    for start, stop, _ in [*ordered, (len(text), len(text), "")]:
        gaps.append([(m[0].translate(LOWERED), m.start() + end, m.end() + end) for m in TERM.finditer(text[end : max(start, end)])])
        end = max(end, stop)
    rows = []
    for i, (_, _, value) in enumerate(ordered):
        near = gaps[i][-reach:] + gaps[i + 1][:reach]
        place = " ".join(term for term, _, _ in near)
        hashes = [xxhash.xxh3_64_intdigest(s.encode("utf-8", "replace")) - (1 << 63) for s in (value.lower(), place)]
        rows += [(*hashes, *term) for term in near]
    return rows


def _found(docs: DataFrame, key: str, text: Column, reach: int) -> DataFrame:
    """``row, key, spans, near`` for every document, in a written table."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole.iloc[i : i + ROWS_AT_ONCE] for whole in batches for i in range(0, len(whole), ROWS_AT_ONCE)):
            texts = [t or "" for t in batch["text"]]
            spans = [personal_data(t) for t in texts]
            near = [surroundings(t, s, reach) if s else [] for t, s in zip(texts, spans)]
            yield pd.DataFrame({
                "key": batch["key"],
                "spans": [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in spans],
                "near": [[dict(zip(("entity", "place", "term", "start", "end"), n)) for n in rows] for rows in near],
            })

    # As a string, a null key does not turn the others into floating-point numbers.
    found = docs.select(F.col(key).cast("string").alias("key"), text.alias("text")).mapInPandas(
        find,
        "key string, spans array<struct<kind:string,start:long,end:long>>, "
        "near array<struct<entity:long,place:long,term:string,start:long,end:long>>",
    )
    return written(found.withColumn("row", F.monotonically_increasing_id()), "personal_data")


def revealing_terms(near: DataFrame, texts: DataFrame, text: Column) -> DataFrame:
    """``entity, term, disclosure``: how much of an entity's information each term near it
    gives away, for terms found beside it in enough different surroundings.

    ``near`` holds ``row, entity, place, term``. Terms are counted over all ``texts``, once
    per text.
    """
    beside = near.groupBy("entity", "term").agg(
        F.count_distinct("row").alias("both"), F.count_distinct("place").alias("places")
    )
    beside = written(beside.where(F.col("places") >= SURROUNDINGS), "terms_beside")
    entities = near.groupBy("entity").agg(F.count_distinct("row").alias("with_entity"))
    words = F.array_distinct(F.split(ascii_lower(text), NOT_WORD))
    counts = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    everything = F.lit(texts.count())
    shared = F.log(everything * F.col("both") / (F.col("with_entity") * F.col("with_term")))
    whole = F.log(everything / F.col("with_entity"))
    return beside.join(entities, "entity").join(counts, "term").select(
        "entity", "term", F.try_divide(shared, whole).alias("disclosure")
    )


def sensitive_spans(
    docs: DataFrame, key: str, text: Column, reach: int = REACH,
    generalise_from: float = GENERALISE_FROM, remove_from: float = REMOVE_FROM,
) -> DataFrame:
    """``key, spans`` for every row of ``docs``: what to hide, as ``kind, start, end`` in code
    points, by kind in the order of ``KINDS``, then start.

    Terms are looked for only near an entity, so a document without personal data is left
    alone. Null and empty texts have no spans; each row is judged on its own, repeated or not.
    """
    found = _found(docs, key, text, reach)
    near = found.select("row", F.inline("near"))
    terms = revealing_terms(near, docs, text).where(F.col("disclosure") >= generalise_from)
    added = near.join(terms, ["entity", "term"]).groupBy("row", "start", "end").agg(F.max("disclosure").alias("most"))
    kind = F.when(F.col("most") >= remove_from, "removed").otherwise("generalised")
    added = added.groupBy("row").agg(F.collect_list(F.struct(kind.alias("kind"), "start", "end")).alias("added"))
    spans = F.concat("spans", F.coalesce("added", F.array().cast(found.schema["spans"].dataType)))
    place = F.array(*map(F.lit, KINDS))
    ordered = F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(F.array_position(place, s["kind"]), s["start"], s["end"], s["kind"]))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.join(added, "row", "left").select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), ordered.alias("spans")
    )


def shape(term: str) -> str:
    """A term's shape: digits as 0, capitals as A, all other characters as a."""
    return "".join("0" if c.isdigit() else "A" if c.isupper() else "a" for c in term)


def sanitised(text: str | None, spans: Sequence[dict]) -> str | None:
    """``text`` with personal data named by kind, revealing terms removed or reduced to their
    shape. Where spans overlap, the one that starts first is replaced. Null stays null."""
    if text is None:
        return None
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        start, stop = span["start"], span["end"]
        if stop <= end:
            continue
        parts.append(text[end : max(start, end)])
        if start >= end and span["kind"] != "removed":
            parts.append(shape(text[start:stop]) if span["kind"] == "generalised" else f"[{span['kind']}]")
        end = stop
    return "".join([*parts, text[end:]])
