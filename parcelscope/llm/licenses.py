"""Recognise licences by their sentences.

Texts are cut into sentences and normalised (lower case, words only). Sentences that
licences consist of have identifiers; a licence rule is an ordered list of identifiers,
and a document carries the licence where the list occurs without another known sentence
in between. Sentences that name a licence or an organisation are recognised by patterns, in
which the names and what leads up to them may vary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Identifier -> normalised sentences (wordings) that carry it.
SENTENCES = {
    "apache2-conditions": ["you may not use this file except in compliance with the license"],
    "apache2-copy": ["you may obtain a copy of the license at"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions",
    ],
    "mit-include": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software",
    ],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    ],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer",
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
    ],
    "bsd-advertise": [
        "all advertising materials mentioning features or use of this software must display the following "
        "acknowledgement",
    ],
    "gpl-warranty": [
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
        "warranty of merchantability or fitness for a particular purpose",
    ],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "gpl-title": ["gnu general public license"],
    "lgpl-title": ["gnu lesser general public license"],
    "agpl-title": ["gnu affero general public license"],
    "dated-2": ["version 2 june 1991"],
    "dated-2.1": ["version 2 1 february 1999"],
    "dated-3": ["version 3 29 june 2007", "version 3 19 november 2007"],
    "mpl2-title": ["mozilla public license version 2 0"],
    "epl1-title": ["eclipse public license v 1 0"],
    "epl2-title": ["eclipse public license v 2 0"],
    "cc0-title": ["cc0 1 0 universal", "creative commons cc0 1 0 universal"],
    "apache2-title": ["version 2 0 january 2004"],
    "either-2": ["either version 2 of the license or at your option any later version"],
    "either-2.1": ["either version 2 1 of the license or at your option any later version"],
    "either-3": ["either version 3 of the license or at your option any later version"],
    "only-2": ["version 2 of the license", "version 2"],
    "only-2.1": ["version 2 1 of the license", "version 2 1"],
    "only-3": ["version 3 of the license", "version 3"],
    "reserved": ["all rights reserved"],
}

# What leads up to the name of a licence in a notice; a few words and "or" may name another one first.
LEAD = (
    r"(?<!\bnot )\b(?:(?:licensed|released|distributed|published|available|provided|covered|modify it|use it) (?:under|by)"
    r"|subject to|governed by) (?:the )?(?:terms (?:and conditions )?of )?(?:either )?(?:(?:\w+ ){1,8}(?:or|and) )?(?:the |an? )?"
)
FSF = r"(?: as published by the free software foundation)?(?: either)?"
LATER = r"(?: of the license)? (?:or (?:at your option )?(?:any )?(?:later|newer)|or above)\b"


def _gnu(name: str, short: str, version: str) -> str:
    """A GNU licence by its long or short name, with its version."""
    number = version + r"(?: 0)?(?! \d)"
    return rf"(?:(?:gnu )?{name} (?:public )?licen[cs]e(?: {short})?{FSF}|(?:gnu )?{short})(?: license)?(?: version)? ?v? ?{number}"


GNU = {
    "gpl2": _gnu("general", "gpl", "2"), "gpl3": _gnu("general", "gpl", "3"),
    "lgpl2.1": _gnu("lesser general", "lgpl", "2 1"), "lgpl3": _gnu("lesser general", "lgpl", "3"),
    "agpl3": _gnu("affero general", "agpl", "3"),
}
CC = r"(?:a )?(?:creative commons|cc) "
CC_4 = r"(?: international)?(?: public)?(?: license)?(?: version)? 4 0"
# Identifier -> pattern of the name that follows LEAD.
NOTICES = {
    "apache2-notice": r"apache(?: software)?(?: license)?(?: version)? ?v? ?2\b",
    "mit-notice": r"(?:mit|expat)\b",
    "bsd2-notice": r"(?:(?:bsd )?(?:2|two) clause(?: bsd)?|simplified bsd|freebsd)\b",
    "bsd3-notice": r"(?:(?:bsd )?(?:3|three) clause(?: bsd)?|(?:new|modified|revised) bsd)\b",
    "isc-notice": r"isc\b",
    "mpl2-notice": r"(?:mozilla public license|mpl)(?: version)? ?v? ?2\b",
    "epl1-notice": r"(?:eclipse public license|epl)(?: version)? ?v? ?1\b",
    "epl2-notice": r"(?:eclipse public license|epl)(?: version)? ?v? ?2\b",
    "unlicense-notice": r"unlicense\b",
    "cc0-notice": rf"(?:{CC})?(?:cc0|zero)\b",
    "cc-by-nc-4": rf"{CC}(?:by nc|attribution non ?commercial){CC_4}",
    "cc-by-4": rf"{CC}(?:by|attribution){CC_4}",
    "cc-by-sa-4": rf"{CC}(?:by sa|attribution share ?alike){CC_4}",
    **{f"{name}-notice": rf"{pattern}(?!{LATER})" for name, pattern in GNU.items()},
    **{f"{name}-later": pattern + LATER for name, pattern in GNU.items()},
    # The version follows as a sentence of its own.
    "gpl-terms": r"gnu general public license as published by the free software foundation$",
    "lgpl-terms": r"gnu lesser general public license as published by the free software foundation$",
    "agpl-terms": r"gnu affero general public license as published by the free software foundation$",
}
# Identifier -> pattern of a sentence with names in it.
NAMED = {
    "bsd-endorse": r"\b(?:neither the names? of .+ nor the names? of .+ may|the names? of .+ may not) be used to endorse or "
                   r"promote products derived from this software without (?:specific )?prior (?:written )?permission",
    "isc-grant": r"^permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is "
                 r"hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "cc0-waiver": r"^to the extent possible under law .+ waived all copyright and related or neighboring rights to ",
}

# (licence, sentence identifiers in order), SPDX names where there is one.
RULES = [
    ("Apache-2.0", ["apache2-notice"]),
    ("Apache-2.0", ["apache2-conditions", "apache2-copy"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-include"]),
    ("Apache-2.0", ["apache2-title"]),
    ("BSD-2-Clause", ["bsd2-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd3-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise"]),
    ("ISC", ["isc-notice"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("EPL-1.0", ["epl1-notice"]),
    ("EPL-1.0", ["epl1-title"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("EPL-2.0", ["epl2-title"]),
    ("Unlicense", ["unlicense-notice"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-title"]),
    *(
        (licence + suffix, ids)
        for licence, family, version in (
            ("GPL-2.0", "gpl", "2"), ("GPL-3.0", "gpl", "3"), ("LGPL-2.1", "lgpl", "2.1"), ("LGPL-3.0", "lgpl", "3"),
            ("AGPL-3.0", "agpl", "3"),
        )
        for suffix, ids in (
            ("", [f"{family}{version}-notice"]),
            ("", [f"{family}-title", f"dated-{version}"]),
            ("", [f"{family}-terms", f"only-{version}"]),
            ("-or-later", [f"{family}{version}-later"]),
            ("-or-later", [f"{family}-terms", f"either-{version}"]),
        )
    ),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("all-rights-reserved", ["reserved"]),
]

# "v. 2.0" and "Example Inc. nor" go on.
SENTENCE_END = r"(?<=[.!?:;])(?<!\b(?:[vV]|Inc|Ltd|Corp|Co)\.)\s+"


def known_sentences(spark: SparkSession) -> DataFrame:
    """``sentence, sentence_id``: the table above, a fixed few dozen rows."""
    pairs = [(sentence, name) for name, wordings in SENTENCES.items() for sentence in wordings]
    rows = ", ".join(f"('{sentence}', '{name}')" for sentence, name in pairs)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(sentence, sentence_id)")


def sentence_rows(df: DataFrame, key: str, text: Column) -> DataFrame:
    """``key, reading, position, sentence``, normalised. Each text is read twice: line by
    line (reading 0), and with single line breaks taken as spaces (reading 1), which joins
    sentences wrapped over several lines."""
    lines = F.split(text, SENTENCE_END + r"|\n")
    unwrapped = F.split(F.regexp_replace(text, r"(?<!\n)\n(?!\n)", " "), SENTENCE_END + r"|\n")
    readings = df.select(key, F.posexplode(F.array(lines, unwrapped)).alias("reading", "sentences"))
    sentences = readings.select(key, "reading", F.posexplode("sentences").alias("position", "sentence"))
    normal = F.trim(F.regexp_replace(F.lower("sentence"), r"[^\p{L}\p{N}]+", " "))
    return sentences.withColumn("sentence", normal)


def named_sentences(sentence: Column) -> Column:
    """Identifiers of the patterns that a normalised sentence matches."""
    notices = [F.when(sentence.rlike(LEAD + f"(?:{name})"), F.lit(key)) for key, name in NOTICES.items()]
    named = [F.when(sentence.rlike(pattern), F.lit(key)) for key, pattern in NAMED.items()]
    none = F.array().cast("array<string>")
    # Few sentences get past the first, cheap test.
    return F.when(sentence.rlike(LEAD), F.array_compact(F.array(*notices, *named))).when(
        sentence.rlike("^permission to use|to endorse or promote|^to the extent possible"), F.array_compact(F.array(*named))
    ).otherwise(none)


def licenses_found(docs: DataFrame) -> DataFrame:
    """One row per document (``doc_id, text``): ``licenses``, the sorted names of the rules
    that match, and ``sentence_ids``, the known sentences in order of appearance.

    A rule contained in a longer matching rule is not reported. Null, empty and unlicensed
    texts give empty lists. Repeated rows share one finding; a document without id has none.
    """
    known = known_sentences(docs.sparkSession)
    sentences = sentence_rows(docs, "doc_id", F.col("text")).join(F.broadcast(known), "sentence", "left")
    ids = F.when(F.col("sentence_id").isNotNull(), F.array("sentence_id")).otherwise(named_sentences(F.col("sentence")))
    hits = sentences.select("doc_id", "reading", "position", F.explode(ids).alias("sentence_id"))
    chain = hits.groupBy("doc_id", "reading").agg(
        F.transform(F.array_sort(F.collect_set(F.struct("position", "sentence_id"))), lambda h: h["sentence_id"]).alias(
            "ids"
        )
    )
    chain = chain.withColumn("chain", F.concat(F.lit(" "), F.concat_ws(" ", "ids"), F.lit(" ")))
    matches = []
    for name, ids in RULES:
        longer = [other for _, other in RULES if len(other) > len(ids) and other[: len(ids)] == ids]
        text = F.col("chain")
        for other in longer:
            text = F.replace(text, F.lit(f" {' '.join(other)} "), F.lit(" | "))
        matches.append(F.when(text.contains(f" {' '.join(ids)} "), F.lit(name)))
    found = chain.withColumn("names", F.array_compact(F.array(*matches))).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("licenses"),
        F.max_by("ids", F.struct(F.size("ids"), -F.col("reading"))).alias("sentence_ids"),
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", F.coalesce("licenses", none).alias("licenses"), F.coalesce("sentence_ids", none).alias("sentence_ids")
    )
