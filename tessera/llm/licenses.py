"""Licences named or quoted in a text, recognised sentence by sentence.

Sentences are normalised to lower-case words and looked up among the known sentences of licences.
The identifiers found, in the order of the text, are then matched with rules: sequences of
identifiers that together make a licence. Longer rules come first and use up what they match, so
a whole licence text is not also reported for one of its sentences.

Everything happens within a row, in built-in column functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.readers import read_table

# Known sentences of public licences and licence notices, by identifier.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-name": "Released under the MIT License.",
    "mit-name-licensed": "Licensed under the MIT License.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-name": "Licensed under the Apache License, Version 2.0.",
    "bsd-allow": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl3-name": "This work is licensed under the GNU General Public License, version 3.",
    "cc-by-name": "Licensed under CC BY 4.0.",
    "cc-by-sa-name": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-name": "Licensed under CC BY-NC 4.0.",
}
# Licences and the sentences that make them, in the order in which they are tried.
RULES = (
    ("BSD-3-Clause", ("bsd-allow", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-allow", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-keep")),
    ("Apache-2.0", ("apache-header", "apache-comply")),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-name-licensed",)),
    ("Apache-2.0", ("apache-name",)),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("GPL-2.0-or-later", ("gpl2-later",)),
    ("GPL-3.0-only", ("gpl3-name",)),
    ("CC-BY-4.0", ("cc-by-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-name",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-name",)),
)
SENTENCE_END = r"(?<=[.!?:;])\s+|\n\s*\n"


def plain_words(sentence: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


# A semicolon ends a sentence too, so a known sentence may be several pieces of text.
KNOWN = {plain_words(piece): f"{name}{k or ''}" for name, text in SENTENCES.items() for k, piece in enumerate(re.split(SENTENCE_END, text))}
PIECES = {name: len(re.split(SENTENCE_END, text)) for name, text in SENTENCES.items()}
# A known sentence that fills whole lines, the longest that fits.
WHOLE_LINES = r"(?<![^\n])(" + "|".join(k.replace(" ", r"[ \n]") for k in sorted(KNOWN, key=len, reverse=True)) + r")(?![^\n])"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A sentence may run over several lines, and may start and end on any line: text before or after
    it without a full stop between, such as a heading, does not hide it.
    """
    known = F.create_map(*(F.lit(x) for pair in KNOWN.items() for x in pair))
    lines = lambda s: F.array_join(
        F.filter(F.transform(F.split(F.lower(s), "\n"), lambda x: F.trim(F.regexp_replace(x, "[^a-z0-9]+", " "))), lambda x: x != ""), "\n"
    )
    sentences = F.transform(F.split(F.coalesce(text.cast("string"), F.lit("")), SENTENCE_END), lines)
    found = F.flatten(F.transform(sentences, lambda s: F.regexp_extract_all(s, F.lit(WHOLE_LINES), F.lit(1))))
    return F.transform(found, lambda s: F.try_element_at(known, F.translate(s, "\n", " ")))


def licenses_of(ids: Column) -> Column:
    """Sorted names of the licences that a sequence of sentence identifiers makes."""
    rest, names = F.concat(F.lit(","), F.array_join(ids, ",,"), F.lit(",")), []
    for name, rule in RULES:
        pieces = [f"{s}{k or ''}" for s in rule for k in range(PIECES[s])]
        wanted = ",".join(("", *(",".join((p, "")) for p in pieces)))
        names.append(F.when(F.instr(rest, wanted) > 0, F.lit(name)))
        rest = F.replace(rest, F.lit(wanted), F.lit("|"))
    return F.array_sort(F.array_distinct(F.filter(F.array(*names), lambda x: x.isNotNull())))


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``sentences``, the known licence sentences of each whole text, and ``licenses``.

    Both are empty arrays for null and empty texts. Every row is kept; columns of these names are
    replaced.
    """
    found = docs.withColumn("sentences", sentence_ids(F.col(text_column)))
    # The identifiers are few; keeping them in a column of their own computes them once.
    return found.withColumn("licenses", F.when(F.size("sentences") > 0, licenses_of(F.col("sentences"))).otherwise(F.array().cast("array<string>")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses", "sentences")
