"""Licence notices in documents, found by comparing passages with licence templates.

A document's passages are its whole text, its paragraphs, lines and sentences, and the words from
"licensed under" and the like on, as many as a notice may have.
Passage and template are compared by the Dice coefficient of their sets of word
bigrams: twice the shared bigrams over the sum of both set sizes.  A coefficient of
at least t needs set sizes within a factor of t / (2 - t) of each other, so most
templates are ruled out by size alone.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Licence names as notices write them, after "licensed under" and the like.
NAMES = {
    "MIT": ["the mit license"],
    "Apache-2.0": ["the apache license version 2.0", "apache 2.0"],
    "BSD-2-Clause": ["the bsd 2 clause license", "the simplified bsd license"],
    "BSD-3-Clause": ["the bsd 3 clause license", "the new bsd license"],
    "ISC": ["the isc license"],
    "MPL-2.0": ["the mozilla public license version 2.0"],
    "GPL-2.0": ["the gnu general public license version 2"],
    "GPL-3.0": ["the gnu general public license version 3"],
    "LGPL-2.1": ["the gnu lesser general public license version 2.1"],
    "LGPL-3.0": ["the gnu lesser general public license version 3"],
    "AGPL-3.0": ["the gnu affero general public license version 3"],
    "CC0-1.0": ["cc0 1.0", "the creative commons zero license"],
    "CC-BY-4.0": ["cc by 4.0", "a creative commons attribution 4.0 international license"],
    "CC-BY-SA-4.0": ["cc by-sa 4.0", "a creative commons attribution sharealike 4.0 international license"],
    "CC-BY-NC-4.0": ["cc by-nc 4.0", "a creative commons attribution noncommercial 4.0 international license"],
    "CC-BY-ND-4.0": ["cc by-nd 4.0", "a creative commons attribution noderivatives 4.0 international license"],
}
OPENINGS = ["licensed under", "released under", "distributed under", "this work is licensed under",
            "this software is licensed under"]
# Paragraphs of full licence texts.
PARAGRAPHS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction,"
        " including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
        " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,"
        " subject to the following conditions:"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all"
        " copies."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:"],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation, either version 3 of the License,"
        " or (at your option) any later version."],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
        " Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the"
        " License, or (at your option) any later version."],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " Affero General Public License as published by the Free Software Foundation, either version 3 of the"
        " License, or (at your option) any later version."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
}
PARTS = [r"\n\s*\n", r"\n", r"(?<=[.!?;:])\s+"]


def template_bigrams() -> list[tuple[str, list[str]]]:
    """(licence, sorted distinct word bigrams) of every template."""
    texts = [(name, f"{opening} {form}") for name, forms in NAMES.items() for form in forms for opening in OPENINGS]
    texts += [(name, text) for name, paragraphs in PARAGRAPHS.items() for text in paragraphs]
    out = []
    for name, text in texts:
        words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
        out.append((name, sorted({f"{a} {b}" for a, b in zip(words, words[1:])})))
    return out


def telling_bigrams(templates: list[tuple[str, list[str]]], threshold: float) -> list[str]:
    """Bigrams of which every passage near a template has at least one.

    A passage that reaches the threshold shares at least threshold / (2 - threshold)
    of the template's bigrams, so it cannot avoid all of a choice that is larger than
    the rest.  The longest bigrams are chosen, as they are rare in other texts.
    """
    chosen: set[str] = set()
    for _, bigrams in templates:
        shared = math.ceil(len(bigrams) * threshold / (2 - threshold) - 1e-9)
        chosen.update(sorted(bigrams, key=lambda b: (-len(b), b))[:len(bigrams) - shared + 1])
    return sorted(chosen)


def _pattern(bigrams: list[str]) -> str:
    """A pattern that finds any of the bigrams, whatever stands between their words."""
    seconds = defaultdict(list)
    for first, second in map(str.split, bigrams):
        seconds[first].append(second)
    options = [first + r"[^\p{L}\p{N}]+(?:" + "|".join(found) + ")" for first, found in sorted(seconds.items())]
    return r"(?i)\b(?:" + "|".join(options) + r")\b"


def _notice_patterns() -> list[str]:
    """Patterns whose first group is a notice's opening with the words after it, one for each length of notice."""
    verbs = [o for o in OPENINGS if o.count(" ") == 1]
    lengths = {len(re.findall(r"[a-z0-9]+", f"{verbs[0]} {form}")) for forms in NAMES.values() for form in forms}
    gap = r"[^\p{L}\p{N}]+"
    starts = "|".join(o.replace(" ", gap) for o in verbs)
    # The look-ahead lets notices overlap.
    return [rf"(?i)\b(?=((?:{starts})(?:{gap}[\p{{L}}\p{{N}}]+){{{n - 2}}}))" for n in sorted(lengths)]


def _bigrams(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = 0.8) -> DataFrame:
    """List the licences that documents state, with the passage that states each best.

    Returns one row per document and licence: the id, ``license``, ``dice`` (0 to 1) and
    ``passage``; of equally good passages, the first in text order of the alphabet.
    Case, punctuation and line breaks do not count.  Documents without a notice, with
    null or empty text among them, have no row.  Repeated rows count once.
    """
    templates = template_bigrams()
    ratio = threshold / (2 - threshold)
    largest = max(len(b) for _, b in templates)
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, bigrams)).alias("bigrams"))
                      for name, bigrams in templates])
    hint = _pattern(telling_bigrams(templates, threshold))
    text = F.col("text")
    passages = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(text.rlike(hint))
                .select("id", F.explode(F.array_distinct(F.concat(
                    F.array(text), *[F.split(text, part) for part in PARTS],
                    *[F.regexp_extract_all(text, F.lit(notice), F.lit(1)) for notice in _notice_patterns()]))).alias("passage"))
                .where(F.col("passage").rlike(hint)))
    # Each explode of at most one value keeps the planner from repeating its expression in later ones.
    words = F.split(F.trim(F.regexp_replace(F.lower("passage"), r"[^\p{L}\p{N}]+", " ")), " ")
    sized = passages.select("id", "passage", F.explode(F.filter(
        F.array(words), lambda w: F.size(w) >= 2)).alias("words"))
    sets = sized.select("id", "passage", F.explode(F.filter(
        F.array(_bigrams(F.col("words"))), lambda b: F.size(b) <= largest / ratio)).alias("own"))
    size = F.size("own")
    near = F.filter(known, lambda t: (F.size(t.bigrams) >= size * ratio) & (size >= F.size(t.bigrams) * ratio))
    scored = F.transform(near, lambda t: F.struct(
        (2 * F.size(F.array_intersect("own", t.bigrams)) / (size + F.size(t.bigrams))).alias("dice"),
        t.license.alias("license")))
    # Each passage speaks for its nearest template only.
    best = sets.select("id", "passage", F.explode(F.filter(
        F.array(F.array_max(scored)), lambda b: b.dice >= threshold)).alias("best"))
    return (best.groupBy("id", F.col("best.license").alias("license"))
            .agg(F.max("best.dice").alias("dice"),
                 F.min_by("passage", F.struct(-F.col("best.dice"), "passage")).alias("passage"))
            .withColumnRenamed("id", id_col))
