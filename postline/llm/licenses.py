"""Recognise licence statements in texts, sentence by sentence.

Each sentence is normalised and looked up among known licence sentences.  A
text thereby becomes a short sequence of sentence identifiers, and ordered
rules turn sequences into licences: the first rule that fits takes its sentences,
so that a full licence text is not also counted as the shorter notices in it.
Everything is one projection of built-in functions; no row leaves its partition.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentence identifiers and the sentences they stand for; ``*`` stands for one to twenty words, such as a holder's name.
SENTENCES: dict[str, tuple[str, ...]] = {
    "mit-name": ("Released under the MIT License", "Licensed under the MIT License", "MIT License", "The MIT License"),
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "notice-kept": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software",
    ),
    "as-is": (
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement",
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    "bsd-advert": (
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement: *",
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement:",
    ),
    "bsd-endorse": (
        "Neither the name of * nor the names of * may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        "Neither the name of * nor the name of * may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
        "The name of * may not be used to endorse or promote products derived from this software without specific prior "
        "written permission",
        "The names of * may not be used to endorse or promote products derived from this software without specific prior "
        "written permission",
    ),
    "apache-name": (
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache License, Version 2.0",
    ),
    "apache-header": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License",
    ),
    "apache-or-mit": (
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option",
        "Licensed under the Apache License, Version 2.0 * or the MIT license *, at your option",
    ),
    "gpl3-name": (
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 3",
        "Released under the GNU General Public License, version 3",
    ),
    "gpl2-name": (
        "This work is licensed under the GNU General Public License, version 2",
        "Licensed under the GNU General Public License, version 2",
        "Released under the GNU General Public License, version 2",
    ),
    "gpl2-only": (
        "This * is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation",
        "This * is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; version 2 of the License",
    ),
    "gpl2-later": (
        "This * is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version",
    ),
    "gpl3-later": (
        "This * is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version",
    ),
    "lgpl2-later": (
        "This * is free software; you can redistribute it and/or modify it under the terms of the GNU Library General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version",
    ),
    "lgpl21-later": (
        "This * is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version",
    ),
    "lgpl3-later": (
        "This * is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version",
    ),
    "agpl3-later": (
        "This * is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version",
    ),
    "mpl2-header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
    ),
    "epl1-header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which *",
    ),
    "epl2-header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which *",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v2.0 which *",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v. 2.0 which *",
    ),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
    "cc0": (
        "CC0 1.0 Universal",
        "Licensed under CC0 1.0",
        "This work is licensed under CC0 1.0",
        "To the extent possible under law, * waived all copyright and related or neighboring rights to *",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0",
        "This work is licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "This work is licensed under the Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "reserved": ("All rights reserved",),
}

#: Licence and the consecutive sentences that state it in full or as the header of a file.
NOTICES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MIT", ("mit-name", "mit-grant", "notice-kept", "as-is")),
    ("MIT", ("mit-grant", "notice-kept", "as-is")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-advert", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("ISC", ("isc-grant",)),
    ("AGPL-3.0-or-later", ("agpl3-later",)),
    ("LGPL-3.0-or-later", ("lgpl3-later",)),
    ("LGPL-2.1-or-later", ("lgpl21-later",)),
    ("LGPL-2.0-or-later", ("lgpl2-later",)),
    ("GPL-3.0-or-later", ("gpl3-later",)),
    ("GPL-2.0-or-later", ("gpl2-later",)),
    ("GPL-2.0-only", ("gpl2-only",)),
    ("Apache-2.0", ("apache-header",)),
    ("MPL-2.0", ("mpl2-header",)),
    ("EPL-2.0", ("epl2-header",)),
    ("EPL-1.0", ("epl1-header",)),
)

#: Licence and the single sentence that names it.
NAMES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0 OR MIT", ("apache-or-mit",)),
    ("GPL-3.0-only", ("gpl3-name",)),
    ("GPL-2.0-only", ("gpl2-name",)),
    ("Apache-2.0", ("apache-name",)),
    ("MIT", ("mit-name",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("proprietary", ("reserved",)),
)

#: Licences that an ``SPDX-License-Identifier`` line may name besides those above.
MORE_TAGS = ("GPL-3.0", "GPL-2.0", "LGPL-2.1-only", "LGPL-3.0-only", "AGPL-3.0-only", "0BSD", "BSL-1.0", "Zlib", "MIT OR Apache-2.0")

_TAGS = {f"spdx-{name}".replace(" ", "-"): name for name in dict.fromkeys([n for n, _ in NOTICES + NAMES[:-1]] + list(MORE_TAGS))}
SENTENCES |= {tag: (f"SPDX-License-Identifier: {name}",) for tag, name in _TAGS.items()}

#: All rules; earlier ones go first.  The line "All rights reserved" above a notice belongs to it.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    *((name, lead + sequence) for name, sequence in NOTICES for lead in (("reserved",), ())),
    *((name, (tag,)) for tag, name in _TAGS.items()),
    *NAMES,
)


# Signs within a sentence: all but line ends and what ends a sentence.
_SIGNS = r"(?:[^a-z0-9\r\n.!?]|[.!?](?!\s))*+"
# Words that open a comment line; other comment marks are signs.
_REMARK = r"(?:(?:dnl|rem)(?![a-z0-9])" + _SIGNS + ")?+"
# Between two words of a sentence: signs and at most one line end, as an empty line ends a paragraph.
_GAP = r"(?![a-z0-9])" + _SIGNS + r"(?:(?:\r\n?|\n)" + _SIGNS + _REMARK + ")?+"
# The same where a full stop may belong to a name or an abbreviation ("Example Inc. nor", "v. 2.0").
_LOOSE_GAP = _GAP.replace(_SIGNS, r"[^a-z0-9\r\n]*+")
_ANY_WORDS = rf"[a-z0-9]++(?:{_LOOSE_GAP}[a-z0-9]++){{0,19}}?"
# The number of a condition in brackets; one with a full stop looks like a sentence of its own.
_NUMBER = r"(?:[a-z0-9]\)\s)?+" + _SIGNS


def _pattern(sentence: str) -> str:
    """A pattern for a normalised sentence as it may stand in a text."""
    out, before = "", ""
    for word in sentence.split(" "):
        gap = _LOOSE_GAP if "*" in (before, word) or before == "v" else _GAP
        out += (gap if before else "") + (_ANY_WORDS if word == "*" else word)
        before = word
    return out


def _any_of(sentences: Sequence[str]) -> str:
    """A pattern whose first group is a whole sentence equal to one of these, which are normalised."""
    longest_first = sorted(sentences, key=lambda text: (-len(text), text))
    either = "|".join(_pattern(text) for text in longest_first)
    return rf"(?i)(?:^|[\r\n]|[.!?]\s){_SIGNS}{_REMARK}{_NUMBER}({either})(?={_SIGNS}(?![a-z0-9]))"


def normalised(sentence: Column) -> Column:
    """Lower-case ASCII letters and digits, single blanks between them."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]++", " "))


def scan_licenses(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: Mapping[str, Sequence[str]] = SENTENCES,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
) -> DataFrame:
    """Per document ``licenses``, ``sentence_ids`` and ``unmatched_ids``.

    A sentence begins and ends at a line end or at ``.``, ``!`` or ``?`` before white space.  It
    may be wrapped over the lines of a paragraph, also in a comment.
    ``sentence_ids`` lists the known sentences in order, ``licenses`` the distinct
    licences by rule order, ``unmatched_ids`` the known sentences that no rule took.
    Null, empty and licence-free texts have three empty lists.  Rows keep their
    number; other columns are not read.
    """
    by_text = {" ".join(re.findall(r"[a-z0-9]+|\*", text.lower())): name for name, texts in sentences.items() for text in texts}
    lookup = F.create_map(*[F.lit(x) for pair in by_text.items() if "*" not in pair[0] for x in pair])
    open_ones = [(text.replace("*", ".+"), name) for text, name in by_text.items() if "*" in text]

    def name_of(sentence: Column) -> Column:
        return F.coalesce(
            F.element_at(lookup, sentence), *[F.when(sentence.rlike(f"^{text}$"), F.lit(name)) for text, name in open_ones]
        )

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = F.regexp_extract_all(text, F.lit(_any_of(list(by_text))), F.lit(1))
    parts = F.transform(parts, lambda s: F.regexp_replace(s, r"(?i)([\r\n][^a-z0-9]*+)(?:dnl|rem)(?![a-z0-9])", "$1"))
    found = F.filter(F.transform(F.transform(parts, normalised), name_of), lambda name: name.isNotNull())

    # A sequence reads " a  b  c "; what a rule takes is cut out and leaves a bar, so that no later rule spans the gap.
    ordered = F.array(*[
        F.struct(F.lit(licence).alias("licence"), F.lit(f" {'  '.join(sequence)} ").alias("sequence")) for licence, sequence in rules
    ])
    start = F.struct(
        F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" ")).alias("left"),
        F.array().cast("array<string>").alias("licenses"),
    )

    def apply(state: Column, rule: Column) -> Column:
        fits = F.contains(state["left"], rule["sequence"])
        return F.struct(
            F.replace(state["left"], rule["sequence"], F.lit("|")).alias("left"),
            F.when(fits, F.array_append(state["licenses"], rule["licence"])).otherwise(state["licenses"]).alias("licenses"),
        )

    rows = docs.select(F.col(id_col), found.alias("sentence_ids"))
    judged = F.when(F.size("sentence_ids") > 0, F.aggregate(ordered, start, apply)).otherwise(start)
    rows = rows.withColumn("judged", judged)
    return rows.select(
        id_col,
        F.array_distinct("judged.licenses").alias("licenses"),
        "sentence_ids",
        F.filter(F.split("judged.left", r"[ |]+"), lambda name: name != "").alias("unmatched_ids"),
    )
