"""License scan: sentences first, licenses second.

A license text is a sequence of known sentences.  Each sentence of a
document is normalised and looked up; the identifiers found, in text order,
are then matched against license rules.  Rules are tried in order, and what
one has matched is not open to the next, so a longer license wins over a
shorter one that it contains.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licenses and of the notices that name them.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                 "or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "apache-named": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use this file except in compliance with the License.",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "gpl-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                "later version.",
    "gpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation; either version 3 of the License, or (at your option) "
                   "any later version.",
    "gpl-2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation; either version 2 of the License, or (at your option) "
                   "any later version.",
    "gpl-2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version "
                  "2 as published by the Free Software Foundation.",
    "gpl-2-named": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation; version 2 of the License.",
    "lgpl-2-later": "you can redistribute it and/or modify it under the terms of the GNU Library General Public "
                    "License as published by the Free Software Foundation; either version 2 of the License, or (at "
                    "your option) any later version.",
    "lgpl-21-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                     "License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
                     "your option) any later version.",
    "lgpl-3-free": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                   "as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                   "any later version.",
    "lgpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                    "as published by the Free Software Foundation; either version 3 of the License, or (at your "
                    "option) any later version.",
    "agpl-3-free": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                   "as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                   "any later version.",
    "agpl-3-only": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                   "as published by the Free Software Foundation, version 3.",
    "gpl-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-short": "This work is licensed under the GNU General Public License, version 2.",
    "lgpl-short": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-short": "This work is licensed under the GNU Affero General Public License, version 3.",
    "mpl-named": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl-2-named": "This program and the accompanying materials are made available under the terms of the Eclipse "
                   "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl-2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse "
                   "Public License v. 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
    "epl-1-named": "This program and the accompanying materials are made available under the terms of the Eclipse "
                   "Public License v1.0 which accompanies this distribution, and is available at "
                   "http://www.eclipse.org/legal/epl-v10.html",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-named": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                 "neighboring rights to this software to the public domain worldwide.",
    "boost-named": "Distributed under the Boost Software License, Version 1.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "apache-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "gpl-3-text": "GNU General Public License Version 3, 29 June 2007",
    "gpl-2-text": "GNU General Public License Version 2, June 1991",
    "lgpl-3-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl-21-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "agpl-3-text": "GNU Affero General Public License Version 3, 19 November 2007",
    "mit-short": "Released under the MIT License.",
    "mit-use": "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file.",
}

# License, and the sentences that name it, in the order in which they must appear.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-named", "apache-use")),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("MPL-2.0", ("mpl-named",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-2.0-only", ("gpl-2-only",)),
    ("GPL-2.0-only", ("gpl-2-named",)),
    ("LGPL-2.0-or-later", ("lgpl-2-later",)),
    ("LGPL-2.1-or-later", ("lgpl-21-later",)),
    ("LGPL-3.0-or-later", ("lgpl-3-free",)),
    ("LGPL-3.0-or-later", ("lgpl-3-later",)),
    ("AGPL-3.0-or-later", ("agpl-3-free",)),
    ("AGPL-3.0-only", ("agpl-3-only",)),
    ("EPL-2.0", ("epl-2-named",)),
    ("EPL-2.0", ("epl-2-terms",)),
    ("EPL-1.0", ("epl-1-named",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-named",)),
    ("BSL-1.0", ("boost-named",)),
    ("Zlib", ("zlib-grant",)),
    ("GPL-3.0-only", ("gpl-short",)),
    ("GPL-2.0-only", ("gpl-2-short",)),
    ("LGPL-3.0-only", ("lgpl-short",)),
    ("AGPL-3.0-only", ("agpl-short",)),
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-text",)),
    ("GPL-3.0-only", ("gpl-3-text",)),
    ("GPL-2.0-only", ("gpl-2-text",)),
    ("LGPL-3.0-only", ("lgpl-3-text",)),
    ("LGPL-2.1-only", ("lgpl-21-text",)),
    ("AGPL-3.0-only", ("agpl-3-text",)),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-use",)),
)

# Creative Commons licenses: the short name and the words of the deed.
_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _code, _words in _COMMONS.items():
    _key = f"cc-{_code.lower()}"
    SENTENCES |= {
        f"{_key}-short": f"Licensed under CC {_code} 4.0.",
        f"{_key}-a": f"This work is licensed under a Creative Commons {_words} 4.0 International License.",
        f"{_key}-the": f"This work is licensed under the Creative Commons {_words} 4.0 International License.",
    }
    RULES += tuple((f"CC-{_code}-4.0", (f"{_key}-{x}",)) for x in ("short", "a", "the"))

# The tag that names a license by its identifier.
for _name in dict.fromkeys(name for name, _ in RULES):
    SENTENCES[f"tag-{_name}"] = f"SPDX-License-Identifier: {_name}"
    RULES += ((_name, (f"tag-{_name}",)),)

# Every known sentence holds one of these words; texts without them are not split.
CUES = r"(?i)licen[sc]e|permission|redistribution|public\W+domain"
# Sentences end at a stop or at a line without letters and digits, such as an empty comment line.
_SENTENCE_END = r"(?<=[.!?:;])\s+|\n[\W_]*\n"


# Places where normalised sentences differ from copy to copy, and the wording they are looked up by.
VARIED = (
    (r"^\d+ ", ""),
    (r"^(neither the name of the copyright holder nor the names of) (?:any|the) ", "$1 its "),
    (r"^(permission to use copy modify and) distribute", "$1 or distribute"),
)


# The holder named in the BSD licenses; it may end in a stop, so it is replaced before the text is split.
HOLDER = r"(?is)\bneither[\W_]+the[\W_]+names?[\W_]+of\b.{1,300}?\bnor[\W_]+the[\W_]+names?[\W_]+of\b"


def normalise(sentence: str) -> str:
    """Lower-case letters and digits, words parted by one space, in the wording of VARIED; a list mark in front goes."""
    words = re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()
    for pattern, usual in VARIED:
        words = re.sub(pattern, usual.replace("$", "\\"), words)
    return words


def _normalised(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    for pattern, usual in VARIED:
        words = F.regexp_replace(words, pattern, usual)
    return words


def _pieces() -> tuple[dict[str, str], dict[str, str]]:
    """Identifier of every normalised piece, and the run of pieces that makes up each longer sentence.

    Known sentences are split like texts, since some hold a stop themselves.
    """
    split = {name: [normalise(x) for x in re.split(_SENTENCE_END, s)] for name, s in SENTENCES.items()}
    known = {parts[0]: name for name, parts in split.items() if len(parts) == 1}
    longer = sorted((x for x in split.items() if len(x[1]) > 1), key=lambda x: -len(x[1]))
    runs = {name: "".join(f"<{known.setdefault(part, f'{name}/{i}')}>" for i, part in enumerate(parts))
            for name, parts in longer}
    return known, runs


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in text order; null and empty texts have none.

    A sentence may run over several lines.  Where a whole sentence is not
    known, its single lines are tried: a notice can follow a line that ends
    without a full stop.
    """
    pieces, runs = _pieces()
    known = F.create_map(*[F.lit(x) for piece, name in pieces.items() for x in (piece, f"<{name}>")])
    look = lambda s: F.try_element_at(known, _normalised(s))

    def ids(sentence: Column) -> Column:
        whole = look(sentence)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(F.split(sentence, "\n"), look))

    named = F.regexp_replace(text, HOLDER, "Neither the name of the copyright holder nor the names of")
    # Unknown pieces leave a blank, so only pieces that follow each other make up a sentence.
    found = F.array_join(F.flatten(F.transform(F.split(named, _SENTENCE_END), ids)), "", " ")
    for name, run in runs.items():
        found = F.replace(found, F.lit(run), F.lit(f"<{name}>"))
    return F.when(text.rlike(CUES), F.regexp_extract_all(found, F.lit("<([^/<>]+)>"), F.lit(1))) \
        .otherwise(F.array().cast("array<string>"))


def match_rules(ids: Column) -> Column:
    """Licenses of a sequence of sentence identifiers, each once, in the order of the rules.

    Known sentences of other licenses may stand between those of a rule.
    """
    left = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    for name, needed in RULES:
        # The nearest next sentence is always right to take, so no other is tried.
        first, *others = [re.escape(f"<{x}>") for x in needed]
        groups = "".join(f"${i}" for i in range(1, len(needed)))
        left = F.regexp_replace(left, first + "".join(f"(?>(.*?){x})" for x in others), f"<={name}>{groups}")
    names = F.array(*[F.lit(name) for name in dict.fromkeys(name for name, _ in RULES)])
    found = F.regexp_extract_all(left, F.lit("<=([^<>]+)>"), F.lit(1))
    return F.when(F.size(ids) > 0, F.array_intersect(names, found)) \
        .otherwise(F.array().cast("array<string>"))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``sentence_ids`` and ``licenses``.

    Repeated rows stay, null and empty texts have two empty lists, and other
    columns are ignored.  No rows move between tasks.
    """
    found = docs.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentence_ids"))
    return found.select("doc_id", "sentence_ids", match_rules(F.col("sentence_ids")).alias("licenses"))
