"""Licence recognition: known sentences become identifiers, and identifier sequences match licence rules.

A text is read as its words of lower-case letters and digits, so that line breaks,
comment signs and punctuation within a notice do not matter. Sentences that a
licence notice is made of are mapped to their identifiers wherever they stand; a
licence is found where the identifiers of its rule stand in the text in the
rule's order, other text in between allowed, before its first sentence starts
another notice. Sentences that a text denies do not count. Built-in column functions only, and
no shuffle: each text is handled where it is read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GPL = "GNU General Public License"
_GPL_FREE = f"free software: you can redistribute it and/or modify it under the terms of the {_GPL} as published by the" \
    " Free Software Foundation"

# GNU licences other than version 3 of the general one: name, version.
_GNU = {
    "GPL-2.0": (_GPL, "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_FREE = "free software: you can redistribute it and/or modify it under the terms of the"
_BY = "as published by the Free Software Foundation"

# Sentences of common licence notices, or the part of them that names no project or holder, by identifier.
SENTENCES = {
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0",
    "apache-2.0-under": "under the Apache License, Version 2.0",
    "apache-2.0-short": "under the Apache License 2.0",
    "apache-2.0-name": "under the Apache 2.0 License",
    "apache-2.0-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2.0-title": "Apache License Version 2.0, January 2004",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-under": "under the MIT License",
    "mit-terms": "under the terms of the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files (the \"Software\"), to deal in the Software without restriction, including"
    " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
    " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
    " following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions"
    " and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution",
    "bsd-endorse": "used to endorse or promote products derived from this software without specific prior written"
    " permission",
    "gpl-3-notice": f"licensed under the {_GPL}, version 3",
    "gpl-3-free": f"{_GPL_FREE}, version 3",
    "gpl-later": f"licensed under the {_GPL}, version 3 or later",
    "gpl-any-later": f"licensed under the {_GPL}, version 3 or any later version",
    "gpl-option-later": f"licensed under the {_GPL}, version 3 or (at your option) any later version",
    "gpl-free-later": f"{_GPL_FREE}, version 3 or later",
    "gpl-free-option-later": f"{_GPL_FREE}, version 3 of the License, or (at your option) any later version",
    "gpl-free-any-later": f"{_GPL_FREE}, version 3 or any later version",
    "gpl-free": f"{_GPL_FREE}, either version 3 of the License, or (at your option) any later version",
    "mpl-2.0-notice": "subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-4.0-notice": "Licensed under CC BY 4.0",
    "cc-by-4.0-name": "Creative Commons Attribution 4.0 International",
    "cc-by-sa-4.0-notice": "Licensed under CC BY-SA 4.0",
    "cc-by-sa-4.0-name": "Creative Commons Attribution-ShareAlike 4.0 International",
    "cc-by-nc-4.0-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-4.0-name": "Creative Commons Attribution-NonCommercial 4.0 International",
    "cc0-notice": "has waived all copyright and related or neighboring rights to",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
    " hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-name": "under the ISC License",
    "unlicense-notice": "This is free and unencumbered software released into the public domain",
    **{f"{name.lower()}-only-free": f"{_FREE} {title} version {v} {_BY}" for name, (title, v) in _GNU.items()},
    **{f"{name.lower()}-only-notice": f"licensed under the {title}, version {v}" for name, (title, v) in _GNU.items()},
    **{f"{name.lower()}-or-later-free": f"{_FREE} {title} {_BY}, either version {v} of the License, or (at your option) any later version"
       for name, (title, v) in _GNU.items()},
    **{f"{name.lower()}-or-later-notice": f"licensed under the {title}, version {v} or later" for name, (title, v) in _GNU.items()},
}

# A licence is found where its sentences stand in this order. The longest rule of a licence comes first.
RULES = [
    ("Apache-2.0", ["apache-2.0-notice", "apache-2.0-copy"]),
    *[("Apache-2.0", [f"apache-2.0-{part}"]) for part in ("notice", "under", "short", "name", "title")],
    ("MIT", ["mit-grant", "mit-condition"]),
    *[("MIT", [f"mit-{part}"]) for part in ("notice", "licensed", "under", "terms")],
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    *[("GPL-3.0-only", [f"gpl-3-{part}"]) for part in ("notice", "free")],
    *[("GPL-3.0-or-later", [f"gpl-{part}"])
      for part in ("free", "later", "any-later", "option-later", "free-later", "free-any-later", "free-option-later")],
    ("MPL-2.0", ["mpl-2.0-notice"]),
    *[(f"CC-{kind}-4.0", [f"cc-{kind.lower()}-4.0-{part}"]) for kind in ("BY", "BY-SA", "BY-NC") for part in ("notice", "name")],
    ("CC0-1.0", ["cc0-notice"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-name"]),
    ("Unlicense", ["unlicense-notice"]),
    *[(f"{name}-{which}", [f"{name.lower()}-{which}-{part}"])
      for name in _GNU for which in ("only", "or-later") for part in ("free", "notice")],
]
# Source files may name their licence on one line.
for _name in dict.fromkeys(name for name, _ in RULES):
    SENTENCES[f"spdx-{_name.lower()}"] = f"SPDX-License-Identifier: {_name}"
    RULES.append((_name, [f"spdx-{_name.lower()}"]))

# Words before a sentence that deny it.
_DENIED = r"(?<!\b(?:not|never|no longer) (?:(?:licensed|released|distributed|available|published) )?)"


def normalised(sentence: str) -> str:
    """Lower-case words of letters and digits, one space apart, as the SQL below makes them."""
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def find_licenses(
    docs: DataFrame,
    text: str,
    *keep: Column | str,
    sentences: dict[str, str] = SENTENCES,
    rules: list[tuple[str, list[str]]] = RULES,
) -> DataFrame:
    """The columns ``keep`` with ``sentence_ids`` and ``licenses`` of each whole text.

    ``sentence_ids`` lists the known sentences in text order, of overlapping ones
    the first and longest. ``licenses`` holds each licence once, in the rules'
    order, and is empty where none is found (as for a null text). A notice ends
    where the rule's first sentence stands again. Where it fits a rule and also a
    longer one that starts alike, only the longer one counts.
    ``sentences`` and ``rules`` are short lists that travel with the plan.
    """
    known = F.create_map(*[F.lit(x) for key, s in sentences.items() for x in (normalised(s), key)])
    chosen = docs.select(*keep, F.col(text).alias("__text"))
    names = chosen.columns[:-1]
    # Cheap test first: a text without any known sentence's longest word holds none of them.
    hints = sorted({max(normalised(s).split(), key=len) for s in sentences.values()})
    hint = F.col("__text").rlike("(?i)" + "|".join(hints))
    words = F.when(hint, F.regexp_replace(F.lower("__text"), "[^a-z0-9]+", " "))
    # The longest sentence first: one may begin another.
    wanted = "|".join(sorted({normalised(s) for s in sentences.values()}, key=len, reverse=True))
    pieces = chosen.select(*names, F.regexp_extract_all(words, F.lit(rf"{_DENIED}\b(?:{wanted})\b"), F.lit(0)).alias("pieces"))
    ids = F.transform("pieces", lambda s: F.try_element_at(known, s))
    listed = pieces.select(*names, F.coalesce(ids, F.array().cast("array<string>")).alias("sentence_ids"))
    matches = []
    for name, rule in rules:
        if len(rule) == 1:
            hit = F.array_contains("sentence_ids", rule[0])
        else:
            fuller = [more for _, more in rules if more[0] == rule[0] and set(more) > set(rule)]
            hit = F.exists(_notices(rule[0]), lambda notice: _fits(notice, rule, fuller))
        matches.append(F.when(hit, F.lit(name)))
    return listed.withColumn("licenses", F.array_distinct(F.array_compact(F.array(*matches))))


def _notices(first: str) -> Column:
    """What follows each ``first`` in the list of sentences up to the next one, with every identifier between blanks."""
    joined = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    parts = F.split(joined, f" {re.escape(first)} ", -1)
    return F.slice(parts, F.lit(2), F.size(parts))


def _fits(notice: Column, rule: list[str], fuller: list[list[str]]) -> Column:
    holds = lambda order: notice.rlike(".*".join(f" {re.escape(i)} " for i in order[1:]))
    hit = holds(rule)
    for more in fuller:
        hit = hit & ~holds(more)
    return hit
