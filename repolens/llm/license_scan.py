"""Recognition of licences from the sequence of their sentences.

Texts are cut into sentences, a sentence is normalised (case, punctuation and white space don't
matter) and looked up among known licence sentences, and the resulting sequence of identifiers is
matched against ordered rules.  A rule names the sentences that make up a licence text or notice,
in order and without other sentences in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.frames import whole_text

# Known licence sentences by identifier, as printed in the licences and their usual notices.  A colon
# ends a sentence, so what stands before and after it are two.
SENTENCES = {
    "spdx": ["SPDX-License-Identifier"],
    "mit-id": ["MIT"],
    "apache-id": ["Apache-2.0"],
    "gpl3-id": ["GPL-3.0-only"],
    "mit-notice": ["Released under the MIT License", "Licensed under the MIT License",
                   "This project is licensed under the MIT License",
                   "This software is released under the MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                  "software and associated documentation files (the \"Software\"), to deal in the Software "
                  "without restriction, including without limitation the rights to use, copy, modify, merge, "
                  "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
                  "to whom the Software is furnished to do so, subject to the following conditions"],
    "mit-keep": ["The above copyright notice and this permission notice shall be included in all copies or "
                 "substantial portions of the Software"],
    "apache-notice": ["Licensed under the Apache License, Version 2.0",
                      "Released under the Apache License, Version 2.0"],
    "apache-grant": ["Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "apache-comply": ["you may not use this file except in compliance with the License"],
    "gpl3-notice": ["This work is licensed under the GNU General Public License, version 3",
                    "Licensed under the GNU General Public License, version 3"],
    "gpl-free": ["This program is free software"],
    "gpl3-later": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your "
                   "option) any later version"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are "
                  "permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of "
                   "conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of "
                   "conditions and the following disclaimer in the documentation and/or other materials "
                   "provided with the distribution"],
    "bsd-name": ["Neither the name of the copyright holder nor the names of its contributors may be used to "
                 "endorse or promote products derived from this software without specific prior written "
                 "permission"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                  "without fee is hereby granted, provided that the above copyright notice and this "
                  "permission notice appear in all copies"],
    "cc-by-notice": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
                     "This work is licensed under a Creative Commons Attribution 4.0 International License",
                   "Licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-notice": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0"],
    "cc-by-sa-notice": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0"],
}

FSF = "as published by the Free Software Foundation"
LATER = "of the License, or (at your option) any later version"
MODIFY = "you can redistribute it and/or modify it under the terms of the GNU"
SENTENCES |= {
    "library-free": ["This library is free software"],
    "gpl-terms": [f"{MODIFY} General Public License {FSF}"],
    "lgpl-terms": [f"{MODIFY} Lesser General Public License {FSF}"],
    "2-later": [f"either version 2 {LATER}"],
    "2.1-later": [f"either version 2.1 {LATER}"],
    "3-later": [f"either version 3 {LATER}"],
    "gpl2-terms": [f"{MODIFY} General Public License version 2 {FSF}"],
    "lgpl3-later": [f"{MODIFY} Lesser General Public License {FSF}, either version 3 {LATER}"],
    "agpl3-later": [f"{MODIFY} Affero General Public License {FSF}, either version 3 {LATER}"],
    "gpl-title": ["GNU General Public License"],
    "lgpl-title": ["GNU Lesser General Public License"],
    "agpl-title": ["GNU Affero General Public License"],
    "2-date": ["Version 2, June 1991"],
    "2.1-date": ["Version 2.1, February 1999"],
    "3-date": ["Version 3, 29 June 2007"],
    "agpl3-date": ["Version 3, 19 November 2007"],
    "mpl-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v"],
    "mpl-version": ["2.0"],
    "mpl-title": ["Mozilla Public License Version 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc0-title": ["CC0 1.0 Universal"],
}
# Licences that tags name by their SPDX identifier, besides those above.
TAGS = {"GPL-2.0-only": ["GPL-2.0-only", "GPL-2.0"], "GPL-3.0-only": ["GPL-3.0"]} | {name: [name] for name in [
    "GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
    "AGPL-3.0-only", "AGPL-3.0-or-later", "MPL-2.0", "Unlicense", "CC0-1.0", "BSD-2-Clause", "BSD-3-Clause", "ISC"]}
SENTENCES |= {f"{name}-tag": texts for name, texts in TAGS.items()}

# Licence rules: the sentences in their order.  Of rules that begin at one sentence, the first
# that matches counts, so longer rules come first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("Apache-2.0", ["apache-grant", "apache-comply"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-later"]),
    ("ISC", ["isc-grant"]),
    ("MIT", ["spdx", "mit-id"]),
    ("Apache-2.0", ["spdx", "apache-id"]),
    ("GPL-3.0-only", ["spdx", "gpl3-id"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-terms", "2-later"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-terms", "3-later"]),
    ("GPL-2.0-only", ["gpl-free", "gpl2-terms"]),
    ("LGPL-2.1-or-later", ["library-free", "lgpl-terms", "2.1-later"]),
    ("LGPL-3.0-or-later", ["gpl-free", "lgpl3-later"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-later"]),
    ("GPL-2.0-only", ["gpl-title", "2-date"]),
    ("GPL-3.0-only", ["gpl-title", "3-date"]),
    ("LGPL-2.1-only", ["lgpl-title", "2.1-date"]),
    ("LGPL-3.0-only", ["lgpl-title", "3-date"]),
    ("AGPL-3.0-only", ["agpl-title", "agpl3-date"]),
    ("MPL-2.0", ["mpl-terms", "mpl-version"]),
    ("MPL-2.0", ["mpl-title"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0-title"]),
    *((name, ["spdx", f"{name}-tag"]) for name in TAGS),
]

# The point of a company's short form ends no sentence.
SENTENCE_END = r"(?<!\b(?i:inc|ltd|corp|co))[.:;!?]+(?=\s|$)"
# Licences that a notice or an SPDX tag names side by side get a notice or tag each.  Each pass splits one off.
SIDE_BY_SIDE = [
    (r"(SPDX-License-Identifier: *)\(?([\w.+-]+)(?: +WITH +[\w.-]+)?\)? +(?:OR|AND) +\(?", "$1$2\n$1"),
    (r"(?i)\b((?:licensed|released|distributed) under )(?:either of )?(?:the terms of )?(?:the )?"
     r"([^\n:;]{3,60}?),? (?:or|and) (?:the )?(?!later|any|newer|\()(?=[^\n:;]{0,40}licen[cs]e)", "$1the $2.\n$1the ")]
MOST_LICENCES = 4
# What varies in normalised sentences, and how the known ones have it.
VARIABLE = [
    (r" see (?:the )?(?:file )?licen[cs]e\b.*$", ""),
    (r" at your option$", ""),
    (r"^(?:this|the) \w+ is (?=(?:licensed|released) under )", ""),
    (r"^distributed under ", "licensed under "),
    (r" under the terms of (?=the (?:mit|apache) )", " under "),
    (r"^neither the names? of .{1,200}? nor the names of (?:its|their|any) contributors ",
     "neither the name of the copyright holder nor the names of its contributors "),
]
OTHER = "-"


def _normal(sentence: Column) -> Column:
    """Lower-case words with variable parts as known sentences have them; "2.0+" is read as "or later"."""
    later = F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later")
    words = F.trim(F.regexp_replace(later, r"[^a-z0-9]+", " "))
    for pattern, usual in VARIABLE:
        words = F.regexp_replace(words, pattern, usual)
    return words


def _one_by_one(text: Column) -> Column:
    """The text with a notice or tag of its own for each of several licences named together."""
    for pattern, each in SIDE_BY_SIDE * (MOST_LICENCES - 1):
        text = F.regexp_replace(text, pattern, each)
    return text


def _known() -> dict[str, str]:
    """Normalised sentence -> identifier."""
    import re

    return {re.sub(r"[^a-z0-9]+", " ", text.lower()).strip(): name
            for name, texts in SENTENCES.items() for text in texts}


def _identifiers(sentences: Column) -> Column:
    """The identifiers of known sentences in order; ``OTHER`` stands for any other sentence.

    Only sentences that begin with the first word of a known one are normalised.  Empty pieces are no
    sentences and list marks such as "1." are skipped, as licence texts number their clauses.
    """
    known = _known()
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    first = "|".join(sorted({sentence.split()[0] for sentence in known}))
    filled = F.filter(sentences, lambda s: F.length(s) > 3)
    return F.transform(filled, lambda s: F.when(
        s.rlike(rf"(?i)^[^a-z0-9]*(?:{first})(?![a-z0-9])"),
        F.coalesce(F.try_element_at(table, _normal(s)), F.lit(OTHER))).otherwise(F.lit(OTHER)))


def _licences(identifiers: Column) -> Column:
    """Licences whose rule matches somewhere in the sequence."""
    rule_text = [(name, "|" + "|".join(parts) + "|") for name, parts in RULES]
    sequence = F.concat(F.lit("|"), F.array_join(identifiers, "|"), F.lit("|"))
    found = []
    for i, (name, text) in enumerate(rule_text):
        longer = [t for _, t in rule_text[:i] if t.startswith(text)]
        rest = sequence
        for t in longer:
            rest = F.replace(rest, F.lit(t), F.lit("|"))
        found.append(F.when(F.contains(rest, F.lit(text)), F.lit(name)))
    return F.array_compact(F.array(*found))


def _parts_of_others(found: Column) -> Column:
    """Licences that one reading of the text shows only as the beginning of a longer one in the other reading."""
    pairs = {(short, long) for short, parts in RULES for long, more in RULES if len(more) > len(parts) and more[:len(parts)] == parts}
    every = F.flatten(found)
    return F.array_compact(F.array(*[
        F.when(F.array_contains(every, long) & ~F.forall(found, lambda x: F.array_contains(x, short)), F.lit(short))
        for short, long in sorted(pairs)]))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, licences, sentence_ids``.

    ``licences`` holds the recognised licences without repeats, sorted; ``sentence_ids`` the known
    sentences in the order found.  Lines count as sentences of their own; a text is also read with
    its line breaks taken as spaces, since licence texts are usually wrapped.  A null or empty
    text has no sentences and so no licence.
    """
    whole = whole_text(docs[text_col])
    several = whole.rlike(r"SPDX-License-Identifier:[^\n]* (?:OR|AND) |(?i)(?:licensed|released|distributed) under [^\n]* (?:or|and) ")
    text = F.when(several, _one_by_one(whole)).otherwise(whole)
    by_line = _identifiers(F.split(text, rf"{SENTENCE_END}|\n"))
    wrapped = _identifiers(F.split(F.regexp_replace(text, r"[\n#*/]+\s*", " "), SENTENCE_END))
    maybe = whole.rlike(r"(?i)licen|permission|redistribution|public domain|cc0")
    ids = docs.select(docs[id_col].alias("doc_id"),
                      F.when(maybe, F.array(by_line, wrapped))
                      .otherwise(F.array().cast("array<array<string>>")).alias("ids"))
    found = F.transform("ids", _licences)
    return ids.select(
        "doc_id", F.array_sort(F.array_except(F.flatten(found), _parts_of_others(found))).alias("licences"),
        F.array_distinct(F.filter(F.flatten("ids"), lambda x: x != OTHER)).alias("sentence_ids"))
