"""Licences named or quoted in documents.

Every sentence is normalised and looked up among known licence sentences. The identifiers
found in a document, in order, are then matched against licence rules: a rule holds an
ordered list of identifiers, and the first rule that fits wins its sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.words import slices

#: Licences by the names they are referred to, as normalised words.
LICENCE_NAMES = {
    "mit license": "MIT", "mit licence": "MIT", "mit": "MIT",
    "apache license version 2.0": "Apache-2.0", "apache license 2.0": "Apache-2.0", "apache 2.0 license": "Apache-2.0",
    "apache 2.0": "Apache-2.0",
    "gnu general public license version 2": "GPL-2.0", "gnu gpl version 2": "GPL-2.0", "gpl v2": "GPL-2.0", "gplv2": "GPL-2.0",
    "gnu general public license version 3": "GPL-3.0", "gnu gpl version 3": "GPL-3.0", "gpl v3": "GPL-3.0", "gplv3": "GPL-3.0",
    "gnu lesser general public license version 2.1": "LGPL-2.1", "gnu lesser general public license version 3": "LGPL-3.0",
    "gnu affero general public license version 3": "AGPL-3.0",
    "mozilla public license version 2.0": "MPL-2.0", "mozilla public license 2.0": "MPL-2.0",
    "bsd 2 clause license": "BSD-2-Clause", "bsd 3 clause license": "BSD-3-Clause", "isc license": "ISC",
    "cc0 1.0": "CC0-1.0", "cc by 4.0": "CC-BY-4.0", "cc by sa 4.0": "CC-BY-SA-4.0", "cc by nc 4.0": "CC-BY-NC-4.0",
    "cc by nd 4.0": "CC-BY-ND-4.0", "cc by nc sa 4.0": "CC-BY-NC-SA-4.0", "cc by nc nd 4.0": "CC-BY-NC-ND-4.0",
    "creative commons attribution 4.0 international license": "CC-BY-4.0",
    "creative commons attribution sharealike 4.0 international license": "CC-BY-SA-4.0",
    "creative commons attribution noncommercial 4.0 international license": "CC-BY-NC-4.0",
}

#: Sentences of licence texts, normalised, and their identifiers.
LICENCE_SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
    "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
    "furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    "software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties "
    "of merchantability fitness for a particular purpose and noninfringement": "no-warranty-software",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission": "bsd-endorsement",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "licence-copy-at",
    **{f"this {work} is free software": "free-software" for work in ("program", "library", "file", "software")},
    "all rights reserved": "all-rights-reserved",
}

#: Names of the GNU licences and the versions their notices offer.
_GNU = {"GPL": ("gnu general public license", ("2", "3")), "LGPL": ("gnu lesser general public license", ("2.1", "3")),
        "AGPL": ("gnu affero general public license", ("3",))}
_GNU_RULES: list[tuple[str, tuple[str, ...]]] = []
# Their notices have a comma or a semicolon, which ends a sentence, at two places.
for _short, (_name, _versions) in _GNU.items():
    _terms = f"you can redistribute it and or modify it under the terms of the {_name}"
    _by = "as published by the free software foundation"
    LICENCE_SENTENCES[f"{_terms} {_by}"] = f"{_short.lower()}-terms"
    for _version in _versions:
        _later = f"either version {_version} of the license or at your option any later version"
        _full = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        _whole, _only = f"{_short.lower()}-{_version}-or-later", f"{_short.lower()}-{_version}-only"
        LICENCE_SENTENCES[_later] = f"version-{_version}-or-later"
        for _start in ("", "this program is free software ", "this library is free software "):
            LICENCE_SENTENCES[f"{_start}{_terms} {_by} {_later}"] = _whole
        LICENCE_SENTENCES[f"{_terms} version {_version} {_by}"] = _only
        for _first in (("free-software",), ()):
            _GNU_RULES += [(f"{_full}-or-later", (*_first, f"{_short.lower()}-terms", f"version-{_version}-or-later")),
                           (f"{_full}-or-later", (*_first, _whole)), (_full, (*_first, _only))]

#: Licence and the sentence identifiers that make it up, in order. Longer rules come first.
LICENCE_RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("names:Apache-2.0", "apache-compliance", "licence-copy-at")),
    ("Apache-2.0", ("names:Apache-2.0", "apache-compliance")),
    ("ISC", ("isc-grant",)),
    *sorted(_GNU_RULES, key=lambda rule: -len(rule[1])),
    ("All-Rights-Reserved", ("all-rights-reserved",)),
)

#: Every known sentence holds one of these, so lines without them need no look-up.
TRIGGERS = re.compile(r"licen[sc]|permi|copyright|redistribut|software|rights reserved|under|endorse", re.I)

_SENTENCE_END = re.compile(r"[.:;!?](?=\s|$)")
_NOT_WORD = re.compile(r"[^\w.]+|\.(?!\d)|(?<!\d)\.|_+")
_REFERENCE = re.compile(
    r"(?:(?:this|the) \w+(?: \w+)? (?:is|are) )?(?:dual )?(?:licensed|licenced|released|distributed|published|available|provided)"
    r" under (?:the )?(?:terms of (?:the )?)?(.+)")
#: Marks before and after the lines of a comment.
_MARKS_BEFORE, _MARKS_AFTER = "#/*;%!<>|- \t", "*/>|- \t"
_SPDX = re.compile(r"SPDX-License-Identifier:\s*([(\s]*[\w.+-]+[)\s]*(?:\b(?:AND|OR|WITH)\s[(\s]*[\w.+-]+[)\s]*)*)$")
#: The words that known sentences and references end with.
_LAST_WORDS = frozenset(known.rsplit(" ", 1)[-1] for known in (*LICENCE_NAMES, *LICENCE_SENTENCES))
#: Lines that one sentence may be wrapped over.
_WRAPPED_LINES = 12


def normalise(sentence: str) -> str:
    """Lower-case words separated by single spaces; dots stay only inside numbers."""
    return " ".join(_NOT_WORD.sub(" ", sentence.lower()).split())


def sentence_identifier(words: str) -> str | None:
    """The identifier of a normalised licence sentence, or None."""
    reference = _REFERENCE.fullmatch(words)
    if reference:
        # A notice may go on to call the licence it names "the License".
        for name in (reference[1], reference[1].removesuffix(" the license")):
            if name in LICENCE_NAMES:
                return f"names:{LICENCE_NAMES[name]}"
    return LICENCE_SENTENCES.get(words)


def spdx_identifiers(expression: str) -> list[str]:
    """The licences of an SPDX expression, without exceptions."""
    names = re.sub(r"\bWITH\s+[\w.+-]+", " ", expression).replace("(", " ").replace(")", " ").split()
    return [f"names:{re.sub('[+]$', '-or-later', name)}" for name in names if name not in ("AND", "OR")]


def licence_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences of ``text``, in order.

    Sentences end at punctuation before white space or at a line's end; where a line ends
    without punctuation, the sentence may also have begun on any of the lines before. Comment
    marks around lines don't count.
    """
    found: list[str] = []
    if not TRIGGERS.search(text):
        return found
    open_parts: list[str] = []
    for line in text.splitlines():
        line = line.strip().lstrip(_MARKS_BEFORE).rstrip(_MARKS_AFTER)
        spdx = _SPDX.search(line)
        if spdx:
            found += spdx_identifiers(spdx[1])
            open_parts = []
            continue
        parts = _SENTENCE_END.split(line)
        for k, part in enumerate(parts):
            words = normalise(part)
            ended = k < len(parts) - 1
            identifier = None
            if words.rsplit(" ", 1)[-1] in _LAST_WORDS:
                identifier = sentence_identifier(words)
                for start in range(len(open_parts)):
                    identifier = identifier or sentence_identifier(" ".join([*open_parts[start:], words]))
            if identifier:
                found.append(identifier)
            if identifier or ended or not line:
                open_parts = []
            elif words:
                open_parts = [*open_parts, words][-_WRAPPED_LINES:]
    return found


def match_rules(identifiers: list[str]) -> tuple[list[str], list[str]]:
    """Licences whose rules fit, in order of their first sentence, and the identifiers left over.

    A rule's identifiers must appear in its order; others may stand between them. A licence that
    is named needs no rule.
    """
    left = list(enumerate(identifiers))
    found: list[tuple[int, str]] = []
    for licence, wanted in LICENCE_RULES:
        while True:
            used, at = [], 0
            for place, identifier in left:
                if at < len(wanted) and identifier == wanted[at]:
                    used.append(place)
                    at += 1
            if at < len(wanted):
                break
            found.append((used[0], licence))
            left = [one for one in left if one[0] not in used]
    found += [(place, identifier.removeprefix("names:")) for place, identifier in left if identifier.startswith("names:")]
    left = [one for one in left if not one[1].startswith("names:")]
    return list(dict.fromkeys(licence for _, licence in sorted(found))), [identifier for _, identifier in left]


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``licences`` in order of appearance, the ``sentences``
    recognised and those ``unmatched`` by any rule. All three are empty for texts without
    licence sentences and for null texts."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lists = pa.list_(pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sentences = [licence_sentences(text or "") for text in part.column("text").to_pylist()]
                matched = [match_rules(found) if found else ([], []) for found in sentences]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([m[0] for m in matched], lists), pa.array(sentences, lists),
                     pa.array([m[1] for m in matched], lists)], [id_column, "licences", "sentences", "unmatched"])

    return texts.mapInArrow(run, f"{id_column} {texts.schema['id'].dataType.simpleString()}, licences array<string>, "
                                 "sentences array<string>, unmatched array<string>")
