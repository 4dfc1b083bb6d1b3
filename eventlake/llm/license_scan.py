"""Find software and content licences named in texts, by ordered signature rules.

A rule is a pattern over the words of a text, with a label, a priority and
the keywords without which it cannot match.  Only rules whose keywords
occur are tried.  Where detections overlap, one that lies inside another
of the same or a higher priority is dropped, so that "GNU Lesser General
Public License, version 2.1" is not also reported as an unversioned one.
Four plain phrases are always reported, whatever overlaps them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from eventlake.llm.columns import batch_function
from eventlake.llm.words import word_list

#: Phrases that are reported wherever their words stand together.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Names of licences as words, with their labels; ``<version>`` stands for each of the versions listed.
FAMILIES: tuple[tuple[str, str, str], ...] = (
    ("gnu general public licen[cs]e", "gpl", "1 2 3"),
    ("gnu (?:lesser|library) general public licen[cs]e", "lgpl", "2 2.1 3"),
    ("gnu affero general public licen[cs]e", "agpl", "1 3"),
    ("gnu free documentation licen[cs]e", "gfdl", "1.1 1.2 1.3"),
    ("apache (?:software )?licen[cs]e", "apache", "1.0 1.1 2.0"),
    ("mozilla public licen[cs]e", "mpl", "1.0 1.1 2.0"),
    ("eclipse public licen[cs]e", "epl", "1.0 2.0"),
    ("common development and distribution licen[cs]e", "cddl", "1.0 1.1"),
    ("common public licen[cs]e", "cpl", "1.0"),
    ("european union public licen[cs]e", "eupl", "1.0 1.1 1.2"),
    ("open software licen[cs]e", "osl", "1.0 2.0 2.1 3.0"),
    ("academic free licen[cs]e", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic licen[cs]e", "artistic", "1.0 2.0"),
    ("boost software licen[cs]e", "boost", "1.0"),
    ("sil open font licen[cs]e", "ofl", "1.0 1.1"),
    ("latex project public licen[cs]e", "lppl", "1.0 1.1 1.2 1.3"),
    ("python software foundation licen[cs]e", "psf", "2"),
    ("php licen[cs]e", "php", "3.0 3.01"),
    ("zope public licen[cs]e", "zpl", "1.1 2.0 2.1"),
    ("microsoft public licen[cs]e", "ms-pl", ""),
    ("microsoft reciprocal licen[cs]e", "ms-rl", ""),
    ("apple public source licen[cs]e", "apsl", "1.0 1.1 1.2 2.0"),
    ("ibm public licen[cs]e", "ipl", "1.0"),
    ("netscape public licen[cs]e", "npl", "1.0 1.1"),
    ("server side public licen[cs]e", "sspl", "1"),
    ("business source licen[cs]e", "busl", "1.1"),
    ("elastic licen[cs]e", "elastic", "2.0"),
    ("open data commons open database licen[cs]e", "odbl", "1.0"),
    ("open data commons attribution licen[cs]e", "odc-by", "1.0"),
    ("community data licen[cs]e agreement", "cdla", "1.0 2.0"),
    ("cern open hardware licen[cs]e", "cern-ohl", "1.1 1.2 2"),
    ("cecill(?: free software)? licen[cs]e(?: agreement)?", "cecill", "1.0 1.1 2.0 2.1"),
    ("mulan permissive software licen[cs]e", "mulan", "1 2"),
    ("sleepycat licen[cs]e", "sleepycat", ""),
    ("openssl licen[cs]e", "openssl", ""),
    ("mit licen[cs]e", "mit", ""),
    ("expat licen[cs]e", "mit", ""),
    ("x11 licen[cs]e", "x11", ""),
    ("isc licen[cs]e", "isc", ""),
    ("zlib licen[cs]e", "zlib", ""),
    ("beerware licen[cs]e", "beerware", ""),
    ("(?:the )?unlicense", "unlicense", ""),
    ("universal permissive licen[cs]e", "upl", "1.0"),
    ("bsd zero clause licen[cs]e", "0bsd", ""),
    ("(?:2|two) clause bsd licen[cs]e", "bsd-2-clause", ""),
    ("(?:3|three) clause bsd licen[cs]e", "bsd-3-clause", ""),
    ("(?:4|four) clause bsd licen[cs]e", "bsd-4-clause", ""),
    ("simplified (?:bsd )?licen[cs]e", "bsd-2-clause", ""),
    ("freebsd (?:bsd )?licen[cs]e", "bsd-2-clause", ""),
    ("(?:new|modified|revised) bsd licen[cs]e", "bsd-3-clause", ""),
    ("bsd licen[cs]e", "bsd", ""),
)

#: Short names that people write instead, as words, with their labels.
SHORT_NAMES: tuple[tuple[str, str], ...] = (
    ("gplv2", "gpl-2"),
    ("gplv3", "gpl-3"),
    ("gnu gpl", "gpl"),
    ("gnu gpl (?:version |v ?)?2", "gpl-2"),
    ("gnu gpl (?:version |v ?)?3", "gpl-3"),
    ("lgplv2", "lgpl-2"),
    ("lgplv3", "lgpl-3"),
    ("gnu lgpl", "lgpl"),
    ("agplv3", "agpl-3"),
    ("gnu agpl", "agpl"),
    ("apache 2 0", "apache-2.0"),
    ("bsd (?:2|two) clause", "bsd-2-clause"),
    ("bsd (?:3|three) clause", "bsd-3-clause"),
    ("apache org licenses license 2 0", "apache-2.0"),
    ("gnu org licenses gpl 3 0", "gpl-3"),
    ("gnu org licenses gpl 2 0", "gpl-2"),
    ("opensource org licenses? mit", "mit"),
    ("opensource org licenses? bsd 3 clause", "bsd-3-clause"),
    ("opensource org licenses? bsd 2 clause", "bsd-2-clause"),
)
#: Identifiers without a version that stand after "SPDX-License-Identifier:".
PLAIN_IDENTIFIERS = "mit isc zlib x11 unlicense 0bsd bsd-2-clause bsd-3-clause bsd-4-clause ms-pl ms-rl sleepycat openssl beerware"

#: Creative Commons elements and the words that name them.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

#: Sentences that stand in licence texts and notices themselves.
NOTICES: tuple[tuple[str, str], ...] = (
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee", "isc"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("neither the name of .{1,80} nor the names of (?:its|their) contributors", "bsd-3-clause"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("everyone is permitted to copy and distribute verbatim copies of this license document", "gnu"),
    ("this program is free software you can redistribute it and or modify it", "gnu"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("permission is hereby granted free of charge to any person or organization obtaining a copy", "boost"),
    ("this software is provided as is without any express or implied warranty in no event", "zlib"),
    ("(?:dedicated|released|placed) (?:to|into|in) the public domain", "public-domain"),
    ("all rights reserved", "all-rights-reserved"),
)


class Rule(NamedTuple):
    """``keywords`` must all occur for ``pattern`` to be tried; a larger ``priority`` wins."""

    label: str
    priority: int
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    """Words ``first`` to ``last`` (from 0) name the licence ``label``."""

    first: int
    last: int
    label: str
    priority: int


#: A choice in a pattern: a group without inner groups, a set of letters or one character, the last only if optional.
_CHOICE = re.compile(r"\(\?:([^()]*)\)(\??)|\[([a-z]+)\]|([a-z0-9 ])(\?)")


def _wordings(words: str) -> Iterator[str]:
    """Every wording that a pattern without lookaheads allows; a free stretch stays as it is written."""
    choice = _CHOICE.search(words)
    if not choice:
        yield words
        return
    group, group_optional, letters, character, optional = choice.groups()
    options = group.split("|") if group is not None else [*(letters or character)]
    for option in [*options, ""] if group_optional or optional else options:
        yield from _wordings(words[: choice.start()] + option + words[choice.end() :])


def _rule(label: str, priority: int, words: str) -> Rule:
    """Its keywords are the words that all wordings have in common."""
    plain = re.sub(r"\(\?!(?:[^()]|\([^()]*\))*\)", "", words)
    keywords = frozenset.intersection(*(frozenset(wording.encode().split()) for wording in _wordings(plain)))
    pattern = re.compile(rf"(?<= ){words}(?= )".encode())
    return Rule(label, priority, keywords - {b".{1,80}"}, pattern)


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, most specific first: identifiers, versioned names, notices, names."""
    found = []
    for name, label, versions in FAMILIES:
        found.append(_rule(label, 1, name))
        for version in versions.split():
            # Words hold no points: "2.0" reads "2 0", and a final 0 may be left out.
            digits = version.replace(".", " ").removesuffix(" 0")
            zero = "(?: 0)?" if digits != version.replace(".", " ") or "." not in version else ""
            found.append(_rule(f"{label}-{version}", 3, f"{name} (?:version |v ?)?{digits}{zero}(?! [0-9])"))
            found.append(_rule(f"{label}-{version}", 4, f"spdx license identifier {label.replace('-', ' ')} {digits}{zero}(?! [0-9])"))
    for label, words in CREATIVE_COMMONS.items():
        short = label.replace("-", " ")
        found.append(_rule(f"cc-{label}", 1, f"creative commons {words}"))
        found.append(_rule(f"cc-{label}", 1, f"cc {short}(?! (?:sa|nc|nd) )"))
        for version in CREATIVE_COMMONS_VERSIONS.split():
            digits = version.replace(".", " ")
            found.append(_rule(f"cc-{label}-{version}", 3, f"creative commons {words} {digits}"))
            found.append(_rule(f"cc-{label}-{version}", 3, f"cc {short} {digits}"))
    found.append(_rule("cc0", 3, "cc0(?: 1 0)?"))
    found += [_rule(label, 2, words) for words, label in NOTICES]
    found += [_rule(label, 2, words) for words, label in SHORT_NAMES]
    found += [_rule(label, 4, f"spdx license identifier {label.replace('-', ' ')}") for label in PLAIN_IDENTIFIERS.split()]
    return tuple(sorted(found, key=lambda rule: -rule.priority))


@cache
def _gates() -> tuple[frozenset[bytes], tuple[Rule, ...]]:
    """All keywords, one per rule at least, so that texts without any are done at once."""
    return frozenset(word for rule in rules() for word in rule.keywords), rules()


def uncontained(found: list[Detection]) -> list[Detection]:
    """Detections that no other one of the same or a higher priority contains; of equal ones, the first rule's."""
    kept: list[Detection] = []
    # How far the detections so far reach, by priority; they all start no later than the next one.
    reach = dict.fromkeys({one.priority for one in found}, -1)
    for one in sorted(found, key=lambda d: (d.first, -d.last, -d.priority)):
        if all(end < one.last for priority, end in reach.items() if priority >= one.priority):
            kept.append(one)
            reach[one.priority] = one.last
    return sorted(kept)


def scan(text: str | None) -> dict:
    """Words, places of the base phrases and all detections of one text."""
    words = word_list(text)
    keywords, all_rules = _gates()
    present = keywords.intersection(words)
    found: list[Detection] = []
    base: list[Detection] = []
    if present:
        joined = b" " + b" ".join(words) + b" "
        places = _Places(joined)
        for phrase, label in BASE_PHRASES.items():
            size = phrase.count(" ")
            if present.issuperset(phrase.encode().split()):
                for match in re.finditer(rb"(?<= )(?=" + phrase.encode() + b" )", joined):
                    first = places.word(match.start())
                    base.append(Detection(first, first + size, label, 0))
        for rule in all_rules:
            if rule.keywords <= present:
                for match in rule.pattern.finditer(joined):
                    span = places.word(match.start()), places.word(match.end() + 1) - 1
                    found.append(Detection(*span, rule.label, rule.priority))
    kept = uncontained(found)
    starts = [one.first for one in base]
    return {
        "n_words": len(words),
        "n_base": len(base),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": sorted({one.label for one in base}),
        "labels": sorted({one.label for one in [*base, *kept]}),
        "detections": [{"first": one.first, "last": one.last, "label": one.label} for one in kept],
        "score": max((0.5 + one.priority / 8 for one in kept), default=0.5 if base else 0.0),
    }


class _Places:
    """Word numbers by position in the joined words, counted onwards from the last one asked for where possible."""

    def __init__(self, joined: bytes):
        self.joined, self.at, self.count = joined, 0, 0

    def word(self, position: int) -> int:
        if position < self.at:
            self.at = self.count = 0
        self.count += self.joined.count(b" ", self.at, position)
        self.at = position
        return self.count - 1


RESULT_TYPE = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,"
    "labels:array<string>,detections:array<struct<first:bigint,last:bigint,label:string>>,score:double>"
)
_DETECTION = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())])
_RESULT = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")]
    + [(name, pa.list_(pa.string())) for name in ("base_labels", "labels")]
    + [("detections", pa.list_(_DETECTION)), ("score", pa.float64())]
)


def license_scanner(docs: DataFrame) -> Callable[[Column], Column]:
    """A column function: text to its licence findings.

    ``score`` tells how specific the best finding is: 0 for none, up to 1
    for an identifier with its version.  Null and empty texts have no words.
    """
    return batch_function(docs.sparkSession, None, lambda _, texts: [scan(text) for text in texts], RESULT_TYPE, _RESULT)
