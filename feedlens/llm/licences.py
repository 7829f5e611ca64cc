"""Licences that texts name, found with one Aho-Corasick automaton.

The automaton finds notice phrases and identifier tags in a text's words. The
expression after a tag, such as ``(MIT OR Apache-2.0) AND CC-BY-4.0``, is put in
postfix order with a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices, with the labels they add.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution 4 0": "cc-by",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Words of the tag that an expression follows.
TAG = "spdx license identifier"
TAG_IN_TEXT = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
#: How freely a text under a licence may be used, from 0 to 1; unknown ones have 0.5.
FREEDOM = {
    "mit": 1.0, "bsd": 1.0, "apache-2": 1.0, "cc0": 1.0, "public-domain": 1.0, "cc-by": 0.9, "mpl": 0.7,
    "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.1, "cc-by-nd": 0.1,
    "all-rights-reserved": 0.0,
}
PREFIXES = {
    "apache-2": "apache-2", "bsd": "bsd", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl",
    "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by", "cc0": "cc0",
}
BINDING = {"or": 1, "and": 2, "with": 3}
RESULT = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, "
    "base_labels: string, labels: string, score: double>"
)
#: Bytes that end a word become blanks, A-Z lower case. Bytes of other scripts stay.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def licence_label(identifier: str) -> str:
    """Label of an identifier: versions of one licence share it."""
    name = identifier.lower()
    return next((label for prefix, label in PREFIXES.items() if name.startswith(prefix)), name)


def postfix(expression: str) -> list[str]:
    """Shunting-yard: operands and operators (and, or, with) in postfix order.

    What follows a complete expression, such as the end of a comment, is left out.
    """
    out, waiting, operand_next = [], [], True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+|\S", expression):
        word = token.lower()
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token[0].isalnum() and word not in BINDING:
            out.append(token)
            operand_next = False
        elif not operand_next and word in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        else:
            break
    if operand_next and waiting and waiting[-1] in BINDING:
        waiting.pop()
    return out + [w for w in reversed(waiting) if w != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels in an expression and how freely it lets the text be used.

    Or leaves the choice of the freer side, and binds to the stricter one; an
    exception (with) frees its licence half-way.
    """
    values: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if token in BINDING and len(values) >= 2:
            (right, b), (left, a) = values.pop(), values.pop()
            if token == "with":
                values.append((left, (a + 1) / 2))
            else:
                values.append((left | right, max(a, b) if token == "or" else min(a, b)))
        elif token not in BINDING:
            label = licence_label(token)
            values.append(({label}, FREEDOM.get(label, 0.5)))
    return values[-1] if values else (set(), 0.0)


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """Finds every phrase between word ends, overlapping ones too."""
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score of a text.

    Words are letters, digits and characters beyond ASCII, in lower case. The
    score is the freedom that all named licences leave together, 0 without any.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    # Latin-1 keeps one character per byte.
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, freedom, tagged = set(), set(), [], False
    n_base, first, last, passed, seen = 0, len(words), -1, 0, 0
    for end, phrase in automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            # Matches come in the order of their ends: words are counted on from the last one.
            passed, seen = passed + line.count(" ", seen, end), end
            place = passed - phrase.count(" ") - 1
            n_base, first, last = n_base + 1, min(first, place), max(last, place)
            base.add(BASE_PHRASES[phrase])
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        labels.add(label)
        freedom = [min([FREEDOM[label], *freedom])]
    for expression in TAG_IN_TEXT.findall(text) if tagged else []:
        named, free = evaluate(expression)
        labels |= named
        freedom += [free] if named else []
    return (
        len(words), n_base, first if n_base else None, last if n_base else None,
        ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0),
    )


def licence_scan(text: Column) -> Column:
    """Struct of what :func:`scan` finds in each text; null counts as empty."""

    @F.arrow_udf(RESULT)
    def scanned(texts: pa.Array) -> pa.Array:
        columns = zip(*[scan(t.as_py()) for t in texts]) if len(texts) else [[]] * 7
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return scanned.asNondeterministic()(text)
