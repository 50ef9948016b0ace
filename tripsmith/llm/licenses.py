"""Licence notices in documents, found by a positional index of rare template words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that give a label wherever their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@dataclass(frozen=True)
class Template:
    """A notice as words, and the phrase in it that must stand in a text word for word."""

    label: str
    text: str
    key: str


#: What a machine-readable licence line names, and the label it gives.
SPDX_NAMES = {
    "Apache-2.0": "apache-2.0",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "CC-BY-4.0": "cc-by",
    "CC-BY-NC-4.0": "cc-by-nc",
    "CC-BY-SA-4.0": "cc-by-sa",
    "CC0-1.0": "public-domain",
    "GPL-2.0": "gpl",
    "GPL-3.0": "gpl-3.0",
    "ISC": "isc",
    "LGPL-2.1": "lgpl",
    "LGPL-3.0": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2.0",
    "Unlicense": "public-domain",
}
#: Sentences by which common licences are granted, and the lines that name them.
TEMPLATES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license"),
    Template("mit", "Released under the MIT License", "mit license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        " and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "permission is hereby granted free of charge",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
        "with or without fee is hereby granted",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the"
        " GNU General Public License as published by the Free Software Foundation",
        "gnu general public license",
    ),
    Template(
        "gpl-3.0",
        "This work is licensed under the GNU General Public License, version 3",
        "general public license version 3",
    ),
    Template("lgpl", "Licensed under the GNU Lesser General Public License", "lesser general public license"),
    Template(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the"
        " GNU Lesser General Public License as published by the Free Software Foundation",
        "lesser general public license",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla public license",
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    Template(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "creative commons attribution 4 0",
    ),
    Template(
        "cc-by-sa",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "creative commons attribution sharealike",
    ),
    Template(
        "public-domain",
        "This is free and unencumbered software released into the public domain",
        "released into the public domain",
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {name}", f"spdx license identifier {name}")
        for name, label in SPDX_NAMES.items()
    ),
)
#: Rarest words of each template that are looked up in a text.
ANCHORS = 3
#: So many of them must stand at the same places relative to each other.
LEAST_ANCHORS = 2
#: Share of a template's word weight that must stand at the right places.
LEAST_MATCH = 0.6

#: A-Z become small; ASCII characters other than letters and digits become spaces.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def fold(text: str | None) -> list[bytes]:
    """The words of a text: ASCII letters and digits, and all other characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


class LicenseIndex:
    """Template words with their positions, weighted by how rare they are in the documents."""

    def __init__(self, templates: tuple[Template, ...], idf: dict[bytes, float]):
        self.templates = [(t.label, fold(t.text), fold(t.key)) for t in templates]
        self.idf = idf
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            rare = sorted(set(words), key=lambda w: (-idf[w], w))[:ANCHORS]
            for at, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((number, at))
        self.anchors = frozenset(self.postings)

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates found, each with the best share of its weight in place."""
        hit = self.anchors.intersection(words)
        if not hit:
            return {}
        # where each template would have to begin, and how many anchors agree on it
        starts = Counter(
            (number, place - at)
            for place, word in enumerate(words)
            if word in hit
            for number, at in self.postings[word]
        )
        found: dict[str, float] = {}
        for (number, start), agreeing in starts.items():
            label, template, key = self.templates[number]
            if agreeing < min(LEAST_ANCHORS, len(template)):
                continue
            inside = words[max(0, start) : start + len(template)]
            aligned = zip(inside, template[max(0, -start) :], strict=False)
            share = sum(self.idf[b] for a, b in aligned if a == b) / sum(self.idf[w] for w in template)
            if share >= LEAST_MATCH and places(inside, key):
                found[label] = max(share, found.get(label, 0.0))
        return found


def places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the words of ``phrase`` stand consecutively."""
    found, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return found
        if words[at : at + len(phrase)] == phrase:
            found.append(at)


def word_rarity(docs: DataFrame, templates: tuple[Template, ...], text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency of every template word over all of ``docs``.

    The sums have one row for each template word, which bounds what is collected.
    """
    vocabulary = frozenset(w for t in templates for w in fold(t.text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(vocabulary.intersection(fold(value.as_py())))
                found[b""] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"]
        )

    sums = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n"))
    n = {bytes(word): count for word, count in sums.collect()}
    return {w: math.log((n.get(b"", 0) + 2) / (n.get(w, 0) + 1)) for w in vocabulary}


def find_licenses(
    docs: DataFrame,
    templates: tuple[Template, ...] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Licence labels of every row of ``docs``, from phrases and from whole notices.

    Columns: doc_id, n_words; n_base, first_word and last_word (number of phrase places,
    the first and the last one's word position, null without any); base_labels and
    labels (of the phrases; with the notices' too; sorted, comma-joined, empty without
    any); score (the best notice's share of weight in place, 1 for a phrase, else 0).
    Null and empty texts have no words.
    """
    index = LicenseIndex(templates, word_rarity(docs, templates, text))
    split = [(p.encode().split(), label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        kinds = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.float64()]
        for batch in batches:
            rows = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = fold(value.as_py())
                hits = [(places(words, phrase), label) for phrase, label in split]
                starts = [p for found, _ in hits for p in found]
                base = {label for found, label in hits if found}
                notices = index.matches(words)
                rows.append(
                    (
                        doc,
                        len(words),
                        len(starts),
                        min(starts, default=None),
                        max(starts, default=None),
                        ",".join(sorted(base)),
                        ",".join(sorted(base | set(notices))),
                        min(1.0, max([float(bool(base)), *notices.values()])),
                    )
                )
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
            )

    return docs.select(F.col(id).cast("long"), text).mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of a folder's documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
