"""Licence detection with a positional index of rare template words.

Licence texts are templates that files quote with small changes. The index maps
every template's rarest words (by inverse document frequency over the corpus)
to their positions in the template. A file's words are looked up in it; hits of
the same template that agree on where the template would start are intersected,
and the places found are verified by the template's mandatory phrases.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frequencies import document_frequencies, plain_words
from tidemark.llm.stages import column, id_type, small_batches


class Template(NamedTuple):
    label: str
    text: str
    mandatory: tuple[str, ...]


#: Names of licences, which count wherever their words stand together.
NAMES = (
    Template("mit", "mit license", ("mit license",)),
    Template("apache", "apache license", ("apache license",)),
    Template("gpl", "general public license", ("general public license",)),
)

#: Opening sentences of common licences, and the phrases that tell them apart.
NOTICES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        ("except in compliance with the license",),
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
        " license as published by the free software foundation",
        ("free software", "general public license"),
    ),
    Template(
        "lgpl",
        "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general"
        " public license as published by the free software foundation",
        ("free software", "lesser general public license"),
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met",
        ("redistribution and use in source and binary forms", "conditions are met"),
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        ("subject to the terms of the mozilla public license",),
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("distribute this software for any purpose with or without fee",),
    ),
)

class RareWordIndex:
    """Postings of each template's rarest words: word -> (template, position)."""

    def __init__(self, templates: tuple[Template, ...], n_docs: int, counts: dict[bytes, int], rare_words: int = 6):
        self.templates = templates
        self.words = [plain_words(t.text) for t in templates]
        self.mandatory = [[plain_words(m) for m in t.mandatory] for t in templates]
        self.anchors = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(self.words):
            idf = {w: math.log((n_docs + 1) / (counts.get(w, 0) + 1)) for w in words}
            rarest = sorted(idf, key=lambda w: (-idf[w], w))[: max(1, min(rare_words, len(words) // 2))]
            self.anchors.append(len(rarest))
            for position, word in enumerate(words):
                if word in rarest:
                    self.postings[word].append((number, position))

    def places(self, words: list[bytes], slack: int = 4) -> list[tuple[int, int, float]]:
        """(template, start, share of the template's words) of verified places."""
        hits = [(i, w) for i, w in enumerate(words) if w in self.postings]
        votes: dict[tuple[int, int], set[bytes]] = defaultdict(set)
        for i, word in hits:
            for number, position in self.postings[word]:
                votes[number, i - position].add(word)
        found = []
        last: dict[int, int] = {}
        for number, start in sorted(votes):
            own, exact = self.words[number], self.anchors[number] == 1
            if exact:
                if start >= 0 and words[start : start + len(own)] == own:
                    found.append((number, start, 1.0))
                continue
            near = set().union(*(votes.get((number, start + d), ()) for d in range(slack + 1)))
            if 2 * len(near) < self.anchors[number] or start <= last.get(number, -1 - len(own)):
                continue
            window = words[max(0, start - slack) : start + len(own) + 2 * slack]
            text = b" " + b" ".join(window) + b" "
            if all(b" " + b" ".join(m) + b" " in text for m in self.mandatory[number]):
                shared = Counter(own) & Counter(window)
                found.append((number, max(0, start), sum(shared.values()) / len(own)))
                last[number] = start + len(own) - 1
        return found


def scan_licenses(
    docs: DataFrame,
    names: tuple[Template, ...] = NAMES,
    notices: tuple[Template, ...] = NOTICES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id, n_words, places``.

    ``places`` is an array of ``label, start`` (word number, from 0) ``, named``
    (true for a licence's name, false for a notice) and ``score`` (share of the
    template's words present). NULL texts have no words; repeated rows are
    scanned each; an empty table gives no rows. Documents are read twice, once
    for the word frequencies, and not shuffled.
    """
    templates = (*names, *notices)
    n_docs, counts = document_frequencies(docs, {w for t in templates for w in plain_words(t.text)}, text)
    place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("named", pa.bool_()), ("score", pa.float64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RareWordIndex(templates, n_docs, counts)
        for batch in small_batches(batches):
            sizes, found = [], []
            for value in column(batch, "text"):
                words = plain_words(value)
                sizes.append(len(words))
                found.append(
                    [
                        {"label": templates[t].label, "start": start, "named": t < len(names), "score": score}
                        for t, start, score in index.places(words)
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(place))], ["doc_id", "n_words", "places"]
            )

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan,
        f"doc_id {id_type(docs, doc_id)}, n_words long, places array<struct<label:string,start:long,named:boolean,score:double>>",
    )
