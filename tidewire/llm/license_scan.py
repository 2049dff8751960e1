"""Find licence notices in texts with an exact set-similarity join.

A template is the set of words of a notice.  A text block, which is a run of as many
words as the notice has, meets the template when it holds at least a given share of
that set.  Such a block must hold one of the template's rarest words: of ``n`` words,
``o`` of which are needed, one of the first ``n - o + 1`` by global frequency.  So only
the surroundings of these words are looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.batches import bound_batches
from tidewire.llm.probing import KeySet, count_shingles, lower_words, word_hashes
from tidewire.llm.words import texts

CONTAINMENT = 0.8
# Words whose surroundings are looked at together.
SPAN_WORDS = 1 << 13

# Names that a licence goes by in running text; their words must stand together.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Openings of the standard notices, as their licences give them.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
              "except in compliance with the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the "
           "GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
           "fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}


class Block(NamedTuple):
    """Words ``start`` to ``end`` hold up to ``containment`` of a template's words."""

    label: str
    start: int
    end: int
    containment: float


class _Template(NamedTuple):
    label: str
    words: np.ndarray  # distinct, rarest first
    length: int        # words of the notice, repeats included
    needed: int


class _Phrase(NamedTuple):
    label: str
    words: np.ndarray
    rarest: int


def _meeting(template: _Template, hashes: np.ndarray, reach: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``reach`` words between ``low`` and ``high`` meet the template, and how many of its words they hold."""
    starts, shares = [], []
    for first in range(low, high - reach + 1, SPAN_WORDS):
        held = hashes[first:min(first + SPAN_WORDS + reach - 1, high), None] == template.words[None, :]
        total = np.concatenate([np.zeros((1, held.shape[1]), np.int32), np.cumsum(held, axis=0, dtype=np.int32)])
        share = ((total[reach:] - total[:-reach]) > 0).sum(axis=1)
        good = np.flatnonzero(share >= template.needed)
        starts.append(first + good)
        shares.append(share[good])
    return np.concatenate(starts), np.concatenate(shares)


def _blocks(template: _Template, hashes: np.ndarray, at: np.ndarray) -> list[Block]:
    """Blocks of one document that meet the template; ``at``: where its rarest words stand."""
    out: list[Block] = []
    reach = min(template.length, len(hashes))
    if reach < template.needed or not len(at):
        return out
    # Windows around the rare words, without looking twice at what several of them reach.
    gaps = np.flatnonzero(np.diff(at) >= reach)
    for low, high in zip(at[np.append(0, gaps + 1)], at[np.append(gaps, len(at) - 1)], strict=True):
        low, high = max(0, low - reach + 1), min(len(hashes), high + reach)
        good, share = _meeting(template, hashes, reach, low, high)
        cuts = np.flatnonzero(np.diff(good) >= reach) + 1
        for run, held in zip(np.split(good, cuts), np.split(share, cuts), strict=True) if len(good) else ():
            out.append(Block(template.label, int(run[0]), int(run[-1] + reach),
                             float(held.max() / len(template.words))))
    return out


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, phrases = shared.value
        prefixes = [t.words[:len(t.words) - t.needed + 1] for t in templates]
        rare = KeySet(np.concatenate([*prefixes, [p.words[p.rarest] for p in phrases]]).astype(np.uint64))
        for batch in batches:
            rows = []
            for part in texts(batch.column(1)):
                words, hashes = lower_words(part)
                at, key = rare.find(hashes)
                found = rare.keys[key]
                cut = np.searchsorted(at, words.first)
                for k, (low, high) in enumerate(zip(words.first, words.first[1:], strict=False)):
                    here, own = at[cut[k]:cut[k + 1]] - low, found[cut[k]:cut[k + 1]]
                    places, blocks = [], []
                    if len(here):
                        document = hashes[low:high]
                        for p in phrases:
                            starts = here[own == p.words[p.rarest]] - p.rarest
                            places += [Block(p.label, int(s), int(s + len(p.words)), 1.0) for s in starts
                                       if s >= 0 and np.array_equal(document[s:s + len(p.words)], p.words)]
                        for t, prefix in zip(templates, prefixes, strict=True):
                            blocks += _blocks(t, document, here[np.isin(own, prefix)])
                    rows.append({"n_words": int(high - low), "phrases": [b._asdict() for b in sorted(places, key=lambda b: b.start)],
                                 "blocks": [b._asdict() for b in blocks]})
            block = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                        ("containment", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r["n_words"] for r in rows], pa.int64()),
                 pa.array([r["phrases"] for r in rows], block), pa.array([r["blocks"] for r in rows], block)],
                names=["doc_id", "n_words", "phrases", "blocks"])
    return run


def scan_licenses(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and notices of every text.

    Returns one row per input row: doc_id, n_words, phrases (every place where a phrase's
    words stand together) and blocks (every run of words that meets a template, with the
    highest share it holds), both as arrays of label, start, end (exclusive) and
    containment.  Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  A text shorter than a notice is one block; a null text has no words.
    """
    notices = {label: word_hashes(text) for label, text in templates.items()}
    names = [(label, word_hashes(text)) for text, label in phrases.items()]
    counts = count_shingles(docs, text_col, {1: np.concatenate([*notices.values(), *(w for _, w in names)])})

    def rarity(word: int) -> tuple[int, int]:
        return counts.get(int(word), 0), int(word)

    prepared = [_Template(label, np.array(sorted(set(words.tolist()), key=rarity), np.uint64), len(words),
                          max(1, math.ceil(containment * len(set(words.tolist())) - 1e-9)))
                for label, words in notices.items()]
    sought = [_Phrase(label, words, min(range(len(words)), key=[rarity(w) for w in words].__getitem__))
              for label, words in names]
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((prepared, sought))
    block = "array<struct<label:string,start:bigint,end:bigint,containment:double>>"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _scan(shared), f"doc_id long, n_words long, phrases {block}, blocks {block}")
