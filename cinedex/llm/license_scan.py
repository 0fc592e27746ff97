"""Find licence notices in documents.

A sparse logistic regression on word unigrams and bigrams tells licence families, other licences and
ordinary text apart.  It scores every line, and the words from its start on up to the next blank
line, as notices are often wrapped.  Where the calibrated probability of a licence is reached, a
template of the likeliest family confirms it.  Without such a template the notice is of an unknown
family.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.text_arrays import hash_spans, mix, split_words, text_slices
from cinedex.session import read_table, ship_package

#: Common notices of each family; versions and names vary in practice.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Apache License, Version 2.0", "Apache License 2.0", "SPDX-License-Identifier: Apache-2.0",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Licensed under the BSD 3-Clause License.", "BSD 2-Clause License", "BSD 3-Clause License", "BSD License",
            "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause"],
    "cc": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
           "SPDX-License-Identifier: CC-BY-4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "Released under GPLv3.", "Released under the GPL.", "Licensed under GPLv2.", "GNU General Public License v3.0",
            "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only"],
    "mit": ["The MIT License (MIT)", "MIT License", "SPDX-License-Identifier: MIT", "Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0"],
}
FAMILIES = tuple(TEMPLATES)
#: Notices of other families, which show the model what licences have in common.
OTHERS = ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
          "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
          "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0.",
          "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely.",
          "This is free and unencumbered software released into the public domain.",
          "Distributed under the Boost Software License, Version 1.0.", "SPDX-License-Identifier: LGPL-2.1-or-later",
          "This file is provided under the terms of the Artistic License 2.0.", "Licensed under the EUPL.", "Released under the zlib License.",
          "Licensed under the LGPL.", "Licensed under the AGPL 3.0.", "SPDX-License-Identifier: ISC", "Distributed under the ISC License.",
          "This project is licensed under the terms of the Common Development and Distribution License."]
#: Ordinary sentences, made up for training, with words that notices also use.
LOOKALIKES = ["You need a driving license to rent a car.", "The bar lost its liquor license in March.", "He was licensed to practise medicine in two states.",
              "The school teaches free software to all its pupils.", "You may use the free map at the station.", "Many people use software to draw.",
              "Free software is written by people all over the world.", "The band released a record under a new name.", "The firm was sold under a new name in June.",
              "The hotel is licensed for weddings.", "The shop is licensed to sell wine.", "The pub was licensed in 1820.", "Permission to enter the park was granted by the mayor.",
              "Nobody had permission to use the hall.", "The garden is open to the general public.", "The prisoners were released under an old law.",
              "She studied at MIT before she moved to Boston.", "The Apache lived in the south west.", "The plan is subject to the terms of the contract.",
              "Leaflets were distributed under the doors.", "The license plate was under the table.", "Public transport is free of charge on Sundays.",
              "The source of the river is in the mountains.", "The castle came into the public domain of the town.", "A fishing license costs ten euros.",
              "The version of the story that he told was modified.", "The taxi driver was licensed under the old rules.", "The work was done under a bridge."]
FEATURES = 1 << 18
#: Ordinary paragraphs that the model is fitted and calibrated on.
BACKGROUND = 20_000
#: Share of a template's words that a confirmed paragraph holds in order of appearance.
CONFIRMED = 0.7
#: Least probability of a licence where no template confirms it, for the notice's first line alone.
UNCONFIRMED = 0.8
#: Most words of a wrapped notice, with what comes before it on its first line.
SPAN = 60
#: Windows scored at a time, which bounds the memory of texts with very short lines.
_WINDOWS = 1 << 14
_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
#: Word pairs without which a template's family is another one, such as the Lesser GPL.
_NAMED = {"gpl": ("gnu", "general")}
_SENTENCE_END = re.compile(r"[.:;!?]\W*$")


def _paragraphs(data, offsets):
    """Words of a slice of texts, the bounds of its non-blank lines, their texts' rows and their paragraphs' last lines."""
    starts, ends, first = split_words(data, offsets)
    breaks = np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1])
    bounds = np.unique(np.searchsorted(starts, np.sort(breaks)))
    bounds = np.append(bounds[bounds < len(starts)], len(starts))
    row = np.searchsorted(offsets, starts[bounds[:-1]], "right") - 1
    breaks = np.cumsum(data == 10)
    inner = bounds[1:-1]
    apart = (row[1:] != row[:-1]) | (breaks[starts[inner]] - breaks[ends[inner - 1] - 1] > 1)
    last = np.append(np.flatnonzero(apart), len(row) - 1)
    return starts, ends, bounds, row, last[np.searchsorted(last, np.arange(len(row)))]


def _features(words, bounds):
    """Feature number and paragraph of every unigram and bigram."""
    paragraph = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pair = np.flatnonzero(paragraph[1:] == paragraph[:-1])
    grams = np.concatenate([words, mix(words[pair] * np.uint64(3) + words[pair + 1])])
    return (grams % np.uint64(FEATURES)).astype(np.int64), np.concatenate([paragraph, paragraph[pair]])


@dataclass
class LicenceModel:
    """Weights per feature and class (other licences and ordinary text last), and the least accepted probability."""

    weights: np.ndarray
    bias: np.ndarray
    accepted: float

    def probabilities(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        feature, paragraph = _features(words, bounds)
        n = len(bounds) - 1
        size = np.sqrt(np.maximum(1, np.bincount(paragraph, minlength=n)))
        used = np.flatnonzero(self.used[feature])
        score = np.stack([np.bincount(paragraph[used], self.weights[feature[used], c], n) for c in range(len(self.bias))], 1)
        score = score / size[:, None] + self.bias
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def __post_init__(self):
        self.used = np.abs(self.weights).max(1) > 0


def _encode(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    words, bounds = [], [0]
    for _, offsets, data in text_slices(pa.array(lines, pa.string())):
        starts, ends, first = split_words(data, offsets)
        words.append(hash_spans(data, starts, ends))
        bounds += (first[1:] + bounds[-1]).tolist()
    return np.concatenate(words), np.array(bounds)


def _variants(rng, templates, background, n):
    """Notices as documents carry them: alone, cut short, or with ordinary words around them; and these words."""
    out, around = [], []
    for _ in range(n):
        words = templates[rng.integers(len(templates))].split()
        if rng.random() < 0.3:
            words = words[:max(4, int(len(words) * rng.uniform(0.6, 1)))]
        if rng.random() < 0.4 and background:
            extra = background[rng.integers(len(background))].split()[:12]
            words = extra + words if rng.random() < 0.5 else words + extra
            around.append(" ".join(extra))
        out.append(" ".join(words))
    return out, around


def fit_licence_model(background: list[str], seed: int = 5, epochs: int = 12, per_family: int = 400) -> LicenceModel:
    """Fit on templates and ordinary paragraphs; half of the latter only calibrate the threshold."""
    rng = np.random.default_rng(seed)
    phrases = [_plain(t) for own in (*TEMPLATES.values(), OTHERS) for t in own]
    pairs = {p for phrase in phrases for p in _pairs(phrase)}
    # Neither notices, nor single lines of wrapped ones, nor wordings close to them are ordinary text.
    background = [b for b in background if not any(p in _plain(b) for p in phrases)
                  and (not (own := _pairs(_plain(b))) or 3 * sum(p in pairs for p in own) < len(own))]
    half = len(background) // 2
    lines, labels = list(background[:half]), [len(FAMILIES) + 1] * half
    for c, templates in enumerate((*TEMPLATES.values(), OTHERS, LOOKALIKES)):
        made, around = _variants(rng, templates, background[:half] + LOOKALIKES, per_family)
        lines += made + around
        labels += [c] * len(made) + [len(FAMILIES) + 1] * len(around)
    # Words that no notice has say nothing of a licence, whatever the background holds.
    lines += [" ".join(f"{x:x}" for x in rng.integers(1 << 40, 1 << 44, size)) for size in rng.integers(1, 12, 4 * per_family)]
    labels += [len(FAMILIES) + 1] * (4 * per_family)
    words, bounds = _encode(lines)
    feature, paragraph = _features(words, bounds)
    order = np.argsort(paragraph, kind="stable")
    feature, at = feature[order], np.searchsorted(paragraph[order], np.arange(len(lines) + 1))
    labels, classes = np.array(labels), len(FAMILIES) + 2
    weights, bias, seen = np.zeros((FEATURES, classes)), np.zeros(classes), np.full(FEATURES, 1e-8)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(lines)), max(1, len(lines) // 64)):
            each = at[rows + 1] - at[rows]
            f = feature[np.repeat(at[rows] - (np.cumsum(each) - each), each) + np.arange(each.sum())]
            own, size = np.repeat(np.arange(len(rows)), each), np.sqrt(np.maximum(1, each))
            score = np.stack([np.bincount(own, weights[f, c], len(rows)) for c in range(classes)], 1) / size[:, None] + bias
            score = np.exp(score - score.max(1, keepdims=True))
            error = score / score.sum(1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            step = (error / size[:, None])[own]
            np.add.at(seen, f, (step ** 2).sum(1))
            np.subtract.at(weights, f, 0.5 * step / np.sqrt(seen[f])[:, None])
            bias -= 0.05 * error.mean(0)
    weights[np.abs(weights) < 1e-3] = 0
    model = LicenceModel(weights.astype(np.float32), bias, 0.5)
    if half:
        unseen = 1 - model.probabilities(*_encode(background[half:]))[:, -1]
        model.accepted = float(min(0.9, max(0.5, np.quantile(unseen, 0.999))))
    return model


def _plain(text: str) -> str:
    return " ".join(_WORD.findall(text.lower()))


def _pairs(plain: str) -> list[tuple[str, str]]:
    words = plain.split()
    return list(zip(words, words[1:]))


def template_match(text: str, family: str) -> tuple[float, str]:
    """Largest share of a template's words that ``text`` holds as one common run of word pairs."""
    pairs = set(_pairs(_plain(text)))
    best = (0.0, "")
    for template in TEMPLATES[family]:
        own = _pairs(_plain(template))
        if (named := _NAMED.get(family)) in own and named not in pairs:
            continue
        share = sum(p in pairs for p in own) / len(own)
        best = max(best, (share, template))
    return best


def _line_chances(model: LicenceModel, words: np.ndarray, bounds: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class probabilities of every line, or of the words from its start on if those look more like a licence.

    Also returns each line's own probability of any licence.
    """
    chances = model.probabilities(words, bounds)
    own_chance = 1 - chances[:, -1]
    stop = np.minimum(bounds[:-1] + SPAN, bounds[last + 1])
    wrapped = np.flatnonzero(stop > bounds[1:])
    for i in range(0, len(wrapped), _WINDOWS):
        own = wrapped[i:i + _WINDOWS]
        each = stop[own] - bounds[own]
        at = np.append(0, np.cumsum(each))
        found = model.probabilities(words[np.repeat(bounds[own] - at[:-1], each) + np.arange(at[-1])], at)
        better = found[:, -1] < chances[own, -1]
        chances[own[better]] = found[better]
    return chances, own_chance


def notices_in(lines: dict[int, str], likely: dict[int, str], alone: set[int], last: np.ndarray) -> list[tuple[int, str, float, str | None]]:
    """Notices that start at the ``likely`` lines: line, family, share of the template and template.

    ``likely`` holds the family that the model predicts for each of these lines, ``alone`` those that look like
    a licence without the lines below, ``lines`` their texts and those that may continue them, ``last``
    each line's last one in its paragraph.  The fullest match in the fewest lines comes first; notices
    don't overlap, and each runs to the end of its sentence.
    """
    matches = []
    for i, family in likely.items():
        text, most = "", CONFIRMED - 1e-9
        for j in range(i, int(last[i]) + 1) if family in TEMPLATES else ():
            # The first line counts whole; others up to the span.
            text = lines[i] if j == i else " ".join([text, *lines[j].split()[:SPAN - len(text.split())]])
            share, template = template_match(text, family)
            if share > most:
                most = share
                matches.append((-share, j - i, i, family, template))
            if len(text.split()) >= SPAN:
                break
    taken, found = set(), []

    def take_sentence(j):
        while j < last[j] and j + 1 not in taken and not _SENTENCE_END.search(lines.get(j, ".")):
            j += 1
            taken.add(j)

    for share, more, i, family, template in sorted(matches):
        if taken.isdisjoint(range(i, i + more + 1)):
            taken.update(range(i, i + more + 1))
            found.append((i, family, -share, template))
    for i, more in [(i, more) for share, more, i, family, template in matches if (i, family, -share, template) in found]:
        take_sentence(i + more)
    for i in likely:
        if i in alone and i not in taken:
            found.append((i, "unknown", 0.0, None))
            taken.add(i)
            take_sentence(i)
    return sorted(found, key=lambda x: x[0])


def _scan(shared):
    def run(batches):
        model = shared.value
        for batch in batches:
            ids, out = batch.column(0), []
            for row, offsets, data in text_slices(batch.column(1)):
                starts, ends, bounds, rows, last = _paragraphs(data, offsets)
                if not len(starts):
                    continue
                chances, own = _line_chances(model, hash_spans(data, starts, ends), bounds, last)
                names = (*FAMILIES, "unknown")
                likely = {i: names[int(chances[i, :-1].argmax())] for i in np.flatnonzero(1 - chances[:, -1] >= model.accepted).tolist()}
                alone = set(np.flatnonzero(own >= max(UNCONFIRMED, model.accepted)).tolist())
                near = {j for i in likely for j in range(i, min(i + SPAN, int(last[i])) + 1)}
                lines = {j: data[starts[bounds[j]]:ends[bounds[j + 1] - 1]].tobytes().decode() for j in near}
                for i, family, share, template in notices_in(lines, likely, alone, last):
                    chance = 1 - chances[i, -1] if template is None else chances[i, FAMILIES.index(family)]
                    out.append((ids[row + int(rows[i])].as_py(), int(starts[bounds[i]]) - int(offsets[rows[i]]), family,
                                float(chance), share, template))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                                 names=["doc_id", "first_byte", "family", "probability", "confirmed", "template"])
    return run


def licence_notices(docs: DataFrame, background: int = BACKGROUND) -> DataFrame:
    """Lines, or runs of lines without a blank one between them, that state a licence.

    ``docs`` needs ``doc_id`` and ``text``.  The model is fitted on the templates and on at most
    ``background`` lines from documents chosen by a hash of their ids; all texts are then scanned
    whole.  Returns ``doc_id``, ``first_byte`` of the notice's first line in its UTF-8 text, ``family``,
    ``probability``, ``confirmed`` (share of the template found) and ``template``.  Notices of other
    families are ``unknown``, with share 0 and no template.  Null and empty texts have no notices;
    rows that repeat are each reported.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    # A few lines of each chosen document, so that one long text doesn't fill the sample.
    chosen = texts.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(background // 4)
    lines = (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", F.explode(F.slice(F.split("text", "\n"), 1, 4)).alias("line"))
             .select(F.substring("line", 1, 2000).alias("line")).toPandas()["line"])
    model = fit_licence_model(sorted(x for x in lines if x.strip()))
    return texts.mapInArrow(_scan(spark.sparkContext.broadcast(model)),
                            "doc_id bigint, first_byte bigint, family string, probability double, confirmed double, template string")


def licence_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(read_table(spark, tables_dir, "documents"))
