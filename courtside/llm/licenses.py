"""Licence notices in documents, by diagonal voting of word k-grams.

A template's k-gram at word ``t`` that occurs in a document at word ``d`` votes for the diagonal
``d - t``: a copy of the template puts all its votes on one diagonal, or on neighbouring ones where
words were added or left out. A few neighbouring diagonals form a band, a band counts if enough of
the template's words are found in it, and bands that touch are one span. Votes far apart in a long
text never add up."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.batches import text_slices, texts_of
from courtside.llm.storage import stored
from courtside.llm.words import shingles, words_of

GRAM_WORDS = 2
TABLE_BITS = 20


class Template(NamedTuple):
    """A text of two or more words."""

    label: str
    text: str
    coverage: float = 0.8  # share of its words that a copy must hold
    drift: int = 3  # words that may be added or left out in all


#: Short phrases that count wherever their words stand together.
PHRASES = (
    Template("cc-by", "cc by", 1.0, 0),
    Template("gpl", "general public license", 1.0, 0),
    Template("reserved", "all rights reserved", 1.0, 0),
)

#: Opening sentences of common notices.
NOTICES = (
    Template("mit", "released under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template("apache", "licensed under the Apache License, Version 2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
    ),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


#: Whole texts and notices. Half of one is enough, so that a copy without its opening counts.
LICENSES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
        OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        0.5,
        8,
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
        CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
        COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
        CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
        DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
        STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
        SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
        0.5,
        8,
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
        0.5,
        8,
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
        0.5,
        8,
    ),
    Template(
        "gpl",
        """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for
        more details. You should have received a copy of the GNU General Public License along with this program.""",
        0.5,
        8,
    ),
)


def template_grams(templates: tuple[Template, ...]) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Hash, template number and position of all k-grams, each with the words of the template that it
    covers, and the number of words of each template. 64 words form a part, and covered words are
    bits of a long; a k-gram that lies in two parts has a row for each."""
    words = words_of([t.text.encode() for t in templates])
    found, first = shingles(words, GRAM_WORDS)
    sizes = np.bincount(words.texts, minlength=len(templates))
    if any(sizes < GRAM_WORDS):
        raise ValueError("a template needs two words or more")
    starts = np.cumsum(sizes) - sizes
    rows = []
    for value, owner, at in zip(found.view(np.int64).tolist(), words.texts[first].tolist(), first.tolist()):
        at -= int(starts[owner])
        parts = {}
        for word in range(at, at + GRAM_WORDS):
            parts[word // 64] = parts.get(word // 64, 0) | 1 << word % 64
        rows += [(value, owner, at, part, int(np.uint64(bits).astype(np.int64))) for part, bits in parts.items()]
    return rows, sizes.tolist()


def document_grams(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """``doc_id``, a row number, ``n_words``, and as ``grams`` the hash and position of its k-grams.

    A hash that no template has cannot join, so a table of fixed size leaves most of them out
    before they reach Spark."""
    wanted = np.zeros(1 << TABLE_BITS, bool)
    wanted[hashes & np.uint64(len(wanted) - 1)] = True

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            words = words_of(texts_of(batch))
            sizes = np.bincount(words.texts, minlength=batch.num_rows)
            starts = np.cumsum(sizes) - sizes
            found, first = shingles(words, GRAM_WORDS)
            hit = np.flatnonzero(wanted[found & np.uint64(len(wanted) - 1)])
            owners = words.texts[first[hit]]
            edges = pa.array(np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32))
            pairs = pa.StructArray.from_arrays(
                [pa.array(found[hit].view(np.int64)), pa.array(first[hit] - starts[owners])], ["hash", "at"]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(edges, pairs)], ["doc_id", "n_words", "grams"]
            )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        read, "doc_id long, n_words long, grams array<struct<hash: long, at: long>>"
    )


def license_spans(grams: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """``doc_id``, ``template``, ``first_word``, ``last_word`` and ``coverage`` of every span that counts."""
    spark = grams.sparkSession
    rows, sizes = template_grams(templates)
    positions = spark.createDataFrame(rows, "hash long, template int, offset long, part int, words long")
    bounds = spark.createDataFrame(
        [(i, size, t.coverage, t.drift) for i, (t, size) in enumerate(zip(templates, sizes))],
        "template int, size int, least double, drift int",
    )
    places = [F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")]
    # Words found anywhere in a document come first: few have enough for a copy, and only those vote.
    likely = stored(
        grams.select("doc_id", F.explode("grams.hash").alias("hash"))
        .join(F.broadcast(positions), "hash")
        .groupBy("doc_id", "template", "part")
        .agg(F.bit_or("words").alias("words"))
        .groupBy("doc_id", "template")
        .agg(F.sum(F.bit_count("words")).alias("found"))
        .join(F.broadcast(bounds), "template")
        .filter(F.col("found") / F.col("size") >= F.col("least"))
        .groupBy("doc_id")
        .agg(F.collect_set("template").alias("likely")),
        "likely-licenses",
    )
    votes = (
        grams.join(likely, "doc_id")
        .select("doc_id", "likely", F.explode("grams").alias("gram"))
        .select("doc_id", "likely", "gram.hash", F.col("gram.at").alias("first_word"), (F.col("gram.at") + GRAM_WORDS - 1).alias("last_word"))
        .join(F.broadcast(positions), "hash")
        .filter(F.array_contains("likely", F.col("template")))
        .groupBy("doc_id", "template", (F.col("first_word") - F.col("offset")).alias("diagonal"), "part")
        .agg(*places, F.bit_or("words").alias("words"))
        .join(F.broadcast(bounds), "template")
    )
    # A band is named by its first diagonal; a diagonal lies in the bands of all that are near enough before it.
    bands = (
        votes.withColumn("band", F.explode(F.sequence(F.col("diagonal") - F.col("drift"), "diagonal")))
        .groupBy("doc_id", "template", "size", "least", "drift", "band", "part")
        .agg(*places, F.bit_or("words").alias("words"))
        .groupBy("doc_id", "template", "size", "least", "drift", "band")
        .agg(F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.sum(F.bit_count("words")).alias("found"))
        .withColumn("coverage", F.col("found") / F.col("size"))
        .filter("coverage >= least")
    )
    # A new span starts where the next band is too far away for one copy.
    order = Window.partitionBy("doc_id", "template").orderBy("band")
    gap = F.col("band") - F.lag("band").over(order) > F.col("drift")
    return (
        bands.withColumn("new", F.coalesce(gap, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(order))
        .groupBy("doc_id", "template", "span")
        .agg(*places, F.max("coverage").alias("coverage"))
        .drop("span")
    )


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES + LICENSES) -> DataFrame:
    """Licence labels of every document.

    Takes ``doc_id`` and ``text``, ignores other columns, and returns ``doc_id``, ``n_words``, ``n_base``
    (places of phrases), ``first_word`` and ``last_word`` (the first words of the first and last
    such place, from 0), ``base_labels`` (of phrases), ``labels`` (of all templates) and ``score`` (the
    best coverage; 0 without a label). Null and empty texts have no words and no labels; rows that
    repeat a doc_id are one document, whose places add up."""
    templates = phrases + notices
    hashes = np.array([row[0] for row in template_grams(templates)[0]], np.int64).view(np.uint64)
    read = stored(document_grams(docs, hashes), "license-grams")
    label = F.element_at(F.array(*(F.lit(t.label) for t in templates)), F.col("template") + 1)
    base = F.col("template") < len(phrases)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = license_spans(read, templates).groupBy("doc_id").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        joined(F.collect_set(F.when(base, label))).alias("base_labels"),
        joined(F.collect_set(label)).alias("labels"),
        F.max("coverage").alias("score"),
    )
    return read.drop("grams").join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
