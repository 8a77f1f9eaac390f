"""Find licence notices, standard headers and licence texts, one paragraph at a time, and name their licence.

Each known notice is laid over the stretch of a paragraph that covers most of it, so text around a notice doesn't hide
it. A logistic regression over single words and word pairs then tells families of licences from ordinary text. It is
trained on the notices below, each also in parts, and on a bounded sample of the corpus as the unknown class. The level
of certainty that a notice needs is calibrated on the look-alikes in all whole texts that training left out. A notice that
names its licence counts only if the paragraph names the same one: others differ from it in little else.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comanda.llm.tables import checkpoint

UNKNOWN = "unknown"
#: Usual notices of each family.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "Released under the GNU AGPL version 3 or later."],
    "apache": ["Licensed under the Apache License, Version 2.0.", "This project is released under the Apache License 2.0.", "You may obtain a copy of the Apache License at apache.org."],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Released under the terms of the BSD license.", "Use of this source code is governed by a BSD-style license."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License."],
    "epl": ["Licensed under the Eclipse Public License 2.0.", "This program is made available under the terms of the Eclipse Public License 2.0."],
    "gpl": ["Licensed under the GNU General Public License, version 3.", "This work is licensed under the GNU General Public License, version 3.", "Released under the GNU GPL version 2 or later.", "You can redistribute it under the terms of the GNU General Public License."],
    "isc": ["Licensed under the ISC License.", "Released under the terms of the ISC license."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3.", "Released under the GNU LGPL version 2.1 or later."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.", "This software is distributed under the terms of the MIT License."],
    "mpl": ["This file is subject to the terms of the Mozilla Public License, version 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "zlib": ["Licensed under the zlib License.", "Released under the terms of the zlib license."],
}
#: How texts name each licence, as a pattern over lower-case words with single spaces between them.
_CC = r"\b(?:cc[ -]by|(?:commons|cc) attribution)%s(?![ -](?:nc|nd|sa|non|no|share))"
NAMES = {
    "agpl": r"\b(?:affero general public|agpl)", "apache": r"\bapache\b", "bsd": r"\bbsd\b", "cc-by": _CC % "",
    "cc-by-nc": _CC % "[ -](?:nc|non-?commercial)", "cc-by-nc-nd": _CC % "[ -](?:nc|non-?commercial)[ -](?:nd|no-?deriv[a-z]*)",
    "cc-by-nc-sa": _CC % "[ -](?:nc|non-?commercial)[ -](?:sa|share-?alike)", "cc-by-nd": _CC % "[ -](?:nd|no-?deriv[a-z]*)",
    "cc-by-sa": _CC % "[ -](?:sa|share-?alike)", "epl": r"\b(?:eclipse public|epl)\b", "gpl": r"\b(?:gnu general public|(?<!lesser )(?<!library )(?<!affero )general public license|gpl)",
    "isc": r"\bisc\b", "lgpl": r"\b(?:(?:lesser|library) general public|lgpl)", "mit": r"\bmit\b", "mpl": r"\b(?:mozilla public|mpl)\b", "zlib": r"\bzlib\b",
}
#: Clauses of standard headers and licence texts, about as long as a line of them.
CLAUSES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License)", "you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software", "distributed under the License is distributed on an AS IS BASIS",
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied", "See the License for the specific language governing permissions and limitations under the License",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification", "are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice", "Redistributions in binary form must reproduce the above copyright notice",
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
        "Neither the name of the copyright holder nor the names of its contributors", "may be used to endorse or promote products derived from this software without specific prior written permission",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "either version 3 of the License, or (at your option) any later version", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy", "of this software and associated documentation files (the Software), to deal",
        "in the Software without restriction, including without limitation the rights", "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
        "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ],
}
FAMILIES = [UNKNOWN, *sorted(NOTICES)]
FEATURES = 1 << 12
#: About so many paragraphs, and as many look-alikes of notices, teach the unknown class.
SAMPLE_PARAGRAPHS = 5_000
#: Share of the look-alikes kept from training that must stay below the level of certainty.
CALIBRATED_SHARE = 0.999
#: Share of a notice's word pairs that a stretch of the paragraph must hold.
LEAST_SHARED = 0.5
#: A paragraph isn't an example of ordinary text if it shares so much with a notice, as a share of the shorter of both.
SURELY_SHARED = 0.75


def _words(text: str | Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))


def _featured(paragraphs: DataFrame) -> DataFrame:
    """Adds ``pairs`` and ``features`` to rows with ``text``."""
    rows = paragraphs.withColumn("words", _words("text")).withColumn("pairs", _pairs(F.col("words")))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(rows.withColumn("grams", F.concat("words", "pairs"))).drop("words", "grams")


def _known() -> list[tuple[str, str]]:
    return [(name, notice) for of in (NOTICES, CLAUSES) for name, all_of in of.items() for notice in all_of]


def _examples(notice: str) -> list[str]:
    """The notice with single words left out, and the halves of a long one, as line breaks leave them."""
    words = notice.split()
    halves = [words[: len(words) // 2 + 1], words[len(words) // 2 - 1 :]] if len(words) >= 10 else []
    return [" ".join(x) for x in [words, *halves, *(words[:k] + words[k + 1 :] for k in range(len(words)))]]


def _stretches(lines: DataFrame) -> DataFrame:
    """Every known notice that a stretch of ``text`` covers well enough: its family ``like``, ``shared`` and ``stretch``.

    ``overlap`` is what they share as a share of the shorter one; ``named`` is false if only the notice names its licence.
    """
    templates = []
    for name, notice in _known():
        words = re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", notice.lower())
        named = NAMES[name] if re.search(NAMES[name], " ".join(words)) else ""
        templates.append((name, named, len(words) - 1, list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))))
    fewest = min(LEAST_SHARED * len(held) for *_, held in templates)
    every = sorted({pair for *_, held in templates for pair in held})
    fields = ("like", "name", "n", "held")
    listed = F.array(*(F.struct(*(F.lit(x).alias(field) for field, x in zip(fields, template))) for template in templates))
    # Words and pairs are generated columns, so that no filter computes them again.
    rows = lines.select("*", F.explode(F.array(_words("text"))).alias("words")).select("*", F.explode(F.array(_pairs(F.col("words")))).alias("pairs"))
    rows = rows.where(F.size(F.filter("pairs", lambda pair: pair.isin(every))) >= fewest).select("*", F.explode(listed).alias("known"))
    held, n = F.col("known.held"), F.col("known.n")
    rows = rows.where(F.size(F.array_intersect("pairs", held)) >= LEAST_SHARED * F.size(held))
    starts = F.filter(F.sequence(F.lit(1), F.size("pairs")), lambda k: F.array_contains(held, F.get("pairs", k - 1)))
    shared = lambda k: F.size(F.array_intersect(F.slice("pairs", k, n), held)) / F.size(held)
    best = F.array_max(F.transform(starts, lambda k: F.struct(shared(k).alias("shared"), (-k).alias("before"))))
    rows = rows.select("*", F.explode(F.array(best)).alias("best")).where(F.col("best.shared") >= LEAST_SHARED)
    stretch = F.array_join(F.slice("words", -F.col("best.before"), n + 1), " ")
    shorter = F.least(F.size(held), F.size("pairs") + F.col("best.before") + 1)
    overlap = F.col("best.shared") * F.size(held) / shorter
    rows = rows.select(*lines.columns, "known", "best.shared", overlap.alias("overlap"), stretch.alias("stretch"))
    return rows.select(*lines.columns, "known.like", "shared", "overlap", F.rlike("stretch", F.col("known.name")).alias("named"), "stretch")


def _lines(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")).where(F.trim("text") != "")


def look_up(docs: DataFrame) -> DataFrame:
    """Every stretch of a paragraph that looks like a known notice, stored for :func:`train` and :func:`notices`."""
    return checkpoint(_stretches(_lines(docs)))


@dataclass(frozen=True)
class Model:
    """A fitted regression and the probability from which a paragraph counts as a notice."""

    regression: LogisticRegressionModel
    certain: float

    def predict(self, featured: DataFrame) -> DataFrame:
        """Adds ``family``, the likeliest one apart from unknown, and its ``probability``."""
        chances = vector_to_array("probability")
        known = F.slice(chances, 2, len(FAMILIES))
        names = F.array(*map(F.lit, FAMILIES[1:]))
        rows = self.regression.transform(featured).withColumn("known", known)
        best = F.element_at(names, F.array_position("known", F.array_max("known")).cast("int"))
        return rows.select(*featured.columns, best.alias("family"), F.array_max("known").alias("probability"))


def train(docs: DataFrame, found: DataFrame | None = None) -> Model:
    """Fit the regression on the notices and on samples of other text, and calibrate it on all other look-alikes.

    ``found`` is the result of :func:`look_up` for ``docs``, if it is there already. Lines that surely hold a notice are
    no examples of other text.
    """
    found = look_up(docs) if found is None else found
    notices = docs.sparkSession.createDataFrame([(FAMILIES.index(name), x) for name, n in _known() for x in _examples(n)], "label int, text string")
    surely = found.where(F.col("named") & (F.col("overlap") >= SURELY_SHARED)).select("text").distinct()
    alike = checkpoint(found.join(surely, "text", "left_anti").select(F.col("stretch").alias("text")).distinct())
    place = lambda n, *of: F.pmod(F.xxhash64(*of), F.lit(max(1, n or 0))) < SAMPLE_PARAGRAPHS
    kept = F.xxhash64("text", F.lit(1)) % 3 == 0
    n_lines = docs.agg(F.sum(F.size(F.split("text", "\n")))).first()[0]
    lines = _lines(docs).where(place(n_lines, "doc_id", "paragraph")).select("text").join(surely, "text", "left_anti")
    other = lines.unionByName(alike.where(~kept & place(alike.count(), "text")))
    rows = checkpoint(_featured(notices.unionByName(other.select(F.lit(0).alias("label"), "text"))).select("label", "features"))
    fitted = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial").fit(rows)
    if fitted.numClasses < len(FAMILIES):
        raise ValueError("the notices must cover all families")
    ordinary = Model(fitted, 0.5).predict(_featured(alike.where(kept)))
    level = ordinary.agg(F.percentile_approx("probability", F.lit(CALIBRATED_SHARE), F.lit(10_000))).first()[0]
    return Model(fitted, max(0.5, level or 0))


def notices(docs: DataFrame, model: Model, found: DataFrame | None = None) -> DataFrame:
    """Licence notices in whole texts: ``doc_id``, ``paragraph`` (from 0), ``family``, ``probability``, ``shared``, ``text``.

    Paragraphs are the lines of a text. One with notices of several families has a row for each; ``shared`` is the share
    of a known notice that it covers. Null and empty texts have none; repeated rows and null ids stay as they are.
    ``found`` is the result of :func:`look_up` for ``docs``, if it is there already.
    """
    found = look_up(docs) if found is None else found
    stretches = found.where("named").withColumnRenamed("text", "whole").withColumnRenamed("stretch", "text")
    found = model.predict(_featured(stretches)).where((F.col("probability") >= model.certain) & (F.col("family") == F.col("like")))
    best = F.max_by(F.struct("doc_id", "probability", "shared", F.col("whole").alias("text")), F.struct("shared", "probability")).alias("best")
    found = found.groupBy("row", "paragraph", "family").agg(best)
    return found.select("best.doc_id", "paragraph", "family", "best.probability", "best.shared", "best.text")
