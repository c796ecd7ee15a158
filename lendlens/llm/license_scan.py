"""Licences of files: notices matched to templates, then inherited from directories.

An SPDX identifier is taken as it stands. Otherwise whole files, then comments and
paragraphs, are compared with full licence texts and the usual headers, and last each
line that speaks of a licence with one-line notices, all by the cosine of their TF-IDF
vectors. A file without a notice of its own takes the licence of the nearest directory
above it that has a licence file.
"""

import json
import math
import re
import zlib
from collections import Counter
from functools import cache
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.llm.pseudonyms import _once

#: Notices by SPDX identifier, worded as their publishers ask.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Use of this source code is governed by a BSD 3-Clause license",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0-only": "This library is licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0-only": "This work is licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "Dedicated to the public domain under the CC0 1.0 license",
}
NOTICE = r"(?i)licen[cs]e|public domain|spdx|redistribution and use|permission (?:is|to)"
_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?\)*"
SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*({_ID}(?: +(?:AND|OR|WITH) +{_ID})*)"
COMMENT = r'''(?s)/\*.*?\*/|<!--.*?-->|""".*?"""'''
#: Between paragraphs stand lines without letters and digits; only empty ones end a comment of marked lines.
PARAGRAPH_END, BLOCK_END = r"\n[^A-Za-z0-9]*\n", r"\n\s*\n"
BUCKETS = 4096

_GNU = ("This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the "
        "Free Software Foundation; {version}.")
_GNU_REST = (" This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
             "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. You should have received a copy of the "
             "GNU {name} along with this {what}. If not, see <https://www.gnu.org/licenses/>.")
_GNU_NAMES = {"GPL-2.0": ("program", "General Public License", "2"), "GPL-3.0": ("program", "General Public License", "3"),
              "LGPL-2.1": ("library", "Lesser General Public License", "2.1"), "LGPL-3.0": ("library", "Lesser General Public License", "3"),
              "AGPL-3.0": ("program", "Affero General Public License", "3")}
_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
           "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Headers of source files and titles of licences, by SPDX identifier.
HEADERS = [
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
     '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language '
     "governing permissions and limitations under the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
     "this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    *[(f"CC-{k}-4.0", f"Creative Commons {name} 4.0 International Public License") for k, name in _CC.items()],
    *[(f"CC-{k}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for k, name in _CC.items()],
    *[(f"{k}-only", f"GNU {name} Version {n}") for k, (_, name, n) in _GNU_NAMES.items()],
    *[(f"{k}-{end}", (_GNU + rest).format(what=what, name=name, version=version.format(n)))
      for k, (what, name, n) in _GNU_NAMES.items() for rest in ("", _GNU_REST)
      for end, version in (("or-later", "either version {} of the License, or (at your option) any later version"), ("only", "version {} of the License"))],
]
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.[a-z]+)?$"


def _terms(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def template_vectors(templates: dict[str, str]) -> tuple[dict[str, dict[str, float]], dict[str, float], float]:
    """Unit TF-IDF vector of each template, the weight of each term, and that of unknown terms."""
    seen = Counter(t for text in templates.values() for t in set(_terms(text)))
    weight = {t: math.log((1 + len(templates)) / (1 + n)) + 1 for t, n in seen.items()}
    vectors = {}
    for name, text in templates.items():
        raw = {t: n * weight[t] for t, n in Counter(_terms(text)).items()}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        vectors[name] = {t: x / norm for t, x in raw.items()}
    return vectors, weight, math.log(1 + len(templates)) + 1


def _literal_map(values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def best_template(line: Column, templates: dict[str, str]) -> Column:
    """Struct (score, license) of the template nearest to a line."""
    vectors, weight, unknown = template_vectors(templates)
    add = lambda a, b: a + b
    terms = F.regexp_extract_all(F.lower(line), F.lit("[a-z0-9]+"), F.lit(0))
    vector = F.transform(F.array_distinct(terms), lambda t: F.struct(t.alias("term"), (
        F.size(F.filter(terms, lambda x: x == t)) * F.coalesce(F.try_element_at(_literal_map(weight), t), F.lit(unknown))).alias("weight")))
    norm = F.sqrt(F.aggregate(F.transform(vector, lambda v: v["weight"] * v["weight"]), F.lit(0.0), add))
    known = F.array(*[F.struct(F.lit(name).alias("license"), _literal_map(v).alias("vector")) for name, v in vectors.items()])
    scores = F.transform(known, lambda k: F.struct((F.aggregate(F.transform(
        vector, lambda v: v["weight"] * F.coalesce(F.try_element_at(k["vector"], v["term"]), F.lit(0.0))), F.lit(0.0), add) / norm).alias("score"),
        k["license"].alias("license")))
    return F.when(F.size(terms) > 0, F.array_max(scores))


@cache
def license_texts() -> tuple[tuple[str, str], ...]:
    """Full licence texts and headers with their SPDX identifiers."""
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in resources("lendlens.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")}
    # But for its name and one section, the Affero licence has the words of the general one.
    full["AGPL-3.0-only"] = re.sub("(?i)GNU General", "GNU Affero General", full["GPL-3.0-only"])
    return *sorted(full.items()), *HEADERS


@cache
def _text_weights(texts: tuple[tuple[str, str], ...]) -> tuple[str, float]:
    """JSON lines of the known terms, dealt into buckets by CRC-32, and the weight of unknown terms.

    A term has its own weight first, then its share in the unit vector of each text.
    """
    counts = [Counter(_terms(text)) for _, text in texts]
    seen = Counter(t for c in counts for t in c)
    weight = {t: math.log((1 + len(texts)) / (1 + n)) + 1 for t, n in seen.items()}
    raw = [{t: (1 + math.log(n)) * weight[t] for t, n in c.items()} for c in counts]
    norms = [math.sqrt(sum(x * x for x in r.values())) for r in raw]
    buckets: list[dict] = [{} for _ in range(BUCKETS)]
    for t, w in weight.items():
        buckets[zlib.crc32(t.encode()) % BUCKETS][t] = [round(w, 6), *[round(r[t] / n, 6) if t in r else 0 for r, n in zip(raw, norms, strict=True)]]
    return "\n".join(json.dumps(b, separators=(",", ":")) for b in buckets), math.log(1 + len(texts)) + 1


def nearest_text(passage: Column, texts: tuple[tuple[str, str], ...]) -> Column:
    """Struct (score, license) of the licence text or header nearest to a passage.

    Repeats of a term count by their logarithm, or the most common words would make
    any two long texts alike.
    """
    known, unknown = _text_weights(texts)
    # Plain strings, read where a term needs them: a literal of all numbers would slow down planning.
    lines = F.split(F.lit(known), "\n")
    names = F.array(*[F.lit(name) for name, _ in texts])
    add = lambda a, b: a + b

    def counted(terms: Column) -> Column:
        ends = F.filter(F.transform(terms, lambda t, i: F.when(F.get(terms, i + 1).eqNullSafe(t), -1).otherwise(i)), lambda i: i >= 0)
        return _once(ends, lambda e: F.transform(e, lambda i, k: F.struct(
            F.get(terms, i).alias("term"), (1 + F.log((i - F.coalesce(F.get(e, k - 1), F.lit(-1))).cast("double"))).alias("n"))))

    def scored(vector: Column) -> Column:
        weighted = F.transform(vector, lambda v: v["n"] * F.coalesce(F.get(v["known"], F.lit(0)), F.lit(unknown)))
        norm = F.sqrt(F.aggregate(F.transform(weighted, lambda w: w * w), F.lit(0.0), add))
        shares = F.aggregate(F.filter(vector, lambda v: v["known"].isNotNull()), F.array_repeat(F.lit(0.0), len(texts) + 1),
                             lambda sums, v: F.zip_with(sums, v["known"], lambda a, b: a + v["n"] * F.get(v["known"], F.lit(0)) * b))
        return _once(norm, lambda n: F.array_max(F.zip_with(F.slice(shares, 2, len(texts)), names, lambda x, name: F.struct(
            (x / n).alias("score"), name.alias("license")))))

    terms = F.array_sort(F.regexp_extract_all(F.lower(passage), F.lit("[a-z0-9]+"), F.lit(0)))
    entry = lambda buckets, term: F.try_element_at(F.from_json(
        F.get(buckets, (F.crc32(term.cast("binary")) % BUCKETS).cast("int")), "map<string,array<double>>"), term)
    vector = _once(lines, lambda buckets: F.transform(_once(terms, counted), lambda c: F.struct(c["n"].alias("n"), entry(buckets, c["term"]).alias("known"))))
    return _once(vector, lambda v: F.when(F.size(v) > 0, scored(v)))


def own_license(text: Column, templates: dict[str, str], least: float) -> Column:
    """Struct (score, license) of what a text says of its own licence; null if nothing reaches ``least``."""
    speaks = lambda passages: F.filter(passages, lambda p: p.rlike(NOTICE))
    enough = lambda best: _once(best, lambda b: F.when(b["score"] >= least, b))
    parts = F.array_distinct(speaks(F.concat(F.regexp_extract_all(text, F.lit(COMMENT), F.lit(0)), F.split(text, BLOCK_END), F.split(text, PARAGRAPH_END))))
    # One expression for the whole text and its parts, as it carries all known terms.
    near = F.transform(F.concat(F.array(text), parts), lambda p: nearest_text(p, license_texts()))
    by_text = _once(near, lambda n: F.coalesce(enough(F.get(n, F.lit(0))), enough(F.array_max(n))))
    by_line = enough(F.array_max(F.transform(speaks(F.split(text, r"\R")), lambda line: best_template(line, templates))))
    named = F.regexp_extract(text, SPDX, 1)
    return F.when(text.rlike(NOTICE), F.coalesce(F.when(named != "", F.struct(F.lit(1.0).alias("score"), named.alias("license"))), by_text, by_line))


def scan_licenses(files: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """``files`` with ``license``, ``license_score``, ``license_from`` and ``inherited``.

    ``files`` has ``path`` and ``text``. An SPDX expression in the text decides; else the
    whole text, then its comments and paragraphs, then its lines, as soon as the cosine
    with the nearest licence text, header or notice is ``least`` or more. Equal scores
    go to the identifier that sorts last. Files without one take that of the licence
    file (LICENSE, COPYING) in the nearest directory above, named in
    ``license_from``. Where a directory has several, the first by path counts. Null
    texts have no notice, null paths inherit nothing, repeated rows are treated alike,
    and columns named like the new ones are replaced.
    """
    names = ["license", "license_score", "license_from", "inherited"]
    own = files.drop(*names).withColumn("_best", own_license(F.col("text"), templates or TEMPLATES, least))
    own = own.withColumns({"_own": F.col("_best.license"),
                           "_directory": F.regexp_extract("path", "^(.*/)?[^/]*$", 1)}) 
    given = (own.where(F.col("path").rlike(LICENSE_FILE) & F.col("_own").isNotNull())
             .groupBy(F.col("_directory").alias("_above")).agg(F.min_by(F.struct(F.col("_own").alias("license"), F.col("path").alias("source")), "path").alias("_given")))
    parts = F.split(F.col("_directory"), "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.concat(F.slice(parts, F.lit(1), n - 1), F.array(F.lit(""))), "/"))
    directories = own.select("_directory").where("_directory is not null").distinct()
    nearest = (directories.select("_directory", F.explode(above).alias("_above")).join(given, "_above")
               .groupBy("_directory").agg(F.max_by("_given", F.length("_above")).alias("_given")))
    return (own.join(nearest, "_directory", "left").withColumns({
        "license": F.coalesce("_own", "_given.license"),
        "license_score": F.when(F.col("_own").isNotNull(), F.col("_best.score")),
        "license_from": F.when(F.col("_own").isNotNull(), F.col("path")).otherwise(F.col("_given.source")),
        "inherited": F.col("_own").isNull() & F.col("_given").isNotNull(),
    }).drop("_best", "_own", "_directory", "_given"))
