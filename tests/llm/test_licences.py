"""Licences from notices and from directories above."""

import math
import re
import textwrap
from collections import Counter

from sellscope.llm import licences

FILES = [
    (1, "a/LICENSE", "Released under the MIT License."),
    (2, "a/b/code.py", "x = 1\n# Licensed under the Apache License, Version 2.0.\ny = 2\n" + "long text\n" * 20_000),
    (3, "a/b/c/plain.txt", "nothing to see"),
    (4, "a/d/COPYING.txt", "This program is free software: you can redistribute it under the terms of the GNU General Public License, version 3."),
    (5, "a/d/e/f.txt", None),
    (6, "top.txt", "a licence of some other kind that nobody knows about, with many more words than that"),
    (7, "ab/x.txt", ""),
    (8, None, "Licensed under CC BY-NC 4.0."),
    (9, "a/license.md/x", "text"),
    (10, "a/d/g/LICENSE", "our own rules"),
    (10, "a/d/g/LICENSE", "our own rules"),
    (None, "a/d/g/h", "text"),
]


def test_notices_and_inheritance(spark):
    table = spark.createDataFrame([(*f, "x") for f in FILES], "doc_id long, path string, text string, licence string").repartition(3)
    found = sorted([(r["key"], r["licence"], r["found_in"]) for r in licences.scan(table).collect()], key=str)
    assert found == sorted([
        (1, "MIT", "a/LICENSE"), (2, "Apache-2.0", "a/b/code.py"), (3, "MIT", "a"), (4, "GPL-3.0", "a/d/COPYING.txt"), (5, "GPL-3.0", "a/d"),
        (6, None, None), (7, None, None), (8, "CC-BY-NC-4.0", ""), (9, "MIT", "a"), (10, "GPL-3.0", "a/d"), (10, "GPL-3.0", "a/d"), (None, "GPL-3.0", "a/d"),
    ], key=str)
    assert licences.scan(table.limit(0)).count() == 0


def test_a_licence_at_the_root_reaches_all(spark):
    table = spark.createDataFrame([(1, "LICENSE", "Released under the MIT License."), (2, "x/y/z", "text"), (3, "w", None)], "doc_id long, path string, text string")
    assert {(r["key"], r["licence"], r["found_in"]) for r in licences.scan(table).collect()} == {(1, "MIT", "LICENSE"), (2, "MIT", ""), (3, "MIT", "")}


MIT = """The MIT License (MIT)

Copyright (c) 2019-2021 Some Person and the other authors

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
# Made up for the test: legal wording of no known licence.
OWN_RULES = """Licence of the Example Tool. You may use the software and its documentation inside your company. You may not copy, modify, sell or distribute the software to any other person without the written permission of the owner. The software is provided as is, without warranty of any kind, and in no event shall the owner be liable for any damages arising from the use of the software. This licence ends when you break any of its conditions."""


def test_complete_licence_files_pass_their_licence_on(spark):
    whole = dict(licences.whole_licences())
    texts = {"MIT": MIT, **{name: f"Copyright 2020 Some Person\n\n{text}" for name, text in whole.items() if name != "MIT"}}
    texts["Apache-2.0"] = whole["Apache-2.0"].split("APPENDIX")[0]
    rows = [(f"{name} {part}", f"{name}/{part}", text if part == "LICENSE" else "x = 1") for name, text in [*texts.items(), ("own", OWN_RULES)] for part in ("LICENSE", "src/a.py")]
    found = {r["key"]: (r["licence"], r["found_in"]) for r in licences.scan(spark.createDataFrame(rows, "doc_id string, path string, text string")).collect()}
    assert {"MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "BSD-3-Clause"} <= set(texts)
    for name in texts:
        assert found[f"{name} LICENSE"] == (name, f"{name}/LICENSE") and found[f"{name} src/a.py"] == (name, name)
    assert found["own LICENSE"] == found["own src/a.py"] == (None, None)


def plain_scores(text, templates):
    """TF-IDF cosines of a text with all templates."""
    terms = lambda t: Counter(re.findall(licences.TERM, t.lower()))
    known = [terms(t) for _, t in templates]
    seen = Counter(w for t in known for w in t)
    rarity = lambda w: math.log((len(known) + 1) / (seen[w] + 1)) + 1 if w in seen else math.log(len(known) + 1) + 1
    vector = lambda t: {w: n * rarity(w) for w, n in t.items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    own = vector(terms(text))
    return [(sum(x * v.get(w, 0) for w, x in own.items()) / length(own) / length(v), name) for v, (name, _) in zip(map(vector, known), templates)]


def test_scores_equal_plain_python(spark):
    templates = licences.TEMPLATES + licences.whole_licences()
    texts = {i: f"# {t}" for i, (_, t) in enumerate(licences.TEMPLATES)}
    found = {r["key"]: r for r in licences.scan(spark.createDataFrame([(i, f"{i}.py", t) for i, t in texts.items()], "doc_id long, path string, text string")).collect()}
    for i, text in texts.items():
        score, name = max((round(s, 9), n) for s, n in plain_scores(text, templates))
        assert (found[i]["licence"], round(found[i]["score"], 6)) == (name, round(score, 6))


def test_headers_as_files_carry_them(spark):
    wrap = lambda text, mark: "\n".join(f"{mark} {line}".rstrip() for part in text.split("\n") for line in (textwrap.wrap(part, 70) or [""]))
    whole = dict(licences.whole_licences())
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    texts = {
        "MIT": [wrap(MIT, "#"), wrap(MIT, "//"), "// SPDX-License-Identifier: MIT"],
        "BSD-3-Clause": [wrap("Copyright (c) 2020, Some Person\n\n" + whole["BSD-3-Clause"], " *")],
        "MPL-2.0": ["/* " + wrap(mpl, " *")[3:] + " */", wrap(mpl, "#")],
        "Apache-2.0": ["# SPDX-License-Identifier: Apache-2.0"],
        "GPL-2.0": ["/* SPDX-License-Identifier: GPL-2.0-only */", "; SPDX-License-Identifier: GPL-2.0-or-later"],
        "GPL-3.0": [wrap(gpl, "#")],
    }
    rows = [(f"{name} {i}", f"{name}{i}.c", f"{t}\nint x = 1;\n" + "x += 1;\n" * 50) for name, found in texts.items() for i, t in enumerate(found)]
    rows.append(("None 0", "none.c", "# a comment\n" * 20_000 + "x = 1"))
    found = {r["key"]: str(r["licence"]) for r in licences.scan(spark.createDataFrame(rows, "doc_id string, path string, text string")).collect()}
    assert found == {key: key.split(" ")[0] for key in found} and len(found) == len(rows)
