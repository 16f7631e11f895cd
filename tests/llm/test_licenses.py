"""Licence texts, headers and names against a plain computation of all cosines."""

import math
import re
from collections import Counter

from changepulse.llm import licenses
from changepulse.llm.license_texts import NOTICES

TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"


def clearest_notice(passages):
    """The best template of all passages, with dictionaries and plain sums."""
    templates = [(name, Counter(re.findall(TERM, t.lower()))) for name, texts in NOTICES.items() for t in texts]
    spread = Counter(term for _, terms in templates for term in terms)
    found = []
    for passage in passages:
        own = Counter(re.findall(TERM, passage.lower()))
        weight = {t: math.log((1 + len(templates)) / (1 + spread[t])) + 1 for t in [*own, *spread]}
        length = math.sqrt(sum((n * weight[t]) ** 2 for t, n in own.items()))
        for name, terms in templates:
            norm = math.sqrt(sum((n * weight[t]) ** 2 for t, n in terms.items()))
            found.append((-round(sum(own[t] * n * weight[t] ** 2 for t, n in terms.items()) / norm / (length or 1), 6), name))
    return min(found)


def notices(spark, texts):
    files = spark.createDataFrame([(f"{k}/x", t, "clash") for k, t in enumerate(texts)], "path string, text string, line string")
    rows = licenses.own_licenses(files).collect()
    return [r.notice for r in sorted(rows, key=lambda r: int(r.path.split("/")[0]))]


def test_full_texts_headers_and_names(spark):
    mit, bsd2, bsd3, isc = (NOTICES[n][0] for n in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC"))
    code = "\n\nimport os\n" + "value = compute(value)\n" * 200
    # Made-up files with the usual notices.
    cases = [(mit.replace("(c)", "(c) 2019 Ann Example\n\n"), "MIT"), (bsd2, "BSD-2-Clause"), (bsd3, "BSD-3-Clause"), (isc, "ISC"),
             ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n" + "Preamble text. " * 3000, "GPL-3.0"),
             ("                    GNU LESSER GENERAL PUBLIC LICENSE\n    Version 2.1, February 1999\n\n" + "Preamble text. " * 30, "LGPL-2.1"),
             ("                                 Apache License\n                           Version 2.0, January 2004\n"
              "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS" + " of use" * 900, "Apache-2.0"),
             ("# " + NOTICES["Apache-2.0"][2].replace("\n", "\n# ") + code, "Apache-2.0"),
             ("/*\n * Copyright 2020 Ann\n *\n * " + NOTICES["GPL-3.0"][1].replace("\n", "\n * ") + "\n */" + code, "GPL-3.0"),
             ("// " + NOTICES["MIT"][1].replace("\n", "\n// ") + code, "MIT"),
             *[(f"# SPDX-License-Identifier: {n}{code}", n) for n in NOTICES], ("MIT License", "MIT"), ("BSD 3-Clause License", "BSD-3-Clause")]
    found = notices(spark, [text for text, _ in cases])
    assert [f and f.license for f in found] == [name for _, name in cases]


def test_cosine_equals_plain_sums(spark):
    lines = ["Released under the MIT license, see below", "This file is under the Apache License 2.0", "GNU General Public License version 2 applies",
             "Licensed under CC BY-SA 4.0. " * 3, "Use of this source code is governed by a license"]
    for line, found in zip(lines, notices(spark, lines), strict=True):
        distance, name = clearest_notice([line])
        assert (found and (found.license, found.cosine)) == ((name, -distance) if distance <= -licenses.MIN_COSINE else None)


def test_prose_and_odd_texts_have_no_licence(spark):
    texts = ["She lost her driving license on the way to the copyright office.", "The permission was granted free of charge to any person.",
             "Software licences differ: the MIT License is short, the GNU General Public License is long and asks for more of those who share.",
             None, "", "\n" * 100_000, "licensed " + "-".join(["ab"] * 20_000), "license " * 100_000]
    assert notices(spark, texts) == [None] * len(texts)
    assert licenses.license_scan(spark.createDataFrame([], "path string, text string")).count() == 0
