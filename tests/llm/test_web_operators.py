"""License notices and revisits on small made-up rows."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from bazaarflow.llm import licenses
from bazaarflow.llm.licenses import NOTICES, find_licenses
from bazaarflow.llm.revisits import canonical_url, resolve_revisits


def test_notices_are_found_with_their_differences(spark):
    rng = random.Random(7)
    words = lambda n: " ".join(rng.choice(["of", "the", "work", "under", "license", "x"]) for _ in range(n))
    docs, want = [(900, None), (901, ""), (902, "Licensed under")], set()
    for i in range(60):
        name, wording = NOTICES[i % len(NOTICES)]
        docs.append((i, f"{words(i)}\n{wording if i % 2 else ''}\n{words(9)}"))
        want |= {(i, name, i)} if i % 2 else set()
    docs.append((100, "so: This work is licensed under the GNU Special Public License, version 3."))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    got = find_licenses(rows).collect()
    assert {(r.doc_id, r.license, r.start) for r in got if r.doc_id < 100} == want
    changed = [r for r in got if r.doc_id == 100]
    assert [(r.license, r.missing, r.extra) for r in changed] == [("GPL-3.0", ["general"], ["special"])]
    assert find_licenses(rows.limit(0)).collect() == []


def test_words_that_tell_licenses_apart_must_match(spark):
    # Notices made up for the test.
    wordings = {
        "Released under the BSD License.": "BSD",
        "GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under the Mozilla Public License 2.0": "MPL-2.0",
        "see the GNU Lesser General Public License, version 2.1, for more": "LGPL-2.1",
        "released under the GNU GPL v2 or later": "GPL-2.0-or-later",
        "Distributed under the MIT licence": "MIT",
        "This work is licensed under the Creative Commons Attribution 3.0 license": "CC-BY-3.0",
        "Released under the Foo License.": None,
        "This work is licensed under the GNU Free Public License, version 3.": None,
    }
    rows = spark.createDataFrame(list(enumerate(wordings)), "doc_id long, text string")
    got = {r.doc_id: r.license for r in find_licenses(rows).collect()}
    assert [got.get(i) for i in range(len(wordings))] == list(wordings.values())


# Headers and texts as files hold them, with other names and wordings than the known ones.
FILES = {
    "MIT": """# Permission is hereby granted, free of charge, to any person obtaining a copy of
# this software and associated documentation files (the "Software"), to deal in
# the Software without restriction, including without limitation the rights to
# use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
# of the Software, and to permit persons to whom the Software is furnished to do
# so, subject to the following conditions:
#
# The above copyright notice and this permission notice (including the next
# paragraph) shall be included in all copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
# IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
# FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.  IN NO EVENT SHALL THE EXAMPLE
# PROJECT BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
# OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
# SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
    * Redistributions of source code must retain the above copyright
      notice, this list of conditions and the following disclaimer.
    * Redistributions in binary form must reproduce the above copyright
      notice, this list of conditions and the following disclaimer in the
      documentation and/or other materials provided with the distribution.
    * Neither the name of the University nor the names of its contributors
      may be used to endorse or promote products derived from this software
      without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "ISC": """Permission to use, copy, modify, and distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE INC. DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS.  IN NO EVENT SHALL EXAMPLE INC. BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "LGPL-2.1-or-later": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "GPL-2.0": """// This file is free software; you can redistribute it and/or modify it under
// the terms of the GNU General Public License version 2 only, as published by
// the Free Software Foundation.""",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
    "Apache-2.0": "/* SPDX-License-Identifier: Apache-2.0 */",
}


def test_license_texts_and_headers_are_found(spark):
    rows = spark.createDataFrame([(i, f"Example {i}\n\n{t}\n\nimport os") for i, t in enumerate(FILES.values())],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in find_licenses(rows).orderBy("doc_id").collect()] == list(enumerate(FILES))
    own = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(NOTICES)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in find_licenses(own).collect()}
    assert {(i, name, got.get(i)) for i, (name, _) in enumerate(NOTICES) if got.get(i) != name} == set()


def test_canonical_urls(spark):
    pairs = [("HTTP://Ex.com:80/a/?b=2&a=1#x", "ex.com/a?a=1&b=2"), ("https://ex.com", "ex.com"),
             ("ex.com/A/", "ex.com/A"), (None, None), ("", "")]
    rows = spark.createDataFrame(pairs, "url string, want string")
    assert all(r.got == r.want for r in rows.withColumn("got", canonical_url(F.col("url"))).collect())


def test_revisits_equal_brute_force(spark):
    rng = random.Random(8)
    start, rows = datetime(2025, 1, 1), []
    for i in range(400):
        at = None if i == 50 else start + timedelta(minutes=rng.randrange(600))
        tag = rng.choice("ab")
        headers = {"ETag": tag, "etag": tag, "Date": str(i), "Content-Length": str(i)}
        rows.append((i, rng.choice(["http://a.com/", "https://A.com#1", "b.com/x"]) if i != 60 else None, at,
                     rng.choice([200, 304, 304, 500]), headers if i % 40 else None))
    frame = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, "
                                        "headers map<string,string>")
    got = {r.record_id: r for r in resolve_revisits(frame).collect()}
    page = lambda url: url and ("a" if "a.com" in url.lower() else "b")
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    for i, url, at, status, headers in rows:
        if status != 304:
            continue
        earlier = [r for r in rows if r[3] == 200 and url and at and r[2] and page(r[1]) == page(url)
                   and (r[2], r[0]) < (at, i)]
        base = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        assert got[i].response_id == (base and base[0])
        tags = (headers or {}).get("ETag"), (base and base[4] or {}).get("ETag")
        want = ("missing" if not base else "unchecked" if None in tags
                else "resolved" if tags[0] == tags[1] else "changed")
        assert got[i].outcome == want
        if want == "resolved":
            assert got[i].headers == {"etag": tags[0], "date": str(i), "content-length": str(base[0])}
    assert resolve_revisits(frame.limit(0)).collect() == []


def test_compression_chooses_the_license(spark, monkeypatch):
    texts = ["Released under the MIT License.", "This is not released under the MIT License.",
             "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC", "SPDX-License-Identifier: MIT or something"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r.doc_id, r.license) for r in find_licenses(rows).orderBy("doc_id", "start").collect()]
    assert got == [(0, "MIT"), (2, "MIT"), (2, "Apache-2.0"), (2, "ISC"), (3, "MIT")]

    class Constant:
        def __init__(self, dict_data=None):
            pass

        def compress(self, text):
            return b""

    monkeypatch.setattr(licenses.zstandard, "ZstdCompressor", Constant)
    assert licenses._Notices(NOTICES).saved(0, b"licensed under the apache license version 2.0") is None
