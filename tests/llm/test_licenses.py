from starload.llm.licenses import license_notices, telling_bigrams, template_bigrams

DOCUMENTS = {
    1: "Some prose here.\nThis work is licensed under the GNU General Public License, version 3.",
    2: "More prose. Released under the MIT License. And more of it.",
    3: "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
    4: "prose " * 3000 + ".\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or"
       " without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear"
       " in all copies.\n\nMore prose.",
    5: "We sold the licence of the bar under the bridge to the general public.",
    6: None,
    7: "",
    8: "license license license",
    9: "The text of this page is licensed under CC BY-NC 4.0 unless otherwise noted.",
    10: "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not\n"
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    11: "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
        " any later version.",
    12: "released under the ISC license " * 200,
    13: "The wine is distributed under the MIT umbrella agreement of 1990.",
}


def dice(a, b):
    return 2 * len(a & b) / (len(a) + len(b))


def test_notices_are_found(spark):
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in DOCUMENTS.items()],
                               "doc_id bigint, text string, license string, passage string")
    got = {(r.doc_id, r.license): r.dice for r in license_notices(df).collect()}
    assert set(got) == {(1, "GPL-3.0"), (2, "MIT"), (3, "CC-BY-NC-4.0"), (3, "Apache-2.0"), (4, "ISC"),
                        (9, "CC-BY-NC-4.0"), (10, "MPL-2.0"), (11, "AGPL"), (12, "ISC")}
    assert got[2, "MIT"] == 1 and got[4, "ISC"] == 1
    assert got[9, "CC-BY-NC-4.0"] == got[10, "MPL-2.0"] == got[11, "AGPL"] == 1
    assert license_notices(df.limit(0)).count() == 0
    assert license_notices(df.unionByName(df)).count() == len(got)


def test_every_near_passage_has_a_telling_bigram():
    """The bigrams that are left never suffice for the threshold."""
    templates = template_bigrams()
    telling = set(telling_bigrams(templates, 0.8))
    for _, bigrams in templates:
        assert dice(set(bigrams) - telling, set(bigrams)) < 0.8
