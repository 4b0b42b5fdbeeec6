from ledgerline.llm.license_texts import FULL_TEXTS
from ledgerline.llm.licenses import license_statements
from tests.llm.conftest import rows


def test_exact_wording_confirms_a_license(documents):
    docs = [
        (1, "Some text\nLicensed under the Apache License, Version 2.0.\nmore"),
        (2, "Licensed under the Apache License, Version 1.1."),
        (3, "x " * 3000 + "this work is licensed under the GNU General Public License, version 3, as stated"),
        (4, "the licence of the driver"), (5, None), (6, ""), (7, "nothing here"), (None, "Released under the MIT License"),
        (8, "Released under the MIT License\n" + "y " * 900 + "\nLicensed under CC BY-NC 4.0."),
    ]
    got = {(r["doc_id"], r["license"], r["confirmed"]) for r in rows(license_statements(documents(docs)))}
    assert {x for x in got if x[2]} == {(1, "Apache-2.0", True), (3, "GPL-3.0", True), (None, "MIT", True), (8, "MIT", True), (8, "CC-BY-NC-4.0", True)}
    assert {x[0] for x in got if not x[2]} == {2, 4}
    assert license_statements(documents([])).count() == 0


def confirmed(documents, *texts):
    got = rows(license_statements(documents(list(enumerate(texts)))))
    return [sorted(r["license"] for r in got if r["doc_id"] == i and r["confirmed"]) for i in range(len(texts))]


def test_every_license_of_a_passage_is_found(documents):
    two = "Licensed under the MIT License or Licensed under the Apache License, Version 2.0"
    many = " and ".join(["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0", "Licensed under the BSD 2-Clause License", two])
    assert confirmed(documents, two, many) == [["Apache-2.0", "MIT"], ["Apache-2.0", "BSD-2-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "MIT"]]


def test_wordings_run_over_line_ends(documents):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"
    gpl = """
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version."""
    bsd = """
# Neither the name of the copyright holder nor the names of its
# contributors may be used to endorse or promote products derived from"""
    mpl = "dnl This Source Code Form is subject to the terms of the Mozilla Public\ndnl License, v. 2.0. If a copy"
    near = "Released under the MIT License\nLicensed under CC BY-NC 4.0."
    assert confirmed(documents, mit, gpl, bsd, mpl, near) == [["MIT"], ["GPL-2.0"], ["BSD-3-Clause"], ["MPL-2.0"], ["CC-BY-NC-4.0", "MIT"]]


def test_headers_and_full_texts_are_confirmed(documents):
    bsd = """2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    end = "\nTHIS SOFTWARE IS PROVIDED BY THE AUTHOR AND CONTRIBUTORS"
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    rest = " derived from this software without specific prior written permission."
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."
    lgpl = "the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License"
    agpl = "                    GNU AFFERO GENERAL PUBLIC LICENSE\n                       Version 3, 19 November 2007"
    others = ["CC0 1.0 Universal", "This is free and unencumbered software released into the public domain.", "Eclipse Public License - v 2.0"]
    expected = ["BSD-2-Clause", "BSD-3-Clause", "ISC", "LGPL-2.1", "AGPL-3.0", "CC0-1.0", "Unlicense", "EPL-2.0"]
    assert confirmed(documents, bsd + end, bsd + third + rest + end, isc, lgpl, agpl, *others) == [[name] for name in expected]
    assert confirmed(documents, bsd + third + end) == [[]]  # the clause breaks off in the middle of the text


def test_full_texts_are_confirmed_only_unaltered(documents):
    mit, bsd = FULL_TEXTS["MIT"][0].replace("{}", "THE AUTHORS OR COPYRIGHT HOLDERS"), FULL_TEXTS["BSD-3-Clause"][0]
    bsd = bsd.replace("{}", "the University", 1).replace("{}", "THE REGENTS AND CONTRIBUTORS")
    around = "Copyright 2020 Someone\n{}\nint main() {{ return 0; }} // " + "code " * 50
    commented = "\n".join(f" * {line}" for line in mit.splitlines())
    # made-up changes of the terms
    altered = [mit.replace("and/or sell", "but not sell"), mit.replace("modify, merge, ", ""), bsd.replace("without specific", "even without"), mit.replace("deal in", "deal with")]
    texts = [around.format(t) for t in (mit, bsd, commented, *altered)]
    assert confirmed(documents, *texts) == [["MIT"], ["BSD-3-Clause"], ["MIT"], [], [], [], []]
    words = lambda text, start, stop=None: " ".join(text.split()[start:stop])  # as cut off by a document's start or end
    assert confirmed(documents, *[words(mit, 0, n) for n in (20, 60, 140)], words(bsd, 50)) == [["MIT"]] * 3 + [["BSD-3-Clause"]]
    assert {r["license"] for r in rows(license_statements(documents([(1, altered[0])])))} == {"MIT"}
