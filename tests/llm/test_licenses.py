import random

from comanda.llm import licenses


def test_notices_are_found_and_named(make_docs):
    rng = random.Random(10)
    prose = lambda: " ".join(rng.choices(["the", "work", "was", "released", "under", "public", "river", "version", "house", "4.0", "general"], k=12))
    docs = [(k, "\n".join(prose() for _ in range(4))) for k in range(150)]
    planted = {201: ("apache", "Code licensed under the Apache License, Version 2.0"), 202: ("mit", "This library is released under the MIT License."),
               203: ("gpl", "Licensed under the GNU General Public License version 3."), 204: ("cc-by-nc", "Photos licensed under CC BY-NC 4.0.")}
    docs += [(k, f"{prose()}\n\n{notice}\n{prose()}") for k, (_, notice) in planted.items()] + [(None, None), (205, ""), (206, "\n \n"), (7, docs[7][1])]
    table = make_docs(docs)
    model = licenses.train(table)
    assert {(r.doc_id, r.paragraph, r.family) for r in licenses.notices(table, model).collect()} == {(k, 2, name) for k, (name, _) in planted.items()}
    assert licenses.notices(make_docs([]), model).collect() == []


def test_licence_texts_and_notices_within_prose_are_found(make_docs):
    rng = random.Random(12)
    prose = lambda: " ".join(rng.choices(["the", "boat", "was", "released", "under", "public", "river", "version", "house", "copy", "general"], k=14))
    planted = [
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        ("mit", 'of this software and associated documentation files (the "Software"), to deal'),
        ("bsd", "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
        ("gpl", "    it under the terms of the GNU General Public License as published by"),
        ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
        ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file"),
        ("mit", f"{prose()}. Released under the MIT License. {prose()}."),
    ]
    docs = make_docs([(k, "\n".join(prose() for _ in range(4))) for k in range(150)] + [(200 + k, f"{prose()}\n{text}") for k, (_, text) in enumerate(planted)])
    found = licenses.notices(docs, licenses.train(docs)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(200 + k, 1, name) for k, (name, _) in enumerate(planted)]


def test_similar_licences_are_told_apart(make_docs):
    rng = random.Random(13)
    prose = lambda: " ".join(rng.choices(["the", "boat", "was", "released", "under", "public", "river", "version", "house", "copy", "general"], k=14))
    lines = {
        "Licensed under the ISC License.": "isc", "Licensed under the Eclipse Public License 2.0.": "epl",
        "Released under the terms of the Zlib license.": "zlib", "Licensed under CC BY-ND 4.0.": "cc-by-nd",
        "You can use it under the terms of the GNU Lesser General Public License, version 3.": "lgpl",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        "Licensed under the Artistic License 2.0.": None, "Licensed under the MIT license.": "mit", "Licensed under CC BY 4.0.": "cc-by",
    }
    docs = make_docs([(k, "\n".join(prose() for _ in range(4))) for k in range(150)] + [(200 + k, line) for k, line in enumerate(lines)])
    found = {r.doc_id: r.family for r in licenses.notices(docs, licenses.train(docs)).collect()}
    assert found == {200 + k: family for k, family in enumerate(lines.values()) if family}
