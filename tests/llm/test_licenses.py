import re

from mercato.llm.licenses import BASE_NOTICES, licence_notices

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    at = {}
    for label, phrase in BASE_NOTICES:
        parts = phrase.split()
        hits = [i for i in range(len(found)) if found[i:i + len(parts)] == parts]
        if hits:
            at[label] = hits
    return len(found), at


def check(docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = licence_notices(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = {x["label"]: x["places"] for x in r["notices"] if x["base"]}
        assert (r["n_words"], base) == brute(texts[r["doc_id"]])


def test_matches_word_by_word_search(spark):
    texts = [
        "Licensed under CC BY-NC 4.0, cc by nc", "under the MIT under the mit license",
        "Apache License, Version 2.0. apache license version 20", "cc-by-nc-by-nc",
        "under the mit licence", "MIT license under the", "under\x00the/MIT\nLicense " * 50]
    check(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_further_licences(spark):
    text = "This work is under the GNU General Public License, version 3."
    row = licence_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(x["label"], x["base"], x["places"]) for x in row["notices"]] == [("gpl-3", False, [5])]


HEADERS = {
    "gpl-3": """# Foo is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "gpl-2": """ * This program is free software; you can redistribute it and/or modify it under the terms of the GNU
 * General Public License as published by the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""",
    "lgpl": """// This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
// General Public License as published by the Free Software Foundation; version 2.1 of the License.""",
    "agpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
General Public License as published by the Free Software Foundation, either version 3 of the License.""",
    "apache-2": """/* Licensed to the ASF under one or more agreements. You may not use this file except in compliance with
 * the License. Unless required by applicable law or agreed to in writing, software distributed under the License is
 * distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
 * License for the specific language governing permissions and limitations under the License. */""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted (subject to
the limitations in the disclaimer below) provided that the following conditions are met:""",
    "mpl-2": """<!-- This Source Code Form is subject to the terms of the Mozilla Public
   - License, v. 2.0. If a copy of the MPL was not distributed with this
   - file, You can obtain one at http://mozilla.org/MPL/2.0/. -->""",
    "": """You can modify it, either as published or under the terms of your license; version 3 of the software is free.
The general public may obtain a copy without restriction, and any person may use the library.""",
}


def test_standard_headers_get_their_labels(spark):
    around = "some words before it and version 9 of the software " * 30
    rows = [(i, f"{around}\n{text}\n{around} copyright foundation") for i, text in enumerate(HEADERS.values())]
    found = {r["doc_id"]: {x["label"] for x in r["notices"]} for r in licence_notices(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(rows))] == [{label} - {""} for label in HEADERS]


def test_odd_rows(odd_docs, no_docs):
    check(odd_docs)
    assert licence_notices(no_docs).count() == 0
