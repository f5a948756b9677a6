"""License notices: mentions against a plain search, notices by edited copies."""

import re

from tripmart.llm.licenses import PHRASES, document_licenses, scan_licenses

LONG = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction")


def plain_mentions(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i: i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(places), min(places, default=None), max(places, default=None), sorted({label for _, label in found}))


def test_mentions_equal_a_plain_search(spark):
    texts = [None, "", " ", "MIT-License!", "MIT license mit license", "the emit license", "CC BY cc by-nc", "cc by",
             "GNU General Public License apache LICENSE", "gnu general public", "x " * 20_000 + "mit license", "MIT License", "MIT License"]
    docs = spark.createDataFrame([(1, t, "row") for t in texts], "doc_id long, text string, row string")
    found = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in scan_licenses(docs).collect()]
    assert sorted(found, key=repr) == sorted(map(plain_mentions, texts), key=repr)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_survive_small_edits(spark):
    cases = {
        "a b c " + LONG + " d e f": ["mit"],
        LONG.replace("free of charge", "entirely free of charge").replace("associated", ""): ["mit"],
        " ".join(sorted(LONG.split())): [],
        LONG[:80]: [],
        "This work is licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["cc-by-sa-4.0"],
        "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0", "cc-by", "cc-by-nc-4.0"],
        "We spoke about the Apache license and the MIT license.": ["apache", "mit"],
        "Thou shalt not license the birds.": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert {t: found[i].labels for i, t in enumerate(cases)} == cases
    assert all(0 <= r.score <= 1 for r in found.values()) and found[0].score == 1 and found[8].score == 0


def test_labels_are_joined(spark, sf001):
    rows = document_licenses(spark, sf001).collect()
    assert rows and all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)
