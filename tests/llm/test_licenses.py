"""License labels: fixed phrases by plain counting, signatures on made-up notices."""

from __future__ import annotations

import re

import pytest

from uwledger.llm import license_scan
from uwledger.llm.license_scan import PHRASES, license_labels, load_signatures, scan

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "GNU General Public License v3.0 or later": "gpl,gpl-3.0-or-later",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1-or-later",
    "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa-4.0",
    "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa-3.0",
    "Dual licensed: BSD 3-Clause or MPL 2.0": "bsd-3-clause,dual-license,mpl-2.0",
    "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported": "cc-by-nc-nd-3.0",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd-4.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")": "mit",
    "All rights reserved.": "all-rights-reserved",
    "Placed in the public domain": "public-domain",
    "The apache tribe has no license to fish; see by what right.": "",
    "cc byte, xcc by, CCé by": "",
}


@pytest.mark.parametrize("text", NOTICES)
def test_notices(text):
    assert scan(text.encode())[5] == NOTICES[text]


def test_weaker_and_shorter_finds_go():
    text = license_scan.normalised(b"GNU Affero General Public License version 3 and the MIT License")
    assert [d.label for d in license_scan.detect(text)] == ["agpl-3.0", "mit"]


def test_gates_lose_nothing():
    """Every signature finds the same with its gate as without."""
    everything = license_scan.normalised(" / ".join(NOTICES).encode())
    signatures = [s for gated in load_signatures().values() for s in gated]
    assert len(signatures) > 200
    for s in signatures:
        for m in s.pattern.finditer(everything):
            assert s.gate in m.group(), s.label


def test_fixed_phrases(spark, rows):
    odd = ["mit  License\u0000MIT license, CC-BY", "apache\nlicense é apache license", "gnu general public licenses", "cc", "x" * 10**6 + " CC BY", None, ""]
    texts = [*NOTICES, *odd, *(t for _, t, *_ in rows)]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").selectExpr("*", "'x' as labels", "1.0 as score")
    for row in license_labels(df).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), texts[row.doc_id] or ""))
        found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in found]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_rows_without_texts(no_docs, odd_docs):
    assert license_labels(no_docs).count() == 0
    assert license_labels(odd_docs).count() == odd_docs.count()
