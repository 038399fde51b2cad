"""Licence sentences in text: whole licences, notices, and what is none."""

import textwrap

from tessera.llm import licenses

S = licenses.SENTENCES


def test_scan(spark):
    mit = "\n".join(textwrap.wrap(f"{S['mit-grant']}\n\n{S['mit-keep']}", 60))
    bsd = " ".join(S[k] for k in ("bsd-allow", "bsd-source", "bsd-binary"))
    # Made-up texts around the sentences.
    cases = [
        ("Some Heading\n" + mit, ["MIT"]),
        (bsd, ["BSD-2-Clause"]),
        (bsd + "\n" + S["bsd-names"], ["BSD-3-Clause"]),
        (S["apache-header"] + "\n" + S["apache-comply"], ["Apache-2.0"]),
        ("This program is free software: " + S["gpl2-later"], ["GPL-2.0-or-later"]),
        ("words ###\nRELEASED under the MIT License. Then: Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "MIT"]),
        ("It was not released under the MIT License.", []),
        (S["mit-keep"], []),
        ("word\n" * 20000 + S["gpl3-name"], ["GPL-3.0-only"]),
        ("Released under the MIT License\nContributions welcome.", ["MIT"]),
        ("Licensed under CC BY 4.0\nReleased under\nthe MIT License\nThanks", ["CC-BY-4.0", "MIT"]),
        (None, []), ("", []),
    ]
    df = spark.createDataFrame([(k, text, "clash") for k, (text, _) in enumerate(cases)] * 2, "doc_id bigint, text string, licenses string")
    got = licenses.scan_licenses(df).collect()
    assert len(got) == 2 * len(cases)
    for row in got:
        assert row["licenses"] == cases[row["doc_id"]][1], row["sentences"]
    assert licenses.scan_licenses(df.where("false")).count() == 0
