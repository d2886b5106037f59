"""Tests for licence detection. The copyright holders and the in-house licence are fictional."""

import re
import textwrap
from importlib.resources import files
from itertools import accumulate

from lapflow.llm import queries
from lapflow.llm.licence_texts import (
    APACHE_HEADER,
    BOOST_HEADER,
    BSD,
    BSD_ENDORSEMENT,
    MIT,
    UNLICENSE,
    ZLIB,
    iter_licence_texts,
)
from lapflow.llm.licence_wording import (
    RIGHTS_RESERVED,
    canonicalise_lines,
    join_canonical_lines,
)
from lapflow.llm.licences import (
    ADDED_RESTRICTION_ID,
    build_licence_catalogue,
    scan_licences,
)
from tests.llm.building import (
    edge_case_documents,
    make_documents_df,
    sort_rows,
    random_text,
    read,
    collect_sorted_rows,
)

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def test_licence_scan_query_finds_all_notices_without_false_positives(spark, folder):
    expected = [
        (
            doc["doc_id"],
            ",".join(
                sorted(
                    {
                        NOTICES[line]
                        for line in doc["text"].split("\n")
                        if line in NOTICES
                    }
                )
            ),
        )
        for doc in read(folder, "documents")
    ]
    assert collect_sorted_rows(
        queries.licence_scan(spark, folder), "doc_id", "licences"
    ) == sort_rows(expected)
    assert {licences for _, licences in expected} >= set(NOTICES.values())


def test_scan_tolerates_formatting_and_spelling_variants_but_not_changed_wording(spark):
    british_mit = textwrap.fill(
        MIT.upper().replace("SUBLICENSE", "SUB-LICENCE").replace('"', "”"), 40
    )
    bsd = (
        BSD.format(endorsement=BSD_ENDORSEMENT)
        .replace("HOLDER OR", "OWNER OR")
        .replace("\n2.", "\n(b)")
    )
    header = textwrap.indent(
        f"Copyright 2031 Acme\n{APACHE_HEADER}".replace("http:", "https:"), " * ", bool
    )
    cases = [
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Ann Example\r\n{british_mit}",
            ["MIT"],
            "permissive",
            True,
        ),
        (
            f"© 2031 Acme & Co. All rights reserved.\n{bsd}",
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        (header, ["Apache-2.0"], "permissive", True),
        (
            f"{random_text(1, 50)}\n\nlicenced under the\napache licence v2\n\nThe end",
            ["Apache-2.0"],
            "permissive",
            False,
        ),
        (
            "// SPDX-License-Identifier: MIT\nx\nReleased under GPLv3",
            ["GPL-3.0", "MIT"],
            "copyleft",
            False,
        ),
        (
            "News\nCopyright 2031 Acme. All Rights Reserved",
            ["All-Rights-Reserved"],
            "proprietary",
            False,
        ),
        (MIT.replace("free of charge", "for a fee"), [], None, False),
        ("It was never released under the MIT License.", [], None, False),
        ("Licensed under the Apache License, Version 1.0", [], None, False),
    ]
    result = scan_licences(
        make_documents_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result, "doc_id", "text", "licences", "category", "is_licence_text"
        )
    ] == cases


def test_scan_distinguishes_short_licences_from_similar_variants(spark):
    cases = [
        (MIT, ["MIT"], "permissive"),
        (
            re.sub("(?s), subject to.*?portions of the.Software", "", MIT),
            ["MIT-0"],
            "permissive",
        ),
        (
            f"Copyright (C) 2031 Acme\n{ZLIB.replace('acknowledgment', 'acknowledgement')}",
            ["Zlib"],
            "permissive",
        ),
        (ZLIB.partition("3. This notice")[0], [], None),
        (
            textwrap.fill(UNLICENSE.replace("https:", "http:"), 60),
            ["Unlicense"],
            "public-domain",
        ),
        (
            textwrap.indent(BOOST_HEADER.strip(), "// ") + "\n\nint main() {}",
            ["BSL-1.0"],
            "permissive",
        ),
    ]
    result = scan_licences(
        make_documents_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result, "doc_id", "text", "licences", "category")
    ] == cases


def test_scan_recognises_full_licence_files(spark):
    categories = dict.fromkeys(
        ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "EPL-2.0"], "copyleft"
    )
    categories |= {
        "Apache-2.0": "permissive",
        "BSL-1.0": "permissive",
        "CC0-1.0": "public-domain",
    }
    texts = {
        name: files("lapflow.llm")
        .joinpath(f"licence_files/{name}.txt")
        .read_text("utf-8")
        for name in categories
    }
    apache = texts["Apache-2.0"]
    gpl = texts["GPL-3.0"]
    cases = [
        (texts[name], [name], category, True) for name, category in categories.items()
    ]
    cases += [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Acme"),
            ["Apache-2.0"],
            "permissive",
            True,
        ),
        (apache.partition("APPENDIX")[0], ["Apache-2.0"], "permissive", True),
        (gpl.partition("END OF TERMS")[0], ["GPL-3.0"], "copyleft", True),
        (
            gpl.replace("https:", "http:").replace("\n", "\r\n"),
            ["GPL-3.0"],
            "copyleft",
            True,
        ),
        # This modified clause is fictional and exists only for the test.
        (apache.replace("irrevocable", "revocable"), [], None, False),
    ]
    result = scan_licences(
        make_documents_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            result, "doc_id", "text", "licences", "category", "is_licence_text"
        )
    ] == cases


def test_each_catalogue_entry_matches_only_its_own_licence(spark):
    catalogue_docs_df = build_licence_catalogue(spark).selectExpr(
        "0L AS doc_id", "text", "licence AS truth"
    )
    assert (
        scan_licences(catalogue_docs_df)
        .filter("NOT is_licence_text OR licences != array(truth)")
        .isEmpty()
    )


def test_scan_handles_edge_case_rows_in_custom_catalogue(spark):
    entries = [
        ("House", "internal", "One!"),
        ("Free", "permissive", "one"),
        ("Blank", None, "..."),
        (None, None, None),
    ]
    catalogue_df = spark.createDataFrame(
        entries, "licence string, category string, text string"
    )
    rows = edge_case_documents()
    expected = [
        (i, ["Free", "House"], "internal") if text == "one" else (i, [], None)
        for i, text in rows
    ]
    result = scan_licences(make_documents_df(spark, rows), catalogue_df)
    assert collect_sorted_rows(result, "doc_id", "licences", "category") == sort_rows(
        expected
    )


SAMPLE_CODE = "\n\nimport os\n\n\ndef main():\n    return os.getcwd()\n"
BSD_3 = BSD.format(endorsement=BSD_ENDORSEMENT)
NAMED_BSD = re.sub("(?i)the copyright holders?", "Example College of Arts", BSD_3)
ACME_COPYRIGHT_NOTICE = "Copyright (c) 2020 Acme.\nAll rights reserved.\n"
ORDINARY_FILES = [
    (
        f"Copyright (c) Example College of Arts.\nAll rights reserved.\n{NAMED_BSD}",
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        textwrap.indent(ACME_COPYRIGHT_NOTICE + BSD_3, "# ", bool) + SAMPLE_CODE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (textwrap.indent(MIT, "// ") + SAMPLE_CODE, ["MIT"], "permissive"),
    (
        f"/*\n{textwrap.indent(ACME_COPYRIGHT_NOTICE + APACHE_HEADER, ' * ')} */{SAMPLE_CODE}",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        f"# Tool\n\n{random_text(1, 80)}\n\n## Licence\n{MIT}\n## Thanks\n\n{random_text(2, 30)}",
        ["MIT"],
        "permissive",
    ),
    (
        f"{MIT}\nThe parser is under other terms:\n{BSD_3}",
        ["BSD-3-Clause", "MIT"],
        "permissive",
    ),
    ("Copyright 2020 Acme. Licensed under the MIT License.", ["MIT"], "permissive"),
    (
        "Copyright 2020 J. R. Example, Acme Inc. Licensed under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        f"Copyright 2020 Acme. Commercial use is forbidden.\n{MIT}",
        [ADDED_RESTRICTION_ID, "MIT"],
        "restricted",
    ),
    (
        f"{MIT}\nYou may not use the Software for military purposes.",
        [ADDED_RESTRICTION_ID, "MIT"],
        "restricted",
    ),
    (
        f"/* SPDX-License-Identifier: GPL-2.0-only */{SAMPLE_CODE}",
        ["GPL-2.0"],
        "copyleft",
    ),
    (
        "# SPDX-License-Identifier: (LGPL-2.1-or-later OR MIT)",
        ["LGPL-2.1", "MIT"],
        "copyleft",
    ),
    (
        f"{ACME_COPYRIGHT_NOTICE}Permission is granted to read this on Sundays.",
        [],
        None,
    ),
    (ACME_COPYRIGHT_NOTICE + SAMPLE_CODE, ["All-Rights-Reserved"], "proprietary"),
    (
        files("lapflow.llm").joinpath("licence_files/MPL-1.1.txt").read_text("utf-8"),
        ["MPL-1.1"],
        "copyleft",
    ),
]


def test_scan_finds_licences_embedded_in_ordinary_files(spark):
    result = scan_licences(
        make_documents_df(
            spark, [(i, case[0]) for i, case in enumerate(ORDINARY_FILES)]
        )
    )
    assert [
        row[1:] for row in collect_sorted_rows(result, "doc_id", "licences", "category")
    ] == [c[1:] for c in ORDINARY_FILES]


def test_scan_matches_brute_force(spark, folder):
    catalogue = {
        (join_canonical_lines(canonicalise_lines(text)), licence)
        for licence, _, text in iter_licence_texts()
    }

    def brute_force_scan(text):
        lines = [line.replace(RIGHTS_RESERVED, "") for line in canonicalise_lines(text)]
        canonical_text = "".join(lines)
        line_offsets = {0, *accumulate(map(len, lines))}
        spans = [
            (start, start + len(wording), name)
            for start in line_offsets
            for wording, name in catalogue
            if canonical_text.startswith(wording, start)
        ]
        spans = [span for span in spans if span[1] in line_offsets]
        licences = {
            name
            for a, b, name in spans
            if not any(c <= a and b <= d and d - c > b - a for c, d, _ in spans)
        }
        is_reserved = (
            "all rights reserved" in text.lower()
            and "permission is granted" not in text.lower()
        )
        return sorted(licences) or ["All-Rights-Reserved"] * is_reserved

    texts = [
        *(doc["text"] for doc in read(folder, "documents")),
        *(case[0] for case in ORDINARY_FILES),
    ]
    actual = collect_sorted_rows(
        scan_licences(make_documents_df(spark, enumerate(texts))), "doc_id", "licences"
    )
    assert [
        [name for name in names if name != ADDED_RESTRICTION_ID] for _, names in actual
    ] == list(map(brute_force_scan, texts))
