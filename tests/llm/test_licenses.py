"""Tests for license matching and inheritance. All files, paths and copyright holders are fictional."""

import math
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from playlog.llm import license_templates as wording
from playlog.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support.frames import make_df, values

CODE = "\ndef area(radius):\n    return 3.14 * radius * radius\n"
COPYRIGHT_NOTICE = "Copyright (c) 2020 Nobody Inparticular. All rights reserved."
GPL_2 = wording.GNU_HEADER.format(
    work="frobnicator", name="GNU General Public License", version=2
)


def comment(*paragraphs: str) -> str:
    return textwrap.indent(
        "\n\n".join(textwrap.fill(text, 60) for text in paragraphs),
        "# ",
        lambda _: True,
    )


HEADERS = [
    (
        comment(COPYRIGHT_NOTICE, wording.APACHE_GRANT, wording.APACHE_DISCLAIMER)
        + CODE,
        "Apache-2.0",
    ),
    (
        comment(COPYRIGHT_NOTICE, wording.BSD_TWO_CLAUSES, wording.BSD_DISCLAIMER)
        + CODE,
        "BSD-2-Clause",
    ),
    (
        comment(
            COPYRIGHT_NOTICE,
            wording.BSD_TWO_CLAUSES,
            wording.BSD_THIRD_CLAUSE,
            wording.BSD_DISCLAIMER,
        ),
        "BSD-3-Clause",
    ),
    (comment(COPYRIGHT_NOTICE, wording.BSD_REFERENCE_NOTICE) + CODE, "BSD-3-Clause"),
    (comment(wording.MPL_HEADER.replace("http", "https")) + CODE, "MPL-2.0"),
    ("Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose", "CC0-1.0"),
    (comment(GPL_2) + CODE, "GPL-2.0"),
    (comment(GPL_2.replace("2", "3")).replace("\n", "\r\n"), "GPL-3.0"),
    ("// SPDX-License-Identifier: LGPL-2.1" + CODE, "LGPL-2.1"),
    (
        CODE * 40_000
        + "Some tale ends here. Released under the MIT licence. Goodbye, reader.",
        "MIT",
    ),
    ("All rights reserved.\nLicensed under the GPLv3.", "GPL-3.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    (COPYRIGHT_NOTICE, wording.ALL_RIGHTS_RESERVED),
    ("She lost her driving license under the bed, and the public knew it.", None),
    *((text, None) for text in EDGE_CASE_TEXTS),
]
# Input (doc_id, path, text), followed by the expected (license, evidence_id, basis).
FILE_TREE = [
    (
        101,
        "a/LICENSE",
        f"MIT License\n\n{COPYRIGHT_NOTICE}\n\n{wording.MIT_GRANT}",
        "MIT",
        101,
        "license_file",
    ),
    (102, "a/src/deep/x.py", CODE, "MIT", 101, "inherited"),
    (103, "./a//empty.py", None, "MIT", 101, "inherited"),
    (104, "a/src/own.py", "# SPDX-License-Identifier: ISC", "ISC", 104, "header"),
    (105, "a/src/license.py", CODE, "MIT", 101, "inherited"),
    (106, "a/vendor/COPYING.txt", GPL_2, "GPL-2.0", 106, "license_file"),
    (107, "a/vendor/lib/y.c", CODE, "GPL-2.0", 106, "inherited"),
    (
        108,
        "a/closed/LICENSE.md",
        "Ask our lawyers first.",
        "NOASSERTION",
        108,
        "inherited",
    ),
    (109, "a/closed/z.c", CODE, "NOASSERTION", 108, "inherited"),
    (110, "ab/x.py", CODE, None, None, "none"),
    (111, None, CODE, None, None, "none"),
    (112, "", "Released under the ISC License.", "ISC", 112, "header"),
    (
        113,
        "dual/LICENSE-MIT",
        "Released under the MIT License.",
        "MIT",
        113,
        "license_file",
    ),
    (
        114,
        "dual/LICENSE-ISC",
        "Released under the ISC License.",
        "ISC",
        114,
        "license_file",
    ),
    (115, "dual/x.py", CODE, "MIT", 113, "inherited"),
]


def files(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, path string, text string", rows)
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    headers = [
        (doc_id, f"headers/{doc_id}.py", text)
        for doc_id, (text, _) in enumerate(HEADERS)
    ]
    rows = [
        *headers,
        *(row[:3] for row in FILE_TREE),
        FILE_TREE[1][:3],
        (None, "LICENSE", wording.ISC_GRANT),
    ]
    return values(
        scan_licenses(files(spark, rows)), "doc_id", "license", "evidence_id", "basis"
    )


def test_headers_are_detected_anywhere_in_text(verdicts):
    assert [row[1] for row in verdicts[: len(HEADERS)]] == [
        expected for _, expected in HEADERS
    ]


def test_files_inherit_from_nearest_license_file(verdicts):
    assert verdicts[len(HEADERS) :] == [(row[0], *row[3:]) for row in FILE_TREE]


@pytest.mark.usefixtures("without_broadcasts")
def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": "share this license share alike", "B": "keep this license secret"}
    text = "share this license with share share"

    def count_terms(passage):
        return Counter([*passage.split(), *pairwise(passage.split())])

    def vectorize(passage):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates["A"]).get(term, 0)
        for term, weight in vectorize(text).items()
    )
    templates_df = make_df(
        spark,
        "license string, text string",
        [*templates.items(), (None, text), ("A", None)],
    )
    result_df = scan_licenses(
        files(spark, [(1, "x", text)]), templates_df, threshold=0.1
    )
    assert values(result_df, "license", "similarity") == [("A", pytest.approx(cosine))]


def test_empty_input_returns_no_rows(spark):
    assert values(scan_licenses(files(spark, []))) == []
