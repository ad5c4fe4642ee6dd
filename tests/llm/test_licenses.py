"""Tests for license scanning. The files, their authors and the "Gadget" license are fictional."""

import math
from collections import Counter
from itertools import pairwise
from textwrap import indent

import pytest

from delaylake.llm.license_templates import TEMPLATES, LicenseTemplate
from delaylake.llm.licenses import UNRECOGNISED, scan_licenses
from tests.builders import make_df, values
from tests.llm.corpora import generate_text, with_clashing_columns

MIT_NOTICE = "Released under the MIT License."
APACHE_NOTICE = "Licensed under the Apache License, Version 2.0."


def get_license_text(spdx_id):
    return next(text for name, text in TEMPLATES if name == spdx_id)


def files(spark, *rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return make_df(
        spark, rows_with_ids, "doc_id long, repo string, path string, text string"
    )


def scan_license_texts(spark, texts):
    scanned_df = scan_licenses(
        files(spark, *(("repo", "a.py", text) for text in texts))
    )
    return [license_id for _, license_id in values(scanned_df, "doc_id", "license")]


def test_every_template_matches_its_own_license(spark):
    headers = [indent(text, "# ", lambda line: True) for _, text in TEMPLATES]
    texts = [f"{header}\nprint('{generate_text(0)}')" for header in headers]
    assert scan_license_texts(spark, texts) == [name for name, _ in TEMPLATES]


def test_detects_reworded_headers_anywhere_and_ignores_incidental_mentions(spark):
    bsd = "Copyright 2020 Jo Example.\nAll rights reserved.\n" + get_license_text(
        "BSD-3-Clause"
    )
    cases = {
        indent(
            bsd.replace("the copyright holder", "Jo"), " * ", lambda line: True
        ): "BSD-3-Clause",
        f"{generate_text(0, 30_000)}\n{MIT_NOTICE.upper()}\n{generate_text(1)}": "MIT",
        "This project is licensed under the GNU General Public License version 2.0": "GPL-2.0",
        "// SPDX-License-Identifier: LGPL-2.1\nint x;": "LGPL-2.1",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the Gadget License.": None,
        "She studied at MIT and lost her driving license.": None,
        generate_text(2): None,
    }
    assert scan_license_texts(spark, cases) == list(cases.values())


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        LicenseTemplate("A", "x y z x"),
        LicenseTemplate("B", "x w w v"),
        LicenseTemplate("C", "y u"),
    ]
    texts = ["x y z z q", "w w v x x x", "u"]

    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def unit_vector(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(4 / (doc_freq[term] + 1)))
            for term, count in count_terms(text).items()
            if doc_freq[term] or isinstance(term, str)
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine_similarity(text, template):
        return sum(
            weight * unit_vector(template).get(term, 0)
            for term, weight in unit_vector(text).items()
        )

    best_matches = [
        max(
            (round(cosine_similarity(text, template), 6), name)
            for name, template in templates
        )
        for text in texts
    ]
    null_path_df = files(spark, *((None, None, text) for text in texts))
    scanned_df = scan_licenses(null_path_df, templates, min_similarity=0, cues=".")
    assert [
        row[1:] for row in values(scanned_df, "doc_id", "similarity", "license")
    ] == best_matches


@pytest.mark.usefixtures("no_broadcasts")
def test_files_inherit_from_nearest_directory_with_license_file(spark):
    expected_by_file = {
        ("a", "LICENSE", f"Copyright Jo\n{get_license_text('MIT')}"): (
            "MIT",
            "license_file",
            None,
        ),
        ("a", "main.py", ""): ("MIT", "inherited", ""),
        ("a", "src/deep/er/license.py", "pass"): ("MIT", "inherited", ""),
        ("a", "lib/COPYING.txt", APACHE_NOTICE): ("Apache-2.0", "license_file", None),
        ("a", "./lib//x/y.c", None): ("Apache-2.0", "inherited", "lib"),
        ("a", "library/y.c", None): ("MIT", "inherited", ""),
        ("a", "lib/own.c", f"// {MIT_NOTICE}"): ("MIT", "header", None),
        ("a", "lib/odd/Licence.md", "Ask Jo first."): (
            UNRECOGNISED,
            "license_file",
            None,
        ),
        ("a", "lib/odd/z.c", ""): (UNRECOGNISED, "inherited", "lib/odd"),
        ("b", "lib/y.c", ""): (None, "none", None),
        ("b", "two/LICENSE-MIT", MIT_NOTICE): ("MIT", "license_file", None),
        ("b", "two/LICENSE-2.0.txt", APACHE_NOTICE): (
            "Apache-2.0",
            "license_file",
            None,
        ),
        ("b", "two/x", ""): ("Apache-2.0 AND MIT", "inherited", "two"),
    }
    scanned_df = scan_licenses(files(spark, *expected_by_file))
    actual = values(scanned_df, "doc_id", "license", "basis", "inherited_from")
    assert [row[1:] for row in actual] == list(expected_by_file.values())


def test_returns_one_result_per_edge_case_row(spark):
    rows = [
        (None, "a", "LICENSE", MIT_NOTICE),
        (None, "a", "LICENSE", MIT_NOTICE),
        (1, "a", None, None),
        (2, None, "LICENSE", None),
        (3, None, "x", "license " * 20_000),
        (4, "a", "", "# copyright\n" * 20_000),
    ]
    edge_case_df = make_df(
        spark, rows, "doc_id long, repo string, path string, text string"
    )
    assert values(
        scan_licenses(with_clashing_columns(edge_case_df)),
        "doc_id",
        "license",
        "similarity",
    ) == [
        (None, "MIT", 1.0),
        (None, "MIT", 1.0),
        (1, "MIT", 1.0),
        (2, UNRECOGNISED, None),
        (3, None, None),
        (4, "MIT", 1.0),
    ]
