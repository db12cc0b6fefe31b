"""Test license notice detection and license inheritance from parent directories. All files are synthetic."""

import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from offblock.llm.licenses import (
    RESERVED,
    TEMPLATES,
    UNRECOGNISED,
    match_licenses,
    scan_licenses,
)
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    random_text,
)


def make_license_header(license_text: str) -> str:
    comment = textwrap.indent(textwrap.fill(license_text, 70), " * ")
    return f"/*\n * Copyright (c) 2021 Quill Tools <tools@example.com>\n *\n{comment}\n */\nint counter = 0;\n"


def test_detects_every_template_in_header_comment(spark):
    cases = [
        (name, make_license_header(text))
        for name, texts in TEMPLATES.items()
        for text in texts
    ]
    matched_df = match_licenses(
        documents_from_texts(spark, [text for _, text in cases])
    )
    assert collect_sorted(matched_df, "doc_id", "license") == [
        (n, name) for n, (name, _) in enumerate(cases)
    ]


def test_detects_notice_variants_without_false_positives(spark):
    bsd_with_holder = TEMPLATES["BSD-3-Clause"][0].replace(
        "the copyright holder", "Quill Tools"
    )
    cases = {
        f"{LONG_TEXT}\nThis code is released under the MIT license.": "MIT",
        f"{random_text(1, 30)}\n# licensed under CC-BY-NC-SA 4.0\n{random_text(2, 30)}": "CC-BY-NC-SA-4.0",
        f"All rights reserved.\n\n{bsd_with_holder}": "BSD-3-Clause",
        f"{'You may use the terms of this license.\n' * 80}\n{TEMPLATES['MPL-2.0'][0]}": "MPL-2.0",
        "All Rights Reserved": RESERVED,
        "Licensed under the Quill Commercial License.": None,
        "Mit.\nMit dem Zug": None,
        "the the the of of and": None,
        "She showed her driving license to the officer.": None,
    }
    assert collect_sorted(
        match_licenses(documents_from_texts(spark, list(cases))), "doc_id", "license"
    ) == list(enumerate(cases.values()))


def test_detects_notice_embedded_in_longer_line(spark):
    cases = {
        "Copyright (c) Quill Tools. Licensed under the MIT License.": "MIT",
        f"{random_text(1, 40)} is released under\nthe ISC license, and {random_text(2, 40)}": "ISC",
        "Quill Tools, Harbour Lane 12. All rights reserved. Printed abroad.": RESERVED,
        "They met under the MIT dome, where she studied.": None,
        f"{random_text(1, 40)}. Licensed under the Quill Commercial License. {random_text(2, 40)}": None,
        f"{random_text(1, 40)} licensed under the": None,
        f"MIT License {random_text(2, 40)}": None,
    }
    for name, texts in TEMPLATES.items():
        cases |= {
            " ".join([random_text(1, 400), *text.split(), random_text(2, 400)]): name
            for text in texts
        }
    assert collect_sorted(
        match_licenses(documents_from_texts(spark, list(cases))), "doc_id", "license"
    ) == list(enumerate(cases.values()))


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["use it use it freely"], "B": ["never use it"]}
    line = "Use it freely, freely friend"

    def compute_tf_idf(text: str) -> dict[str, float]:
        doc_freqs = {
            term: sum(term in texts[0].split() for texts in templates.values())
            for term in re.findall(r"\w+", text)
        }
        term_freqs = Counter(re.findall(r"\w+", text))
        weights = {
            term: math.log1p(term_freqs[term]) * (1 + math.log(3 / (1 + doc_freq)))
            for term, doc_freq in doc_freqs.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(templates["A"][0]).get(term, 0)
        for term, weight in compute_tf_idf(line.lower()).items()
    )
    matched_df = match_licenses(
        documents_from_texts(spark, [line]), templates, min_similarity=0.5
    )
    assert collect_sorted(matched_df) == [(0, "A", pytest.approx(cosine), line)]


def test_files_inherit_from_nearest_license_file(spark):
    mit, isc, apache = (TEMPLATES[name][0] for name in ("MIT", "ISC", "Apache-2.0"))
    cases = [
        ("app/LICENSE", mit, "MIT", None),
        ("app/src/deep/main.c", "int x;", "MIT", "app/LICENSE"),
        ("./app//src/license.py", None, "MIT", "app/LICENSE"),
        ("app/src/own.c", make_license_header(apache), "Apache-2.0", None),
        ("app/vendor/Copying.txt", isc, "ISC", None),
        ("app/vendor/LICENSE-EXTRA", "Ask us first.", UNRECOGNISED, None),
        ("app/vendor/lib/a.c", "", "ISC", "app/vendor/Copying.txt"),
        ("app/closed/LICENCE.md", "Ask us first.", UNRECOGNISED, None),
        ("app/closed/b.c", "", UNRECOGNISED, "app/closed/LICENCE.md"),
        ("application/c.c", "", None, None),
        (None, "", None, None),
    ]
    files_df = documents(
        spark, [(0, text, path) for path, text, *_ in cases]
    ).withColumnRenamed("source", "path")
    expected = sort_rows((path, *license_info) for path, _, *license_info in cases)
    assert (
        collect_sorted(scan_licenses(files_df), "path", "license", "inherited_from")
        == expected
    )


def test_edge_case_rows(odd_docs):
    path_col = F.when(F.col("doc_id") == 4, "LICENSE").otherwise(
        F.concat("source", F.lit("/file"))
    )
    scanned_df = scan_licenses(odd_docs.withColumn("path", path_col))
    expected = sort_rows(
        (doc_id, source and UNRECOGNISED) for doc_id, _, source in EDGE_CASE_ROWS
    )
    assert collect_sorted(scanned_df, "doc_id", "license") == expected


def test_empty_table(no_docs):
    assert scan_licenses(no_docs.withColumnRenamed("source", "path")).collect() == []
