"""Tests for license detection, using synthetic notices that the classifier was not trained on."""

import re

import pytest

from forgelake.llm import license_texts
from forgelake.llm.licenses import (
    classify_paragraphs,
    fit_license_classifier,
    scan_licenses,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan

HELD_OUT_LICENSE_TEXTS = {
    "This library is made available under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software, to use it.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file otherwise.': "Apache",
    "All code here is licensed under a BSD 3-Clause License.": "BSD",
    "You may redistribute it under the GNU General Public License as published by its authors.": "GPL",
    "Covered by the GNU Lesser General Public License, version 3.": "LGPL",
    "The server is licensed under AGPL-3.0 only.": "AGPL",
    "This source is subject to the Mozilla Public License.": "MPL",
    "Photo by A. Writer, CC BY-SA 4.0.": "CC-BY-SA",
    "Our articles are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "© 1999 Sample Press. All rights reserved.": "proprietary",
    "Released under the Frobnitz Community License.": "unknown",
    "This work is licensed under the Quux Public License, version 3.": "unknown",
    "He renewed his fishing license on Monday.": "none",
    "The MIT campus lies by the river.": "none",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_license_classifier(spark)


def test_classifies_held_out_notices_by_license_family(spark, classifier):
    docs = documents(
        spark,
        [
            (n, f"Some prose.\n{text}\nMore prose.")
            for n, text in enumerate(HELD_OUT_LICENSE_TEXTS)
        ],
    )
    results = scan_licenses(docs, classifier).orderBy("doc_id").collect()
    assert (
        dict(zip(HELD_OUT_LICENSE_TEXTS, (row.license for row in results)))
        == HELD_OUT_LICENSE_TEXTS
    )


def test_scans_full_text_and_finds_no_license_in_edge_case_rows(spark, classifier):
    multi_license_text = (
        f"All rights reserved.\n{LONG_TEXT}\n\nReleased under the MIT License."
    )
    docs = with_conflicting_columns(
        documents(
            spark, [(1, multi_license_text), (1, multi_license_text), *EDGE_CASE_ROWS]
        )
    )
    results = scan_licenses(docs, classifier).collect()
    assert [row.licenses for row in results if row.doc_id == 1] == [
        ["MIT", "proprietary"]
    ] * 2
    assert [row[1:] for row in results if row.doc_id != 1] == [
        ("none", None, None, [])
    ] * len(EDGE_CASE_ROWS)


def test_classification_requires_template_match_and_uses_no_python_udfs(
    spark, classifier
):
    paragraphs = spark.sql(
        "SELECT 'Permission is hereby granted, free of charge, to any person.' AS paragraph"
    )
    result_dfs = [
        classify_paragraphs(paragraphs, classifier, threshold)
        for threshold in (0.3, 0.8)
    ]
    assert [df.first().family for df in result_dfs] == ["MIT", "unknown"]
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_executed_plan(result_dfs[0])
    )


def test_every_training_example_contains_a_prefilter_keyword():
    paragraphs = (row["paragraph"].lower() for row in license_texts.examples())
    assert all(
        any(keyword in paragraph for keyword in license_texts.PREFILTER_KEYWORDS)
        for paragraph in paragraphs
    )


def test_detects_license_from_name_alone(spark, classifier):
    cases = {
        "This code is covered by GPLv3.": "GPL",
        "Provided under the terms of Apache-2.0.": "Apache",
        "CC0 1.0 Universal": "public-domain",
        "Offered under MPL-2.0.": "MPL",
        "You may use it under MIT terms.": "MIT",
        "Wir fahren mit dem Zug.": "none",
        "Submit a simple example.": "none",
        "An Apache helicopter landed at the base.": "none",
    }
    results = (
        scan_licenses(documents(spark, list(enumerate(cases))), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(cases, (row.license for row in results))) == cases
    assert all(
        any(
            keyword in row["paragraph"].lower()
            for keyword in license_texts.PREFILTER_KEYWORDS
        )
        for row in license_texts.templates()
    )
