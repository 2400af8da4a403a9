"""The license notices in these tests, and the people and companies they name, are fictional."""

from __future__ import annotations

import pytest

from paystrata.llm import plans
from paystrata.llm.license_texts import LICENSE_FAMILIES, LicenseFamily
from paystrata.llm.licenses import LicenseModel, scan_licenses, train_license_model
from tests.llm.corpus import EDGE_CASE_TEXTS, create_corpus, generate_prose
from tests.support import physical_plan, collect_sorted_rows

SAMPLE_NOTICES = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "General Public License": "GPL",
    "MIT License": "MIT",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_license_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def detect_licenses(spark, model, texts, **options):
    rows = collect_sorted_rows(
        scan_licenses(create_corpus(spark, enumerate(texts)), model, **options),
        "doc_id",
        "license",
    )
    return {text: name for text, (_, name) in zip(texts, rows, strict=True)}


def test_plan_detects_sample_notices_without_false_positives(
    spark, sample_dir, sample_docs
):
    scanned = plans.license_scan(spark, sample_dir)
    rows = scanned.collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        sample_docs
    ) and "Exchange" not in physical_plan(scanned)
    for row in rows:
        text = sample_docs[row.doc_id]["text"] or ""
        expected = [
            family for phrase, family in SAMPLE_NOTICES.items() if phrase in text
        ]
        assert row.families == expected and row.license in (expected or ["none"])


def test_generalizes_to_unseen_wording(spark, model):
    expected = {
        "This library is made available under the MIT license.": "MIT",
        "// SPDX-License-Identifier: Apache-2.0": "Apache",
        "© 1999 Acme Widgets. ALL RIGHTS RESERVED": "proprietary",
        "Copyright 2011 The Authors. All rights reserved. Use of this code is governed by a BSD-style license.": "BSD",
        "Frobnicate is free software; you can redistribute it under the terms of the GNU\nLesser General Public"
        " License as published by the Free\nSoftware Foundation.": "LGPL",
        "Our code is distributed under the GNU General Public License v3.": "GPL",
        "The server is licensed under the GNU Affero General Public License.": "AGPL",
        "Photo by Ann, licensed under CC BY-SA 3.0": "CC-BY-SA",
        "Content on this site is licensed under a Creative Commons Attribution 4.0 International license.": "CC-BY",
        "This article is available under CC BY-NC-ND 4.0.": "CC-BY-NC",
        "This project is distributed under the terms of the Quuxware Community License.": "unknown",
        "Released under the Microsoft Reciprocal License.": "unknown",
        "Licensed under the Educational Community License, Version 2.0.": "unknown",
        "A professor at MIT released a study of Apache history.": "none",
        "My fishing license expired last year.": "none",
        "The rights of all workers were discussed in public.": "none",
    }
    assert detect_licenses(spark, model, expected) == expected


def test_every_template_is_recognized_and_confirmed(model):
    for name, family in LICENSE_FAMILIES.items():
        findings = model.findings(
            family.templates(), min_probability=0.5, min_similarity=0.7
        )
        assert [
            (finding["family"], finding["confirmed"]) for finding in findings.values()
        ] == [(name, True)] * len(family.templates())


def test_unconfirmed_prediction_is_reported_as_unknown(spark, model):
    docs = create_corpus(
        spark,
        [
            (
                1,
                "Permission is hereby granted, free of charge, to any person obtaining a pony.",
            )
        ],
    )
    [(_, name, families, [finding])] = collect_sorted_rows(scan_licenses(docs, model))
    assert (name, families, finding.family, finding.confirmed) == (
        "unknown",
        [],
        "MIT",
        False,
    )


def test_finding_offsets_locate_notices_in_long_text(spark, model):
    notices = ["Released under the MIT License.", "Licensed under CC BY 4.0."]
    text = f"\U0001f600 é.\n{notices[0]}\n{generate_prose(1, 300_000)}\n\n{notices[1]}"
    first, second = scan_licenses(
        create_corpus(spark, [(None, text)] * 2), model
    ).collect()
    assert first == second and first.families == ["CC-BY", "MIT"]
    assert [text[finding.start : finding.end] for finding in first.findings] == notices


def test_edge_case_texts_have_no_license(spark, model):
    assert set(detect_licenses(spark, model, EDGE_CASE_TEXTS).values()) == {"none"}


def test_detects_custom_license_family_without_training_corpus(spark):
    model = LicenseModel(
        families={
            "acme": LicenseFamily(["Acme Partner License"]),
            "MIT": LICENSE_FAMILIES["MIT"],
        }
    )
    expected = {
        "Released under the Acme Partner License.": "acme",
        "Released under the Apache License.": "unknown",
    }
    assert detect_licenses(spark, model, expected) == expected
