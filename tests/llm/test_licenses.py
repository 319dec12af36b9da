import random
import re
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from tastemill.llm.corpus import read_documents
from tastemill.llm.licenses import LicenseClassifier
from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents, prose


@pytest.fixture(scope="module")
def classifier(spark, medium_dir):
    return LicenseClassifier.fit(read_documents(spark, medium_dir))


def test_detects_corpus_notices_without_false_positives(spark, medium_dir, classifier):
    markers = {
        "Apache": "Apache License, Version",
        "CC-BY-NC": "under CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "under the MIT License",
        "proprietary": "All rights reserved",
    }
    rows = classifier.scan(read_documents(spark, medium_dir)).collect()
    for row in rows:
        assert {
            family for family, marker in markers.items() if marker in row.text
        } <= set(row.licenses)
        assert not row.notices or any(
            keyword in row.text.lower() for keyword in ("licen", "rights")
        )
    assert {family for row in rows for family in row.licenses} == set(markers)


def test_generalizes_to_unseen_wordings(spark, classifier):
    rng = random.Random(1)
    cases = {
        "This project is made available under the MIT licence.": ["MIT"],
        "# Licensed to you under the Apache License,\n# Version 2.0 (the 'License')": [
            "Apache"
        ],
        "The code is published under the GNU Lesser General Public License, version 2.": [
            "LGPL"
        ],
        "Text is available under CC BY-SA 4.0; other terms may apply.": ["CC-BY-SA"],
        "© 2020 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
        "All rights reserved. Distributed under the BSD 3-clause license.": ["BSD"],
        f"{prose(rng, 9000)} released under the ISC license {prose(rng, 900)}": ["ISC"],
        "Released under the GNU GPL.\nIcons: licensed under CC BY 4.0.": [
            "CC-BY",
            "GPL",
        ],
        "Licensed under the Frobnicator Community License.": [],
        "She studied at MIT and lost her driving license under the bridge.": [],
        "The general public has reserved all the seats.": [],
    }
    rows_by_id = collect_by_doc_id(classifier.scan(documents(spark, cases)))
    assert [rows_by_id[doc_id].licenses for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert [notice.paragraph for notice in rows_by_id[7].notices] == [0, 1]
    assert all(
        0 < notice.probability <= 1
        for row in rows_by_id.values()
        for notice in row.notices
    )


def test_cc_variants_dual_licenses_negations_and_copyright_headers(spark, classifier):
    cc_template = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    header = "Copyright 2019 The Example Authors. All rights reserved.\n"
    cases = {
        cc_template.format(""): ["CC-BY"],
        cc_template.format("-NonCommercial-ShareAlike"): ["CC-BY-NC-SA"],
        cc_template.format("-NonCommercial-NoDerivatives"): ["CC-BY-NC-ND"],
        cc_template.format(" Non-Commercial No Derivs"): ["CC-BY-NC-ND"],
        cc_template.format("-Share Alike"): ["CC-BY-SA"],
        "Licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA"],
        f"{header}Use of this source code is governed by a BSD-style license.": ["BSD"],
        f"{header}\nLicensed under the Apache License, Version 2.0 (the 'License');\nyou may not "
        "use this file except in compliance with the License.": ["Apache"],
        f"{header}One.\nTwo.\nThree.\nReleased under the MIT License.": [
            "MIT",
            "proprietary",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
        "Licensed under the Apache License, Version 2.0 or the MIT license.": [
            "Apache",
            "MIT",
        ],
        "This code is not licensed under the MIT License.": [],
        "It isn't released under the GNU GPL, but licensed under the MIT License.": [
            "MIT"
        ],
        "License: MIT": ["MIT"],
        "Licensed under GPLv3.": ["GPL"],
        "governed by a BSD-style license": ["BSD"],
    }
    rows_by_id = collect_by_doc_id(classifier.scan(documents(spark, cases)))
    assert {
        text: rows_by_id[doc_id].licenses for doc_id, text in enumerate(cases)
    } == cases


def test_probabilities_match_reference_implementation(spark, medium_dir, classifier):
    families = ["unknown", *classifier.notices]
    for row in classifier.scan(read_documents(spark, medium_dir)).collect():
        expected = {}
        for index, paragraph in enumerate(
            re.split(r"(?<=[.!?\n])\n|(?<=[.!?\n]\r)\n", row.text)
        ):
            words = re.split("[^a-z0-9à-ÿ]+", paragraph.lower())
            ngrams = {
                *words,
                *map(" ".join, pairwise(words)),
            } & classifier.weights.keys()
            logits = np.sum(
                [classifier.biases, *map(classifier.weights.get, ngrams)], axis=0
            )
            if logits.argmax():
                exp_logits = np.exp(classifier.sharpness * logits)
                expected[index, families[logits.argmax()]] = (
                    exp_logits.max() / exp_logits.sum()
                )
        actual = {
            (notice.paragraph, notice.family): notice.probability
            for notice in row.notices
        }
        assert {key: actual.get(key) for key in expected} == pytest.approx(expected)
        assert {index for index, _ in actual} == {index for index, _ in expected}


def test_ties_resolve_to_unknown_then_first_family(spark, classifier):
    docs = documents(spark, ["zzz"])
    family_biases = [0.0] * len(classifier.notices)
    for unknown_bias, expected in [(0.0, []), (-1.0, ["MIT"])]:
        [row] = (
            replace(classifier, biases=[unknown_bias, *family_biases])
            .scan(docs)
            .collect()
        )
        assert [notice.family for notice in row.notices] == expected


def test_prediction_without_template_match_is_unconfirmed(spark, classifier):
    [row] = classifier.scan(documents(spark, ["the MIT license"])).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("MIT", False)
    ]
    assert row.licenses == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_dir, classifier, capsys):
    classifier.scan(read_documents(spark, small_dir)).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Exchange", "UDF", "from_json")
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *corpora.make_edge_case_rows(),
        *[(None, "All rights reserved.", None, None)] * 2,
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "licenses", "prose", "label", "grams"
    )
    actual = sorted(
        row.licenses for row in LicenseClassifier.fit(docs).scan(docs).collect()
    )
    assert actual == [[]] * (len(rows) - 2) + [["proprietary"]] * 2


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert LicenseClassifier.fit(empty_df).scan(empty_df).collect() == []
