import pytest

from blotter.llm import queries
from blotter.llm.licences import (
    sample_background_paragraphs,
    scan_licences,
    train_licence_model,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

# Synthetic licence notices and negative examples, all worded differently from the templates.
HELD_OUT = {
    "The code is made available under the MIT license, see the file.": "MIT",
    '# Licensed under the Apache\n# License, Version 2.0 (the "License");': "Apache",
    "You may modify it under the terms of the GNU Lesser General\nPublic License v2.1": "LGPL",
    "This server is licensed under the GNU Affero General Public License, version 3.": "AGPL",
    "Our tools are distributed under the GNU General Public License version 2 or later.": "GPL",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "The data set is licensed under CC-BY-NC-SA 4.0": "CC-BY-NC",
    "Figures licensed under CC BY 4.0, by the authors.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The pub lost its license, to the regret of the general public.": "unknown",
    "Licensed under the Frobnicate Community License.": "unknown",
    "MIT and Apache are well-known names.": "unknown",
    "We reserved a table for all.": "unknown",
}
LICENCE_EXAMPLES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model():
    background_texts = [f"the {generate_text(n, 30)} is of a" for n in range(500)]
    return train_licence_model(background_texts + [*LICENCE_EXAMPLES] * 50)


def test_classifies_held_out_notices_by_family(spark, model):
    texts = [
        f"{generate_text(0, 50)}.\n{notice}\n\n{generate_text(1, 50)}"
        for notice in HELD_OUT
    ]
    actual = scan_licences(documents(spark, enumerate(texts)), model).collect()
    assert dict(zip(HELD_OUT, (row.licence for row in actual))) == HELD_OUT
    assert {finding.paragraph for row in actual for finding in row.findings} == {1}


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    docs = documents(
        spark, [(1, "Some dislike the GNU Affero General Public License.")]
    )
    actual = scan_licences(docs, model, min_similarity=0.9).first()
    assert (actual.licence, actual.families) == ("unknown", [])
    assert [(finding.family, finding.confirmed) for finding in actual.findings] == [
        ("AGPL", False)
    ]


def test_edge_cases_have_no_licence_and_long_documents_are_fully_scanned(spark, model):
    long_text = ".\n".join(
        [*(generate_text(n, 20) for n in range(5000)), *LICENCE_EXAMPLES]
    )
    corpus = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    actual = scan_licences(
        documents(spark, corpus, ["findings", "licence"]), model
    ).collect()
    assert [row.families for row in actual] == [[]] * len(EDGE_CASE_TEXTS) + [
        [*LICENCE_EXAMPLES.values()]
    ] * 2


def test_trains_and_scans_on_empty_table(spark):
    docs = documents(spark, [])
    assert (
        rows(
            scan_licences(docs, train_licence_model(sample_background_paragraphs(docs)))
        )
        == []
    )


def test_query_finds_all_notices_without_false_positives(spark, city_dir):
    expected = [
        (
            row["doc_id"],
            [
                family
                for notice, family in LICENCE_EXAMPLES.items()
                if notice in row["text"]
            ],
        )
        for row in read_table_rows(city_dir, "documents")
    ]
    actual = queries.document_licences(spark, city_dir).select("doc_id", "families")
    assert_same_rows(rows(actual), expected)
