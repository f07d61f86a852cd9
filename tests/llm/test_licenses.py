"""Test licence family classification on notices that are not in the training data."""

import re

import pyarrow.parquet as pq

from graphlake.llm import queries
from graphlake.llm.licenses import scan_licenses, train_license_model
from tests.comparing import rows
from tests.llm.samples import EDGE_CASE_TEXTS, make_document_rows, generate_text

# Synthetic notices mapped to their expected licence families. None of them is a template.
NOTICES = {
    "Rakes.js is released under the MIT licence; see the file for details.": ["MIT"],
    'Licensed under the Apache License,\nVersion 2.0 (the "License"); you may use it.': [
        "Apache"
    ],
    "THE CODE IS RELEASED UNDER THE BSD 3-CLAUSE LICENSE": ["BSD"],
    "Our tool is licensed under the GNU General Public License, version 2.": ["GPL"],
    "The library is licensed under the GNU Lesser General Public License, version 2.1.": [
        "LGPL"
    ],
    "The server is licensed under the GNU Affero General Public License, version 3.": [
        "AGPL"
    ],
    "// SPDX-License-Identifier: MPL-2.0": ["MPL"],
    "Photos are licensed under CC BY 4.0 unless noted.": ["CC-BY"],
    "Maps licensed under CC BY-SA 4.0": ["CC-BY-SA"],
    f"{generate_text(0, 20_000)} Licensed under CC BY-NC 4.0. {generate_text(1)}": [
        "CC-BY-NC"
    ],
    "© 2020 Nobody. All rights reserved.\n\nSamples: Released under the MIT License": [
        "MIT",
        "proprietary",
    ],
    "The font is licensed under the Example Public License, Version 7.": [],
    "She left MIT to fly an Apache, and got her license in May.": [],
    "Er kam mit dem Zug und ging mit uns.": [],
    "All tables are reserved.": [],
}


def test_classifies_unseen_notices(documents):
    input_rows = make_document_rows(
        [*EDGE_CASE_TEXTS, *NOTICES, *(generate_text(n) for n in range(20))]
    )
    input_df = documents(input_rows)
    actual = rows(
        scan_licenses(input_df, train_license_model(input_df)).drop("findings")
    )
    assert len(actual) == len(input_rows)
    assert {n: families for n, _, families in actual} == {
        n: NOTICES.get(t, []) for n, t in input_rows
    }
    assert all(
        top_family in (families or ["unknown"]) for _, top_family, families in actual
    )


def test_rejects_prediction_below_template_similarity_threshold(documents):
    model = train_license_model(documents([]))
    assert not rows(scan_licenses(documents([]), model))
    input_df = documents(
        [(1, "First paragraph.\nWe compared the Apache License 2.0 with others.")]
    )
    ((_, top_family, families, (finding,)),) = rows(
        scan_licenses(input_df, model, min_similarity=0.9)
    )
    assert (top_family, families) == ("unknown", [])
    assert (finding["paragraph"], finding["family"], finding["confirmed"]) == (
        1,
        "Apache",
        False,
    )
    assert 0.5 < finding["probability"] <= 1 and 0 < finding["similarity"] < 0.9


def test_query_detects_corpus_licenses_without_python_udfs(spark, data_root):
    data_path = data_root / "sf0.01"
    phrase_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (
            doc_id,
            [family for family, phrase in phrase_by_family.items() if phrase in text],
        )
        for doc_id, text, *_ in rows(pq.read_table(data_path / "documents.parquet"))
    ]
    result_df = queries.document_licenses(spark, str(data_path))
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert rows(result_df.select("doc_id", "licenses")) == expected
