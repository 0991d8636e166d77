"""Test license detection against brute-force scoring of every passage and template, using synthetic documents."""

from collections import Counter
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest

from tests.llm.corpora import (
    assert_columns_passed_through,
    documents,
    edge_case_rows,
    random_text,
)
from tests.support.compare import values
from tieout.llm import queries
from tieout.llm.corpus import read_table
from tieout.llm.license_templates import build_standard_templates
from tieout.llm.licenses import with_licenses


def scan(spark, texts, **options) -> list[list[tuple]]:
    result_df = with_licenses(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [
        [tuple(match) for match in matches] for matches in values(result_df, "licenses")
    ]


def brute_force_license_matches(
    lines: list[list[str]], templates: list[tuple[str, str]], threshold: float
) -> list[tuple]:
    tokens = [word for line in lines for word in line]
    matches = []
    for start, end in combinations(accumulate(map(len, lines), initial=0), 2):
        for name, template in templates:
            bigrams = Counter(pairwise(tokens[start:end]))
            ref_bigrams = Counter(pairwise(template.split()))
            if (
                dice := 2
                * (bigrams & ref_bigrams).total()
                / (bigrams.total() + ref_bigrams.total())
            ) >= threshold:
                matches.append((name, dice, start, end - start))
    selected = []
    for match in sorted(
        matches, key=lambda match: (-match[3] * (2 * match[1] - 1), match[2], match[0])
    ):
        if all(
            match[2] >= start + size or start >= match[2] + match[3]
            for *_, start, size in selected
        ):
            selected.append(match)
    return sorted(selected, key=lambda match: match[2])


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_length_filter_does_not_drop_matches(spark, threshold):
    rng = Random(4)
    templates = [
        (f"L{size}", " ".join(rng.choices("abc", k=size)))
        for size in (3, 5, 6, 9, 14, 25)
    ]
    texts = [
        [rng.choices("abcd", k=rng.randint(1, 6)) for _ in range(rng.randrange(9))]
        for _ in range(120)
    ]
    actual = scan(
        spark,
        ["\n".join(map(" ".join, lines)) for lines in texts],
        templates=templates,
        threshold=threshold,
    )
    assert actual == [
        brute_force_license_matches(lines, templates, threshold) for lines in texts
    ]
    assert any(actual)


def test_distinguishes_each_standard_template_from_similar_licenses(spark):
    names, template_texts, _ = zip(*build_standard_templates(), strict=True)
    actual = scan(
        spark,
        [
            f"{random_text(40, 1)}. {text}\n{random_text(40, 2)}"
            for text in template_texts
        ],
    )
    assert [[match[:3] for match in matches] for matches in actual] == [
        [(name, 1.0, 40)] for name in names
    ]


def test_detects_reworded_license_in_comment_and_ignores_mention(spark):
    mit_text = next(
        text for name, text, _ in build_standard_templates() if name == "MIT"
    )
    comment_block = "\n".join(
        f" * {line}"
        for line in mit_text.replace("AUTHORS", "PEOPLE OF EXAMPLE").splitlines()
    )
    texts = [
        f"Example Ltd. All rights reserved.\n{comment_block}",
        "I like the MIT License a lot.",
    ]
    reworded_matches, mention_matches = scan(spark, texts)
    assert [match[0] for match in reworded_matches] == [
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ]
    assert 0.95 < reworded_matches[1][1] < 1
    assert mention_matches == []


def test_ignores_wrong_names_wrong_versions_and_negations(spark):
    full_texts = {
        name: text for name, text, _ in build_standard_templates() if len(text) > 5_000
    }
    expected = {
        "This work is licensed under the Eclipse Public License, version 2.0.": [
            "EPL-2.0"
        ],
        "This work is licensed under the Example Public License, version 2.0.": [],
        "This work is licensed under the GNU General Public License, version 1.": [
            "GPL-1.0"
        ],
        "This work is licensed under the GNU General Public License, version 4.": [],
        "This work is licensed under the GNU General Public License, version 2.1.": [],
        "This program is licensed under the GNU General Public License, version 2.0.": [
            "GPL-2.0"
        ],
        "This work is licensed under CC BY-NC-SA 2.5.": [],
        "This work is not licensed under the MIT License.": [],
        "This work is no longer licensed under the Mozilla Public License, version 2.0.": [],
        "// SPDX-License-Identifier: MIT\nint main": ["MIT"],
        "# SPDX-License-Identifier: MIT-0": [],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        full_texts["LGPL-2.0"].replace("software", "programs", 9): ["LGPL-2.0"],
        full_texts["LGPL-3.0"]
        .replace("LESSER", "AFFERO")
        .replace("29 June", "19 November"): ["AGPL-3.0"],
    }
    assert [
        [match[0] for match in matches] for matches in scan(spark, expected)
    ] == list(expected.values())


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    result_df = with_licenses(odd_docs.selectExpr("*", "'stale' AS licenses"))
    assert values(result_df, "licenses") == [[]] * len(edge_case_rows())
    assert_columns_passed_through(result_df)
    assert with_licenses(no_docs).collect() == []
    assert (
        scan(spark, [f"{random_text(60_000, 1)}\nReleased under the MIT License"] * 2)
        == [[("MIT", 1.0, 60_000, 5)]] * 2
    )
    assert scan(spark, ["some text"], templates=[]) == scan(
        spark, ["word"], templates=[("A", "word"), ("B", "")]
    )


def test_detects_license_notices_in_sample_data(spark, sample):
    result_df = queries.license_scan(spark, sample).join(
        read_table(spark, sample, "documents"), "doc_id"
    )
    has_notice = "text RLIKE '(?i)licensed under|released under|rights reserved'"
    assert result_df.filter(f"(license IS NOT NULL) <> ({has_notice})").isEmpty()
    assert set(
        values(result_df.filter("text LIKE '%CC BY-NC 4.0%'"), "license", "dice")
    ) == {("CC-BY-NC-4.0", 1.0)}
