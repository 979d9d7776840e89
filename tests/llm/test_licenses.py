"""Test license scanning on synthetic notices against a brute-force scan with no keyword prefilter."""

import random
import re
from re import _parser

from candleflow.llm.license_rules import RULES, LicenseRule
from candleflow.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)


def build_reference_regex(rule: LicenseRule) -> str:
    return rule.pattern.replace(" ~ ", " (?:[^ ]+ ){0,8}?")


def find_matches_brute_force(text: str) -> list[tuple]:
    lowercased = re.sub("[A-Z]", lambda letter: letter[0].lower(), text)
    normalized = (
        " " + " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)) + " "
    )
    matches = sorted(
        (
            normalized.count(" ", 0, m.start()),
            normalized.count(" ", 0, m.end()) - 1,
            n,
            r.label,
            r.priority,
        )
        for n, r in enumerate(RULES)
        for m in re.finditer(f" (?:{build_reference_regex(r)})(?= )", normalized)
    )

    def suppresses(other: tuple, candidate: tuple) -> bool:
        other_span, candidate_span = (
            set(range(first, last + 1)) for first, last, *_ in (other, candidate)
        )
        if other[4] != candidate[4]:
            return other[4] > candidate[4] and bool(other_span & candidate_span)
        return other_span > candidate_span or (
            other_span == candidate_span and other[2] < candidate[2]
        )

    return [
        (*candidate, any(suppresses(other, candidate) for other in matches))
        for candidate in matches
    ]


def generate_matching_text(parsed_pattern, rng: random.Random) -> str:
    """Generate random text that matches a parsed regex."""
    parts = []
    for opcode, value in parsed_pattern:
        match opcode.name:
            case "LITERAL":
                parts.append(chr(value))
            case "NOT_LITERAL":
                parts.append("x")
            case "IN":
                parts.append(generate_matching_text([rng.choice(value)], rng))
            case "BRANCH":
                parts.append(generate_matching_text(rng.choice(value[1]), rng))
            case "SUBPATTERN":
                parts.append(generate_matching_text(value[-1], rng))
            case _:
                min_repeats, max_repeats, subpattern = value
                parts += [
                    generate_matching_text(subpattern, rng)
                    for _ in range(rng.randint(min_repeats, min(max_repeats, 3)))
                ]
    return "".join(parts)


def collect_license_scan_results(spark, texts: list[str | None]) -> list:
    results = scan_licenses(
        with_conflicting_columns(documents(spark, list(enumerate(texts))))
    ).collect()
    return sorted(results, key=lambda row: row.doc_id)


def test_keyword_prefilter_preserves_all_rule_matches(spark):
    rng = random.Random(0)
    notices = [
        generate_matching_text(_parser.parse(build_reference_regex(rule)), rng)
        for rule in RULES
        for _ in range(6)
    ]
    texts = notices + [
        rng.choice([", ", "-"]).join(rng.sample(notices, 5)) for _ in range(100)
    ]
    results = collect_license_scan_results(spark, texts)
    for text, row in zip(texts, results):
        assert [
            tuple(detection) for detection in row.detections
        ] == find_matches_brute_force(text), text
    assert (
        len({detection.rule for row in results for detection in row.detections})
        == len(RULES)
        > 200
    )


def test_selects_most_specific_license(spark):
    notices = {
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "CC BY 4.0, but the maps are CC-BY-ND.": ["cc-by", "cc-by-nd"],
        "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "SPDX-License-Identifier: MIT-0": ["mit-0"],
        "See https://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
        "Released under the MIT\nLicense. ALL RIGHTS RESERVED": [
            "all-rights-reserved",
            "mit",
        ],
        "Please submit license plates mit Freude": [],
        "Creative Commons Attribution-ShareAli\N{KELVIN SIGN}e": ["cc-by"],
    }
    results = collect_license_scan_results(spark, list(notices))
    assert [row.labels for row in results] == list(notices.values())
    assert [row.score for row in results] == [0.85, 0.85, 0.85, 1, 1, 0.7, 0, 0.7]


def test_handles_edge_case_texts(spark):
    texts = [
        None,
        "",
        "?!",
        prose(200_000, 0) + " MIT license",
        "cc by nc " * 20_000,
        "",
        "",
    ]
    null_row, empty_row, punctuation_row, long_row, dense_row, *duplicate_rows = (
        collect_license_scan_results(spark, texts)
    )
    for row in (null_row, empty_row, punctuation_row, *duplicate_rows):
        assert (row.n_words, row.detections, row.labels, row.score, row.words) == (
            0,
            [],
            [],
            0,
            "mine",
        )
    assert [
        (detection.first_word, detection.last_word) for detection in long_row.detections
    ] == [(200_000, 200_001)]
    assert (len(dense_row.detections), dense_row.labels) == (40_000, ["cc-by-nc"])
    assert collect_license_scan_results(spark, []) == []


def test_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Exchange|EvalPython|InPandas|InArrow", plan)
