"""Test license name detection and fuzzy notice matching with required key phrases."""

import math
import re
from random import Random

import pytest

from ledgerhouse.llm import queries
from ledgerhouse.llm.license_templates import TEMPLATES, Template
from ledgerhouse.llm.licenses import inverse_document_frequencies, scan_licenses
from tests.llm.corpus import create_documents_df, sort_rows, edge_case_rows, random_text
from tests.support import collect_sorted

FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_license_matches(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in FAMILIES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return len(words), len(matches), starts[0], starts[-1], labels


def test_license_findings_detects_every_family_name(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "MIT ",
        "license. ",
        "LICENSE\n",
        "apache-",
        "general public ",
        "licenses ",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)]
    rows = [
        *enumerate([*texts, f"{random_text(0, 20_000)} mit_license"]),
        *edge_case_rows(),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted(queries.license_findings(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == sort_rows(
        (n, *reference_license_matches(text)) for n, text in rows
    )
    assert all(
        (labels, score) == (base_labels, bool(base_labels))
        for *_, base_labels, labels, score in actual
    )


def test_each_template_matches_its_own_text_once(spark):
    rows = [
        (n, f"{random_text(n, 30)} {t.text} {random_text(n)}")
        for n, t in enumerate(TEMPLATES)
    ]
    for doc_id, matches in collect_sorted(
        scan_licenses(create_documents_df(spark, rows)), "doc_id", "matches"
    ):
        self_matches = [match for match in matches if match.template == doc_id]
        assert [(match.start, match.score) for match in self_matches] == [(30, 1.0)]


def test_notice_matching_allows_rewording_but_rejects_long_gaps_and_missing_key_phrases(
    spark,
):
    notice = next(template.text for template in TEMPLATES if template.label == "bsd")
    texts = [
        notice.replace("modification,", "any changes at all,").replace(" ", "\n * "),
        notice.replace("are permitted", "are not permitted"),
        notice.replace("with or without", random_text(1, 40)),
        "Source and binary forms of it are permitted.",
    ]
    actual = collect_sorted(
        scan_licenses(create_documents_df(spark, enumerate(texts))), "doc_id", "matches"
    )
    assert [[match.label for match in matches] for _, matches in actual] == [
        ["bsd"],
        [],
        [],
        [],
    ]
    assert 0.7 < actual[0][1][0].score < 1


def test_idf_counts_each_term_once_per_document(spark):
    docs_df = create_documents_df(spark, enumerate(["the the mit", "The", None]))
    assert inverse_document_frequencies(
        docs_df, {b"the", b"mit", b"gnu"}
    ) == pytest.approx(
        {b"the": 1 + math.log(4 / 3), b"mit": 1 + math.log(2), b"gnu": 1 + math.log(4)}
    )


def test_scan_accepts_empty_input_and_rejects_invalid_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            create_documents_df(spark, []),
            [Template("own", "free to use", ("to sell",))],
        )
