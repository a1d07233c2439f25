"""Test secret detection by pattern and token efficiency. All keys are dummy values."""

import string
from hashlib import sha256
from random import Random

from ledgerhouse.llm import queries
from ledgerhouse.llm.secret_scan import RandomnessTest, redact_secrets, scan_secrets
from tests.llm.corpus import create_documents_df, edge_case_rows
from tests.support import collect_sorted

HEX = "0123456789abcdef" * 2
RANDOM_KEY = "q7Zp0xKv3RwL9bTn5YcJ2hMd8GsF"

NON_SECRETS = [
    "123e4567-e89b-12d3-a456-426614174000",
    "DA39A3EE5E6B4B0D3255BFEF95601890AFD80709",
    "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    "https://example.org/a/commit/DA39A3EE5E6B4B0D3255BFEF95601890AFD80709",
    "https://example.org/users/123e4567-e89b-12d3-a456-426614174000/edit",
    "request-9f1c2d3e-7a4b-4c5d-8e6f-0a1b2c3d4e5f",
    "img_d41d8cd98f00b204e9800998ecf8427e.png",
    "AbstractSingletonProxyFactoryBean",
    "XMLHttpRequestEventTargetList",
    "MAX_RETRY_COUNT_FOR_S3_UPLOADS",
    "/usr/lib/x86_64-linux-gnu/libssl",
    "Donaudampfschifffahrtsgesellschaft",
    "40123456789012345678901234",
    "2024-01-15/2024-02-15/2024-03-15",
    "-" * 60,
]


def test_flags_random_keys_but_not_digests_or_identifiers(encoding):
    def is_flagged(text):
        return any(RandomnessTest().spans(encoding, f"see {text} here"))

    rng = Random(0)
    alphanumeric = string.ascii_letters + string.digits
    for alphabet in (
        alphanumeric,
        alphanumeric + "+/",
        string.ascii_lowercase + string.digits,
    ):
        keys = [
            "".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(300)
        ]
        assert sum(map(is_flagged, keys)) >= 0.97 * len(keys)
    assert [text for text in NON_SECRETS if is_flagged(text)] == []


def test_detects_keys_embedded_in_paths_with_words_or_uuids(encoding):
    def find_secrets(text):
        return [
            text[start:end] for _, start, end in RandomnessTest().spans(encoding, text)
        ]

    path = "/international/communication/development/information" * 2
    assert find_secrets(f"é {path}/{RANDOM_KEY}{path}") == [RANDOM_KEY]
    assert find_secrets(f"é users/{NON_SECRETS[0]}/{RANDOM_KEY}") == [f"/{RANDOM_KEY}"]


def test_secret_spans_match_hand_computed_examples(spark, tmp_path):
    cases = {
        "😀 PassWord' : 'abcd.efg'": "assign:2:23",
        "api_key=short12 apikey=longenough": "assign:16:33",
        # The first match consumes the second "token" as its value, which is too short to report.
        "token=token: abcdefghij": "",
        "ſecret=abcdefghij token\t=abcdefghij": "",
        "AKIA12345678901 AKIA123456789012": "access:16:32",
        # Neither string has the length of a digest, so both are also flagged as random.
        f"{HEX[:31]} {HEX}G": "random:0:31,hex:32:64,random:32:65",
        f'token = "{HEX}"': "assign:0:41,hex:9:41",
        f"use {RANDOM_KEY} {HEX}": "random:4:32,hex:33:65",
    }
    create_documents_df(spark, enumerate(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted(queries.secret_findings(spark, str(tmp_path)))
    assert [row[-1] for row in actual] == list(cases.values())
    for _, *counts, digest, spans in actual:
        assert counts == [spans.count(kind) for kind in ("assign", "access", "hex")]
        pattern_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )
        assert digest == sha256(pattern_spans.encode()).hexdigest()


def test_edge_case_rows_are_not_flagged_or_redacted(spark, encoding):
    docs_df = create_documents_df(spark, edge_case_rows())
    assert collect_sorted(scan_secrets(docs_df, encoding)) == [
        (*row, []) for row in collect_sorted(docs_df, "doc_id")
    ]
    assert collect_sorted(redact_secrets(docs_df, encoding)) == collect_sorted(docs_df)
    assert scan_secrets(docs_df.limit(0), encoding).isEmpty()


def test_overlapping_secrets_are_redacted_with_one_mask(spark, encoding):
    docs_df = create_documents_df(spark, [(1, f"é token={HEX} and {RANDOM_KEY}.")])
    assert collect_sorted(redact_secrets(docs_df, encoding, mask="*"), "text") == [
        ("é * and *.",)
    ]
