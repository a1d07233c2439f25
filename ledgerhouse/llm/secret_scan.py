"""Secret detection and redaction.

A BPE vocabulary has long tokens for frequent sequences, so words and names average three or four
characters per token, while random strings average fewer than two. This ratio detects keys of any
format. Three regexes for well-known formats are always applied as well. No shuffle is required.

Null text is scanned as an empty string. Rows are processed independently, regardless of their IDs
or of duplicates. Extra columns do not affect detection, and empty input produces empty output.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tiktoken import Encoding

from ledgerhouse.llm.texts import map_texts
from ledgerhouse.llm.tokens import encode

PATTERN_KINDS = ("assign", "access", "hex")

# Patterns for credential assignments, cloud access key IDs, and long hexadecimal strings.
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_CHARS = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")

# Allowlist of random-looking but public strings, matched alone or within a path or name.
DIGEST_OR_ID = re.compile(
    r"""(?<![a-z0-9]) (?:
      [0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}          # UUID
    | [0-9a-f]{24}                                       # object id
    | [0-9a-f]{32} | [0-9a-f]{40}                        # MD5, SHA-1
    | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128}   # SHA-2
    | sha(1|256|384|512)-[a-z0-9+/]+=*                   # subresource integrity
    | 0x[0-9a-f]{40}                                     # ledger address
    | (?-i:[0-7][0-9A-HJKMNP-TV-Z]{25})                  # ULID
    ) (?![a-z0-9])""",
    re.IGNORECASE | re.VERBOSE,
)
# Names, paths and numbers: delimited lowercase, uppercase or camel-case words.
IDENTIFIER = re.compile(
    r"(?:(?:[A-Z]?[a-z]{1,28}(?:[A-Z][a-z]{2,28})*|[A-Z]{1,28})?[0-9]*+(?:[_/+=-]++|\Z))++"
)

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"

Span = tuple[str, int, int]


@dataclass(frozen=True)
class RandomnessTest:
    """Classifies a sequence of at least ``min_chars`` key characters as random if its
    characters-per-token ratio is below ``max_chars_per_token`` and it is not an identifier.

    Known digest and ID formats are excluded first, so commit links are not flagged. If a candidate
    is not random as a whole, its segments are also tested to catch keys among readable words.
    """

    min_chars: int = 20
    max_chars_per_token: float = 2.0

    def spans(self, encoding: Encoding, text: str) -> Iterator[Span]:
        """Yield the spans of random-looking strings in ``text``."""
        candidate_re = re.compile(rf"[A-Za-z0-9+/_-]{{{self.min_chars},}}={{0,2}}")
        segment_re = re.compile(rf"[A-Za-z0-9]{{{self.min_chars},}}={{0,2}}")
        for outer in candidate_re.finditer(text):
            filtered = DIGEST_OR_ID.sub(
                lambda id_match: " " * len(id_match[0]), outer[0]
            )
            for candidate in candidate_re.finditer(filtered):
                if self._is_random(encoding, candidate[0]):
                    matches = [candidate]
                else:
                    segments = segment_re.finditer(filtered, *candidate.span())
                    matches = [
                        seg for seg in segments if self._is_random(encoding, seg[0])
                    ]
                for match in matches:
                    yield "random", outer.start() + match.start(), outer.start() + match.end()

    def _is_random(self, encoding: Encoding, candidate: str) -> bool:
        if IDENTIFIER.fullmatch(candidate):
            return False
        return len(candidate) < self.max_chars_per_token * len(
            encode(encoding, candidate)
        )


def scan_secrets(
    docs: DataFrame, encoding: Encoding, detector: RandomnessTest = RandomnessTest()
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` as end-exclusive code point offsets.

    Spans of different kinds may overlap. They are sorted by start offset, then by kind: assign
    (which includes the credential name), access, hex, random.
    """
    encoding_bc = docs.sparkSession.sparkContext.broadcast(encoding)

    def scan_batch(texts: list[str]) -> Iterator[tuple]:
        return ((_find(encoding_bc.value, detector, text),) for text in texts)

    return map_texts(docs.select("doc_id", "text"), scan_batch, SPANS_SCHEMA)


def redact_secrets(
    docs: DataFrame,
    encoding: Encoding,
    detector: RandomnessTest = RandomnessTest(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the spans that `scan_secrets` detects in ``text`` with ``mask``, merging overlaps.
    All rows and columns are preserved, and null text stays null."""
    encoding_bc = docs.sparkSession.sparkContext.broadcast(encoding)

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        masked = [
            text and _mask_spans(text, _find(encoding_bc.value, detector, text), mask)
            for text in texts.to_pylist()
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn("text", redact(make_valid_utf8("text")))


def _find(encoding: Encoding, detector: RandomnessTest, text: str) -> list[Span]:
    assignments = (
        m for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED_CHARS
    )
    by_kind = zip(
        PATTERN_KINDS, (assignments, ACCESS_KEY.finditer(text), LONG_HEX.finditer(text))
    )
    spans = [(kind, *match.span()) for kind, matches in by_kind for match in matches]
    return sorted([*spans, *detector.spans(encoding, text)], key=lambda span: span[1])


def _mask_spans(text: str, spans: Iterable[Span], mask: str) -> str:
    parts, offset = [], 0
    for _, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], mask]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
