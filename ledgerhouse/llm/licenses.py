"""License detection using a positional index of each template's rarest words.

The first pass computes the document frequency of each license word. Every template is then indexed
by its highest-IDF words and their positions. In the second pass, each occurrence of such a word
gives a candidate start position; the template's other postings are intersected with the text at
their relative offsets, and its key phrases must match exactly. No text is shuffled, and all
collected or broadcast data is bounded by the size of the templates.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from ledgerhouse.llm.license_templates import TEMPLATES, Template
from ledgerhouse.llm.texts import map_texts, plain_words

SCAN_SCHEMA = """
    n_words long,
    matches array<struct<start: long, template: int, label: string, score: double>>
"""

Postings = Mapping[bytes, np.ndarray]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` of each row, sorted by position.

    A match holds its starting word offset, the template's index and label, and a score of at least
    ``min_score``. The score is the IDF-weighted fraction of template words found within ``slack``
    words of their expected position. Among overlapping matches of one template, the highest score
    is kept, with ties going to the earliest.

    Null or empty text has no words and no matches. Rows are scanned independently, regardless of
    id or duplicates. Extra columns are ignored, and empty input produces empty output.
    """
    idf = inverse_document_frequencies(
        docs, {w for t in templates for w in plain_words(t.text)}
    )
    indexed = [
        _IndexedTemplate(template, idf, min_score, slack) for template in templates
    ]
    rare_word_index = defaultdict(list)
    for idx, template in enumerate(indexed):
        for word in template.rare_words:
            rare_word_index[word].append(idx)
    vocabulary = frozenset(idf)

    def scan_text(text: str) -> tuple:
        words = plain_words(text)
        known_words = vocabulary.intersection(words)
        candidates = {
            idx for word in known_words for idx in rare_word_index.get(word, ())
        }
        eligible = [idx for idx in candidates if indexed[idx].key_words <= known_words]
        postings = _build_postings(words, known_words) if eligible else {}
        matches = [
            (start, idx, templates[idx].label, score)
            for idx in eligible
            for start, score in indexed[idx].matches(postings)
        ]
        return len(words), sorted(matches)

    return map_texts(
        docs.select("doc_id", "text"), lambda texts: map(scan_text, texts), SCAN_SCHEMA
    )


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: set[bytes]
) -> dict[bytes, float]:
    """Compute the smoothed IDF of each vocabulary word across all documents."""

    def extract_known_words(texts: list[str]) -> Iterator[tuple]:
        # Emit an empty-string sentinel per text, so its count is the total number of documents.
        return (([b"", *vocabulary.intersection(plain_words(text))],) for text in texts)

    doc_words = map_texts(
        docs.select("text"), extract_known_words, "words array<string>"
    )
    counts_df = doc_words.select(explode("words").alias("word")).groupBy("word").count()
    counts = defaultdict(
        int, {word.encode(): count for word, count in counts_df.collect()}
    )
    return {
        word: 1 + math.log((1 + counts[b""]) / (1 + counts[word]))
        for word in vocabulary
    }


class _IndexedTemplate:
    """A template's postings, IDF weights and key phrases."""

    def __init__(
        self,
        template: Template,
        idf: Mapping[bytes, float],
        min_score: float,
        slack: int,
    ) -> None:
        self.words = plain_words(template.text)
        self.postings = _build_postings(self.words, frozenset(self.words))
        self.weights = np.array([idf[word] for word in self.words])
        self.min_score = min_score
        self.slack = slack if template.key_phrases else 0
        self.phrases = [
            plain_words(text) for text in template.key_phrases or [template.text]
        ]
        self.key_words = {word for phrase in self.phrases for word in phrase}
        if not all(
            phrase and len(_find_phrase_starts(phrase, self.postings))
            for phrase in self.phrases
        ):
            raise ValueError(
                f"a key phrase of {template.label} is empty or not in its text"
            )

        # Index words, rarest first, until any matching text must contain at least one of them.
        self.rare_words, remaining_weight = [], 1.0
        for word in sorted(self.postings, key=lambda word: (-idf[word], word)):
            self.rare_words.append(word)
            remaining_weight -= (
                self.weights[self.postings[word]].sum() / self.weights.sum()
            )
            if remaining_weight < min_score or word in self.key_words:
                break

    def matches(self, doc_postings: Postings) -> list[tuple[int, float]]:
        """Return the start position and score of each match of this template in a document."""
        anchors = [word for word in self.rare_words if word in doc_postings]
        candidates = [
            doc_postings[word] - offset
            for word in anchors
            for offset in self.postings[word]
        ]
        starts = np.unique(np.concatenate(candidates))
        for phrase in self.phrases:
            offset = _find_phrase_starts(phrase, self.postings)[0]
            starts = starts[
                self._near(_find_phrase_starts(phrase, doc_postings), starts + offset)
            ]

        missing_weight = np.zeros(len(starts))
        for offset, word in enumerate(self.words):
            missing_weight += self.weights[offset] * ~self._near(
                doc_postings.get(word, ()), starts + offset
            )
        scores = 1 - missing_weight / self.weights.sum()
        is_match = scores >= self.min_score

        best_matches: list[tuple[int, float]] = []
        for start, score in zip(
            starts[is_match].clip(0).tolist(), scores[is_match].tolist()
        ):
            if not best_matches or start - best_matches[-1][0] > 2 * self.slack:
                best_matches.append((start, score))
            elif score > best_matches[-1][1]:
                best_matches[-1] = start, score
        return best_matches

    def _near(self, positions: Sequence[int], expected: np.ndarray) -> np.ndarray:
        """Flag each expected position that is within ``slack`` of any sorted ``positions`` entry."""
        left_idx = np.searchsorted(positions, expected - self.slack, "left")
        return np.searchsorted(positions, expected + self.slack, "right") > left_idx


def _build_postings(words: Sequence[bytes], vocabulary: frozenset[bytes]) -> Postings:
    positions = defaultdict(list)
    for position, word in enumerate(words):
        if word in vocabulary:
            positions[word].append(position)
    return {
        word: np.array(word_positions) for word, word_positions in positions.items()
    }


def _find_phrase_starts(phrase: Sequence[bytes], postings: Postings) -> np.ndarray:
    """Return the start position of each exact occurrence of a phrase."""
    empty = np.empty(0, int)
    shifted = (postings.get(word, empty) - offset for offset, word in enumerate(phrase))
    return reduce(np.intersect1d, shifted)
