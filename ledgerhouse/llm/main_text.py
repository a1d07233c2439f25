"""Main text extraction that removes boilerplate repeated across a host's web pages.

Each page is tokenized into words and block boundary markers. A host's token streams are
concatenated, and a suffix array finds the token runs that occur on many distinct pages. Text
covered by these runs is boilerplate; the rest is kept. Reader comments and one-off ads are also
unique, so a markup-based filter is applied afterwards.

Large hosts are split into chunks of bounded size (the ``part`` column) without changing the result:
a run on T pages occurs on at least T / n_chunks pages of some chunk. Each chunk's suffix array
generates candidate runs, every chunk counts all of the host's candidates, and the totals are
compared with the threshold. The three passes reuse one shuffle. Duplicate rows are not counted.
They go into separate chunks, which only receive the final repeated runs.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgerhouse.llm.arrays import hash_ngrams, hash_words
from ledgerhouse.llm.copies import number_duplicates
from ledgerhouse.llm.html_blocks import (
    ARTICLE,
    BLOCKS_SCHEMA,
    FORM,
    MAIN,
    UNMARKED,
    split_blocks,
)
from ledgerhouse.llm.suffix_array import count_pages, find_shared_runs
from ledgerhouse.llm.texts import map_texts
from ledgerhouse.scratch import checkpoint_to_parquet

HOST_PATTERN = r"^(?:[^/?#]*//)?([^/?#]*)"
HOST_COLUMNS = ("host", "host_pages", "host_copies")
CANDIDATE_RUNS_SCHEMA = "host string, host_pages long, host_copies long, run long"
MAIN_TEXT_SCHEMA = "page_id long, url string, text string, n_repeated_words long"
CHUNKS_PER_TASK = 256
# Some frameworks wrap the whole page in a form; a real form has fewer page-specific words than this.
WRAPPED_WORDS = 50


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for boilerplate detection.

    A run of at least ``run_tokens`` tokens is repeated if it occurs on ``repeated_share`` of its
    host's pages and on at least ``min_pages``. A block is dropped if such runs cover over half of
    its words. Articles get quoted and republished, so within the article's container element only
    runs on ``template_share`` of the pages count. These runs are also removed from retained blocks
    wherever they cover at least ``cut_words`` consecutive words.
    """

    run_tokens: int = 5
    min_pages: int = 3
    repeated_share: float = 0.05
    template_share: float = 0.8
    cut_words: int = 12


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    part_pages: int = 128,
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` (one line per block) and
    ``n_repeated_words``, the number of words on the whole page covered by repeated runs.

    A task holds about ``part_pages`` pages at a time; this setting does not affect the result.

    Null or empty HTML yields empty text, and pages without a URL are grouped as one host. Duplicate
    rows count as one page but are all returned. Rows with a null or shared id are distinguished by
    URL and HTML. An article is kept even if it occurs on nearly all pages of its host. Ties between
    candidate article containers go to the first. Extra columns are ignored, and empty input
    produces empty output.
    """
    host = regexp_extract(lower(coalesce("url", lit(""))), HOST_PATTERN, 1)
    rows = pages.select(col("page_id").cast("long"), "url", "html")
    rows = number_duplicates(rows, "page_id").select(
        *rows.columns,
        host.alias("host"),
        xxhash64(*rows.columns, "copy").alias("draw"),
        (col("copy") > 0).alias("is_copy"),
    )
    is_duplicate = col("is_copy")
    host_sizes = rows.groupBy("host").agg(
        count_if(~is_duplicate).alias("host_pages"),
        count_if(is_duplicate).alias("host_copies"),
    )
    split_hosts = checkpoint_to_parquet(
        host_sizes.filter(f"host_pages > {part_pages} OR host_copies > 0")
    )

    parsed = map_texts(
        rows, lambda htmls: ((split_blocks(h),) for h in htmls), BLOCKS_SCHEMA, "html"
    )
    # ``host_pages`` stays null for single-chunk hosts; the chunk uses its own row count instead.
    n_page_chunks = coalesce(ceil(col("host_pages") / part_pages), lit(1))
    n_dup_chunks = coalesce(ceil(col("host_copies") / part_pages), lit(0))
    n_chunks = n_page_chunks + n_dup_chunks
    dup_chunk_id = n_page_chunks + pmod("draw", n_dup_chunks)
    chunks = (
        parsed.join(split_hosts, "host", "left")
        .withColumn(
            "part",
            when(is_duplicate, dup_chunk_id).otherwise(pmod("draw", n_page_chunks)),
        )
        .drop("draw")
        .groupBy("host", "part")
    )

    candidates = chunks.applyInArrow(
        lambda chunk: _HostChunk(chunk, rules).nominate(part_pages),
        CANDIDATE_RUNS_SCHEMA,
    )
    counts = chunks.cogroup(
        _replicate_to_chunks(candidates, struct("run"), n_page_chunks)
    ).applyInArrow(
        lambda chunk, host_runs: _HostChunk(chunk, rules).count(host_runs),
        f"{CANDIDATE_RUNS_SCHEMA}, pages long, needed long",
    )
    totals = counts.groupBy(*HOST_COLUMNS, "run", "needed").agg(
        F.sum("pages").alias("pages")
    )
    repeated_runs = _replicate_to_chunks(
        totals.filter("pages >= needed"), struct("run", "pages"), n_chunks
    )
    return chunks.cogroup(repeated_runs).applyInArrow(
        lambda chunk, host_runs: _HostChunk(chunk, rules).extract(host_runs),
        MAIN_TEXT_SCHEMA,
    )


def _replicate_to_chunks(
    rows: DataFrame, value: Column, n_chunks: Column
) -> GroupedData:
    """Collect a host's distinct values into a ``runs`` array and replicate it to each chunk.

    The input only has runs that occur on a fixed share of a chunk's pages, so the array scales with
    the size of the host's templates. Replication takes two steps so that no single task fans out to
    every chunk of a skewed host.
    """
    first, last = col("first"), n_chunks - 1
    return (
        rows.groupBy(*HOST_COLUMNS)
        .agg(collect_set(value).alias("runs"))
        .withColumn("first", explode(sequence(lit(0), last, lit(CHUNKS_PER_TASK))))
        .repartition("host", "first")
        .select(
            col("host").alias("recipient"),
            explode(sequence(first, least(first + CHUNKS_PER_TASK - 1, last))).alias(
                "part"
            ),
            "runs",
        )
        .groupBy("recipient", "part")
    )


class _Block(NamedTuple):
    text: str
    style: int
    container: int
    zone: int
    words: int
    own_words: float
    repeated_words: int
    template_words: int
    trimmed: str


class _HostChunk:
    """A subset of one host's pages, concatenated into a single token stream."""

    def __init__(self, rows: pa.Table, rules: BoilerplateRules) -> None:
        self.rows, self.rules = rows, rules
        blocks_by_row = rows["blocks"].combine_chunks()
        self.blocks = blocks_by_row.flatten()
        self.row_of_block = np.array(pc.list_parent_indices(blocks_by_row))

        # Line breaks cannot occur within a block, so they are safe to use as boundary markers.
        delimited = pc.binary_join_element_wise(
            "\r", self.blocks.field("text"), "\n", " "
        )
        block_tokens = pc.split_pattern(delimited.cast(pa.binary()), " ")
        self.block_of = np.array(pc.list_parent_indices(block_tokens))
        self.row_of = self.row_of_block[self.block_of]
        encoded = block_tokens.flatten().dictionary_encode()
        word_hashes = hash_words(np.array(encoded.dictionary))[
            np.array(encoded.indices)
        ]
        # Mix in the style so the same word yields different tokens in different element types.
        self.tokens = (
            word_hashes ^ np.array(self.blocks.field("style"), np.uint64)[self.block_of]
        )
        self.runs = hash_ngrams(self.tokens, rules.run_tokens)

        self.host_pages = pc.max(rows["host_pages"]).as_py() or len(rows)
        self.needed = self._pages_for(rules.repeated_share)

    def nominate(self, part_pages: int) -> pa.Table:
        """Return candidate runs: those frequent enough in this chunk to be host-wide repeats."""
        if pc.any(self.rows["is_copy"]).as_py():
            return self._of_host(run=self.runs[:0])
        n_chunks = -(-self.host_pages // part_pages)
        min_chunk_pages = -(-self.needed // n_chunks)
        starts = find_shared_runs(
            self.tokens, self.row_of, self.rules.run_tokens, min_chunk_pages
        )
        return self._of_host(run=self.runs[starts])

    def count(self, candidate_runs: pa.Table) -> pa.Table:
        """Count the pages in this chunk that contain each of the host's candidate runs."""
        runs = _extract_run_field(candidate_runs, "run")
        starts, run_indices = self._find(runs)
        page_counts = count_pages(run_indices, self.row_of[starts], len(runs))
        runs = runs[page_counts > 0]
        page_counts = page_counts[page_counts > 0]
        return self._of_host(
            run=runs, pages=page_counts, needed=np.full(len(runs), self.needed)
        )

    def extract(self, repeated_runs: pa.Table) -> pa.Table:
        """Return a `MAIN_TEXT_SCHEMA` record for each row, given the host's repeated runs."""
        starts, run_indices = self._find(_extract_run_field(repeated_runs, "run"))
        page_counts = _extract_run_field(repeated_runs, "pages")[run_indices]
        max_page_counts = np.zeros(len(self.tokens), np.int64)
        for offset in range(self.rules.run_tokens):
            max_page_counts[starts + offset] = np.maximum(
                max_page_counts[starts + offset], page_counts
            )

        blocks = self._measure_blocks(max_page_counts)
        bounds = np.searchsorted(self.row_of_block, np.arange(len(self.rows) + 1))
        blocks_by_row = [blocks[start:end] for start, end in pairwise(bounds)]
        n_repeated_words = [
            sum(block.repeated_words for block in page) for page in blocks_by_row
        ]
        return (
            self.rows.select(["page_id", "url"])
            .append_column(
                "text", pa.array(map(_extract_article, blocks_by_row), pa.string())
            )
            .append_column("n_repeated_words", pa.array(n_repeated_words, pa.int64()))
        )

    def _measure_blocks(self, max_page_counts: np.ndarray) -> list[_Block]:
        """Compute block statistics from the highest page count of any run covering each token."""
        bounds = np.searchsorted(self.block_of, np.arange(len(self.blocks) + 1))
        starts, ends = bounds[:-1] + 1, bounds[1:] - 1

        def sum_per_block(values: np.ndarray) -> np.ndarray:
            prefix_sums = np.append(0, np.cumsum(values))
            return prefix_sums[ends] - prefix_sums[starts]

        in_template = max_page_counts >= self._pages_for(self.rules.template_share)
        n_words = ends - starts
        template_words = sum_per_block(in_template)
        own_words = n_words - sum_per_block(max_page_counts) / (self.host_pages + 1)
        texts = np.array(self.blocks.field("text"))
        trimmed = texts.copy()
        for i in np.flatnonzero(template_words >= self.rules.cut_words):
            trimmed[i] = _remove_covered_spans(
                texts[i], in_template[starts[i] : ends[i]], self.rules.cut_words
            )
        markup_fields = (
            np.array(self.blocks.field(name)) for name in ("style", "container", "zone")
        )
        columns = (
            texts,
            *markup_fields,
            n_words,
            own_words,
            sum_per_block(max_page_counts > 0),
            template_words,
            trimmed,
        )
        return list(map(_Block, *(column.tolist() for column in columns)))

    def _find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and ``runs`` index of each occurrence within a single page."""
        run_indices = np.array(
            pc.index_in(self.runs, pa.array(runs)).fill_null(-1), np.int64
        )
        starts = np.flatnonzero(run_indices >= 0)
        starts = starts[
            self.row_of[starts] == self.row_of[starts + self.rules.run_tokens - 1]
        ]
        return starts, run_indices[starts]

    def _pages_for(self, share: float) -> int:
        return max(
            self.rules.min_pages, int(np.ceil(round(share * self.host_pages, 6)))
        )

    def _of_host(self, **columns: np.ndarray) -> pa.Table:
        first_row = np.zeros(len(columns["run"]), np.int64)
        return pa.table(
            {name: self.rows[name].take(first_row) for name in HOST_COLUMNS} | columns
        )


def _extract_run_field(host_runs: pa.Table, name: str) -> np.ndarray:
    return np.array(host_runs["runs"].combine_chunks().flatten().field(name))


def _remove_covered_spans(text: str, covered: np.ndarray, min_words: int) -> str:
    """Remove spans of at least ``min_words`` consecutive covered words from a block's text."""
    words = text.split(" ")
    span_bounds = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    for start, end in reversed(span_bounds.reshape(-1, 2)):
        if end - start >= min_words:
            del words[start:end]
    return " ".join(words)


def _extract_article(blocks: list[_Block]) -> str:
    """Return a page's non-boilerplate text, excluding blocks marked up as outside the article."""
    zone = _select_article_zone(blocks)
    weights: Counter[tuple[int, int]] = Counter()
    for block in blocks:
        if block.zone >= zone:
            weights[block.container, block.style] += block.own_words
    body_container, body_style = max(weights, key=weights.get, default=(None, None))

    def is_content(block: _Block) -> bool:
        n_covered = (
            block.template_words
            if block.container == body_container
            else block.repeated_words
        )
        return block.zone >= zone and 2 * n_covered <= block.words

    if zone < ARTICLE:
        # An unmarked article ends at the next boilerplate; later unique text is reader comments.
        body_indices = [
            i
            for i, block in enumerate(blocks)
            if block.style == body_style and is_content(block)
        ]
        if body_indices:
            blocks = [
                *blocks[: body_indices[-1]],
                *takewhile(is_content, blocks[body_indices[-1] :]),
            ]
    if lines := [block.trimmed for block in blocks if is_content(block)]:
        return "\n".join(lines)
    return "\n".join(
        b.text for b in blocks if b.container == body_container and b.zone >= zone
    )


def _select_article_zone(blocks: list[_Block]) -> int:
    """Select the most specific markup zone, skipping any with too little text, such as teasers."""

    def count_own_words(zone: int) -> float:
        return sum(block.own_words for block in blocks if block.zone >= zone)

    if not count_own_words(UNMARKED) and count_own_words(FORM) >= WRAPPED_WORDS:
        return FORM
    return next(
        z
        for z in (ARTICLE, MAIN, UNMARKED)
        if 4 * count_own_words(z) >= count_own_words(UNMARKED)
    )
