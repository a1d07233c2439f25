"""Entity resolution: match accounts to the clients who hold them.

Neither a name nor an identifier is sufficient alone: names repeat, and households share phones.
Full names are compared, ignoring word order, case, accents and punctuation. Accounts with the same
document number match if their names differ by at most one typo, or one name's words are a subset of
the other's. A phone is weaker evidence, since relatives' names may differ by one letter, so phone
matches require exactly the same letters and no conflicting documents. To avoid an all-pairs
comparison, each account emits match keys, and accounts that share a key are linked.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    isnull,
    length,
    lit,
    lower,
    min_by,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgerhouse.functions.text import normalize_id_digits, normalize_whitespace
from ledgerhouse.functions.txns import has
from ledgerhouse.operators.graph import connected_components, link_by_shared_value
from ledgerhouse.operators.joins import join_lookup
from ledgerhouse.scratch import checkpoint_to_parquet

# Maps accented Latin and Cyrillic letters to their base letters.
_ACCENT_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x400, 0x500)])
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}
# In shorter words, a transposition too often produces a different name, e.g. Amy and May.
MIN_SHUFFLED_LETTERS = 5


def match_clients(accounts: DataFrame) -> DataFrame:
    """Return one row per account with its ``client_id``, the holder's smallest ``account_id``.

    ``client_name`` is the holder's most common spelling, and ``accounts`` is their account count.
    """
    holders = checkpoint_to_parquet(
        accounts.select(
            col("account_id").alias("node"),
            normalize_whitespace("client_name").alias("spelling"),
            tokenize_name("client_name").alias("words"),
            normalize_id_digits("document_no").alias("document"),
            normalize_id_digits("phone").alias("phone"),
        )
    )
    candidates = checkpoint_to_parquet(_filter_shared_identifiers(holders, "document"))
    document_keys = _build_match_keys(
        candidates, col("document"), hash_name_variants(col("words"))
    )
    edges = (
        link_by_shared_value(document_keys)
        .union(_link_by_name_subset(candidates))
        .union(_link_by_phone(holders))
        .union(_link_unnamed_accounts(holders))
    )
    members = checkpoint_to_parquet(
        holders.join(connected_components(edges), "node", "left").select(
            col("node").alias("account_id"),
            coalesce("component", "node").alias("client_id"),
            "spelling",
        )
    )
    name_rank = when(has("spelling"), struct(-col("uses"), "first_account"))
    clients = (
        members.groupBy("client_id", "spelling")
        .agg(count("*").alias("uses"), F.min("account_id").alias("first_account"))
        .groupBy("client_id")
        .agg(
            min_by("spelling", name_rank).alias("client_name"),
            F.sum("uses").alias("accounts"),
        )
    )
    return join_lookup(members, clients, "client_id").select(
        "account_id", *clients.columns
    )


def tokenize_name(name_col: str) -> Column:
    """Return a name's distinct lowercase words without accents or punctuation, or null if none."""
    without_marks = regexp_replace(lower(name_col), r"\p{M}", "")
    unaccented = translate(
        without_marks, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    words = array_distinct(regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}]+"), 0))
    return when(size(words) > 0, words)


def hash_name_variants(words: Column, min_letters: int = 1) -> Column:
    """Hash a name and each of its single-character deletions, ignoring word order.

    Two names share a hash if they differ by one substitution, deletion, insertion or adjacent
    transposition in a word of at least ``min_letters`` characters.
    """
    name_hash = aggregate(
        words, lit(0).cast("long"), lambda acc, word: acc.bitwiseXOR(xxhash64(word))
    )

    def hash_deletions(word: Column) -> Column:
        rest_hash = name_hash.bitwiseXOR(xxhash64(word))
        return transform(
            sequence(lit(1), length(word)),
            lambda pos: rest_hash.bitwiseXOR(xxhash64(overlay(word, lit(""), pos, 1))),
        )

    variants = transform(
        F.filter(words, lambda w: length(w) >= min_letters), hash_deletions
    )
    return array_distinct(array_append(flatten(variants), name_hash))


def _filter_shared_identifiers(holders: DataFrame, id_col: str) -> DataFrame:
    """Keep named accounts that share their ``id_col`` value with another named account."""
    named = holders.filter(has(id_col, "words"))
    shared_ids = named.groupBy(id_col).count().filter(col("count") > 1)
    return join_lookup(named, shared_ids, id_col, "left_semi")


def _build_match_keys(
    holders: DataFrame, blocking_key: Column, variants: Column
) -> DataFrame:
    """Build a match key (``value``) per account and name variant, prefixed by ``blocking_key``."""
    exploded = holders.withColumn("shared", blocking_key).withColumn(
        "variant", explode(variants)
    )
    return exploded.select(
        "node", "document", concat_ws(" ", "shared", "variant").alias("value")
    )


def _link_by_name_subset(candidates: DataFrame) -> DataFrame:
    """Link each multi-word name to names with the same document that contain all its words.

    A name is compared only with names containing its rarest word, which avoids a join explosion
    when many people share a document number.
    """
    join_keys = ["document", "word"]
    names = candidates.groupBy("document", sort_array("words").alias("words"))
    postings = checkpoint_to_parquet(
        names.agg(F.min("node").alias("node")).withColumn("word", explode("words"))
    )
    probes = (
        join_lookup(
            postings.filter(size("words") > 1),
            postings.groupBy(*join_keys).count(),
            join_keys,
        )
        .groupBy("node", "document", "words")
        .agg(F.min(struct("count", "word"))["word"].alias("word"))
    )
    targets = postings.withColumnsRenamed({"node": "other", "words": "more_words"})
    is_subset = size(array_except("words", "more_words")) == 0
    return probes.join(targets, join_keys).filter(is_subset).select("node", "other")


def _link_by_phone(holders: DataFrame) -> DataFrame:
    """Link each account without a document by phone and name, if the match is unambiguous."""
    letters_hash = xxhash64(sort_array(split(array_join("words", ""), "")))
    variants = hash_name_variants(col("words"), MIN_SHUFFLED_LETTERS)
    blocking_key = concat_ws(" ", "phone", letters_hash)
    keys = checkpoint_to_parquet(
        _build_match_keys(
            _filter_shared_identifiers(holders, "phone"), blocking_key, variants
        )
    )
    # Prefer accounts with a document, so that an account without one never merges two clients.
    candidate = struct(isnull("document").alias("undocumented"), "node")
    key_stats = keys.groupBy("value").agg(
        F.min(candidate).alias("best"),
        F.min("document").alias("lowest"),
        F.max("document").alias("highest"),
    )
    return (
        join_lookup(keys.filter(~has("document")), key_stats, "value")
        .groupBy("node")
        .agg(
            F.min("best")["node"].alias("other"),
            F.min("lowest").eqNullSafe(F.max("highest")).alias("is_clear"),
        )
        .filter("is_clear")
        .select("node", "other")
    )


def _link_unnamed_accounts(holders: DataFrame) -> DataFrame:
    """Link each unnamed account to an account with the same document number.

    Prefer a named account whose phone also matches. Otherwise the document must have at most one
    distinct name.
    """
    with_document = holders.filter(has("document"))
    preferred_node = F.min(struct(isnull("words"), "node"))["node"]
    name_key = sort_array("words")
    by_document_phone = with_document.groupBy("document", "phone").agg(
        F.min(when(has("words"), col("node"))).alias("sure")
    )
    by_document = with_document.groupBy("document").agg(
        when(F.min(name_key).eqNullSafe(F.max(name_key)), preferred_node).alias(
            "likely"
        )
    )
    unnamed = join_lookup(
        with_document.filter(~has("words")), by_document_phone, ["document", "phone"]
    )
    best_match = coalesce("sure", "likely").alias("other")
    return join_lookup(unnamed, by_document, "document").select("node", best_match)
