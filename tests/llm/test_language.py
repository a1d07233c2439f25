"""Test language identification: word lookup, n-gram backoff and held-out label leakage."""

from pyspark.sql.functions import col, crc32, when

from ledgerhouse.llm import queries
from ledgerhouse.llm.language import (
    WHOLE_WORD,
    identify_languages,
    train_language_model,
)
from ledgerhouse.llm.tables import read_corpus_table
from tests.llm.corpus import create_documents_df, edge_case_rows, random_text
from tests.support import collect_sorted


def test_predicts_held_out_documents_without_label_leakage(spark, small_dir, tmp_path):
    docs_df = read_corpus_table(spark, small_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "leak").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_pdf = (
        queries.language_predictions(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert len(predictions_pdf) == docs_df.count()
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() > 0.98
    assert "leak" not in set(predictions_pdf.lang_pred)
    assert predictions_pdf.score.between(0, 1).all()


def test_prefers_whole_words_and_backs_off_to_ngrams_for_unseen_words(spark):
    # The n-grams of "stone" are more frequent in "bb", but only "aa" contains the whole word.
    training_rows = [
        (1, "stone wall wall wall", "aa"),
        (2, "stones xstone stonex über", "bb"),
        (3, "unlabelled", None),
        (4, "123", "cc"),
        (5, None, "dd"),
    ]
    model_df = train_language_model(create_documents_df(spark, training_rows))
    cases = {
        "STONE": "aa",
        "stoney": "bb",
        "walls": "aa",
        "qüq": "bb",
        "語": "aa",
        "4 + 2": "und",
    }
    docs_df = create_documents_df(spark, [*enumerate(cases), *edge_case_rows()])
    actual = collect_sorted(identify_languages(docs_df, model_df))
    predictions = {doc_id: prediction for doc_id, *prediction in actual}
    assert [predictions[n][0] for n in range(len(cases))] == list(cases.values())
    assert predictions[4] == ["aa", 0.5]
    assert [predictions[n] for n in range(9000, 9004)] == [["und", 0.0]] * 4
    assert len(actual) == len(cases) + len(edge_case_rows())


def test_training_sample_respects_byte_budget_and_covers_every_language(spark):
    rows = [(n, random_text(n, 10).replace(" ", "")[:20], "big") for n in range(2000)]
    docs_df = create_documents_df(
        spark, [*rows, *[rows[0]] * 1000, (None, "rare " * 900, "small")]
    )
    words_df = train_language_model(docs_df, sample_bytes=4000).where(
        col("gram_size") == WHOLE_WORD
    )
    vocab_sizes = dict(words_df.groupBy("lang").count().collect())
    assert 80 <= vocab_sizes["big"] <= 100
    assert vocab_sizes["small"] == 1


def test_empty_model_predicts_undetermined_language(spark):
    empty_df = create_documents_df(spark, [])
    model_df = train_language_model(empty_df)
    assert collect_sorted(
        identify_languages(create_documents_df(spark, [(1, "word")]), model_df)
    ) == [(1, "und", 0.0)]
    assert identify_languages(empty_df, model_df).isEmpty()
