"""Test that each corpus pipeline stage is applied to the previous stage's output."""

import corpus_pipeline
from ledgerhouse.llm.tables import SCHEMAS
from ledgerhouse.llm.tokens import encode
from tests.llm.corpus import create_documents_df, edge_case_rows, random_text
from tests.support import create_df, collect_sorted


def write_benchmark(spark, data_dir):
    benchmark_df = create_df(spark, [(1, random_text(500, 20))], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_stages_drop_or_redact_bad_documents_and_keep_clean_ones(
    spark, encoding, tmp_path
):
    clean_rows = [(n, random_text(n, 200)) for n in range(20)]
    bad_rows = [
        (20, random_text(20).replace(" ", "### ")),
        (21, random_text(3, 200).replace(" ", "\n", 1)),
        (22, f"{random_text(22)} {random_text(500, 20)}"),
        # This is a dummy password, not a real credential.
        (23, f"{random_text(23)} password=correct-horse"),
    ]
    create_documents_df(spark, clean_rows + bad_rows + edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_benchmark(spark, tmp_path)
    plan_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/work/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    ids_by_stage = [
        [n for (n,) in collect_sorted(df.filter("doc_id < 100"), "doc_id")]
        for df in stage_dfs
    ]
    assert ids_by_stage == [
        [*range(20), *bad_ids] for bad_ids in ([21, 22, 23], [22, 23], [23], [23], [23])
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert stage_dfs[0].columns == SCHEMAS["documents"].names

    redacted_text = f"{random_text(23)} [REDACTED]"
    assert collect_sorted(stage_dfs[3].filter("doc_id = 23"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    num_tokens = sum(
        len(encode(encoding, text)) + 1
        for (text,) in collect_sorted(stage_dfs[3], "text")
    )
    assert plan_df.groupBy().sum("n_tokens").first()[0] == num_tokens


def test_each_stage_accepts_empty_input_with_extra_columns(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    docs_df = create_documents_df(spark, [])
    stage_dfs = [
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.isEmpty() for df in stage_dfs)
    assert all(df.columns == docs_df.columns for df in stage_dfs[:-1])
