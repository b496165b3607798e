"""Tests that each pipeline stage removes exactly the rows it targets. All texts are synthetic."""

import zlib

import corpus_pipeline
from tests.llm.support import make_documents, replace_words, generate_text, table
from tests.support import assert_same_rows, values
from wardlake.llm.queries import TOXICITY_HOLDOUT
from wardlake.sources.scratch import materialize

BENCHMARK_ITEM = generate_text(30, 99)


def write_tables(spark, data_dir, rows):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, [(1, 0)], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    clean_rows = [(n, generate_text(200, n)) for n in range(1, 20)] + [
        (20, None),
        (None, generate_text(50_000, 20)),
    ]
    dropped_by_stage = {
        "toxicity": [(30, f"{generate_text(60, 30)} you stupid idiot, worthless scum")],
        "exact_dedup": [
            (31, generate_text(200, 1).replace(" ", "\n")),
            (32, ""),
            clean_rows[4],
        ],
        "near_dedup": [(33, replace_words(generate_text(200, 2), 2, 1))],
        "decontamination": [(34, f"{generate_text(300, 34)} {BENCHMARK_ITEM}")],
        "bpe": [],
    }
    remaining = clean_rows + [row for rows in dropped_by_stage.values() for row in rows]
    data_dir = write_tables(spark, tmp_path, remaining)
    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")

    assert [name for name, _ in corpus_pipeline.STAGES] == list(dropped_by_stage)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == original.schema
        docs = materialize(stage(spark, docs, data_dir))
        for row in dropped_by_stage[name]:
            remaining.remove(row)
        assert_same_rows(values(docs, "doc_id"), (row[:1] for row in remaining))
    assert dict(values(docs, "doc_id", "text")) == {
        n: text or "" for n, text in clean_rows
    }


def test_toxicity_stage_trains_on_all_folds(spark, tmp_path):
    num_folds, holdout_fold = TOXICITY_HOLDOUT
    toxic = {
        n: int(zlib.crc32(str(n).encode()) % num_folds == holdout_fold)
        for n in range(200)
    }
    # A synthetic insult that appears only in the holdout fold.
    rows = [
        (n, f"{generate_text(80, n)} {'zorgla zorgle zorgli' * toxic[n]}")
        for n in toxic
    ]
    labels = table(spark, toxic.items(), "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    filtered = corpus_pipeline.remove_toxic(
        spark, make_documents(spark, rows), str(tmp_path)
    )
    assert values(filtered, "doc_id") == [(n,) for n in toxic if not toxic[n]]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
