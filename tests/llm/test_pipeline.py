from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from matchframe.runtime import literal_rows
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

QUESTION = prose("question", 25)
MENU = "Thered anou | Whoust ering"


def write_documents(spark, folder, rows):
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    literal_rows(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {n: f"{prose(n)}\n{MENU}" for n in range(120)} | {
        n: prose("mirrored") for n in range(200, 210)
    }
    texts |= {
        300: MENU,
        301: prose("essay", 3000),
        302: prose("essay", 3000) + " ed",
        303: prose(7).upper(),
    }
    texts |= {304: f"{prose('intro')} {QUESTION}"}
    docs = write_documents(
        spark,
        tmp_path,
        [(n, text, "en", f"site{n % 6}") for n, text in texts.items()]
        + make_edge_case_rows(),
    )
    schema, removed_ids_by_stage = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = Counter(row.doc_id for row in docs.collect())
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        removed_ids_by_stage[name] = sorted(
            (input_ids - Counter(row.doc_id for row in docs.collect())).elements()
        )
        assert docs.schema == schema
    assert removed_ids_by_stage == {
        "language_id": [9000, 9001, 9002, 9003],
        "line_dedup": [*range(201, 210), 300],
        "simhash_near_dedup": [302, 303, 9021, 9021],
        "benchmark_decontamination": [304],
    }
    assert [
        row.doc_id
        for row in docs.collect()
        if MENU in row.text or row.n_chars != len(row.text)
    ] == [0]

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert_columns_preserved(mixed)
    assert sorted(row.copy for row in mixed if row.doc_id == 2) == [1, 2, 3]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    docs = write_documents(spark, tmp_path, [])
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.collect() == [] and mixed_df.columns == [
        *docs.columns,
        "size",
        "copy",
    ]
