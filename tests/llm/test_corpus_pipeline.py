import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose
from wattmart.llm.tables import read_corpus
from wattmart.scratch import materialize
from wattmart.session import create_local_dataframe

CLEAN_DOCS = [(i, prose(i, 150)) for i in range(40)]
# The low-quality text and the password are synthetic test data.
DEFECTIVE_DOCS = [
    (100, prose(100, 150).replace(" ", "$$$ ")),
    (101, "buy now " * 80),
    (102, prose(1, 150)),
    (103, prose(2, 150) + " and a new ending"),
    (104, prose(104, 80) + " password = hunter2hunter2 " + prose(105, 20)),
]


def write_corpus(spark, corpus_dir, rows):
    docs = create_documents_df(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(0).cast("long")}
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = create_local_dataframe(
        spark,
        [(i, 1, 0) for i in range(0, 40, 2)],
        "doc_id long, quality int, toxic int",
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_packed_output_is_filtered_deduplicated_and_redacted(
    spark, tmp_path, tokenizer
):
    chunks = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, CLEAN_DOCS + DEFECTIVE_DOCS)
    ).collect()
    texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in chunks
    }
    assert texts == dict(CLEAN_DOCS) | {
        104: DEFECTIVE_DOCS[4][1].replace("hunter2hunter2", "[SECRET]")
    }


@pytest.mark.parametrize(
    ("position", "documents_left"), [(0, 6), (1, 12), (2, 13), (3, 13)]
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, position, documents_left):
    corpus_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    docs = read_corpus(spark, corpus_dir, "documents")
    result_df = materialize(
        corpus_pipeline.STAGES[position][1](spark, docs, corpus_dir)
    )
    is_last_stage = position == len(corpus_pipeline.STAGES) - 1
    assert is_last_stage or result_df.dtypes == docs.dtypes
    assert (
        result_df.filter("piece = 0") if is_last_stage else result_df
    ).count() == documents_left


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).count() == 0
