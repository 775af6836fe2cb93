"""Turn raw documents into packed training sequences: filter, deduplicate, redact secrets, pack.

Each stage consumes the full output of the previous one. Its result is written as Parquet to the session's
shared checkpoint directory and read back, so losing an executor never recomputes more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.llm import jaccard, packing, quality, secret_scan
from wattmart.llm.secret_samples import build_labelled_samples
from wattmart.llm.tables import read_corpus, materialize
from wattmart.scratch import Scratch
from wattmart.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or rejected by a quality model fitted on ``labels``."""
    return quality.filter_by_quality(
        docs, quality.fit_to_labels(docs, read_corpus(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts without words are not clustered and are retained. Exact duplicate rows are reduced to one copy.
    """
    return jaccard.deduplicate_by_similarity(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted_df = secret_scan.redact(
        docs, secret_scan.fit(build_labelled_samples(docs))
    )
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    Null text yields only the end-of-text token. Use ``packing.assemble_sequences`` to get one row per sequence.
    """
    return packing.pack_chunks(
        packing.chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_corpus(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = materialize(stage(spark, docs, sf_dir), scratch)
        if previous_scratch:
            previous_scratch.close()
        previous_scratch = scratch
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="data folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.input)).write.parquet(
        args.output
    )
