"""Queries that run each operator on a full table in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.llm import (
    bpe,
    language_model,
    main_text,
    packing,
    quality,
    secret_scan,
    sharding,
    token_counts,
)
from wattmart.llm.jaccard import JaccardJoin
from wattmart.llm.secret_samples import build_labelled_samples
from wattmart.llm.tables import read_corpus
from wattmart.scratch import Scratch


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's placement and token id checksum."""
    chunks = packing.chunk_documents(read_corpus(spark, data_dir, "documents"))
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with 20% held out."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = language_model.fit(docs.filter(~is_held_out), Scratch(spark).path("model"))
    return language_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the regex-matched spans, and all spans."""
    docs = read_corpus(spark, data_dir, "documents")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    regex_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.scan(
        docs, secret_scan.fit(build_labelled_samples(docs)), with_names=True
    ).select(
        "doc_id",
        *(count_spans(kind) for kind, *_ in secret_scan.DETECTION_RULES),
        F.sha2(serialize_spans(regex_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, using documents labelled good as the trusted set."""
    docs = read_corpus(spark, data_dir, "documents")
    return quality.score_documents(
        docs, quality.fit_to_labels(docs, read_corpus(spark, data_dir, "labels"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = bpe.encode(read_corpus(spark, data_dir, "documents"), with_decoded=True)
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shard files in a scratch directory and read them back with their shard assignment."""
    return sharding.write_shards(
        read_corpus(spark, data_dir, "documents"), Scratch(spark).path("shards")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, at a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on a sample of the same pages."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(pages, main_text.fit_from_markup(pages))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-line token counts with document totals. A document with no lines yields one row with null line fields."""
    counts = token_counts.count_tokens_by_section(
        read_corpus(spark, data_dir, "documents"), token_counts.line_sections()
    )
    lines = counts.select("*", F.posexplode_outer("sections").alias("section", "line"))
    totals = F.col("n_tokens").alias("doc_tokens"), F.col("n_outside").alias(
        "doc_tokens_outside"
    )
    return lines.select("doc_id", "section", "line.*", *totals)
