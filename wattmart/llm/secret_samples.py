"""Generate synthetic training samples for the secret scanner when a corpus has no labels.

Real credentials should not be stored as training data, and are not needed: a key is a random string in
one of a few alphabets. Negative samples are identifiers built from common source code words and from the
corpus's own vocabulary, so that text in its languages is not classified as random.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.llm.expressions import normalize_text
from wattmart.llm.tables import bounded_sample

SAMPLE_DOCUMENTS = 1000
_SAMPLES_PER_DOCUMENT = 24
_NUM_SYNTHETIC_SAMPLES = 12_000

# Words commonly found in identifiers, file paths and URLs.
_CODE_WORDS = """
    abstract access account adapter add address admin amount api application archive array async attribute auth
    backup base batch binary block body buffer build button cache callback change check class client close code column
    com command common component config connection content context controller convert copy count create current
    customer data database debug default delete description device dialog directory display docs document download
    dynamic element empty enable engine entry environment error event example exception execute export factory field
    file filter find first format frame function get global graph group handler header height helper history html http
    image import index information initialize input instance interface internal item java job json key keyboard label
    language layout length level library line link list load local log lookup main manager map max memory message
    method min model module name network next node null number object offset open option order org output package page
    parameter parse password path payment policy process product profile project property provider proxy public query
    queue quick read record register release remove render report repository request resource response result retry
    row schema search security select server service session set settings size socket source src start status storage
    stream string subject support switch sync system table task template test text thread time timeout token type
    unique update upload url user utils valid value version view web widget width window with work write xml year zone
""".split()


def build_labelled_samples(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS
) -> DataFrame:
    """Return (text, is_random) samples, using words from at most ``sample_documents`` rows of ``docs``.

    The output is deterministic. If ``docs`` contains no words, identifiers use only the source code words.
    """
    seeds = docs.sparkSession.range(_NUM_SYNTHETIC_SAMPLES, numPartitions=1)
    plain_words = F.regexp_extract_all(
        normalize_text("text"), F.lit("(?<![A-Za-z0-9])[A-Z]?[a-z]++(?![A-Z0-9])"), 0
    )
    sampled = bounded_sample(docs.select("doc_id", "text"), sample_documents, "doc_id")
    doc_words = sampled.select(
        F.xxhash64("text").alias("seed"), F.explode(F.array(plain_words)).alias("words")
    )

    def make_identifier(sample_index: Column) -> Column:
        return _random_identifier(F.col("words"), F.xxhash64("seed", sample_index))

    corpus_identifiers = doc_words.filter(F.size("words") > 0).select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.lit(_SAMPLES_PER_DOCUMENT)), make_identifier
            )
        )
    )
    code_identifiers = seeds.select(
        _random_identifier(F.split(F.lit(" ".join(_CODE_WORDS)), " "), F.col("id"))
    )
    negatives = (
        corpus_identifiers.union(code_identifiers)
        .toDF("text")
        .withColumn("is_random", F.lit(False))
    )
    return negatives.union(seeds.select(_random_key(F.col("id")), F.lit(True)))


def _random_choice(choices: Column, seed: Column, salt: str) -> Column:
    return F.get(choices, F.pmod(F.hash(seed, F.lit(salt)), F.size(choices)))


def _random_identifier(words: Column, seed: Column) -> Column:
    """Join three words in a common naming convention, sometimes adding a small number or a year."""
    small_number = F.pmod(F.hash(seed), F.lit(40))
    year = 1990 + F.pmod(F.hash(seed), F.lit(41))
    number = _random_choice(
        F.array(small_number, year, *[F.lit(None)] * 8), seed, "number"
    ).cast("string")
    first, second, third = (
        F.lower(_random_choice(words, seed, position))
        for position in ("first", "second", "third")
    )
    variants = F.array(
        *(
            F.concat_ws(separator, first, second, number, third)
            for separator in ("", "_", "-", "/")
        ),
        F.upper(F.concat_ws("_", first, second, third, number)),
        F.concat_ws("", first, F.initcap(second), F.initcap(third), number),
        F.concat_ws("", F.initcap(first), F.initcap(second), number, F.initcap(third)),
    )
    return _random_choice(variants, seed, "spelling")


def _random_key(seed: Column) -> Column:
    """Generate a 32-character key from the seed's SHA-256 digest, in one of the common key encodings."""
    hex_digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(hex_digest))
    url_safe = F.translate(base64, "+/", "-_")
    base62 = F.translate(base64, "+/=", "")
    encodings = F.array(
        hex_digest,
        F.upper(hex_digest),
        base64,
        url_safe,
        base62,
        F.upper(base62),
        F.lower(base62),
    )
    return F.substring(_random_choice(encodings, seed, "alphabet"), 1, 32)
