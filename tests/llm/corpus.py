"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmart.session import create_local_dataframe

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu än él".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = "row score kept spans sections length ids offset address page bucket identity node lane rank count".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences and lines of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3, 4))))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (30, 2, 2, 1))[0]
        for word in random_words
    ).strip()


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "One"),
    (
        904,
        "É😀 中文\u00a0x\u2003 \u0085y\x1c z\x00  it's <|endoftext|>  \n\n 12ab's\ufeff",
    ),
    (905, prose(905, 60)),
    (905, prose(905, 60)),
    (906, prose(906, 70)),
    (906, prose(907, 70)),
    (None, prose(908, 80)),
    (None, None),
    (-7, "same line\nsame line\n\n \nsame line \nsame line"),
    (1 << 62, prose(909, 30_000)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with a few partitions and extra columns to expose name collisions."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = lower_words(text)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }
