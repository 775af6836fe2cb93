"""Extract the main text of a web page by labelling its leaf blocks with a conditional random field (CRF).

The model is trained on a bounded sample of labelled pages, with blocks and features computed on the
executors. It has only a few hundred weights, and extraction runs row by row without a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wattmart.llm import crf
from wattmart.llm.expressions import normalize_text
from wattmart.llm.html_blocks import TextBlock, extract_text_blocks
from wattmart.llm.page_layouts import generate_page
from wattmart.llm.tables import bounded_sample
from wattmart.llm.workers import map_slices

SAMPLE_PAGES = 300
SYNTHETIC_PAGES = 900

# Training runs one step per position in the longest sequence, so long pages are split into chunks.
_MAX_SEQUENCE_LENGTH = 100
_SEQUENCES_SCHEMA = (
    "features array<array<string>>, steps array<boolean>, labels array<boolean>"
)


def fit(
    labelled_pages: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> crf.LinearChainCRF:
    """Train on at most ``sample_pages`` rows of (html, main_text), such as a manually reviewed dataset.

    A block is labelled as main text if it matches the next unconsumed part of ``main_text``. Nulls in
    either column are treated as empty strings.
    """

    def build_sequences(html: str, main_text: str) -> Iterator[crf.LabeledSequence]:
        blocks = extract_text_blocks(html)
        target_text = " ".join([*main_text.split(), ""])
        position = 0
        labels = []
        for block in blocks:
            labels.append(target_text.startswith(block.text + " ", position))
            position += labels[-1] * (len(block.text) + 1)
        yield _to_labeled_sequence(blocks, labels)

    pages = labelled_pages.select(
        normalize_text("html").alias("html"),
        normalize_text("main_text").alias("main_text"),
    )
    return _train_crf(bounded_sample(pages, sample_pages, "html"), build_sequences)


def fit_from_markup(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    composed_pages: int = SYNTHETIC_PAGES,
) -> crf.LinearChainCRF:
    """Train without manual labels on at most ``sample_pages`` rows of ``pages`` (page_id, html).

    Sampled pages with an ``article`` or ``main`` element are labelled from their markup. The sampled text is
    also used to generate about ``composed_pages`` synthetic pages, whose labels are known by construction.
    """
    sample = bounded_sample(
        pages.select("page_id", normalize_text("html").alias("html")),
        sample_pages,
        "page_id",
    )
    # Add one blank page so that an empty input still produces a model.
    sample = sample.select("html").union(pages.sparkSession.sql("SELECT ''"))
    layouts_per_page = composed_pages // (min(pages.count(), sample_pages) + 1) + 1

    def build_sequences(html: str) -> Iterator[crf.LabeledSequence]:
        blocks = extract_text_blocks(html)
        texts = [block.text for block in blocks]
        labels = [block.is_marked_main for block in blocks]
        if any(labels):
            yield _to_labeled_sequence(blocks, labels)
        for layout_index in range(layouts_per_page):
            page, main_texts = generate_page(
                texts, seed=xxhash.xxh3_64_intdigest(html.encode(), layout_index)
            )
            synthetic_blocks = extract_text_blocks(page)
            yield _to_labeled_sequence(
                synthetic_blocks,
                [block.text in main_texts for block in synthetic_blocks],
            )

    return _train_crf(sample, build_sequences)


def extract_main_text(
    pages: DataFrame,
    model: crf.LinearChainCRF,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return each page's ``keep`` columns and ``text``, its main-text blocks joined by single spaces.

    The full ``html`` is parsed, even if it is long, deeply nested or malformed. Pages that are null, empty or have
    no main text yield an empty string. Duplicate rows and nulls in ``keep`` pass through; other columns are dropped.
    """

    def extract_article(html: str) -> str:
        blocks = extract_text_blocks(html)
        labels = model.decode(
            (block.features for block in blocks), (block.continues for block in blocks)
        )
        return " ".join(
            block.text for block, is_main in zip(blocks, labels, strict=True) if is_main
        )

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns[:-1],
            list(map(extract_article, batch["text"].to_pylist())),
        ]

    input_df = pages.select(*keep, normalize_text("html").alias("text"))
    return map_slices(input_df, "text", extract_batch, input_df.schema.toNullable())


def _to_labeled_sequence(
    blocks: Sequence[TextBlock], labels: Sequence[bool]
) -> crf.LabeledSequence:
    return crf.LabeledSequence(
        [block.features for block in blocks],
        [block.continues for block in blocks],
        labels,
    )


def _train_crf(
    sample: DataFrame, build_sequences: Callable[..., Iterable[crf.LabeledSequence]]
) -> crf.LinearChainCRF:
    def featurize_batch(batch: pa.RecordBatch) -> list:
        sequences = [seq for row in batch.to_pylist() for seq in build_sequences(**row)]
        chunks = [
            (seq, start)
            for seq in sequences
            for start in range(0, len(seq.labels), _MAX_SEQUENCE_LENGTH)
        ]
        fields = range(len(crf.LabeledSequence._fields))
        return [
            [seq[field][start : start + _MAX_SEQUENCE_LENGTH] for seq, start in chunks]
            for field in fields
        ]

    collected = (
        map_slices(sample, "html", featurize_batch, _SEQUENCES_SCHEMA)
        .toArrow()
        .to_pylist()
    )
    return crf.train(sorted(crf.LabeledSequence(**seq) for seq in collected))
