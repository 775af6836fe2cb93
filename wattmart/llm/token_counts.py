"""Per-field and per-section token counts that sum to the document's total.

Encoding sections separately yields different tokens from those a model sees, because tokens can cross
section boundaries. Instead, each document is encoded once, its token character spans are joined to its
section spans, and a token that overlaps several sections is assigned to one of them by an explicit rule.

Both sides of this interval join come from the same row, so it needs no shuffle or per-token explode.
"""

from collections.abc import Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattmart.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    segment_sums,
    expand_segments,
)
from wattmart.llm.expressions import let, match_spans, normalize_text
from wattmart.llm.tokens import TOKEN_ID_DTYPE, ByteLevelTokenizer, broadcast_tokenizer
from wattmart.llm.workers import schema_with_doc_id, map_slices

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTED_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>"
# Keep slices small, since several numbers are held in memory per input byte.
_SLICE_BYTES = 2 << 20


class BoundaryRule(StrEnum):
    """Rule for assigning a token that overlaps multiple sections."""

    FIRST = "first"
    LAST = "last"
    MOST_CHARACTERS = "most_characters"


def line_sections(text: Column | str = "text") -> Column:
    """Return one section per non-empty line, naming the first ``lead`` and the rest ``body``."""

    def to_section(span: Column, i: Column) -> Column:
        name = F.when(i == 0, "lead").otherwise("body")
        return F.struct(
            name.alias("name"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(
        let(
            normalize_text(text), lambda normalized: match_spans(normalized, r"[^\n]+")
        ),
        to_section,
    )


def count_tokens_by_field(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: BoundaryRule = BoundaryRule.MOST_CHARACTERS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Run ``count_tokens_by_section`` on ``fields`` concatenated with ``separator``, treating nulls as empty."""
    texts = [normalize_text(field) for field in fields]
    sections = []
    start = F.lit(0)
    for field, text in zip(fields, texts, strict=True):
        end = start + F.length(text)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    docs = records.select(
        "doc_id",
        F.concat_ws(separator, *texts).alias("text"),
        F.array(*sections).alias("fields"),
    )
    return count_tokens_by_section(docs, F.col("fields"), rule, tokenizer_path)


def count_tokens_by_section(
    docs: DataFrame,
    sections: Column,
    rule: BoundaryRule = BoundaryRule.MOST_CHARACTERS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Compute ``n_tokens``, ``n_outside`` and per-section counts for each row of ``docs`` (doc_id, text).

    ``sections`` is an array of (name, start, end) in code points. Sections are returned sorted by start
    and clipped to the text; where they overlap, the characters belong to the first. Each has ``n_tokens``
    and ``n_crossing``, the number of those tokens that cross its boundaries. Ties in character overlap go
    to the earlier section. ``n_outside`` counts tokens in no section, so the counts sum to ``n_tokens``.

    Null text is treated as empty, a null array as no sections, and a null bound as that end of the text.
    Duplicate rows and null IDs are counted like any other row, and extra columns are ignored.
    """
    get_tokenizer, rule = broadcast_tokenizer(
        docs.sparkSession, tokenizer_path
    ), BoundaryRule(rule)

    def normalize_sections(text_length: Column) -> Column:
        def clip_section(section: Column) -> Column:
            start = F.least(F.greatest(section["start"], F.lit(0)), text_length)
            return F.struct(
                start.alias("start"),
                F.least(section["end"], text_length).alias("end"),
                section["name"],
            )

        return F.sort_array(
            F.transform(
                F.array_compact(F.coalesce(sections.cast(_SECTIONS_TYPE), F.array())),
                clip_section,
            )
        )

    text = normalize_text("text")
    normalized_docs = docs.select(
        "doc_id",
        text.alias("text"),
        let(F.length(text), normalize_sections).alias("sections"),
    )
    schema = schema_with_doc_id(
        normalized_docs,
        f"n_tokens long, n_outside long, sections {_COUNTED_SECTIONS_TYPE}",
    )
    return map_slices(
        normalized_docs,
        "text",
        lambda batch: _count_slice_tokens(batch, get_tokenizer(), rule),
        schema,
        _SLICE_BYTES,
    )


def _count_slice_tokens(
    batch: pa.RecordBatch, tokenizer: ByteLevelTokenizer, rule: BoundaryRule
) -> list:
    """Count tokens per section by concatenating the slice's texts and running one vectorized interval join."""
    data, text_offsets = to_byte_buffer(batch["text"])
    ids, id_offsets = to_byte_buffer(tokenizer.encode(batch["text"]))
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    token_offsets = lengths_to_offsets(tokenizer.token_bytes[ids.view(TOKEN_ID_DTYPE)])
    # A token that covers only part of a multi-byte character spans the whole character.
    token_start = char_offsets[token_offsets[:-1] + 1] - 1
    token_end = char_offsets[token_offsets[1:]]

    sections_per_doc = batch["sections"].value_lengths().to_numpy()
    raw_starts, raw_ends, names = batch["sections"].flatten().flatten()
    doc_start = np.repeat(char_offsets[text_offsets[:-1]], sections_per_doc)
    end = np.maximum.accumulate(
        doc_start + np.maximum(raw_starts.to_numpy(), raw_ends.to_numpy())
    )
    start = np.maximum(doc_start + raw_starts.to_numpy(), np.append(0, end)[:-1])

    non_empty = np.flatnonzero(start < end)
    token_idx, assigned_idx = _assign_tokens_to_sections(
        token_start, token_end, start[non_empty], end[non_empty], rule
    )
    section_idx = non_empty[assigned_idx]
    is_crossing = (token_start[token_idx] < start[section_idx]) | (
        token_end[token_idx] > end[section_idx]
    )
    counts, crossing_counts = (
        np.bincount(indices, minlength=len(start))
        for indices in (section_idx, section_idx[is_crossing])
    )

    n_tokens = np.diff(id_offsets) // TOKEN_ID_DTYPE.itemsize
    fields = {
        "name": names,
        "start": start - doc_start,
        "end": end - doc_start,
        "n_tokens": counts,
        "n_crossing": crossing_counts,
    }
    counted_sections = pa.ListArray.from_arrays(
        lengths_to_offsets(sections_per_doc), pa.record_batch(fields).to_struct_array()
    )
    return [
        batch["doc_id"],
        n_tokens,
        n_tokens - segment_sums(counts, sections_per_doc),
        counted_sections,
    ]


def _assign_tokens_to_sections(
    token_start: np.ndarray,
    token_end: np.ndarray,
    section_start: np.ndarray,
    section_end: np.ndarray,
    rule: BoundaryRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (token indices, section indices) for tokens that overlap a section. Sections must be sorted and disjoint."""
    first_token = np.searchsorted(token_end, section_start, "right")
    section_idx, position = expand_segments(
        np.searchsorted(token_start, section_end) - first_token
    )
    token_idx = first_token[section_idx] + position

    same_as_next = np.flatnonzero(token_idx[1:] == token_idx[:-1])
    conflicts = np.union1d(same_as_next, same_as_next + 1)
    conflict_tokens = token_idx[conflicts]
    conflict_sections = section_idx[conflicts]
    overlap = np.minimum(
        token_end[conflict_tokens], section_end[conflict_sections]
    ) - np.maximum(token_start[conflict_tokens], section_start[conflict_sections])
    precedence = {
        BoundaryRule.FIRST: conflict_sections,
        BoundaryRule.LAST: -conflict_sections,
        BoundaryRule.MOST_CHARACTERS: -overlap,
    }[rule]
    ranked = conflicts[np.lexsort((conflict_sections, precedence, conflict_tokens))]
    duplicates = ranked[1:][token_idx[ranked[1:]] == token_idx[ranked[:-1]]]
    return np.delete(token_idx, duplicates), np.delete(section_idx, duplicates)
