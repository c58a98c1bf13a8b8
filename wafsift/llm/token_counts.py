"""Count a document's tokens per section or field.

Tokenising sections separately would miscount, because tokens can span section boundaries. Instead,
each document is tokenised once and its token spans are joined to its section spans by character
offset. Both are in the same row, so this range join is a binary search that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wafsift.llm.frames import doc_id, text_or_empty
from wafsift.llm.texts import (
    TextBuffer,
    sizes_to_bounds,
    rebatch_by_text_bytes,
    segment_ids,
    concat_ranges,
)
from wafsift.llm.vocabulary import Vocabulary

# Each rule maps a token's first and last character offsets to the offset that decides its section.
TOKEN_ASSIGNMENT_RULES = {
    "first": lambda first, last: first,
    "last": lambda first, last: last,
    "middle": lambda first, last: (first + last) // 2,
}

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = (
    "doc_id long, section long, name string, start long, end long,"
    " n_tokens long, n_crossing long, doc_tokens long"
)


def count_section_tokens(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Return one row per section: `doc_id`, `section` index, `name`, `start`, `end` and counts.

    `sections` is an array of (name, start, end) in code points, with exclusive ends. Sections may
    nest, overlap or leave gaps. They are clipped to the text, and a null start or end defaults to
    that of the text. A document with no sections produces no rows. By default each line, including
    its newline, is a section, and an empty text counts as one empty line.

    A token is assigned to the sections containing its `first`, `last` or `middle` character,
    depending on `rule`. `middle` picks the side with most of the token's characters, with ties
    going to the earlier one. `n_tokens` counts the assigned tokens, `n_crossing` those of them that
    cross the section's boundaries, and `doc_tokens` all tokens in the document. If the sections
    cover the text without gaps or overlaps, `n_tokens` sums to `doc_tokens`.
    """
    if rule not in TOKEN_ASSIGNMENT_RULES:
        raise ValueError(f"rule must be one of {', '.join(TOKEN_ASSIGNMENT_RULES)}")
    split_by_line = sections is None

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.text_encoder()
        token_sizes = np.array(
            [len(token or b"") for token in vocabulary.token_bytes()]
        )
        for batch in rebatch_by_text_bytes(batches):
            texts = TextBuffer.of(batch["text"])
            char_offsets = sizes_to_bounds(texts.data >> 6 != 2)
            token_ids = [encode(text) for text in batch["text"].to_pylist()]
            token_bounds = sizes_to_bounds(token_sizes[np.concatenate(token_ids)])
            first_chars = char_offsets[token_bounds[:-1] + 1] - 1
            last_chars = char_offsets[token_bounds[1:]] - 1

            text_bounds = char_offsets[texts.bounds]
            if split_by_line:
                line_ends = char_offsets[1:][texts.data == ord("\n")]
                names, starts, ends, bounds = _get_line_sections(line_ends, text_bounds)
            else:
                names, starts, ends, bounds = _clip_sections(
                    batch["sections"], text_bounds
                )
            low, high = np.searchsorted(
                TOKEN_ASSIGNMENT_RULES[rule](first_chars, last_chars), [starts, ends]
            )
            n_contained = np.maximum(
                np.searchsorted(last_chars, ends)
                - np.searchsorted(first_chars, starts),
                0,
            )
            doc_indices = segment_ids(bounds)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "section": concat_ranges(0, np.diff(bounds)),
                "name": names,
                "start": starts - text_bounds[doc_indices],
                "end": ends - text_bounds[doc_indices],
                "n_tokens": high - low,
                "n_crossing": high - low - n_contained,
                "doc_tokens": np.array([len(tokens) for tokens in token_ids])[
                    doc_indices
                ],
            }
            yield pa.record_batch(columns)

    section_cols = (
        [] if split_by_line else [sections.cast(_SECTIONS_TYPE).alias("sections")]
    )
    return docs_df.select(doc_id(), text_or_empty(), *section_cols).mapInArrow(
        count_tokens, _COUNTS_SCHEMA
    )


def count_field_tokens(
    records_df: DataFrame,
    fields: Sequence[str],
    vocabulary: Vocabulary,
    separator: str = "\n",
    rule: str = "middle",
) -> DataFrame:
    """Concatenate `fields` with `separator` and count tokens per field via `count_section_tokens`.

    Each section is one field plus its trailing separator. Null fields are treated as empty strings.
    """
    field_cols = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    field_cols[:-1] = [
        F.concat(field_col, F.lit(separator)) for field_col in field_cols[:-1]
    ]
    spans, start = [], F.lit(0)
    for name, field_col in zip(fields, field_cols):
        end = start + F.length(field_col)
        spans.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    docs_df = records_df.select(
        "doc_id", F.concat(*field_cols).alias("text"), F.array(spans).alias("spans")
    )
    return count_section_tokens(docs_df, vocabulary, F.col("spans"), rule)


def _get_line_sections(line_ends: np.ndarray, text_bounds: np.ndarray) -> tuple:
    """Return names, starts, ends and bounds of the lines. A trailing newline adds no extra line."""
    inner_breaks = np.setdiff1d(line_ends, text_bounds)
    line_offsets = np.sort(np.concatenate([inner_breaks, text_bounds]))
    bounds = np.searchsorted(inner_breaks, text_bounds) + np.arange(len(text_bounds))
    return (
        pa.repeat("line", len(line_offsets) - 1),
        line_offsets[:-1],
        line_offsets[1:],
        bounds,
    )


def _clip_sections(sections: pa.Array, text_bounds: np.ndarray) -> tuple:
    """Clip sections to their text and return their names, starts, ends and bounds."""
    bounds = sizes_to_bounds(sections.value_lengths().fill_null(0))
    doc_indices = segment_ids(bounds)
    names, starts, ends = sections.flatten().flatten()
    text_lengths = np.diff(text_bounds)[doc_indices]
    starts = starts.fill_null(0).to_numpy().clip(0, text_lengths)
    ends = ends.fill_null(int(text_bounds[-1])).to_numpy().clip(starts, text_lengths)
    return (
        names,
        starts + text_bounds[doc_indices],
        ends + text_bounds[doc_indices],
        bounds,
    )
