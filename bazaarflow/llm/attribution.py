"""Count tokens per section of a document that was tokenized as a whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.packing import tokenizer_file
from bazaarflow.llm.tokens import word_bpe
from bazaarflow.llm.words import text_bytes, text_slices
from bazaarflow.sources.tables import read_table

# The byte of a token that decides which section a crossing token belongs to.
RULES = {"first": lambda start, size: start,
         "middle": lambda start, size: start + (size - 1) // 2,
         "last": lambda start, size: start + size - 1}


def attribute_tokens(docs: DataFrame, tokenizer: str, sections: str | None = None,
                     rule: str = "middle") -> DataFrame:
    """Tokens per section, from one encoding of each whole document.

    `docs` needs doc_id and text.  `sections` names an array<struct<start,
    stop>> column of disjoint character spans in rising order; without it each
    line, with its line break, is a section.  A token that crosses sections
    counts once, for the section with its first, middle or last byte (`rule`);
    the middle byte is that of the larger part, or of the earlier if equal.
    Returns doc_id, section (from 0), start, stop (characters) and n_tokens.
    Over lines the counts add up to the document's tokens; a null or empty
    text has no lines.  Spans that reach beyond the text end with it.
    """
    decides = RULES[rule]
    columns = ["doc_id", "text"]
    if sections is not None:
        span = lambda s: F.struct(*(s[x].cast("long").alias(x) for x in ("start", "stop")))
        columns.append(F.transform(sections, span).alias("sections"))

    def count(batches):
        for part in text_slices(batches):
            texts = part.column("text")
            data, offsets = text_bytes(texts)
            ids, _ = word_bpe(tokenizer).encode(texts)
            size = word_bpe(tokenizer).byte_length[ids]
            points = decides(np.cumsum(size) - size, size)
            chars = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
            first = np.searchsorted(chars, offsets)  # first character of each text
            if sections is None:
                ends = np.union1d(np.flatnonzero(data == 10) + 1, offsets[1:])
                ends = ends[ends > 0]
                starts = np.append(0, ends[:-1])[:len(ends)]
                owner = np.searchsorted(offsets, starts, "right") - 1
                start, stop = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
            else:
                spans = part.column("sections")
                counts = np.asarray(spans.value_lengths().fill_null(0), np.int64)
                owner = np.repeat(np.arange(len(counts)), counts)
                flat = spans.flatten()
                limit = np.diff(first)[owner]
                start, stop = (first[owner] + np.minimum(
                    flat.field(name).fill_null(0).to_numpy(), limit) for name in ("start", "stop"))
                starts, ends = (np.append(chars, len(data))[x] for x in (start, stop))
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            yield pa.record_batch([
                part.column("doc_id").take(pa.array(owner)), pa.array(number, pa.int32()),
                pa.array(start - first[owner]), pa.array(stop - first[owner]),
                pa.array(np.searchsorted(points, ends) - np.searchsorted(points, starts)),
            ], ["doc_id", "section", "start", "stop", "n_tokens"])

    return (docs.withColumn("doc_id", F.col("doc_id").cast("long")).select(*columns)
            .mapInArrow(count, "doc_id long, section int, start long, stop long, n_tokens long"))


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of all documents."""
    return attribute_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file())
