"""Pack tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.tokens import word_bpe
from bazaarflow.llm.words import text_slices
from bazaarflow.session import stored
from bazaarflow.sources.tables import read_table

END_OF_DOCUMENT = 2
# Pieces that one task packs; each group leaves about one sequence part full.
GROUP_PIECES = 30_000


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(docs: DataFrame, tokenizer: str, length: int, with_ids: bool) -> DataFrame:
    """Tokenize documents, end each with an end mark, and cut those longer than `length`.

    All pieces of a cut document but the first have full length.
    """
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long"
              + ", ids array<int>" * with_ids)

    def cut(batches):
        for part in text_slices(batches):
            ids, bounds = word_bpe(tokenizer).encode(part.column("text"))
            ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            pieces = -(-sizes // length)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = sizes[owner] - (pieces[owner] - 1 - piece) * length
            start = np.where(piece == 0, 0, stop - length)
            a, b = bounds[owner] + start, bounds[owner] + stop
            crc = [zlib.crc32(ids[i:j]) for i, j in zip(a.tolist(), b.tolist())]
            columns = [part.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()),
                       pa.array(start), pa.array(stop - start), pa.array(crc, pa.int64())]
            if with_ids:  # the pieces follow one another without gaps
                columns.append(pa.ListArray.from_arrays(
                    pa.array(np.append(a, len(ids)), pa.int32()), pa.array(ids.view("<i4"))))
            yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32",
                                            "ids"][:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Fill bins, largest piece first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where a bin has room r
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(bins)
            bins.append([])
        bins[target].append(piece)
        by_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return bins


def empty_bins(bins: list[list[int]], sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Local search: drain the emptiest bins into the others.

    Each step moves one piece to an underfull bin, or exchanges one or two
    pieces for a smaller one of it.  The step that moves most tokens is
    taken; as they go from the emptier to the fuller bin, the sum of squared
    fills only grows, so the search ends.
    """
    fill = np.array([sizes[b].sum() for b in bins], np.int64)
    open_bins = [b for b in np.argsort(fill, kind="stable").tolist() if fill[b] < capacity]
    inside = [p for b in open_bins for p in bins[b]]
    home = np.zeros(len(sizes), np.int64)
    for b in open_bins:
        home[bins[b]] = b
    # Candidates to receive: each piece of an open bin in exchange, and the bare bin.
    pieces = np.array(inside + [-1] * len(open_bins), np.int64)
    back = np.append(sizes[inside], np.zeros(len(open_bins), np.int64)).astype(np.int64)
    bare = np.array(open_bins, np.int64)
    for b in open_bins:
        while bins[b]:
            own = bins[b]
            offers = [(int(sizes[p]), (p,)) for p in own]
            offers += [(int(sizes[p] + sizes[q]), (p, q)) for k, p in enumerate(own) for q in own[:k]]
            at = np.append(home[inside], bare)
            room = np.where((at != b) & (fill[at] >= fill[b]) & (fill[at] < capacity),
                            capacity - fill[at], 0)
            best = (0, None, None)
            for size, given in sorted(offers, reverse=True):
                if size <= best[0]:
                    break
                moved = size - back
                moved = np.where((moved > 0) & (moved <= room), moved, 0)
                k = int(moved.argmax())
                if moved[k] > best[0]:
                    best = (int(moved[k]), given, k)
            moved, given, k = best
            if not moved:
                break
            target = int(at[k])
            for p in given:
                own.remove(p)
                bins[target].append(p)
                home[p] = target
            if pieces[k] >= 0:
                bins[target].remove(int(pieces[k]))
                own.append(int(pieces[k]))
                home[pieces[k]] = b
            fill[target] += moved
            fill[b] -= moved
    return [b for b in bins if b]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024,
                   with_ids: bool = False) -> DataFrame:
    """Place all documents in as few sequences of at most `length` tokens as it can.

    `docs` needs doc_id and text; other columns are ignored.  Returns one row
    per piece of a document: doc_id, piece, start (tokens before it in the
    document), length, ids_crc32, with_ids also the ids, then sequence_id and
    offset in the sequence.  A null or empty text is its end mark alone.
    Repeated rows are packed as often as they occur; doc_id may be null.
    """
    pieces = stored(token_pieces(docs, tokenizer, length, with_ids), "pieces")
    partial = pieces.where(F.col("length") < length)
    groups = max(1, -(-partial.count() // GROUP_PIECES))
    names = pieces.columns

    def pack(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        bins = empty_bins(best_fit(sizes, length), sizes, length)
        order = np.array([p for b in bins for p in b])
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(sequence, np.arange(len(bins)))
        group = table.column("group")[0].as_py()
        return (table.select(names).take(pa.array(order))
                .append_column("sequence_id", pa.array((group << 32) + sequence))
                .append_column("offset", pa.array(before - before[first][sequence])))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    packed = (partial.withColumn("group", group).groupBy("group")
              .applyInArrow(pack, f"{schema}, sequence_id long, offset long"))
    full = pieces.where(F.col("length") == length).select(  # a sequence each
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return packed.union(full)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed documents with their token ids, ready for training."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)
