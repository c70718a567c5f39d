"""Packing documents into training sequences of a fixed length, with certified bin counts.

Documents become token ids and an end token; longer ones than a sequence are
cut into pieces.  Pieces are dealt evenly to partitions, and each partition
packs its own by best-fit decreasing.  Dual feasible functions give a lower
bound on the sequences its pieces need.  A partition that meets the bound is
done; the others give up their badly filled sequences, whose pieces meet in
fewer partitions and are packed again.
"""

from __future__ import annotations

import functools
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.llm.subwords import VOCABULARY, TokenTable
from vitalgrid.llm.tables import stored
from vitalgrid.llm.words import slices

LENGTH = 2048
END_TOKEN = 0
PART_PIECES = 50_000   # pieces that one task packs
FULL = 0.995           # sequences filled to this share stay as they are
ROUNDS = 6


@functools.lru_cache(1)
def _tokens(path: str) -> TokenTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TokenTable(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def cut_pieces(docs: DataFrame, length: int = LENGTH, folder: str | None = None, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Token pieces of every document: ``id_col``, piece, start, length and ids_crc32.

    Only documents longer than ``length`` tokens are cut.  A null text counts
    as empty and still has its end token.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _tokens(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
        for part in slices(batches):
            ids, counts = table.tokens(part.column("text"))
            doc, piece, start, size, crc = [], [], [], [], []
            at = 0
            for i, n in enumerate(counts.tolist()):
                own = np.append(ids[at:at + n], np.uint32(END_TOKEN)).astype("<u4")
                at += n
                for k, begin in enumerate(range(0, n + 1, length)):
                    chunk = own[begin:begin + length]
                    doc.append(i)
                    piece.append(k)
                    start.append(begin)
                    size.append(len(chunk))
                    crc.append(zlib.crc32(chunk.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(doc, pa.int64())), pa.array(piece, pa.int32()),
                 *[pa.array(x, pa.int64()) for x in (start, size, crc)]],
                ["id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def lower_bound(sizes: np.ndarray, length: int) -> int:
    """Sequences that pieces of these sizes need at least.

    Each function maps sizes so that no full sequence exceeds ``length``:
    for a threshold t, pieces above length - t count as whole sequences and
    those below t as nothing.
    """
    if not len(sizes):
        return 0
    count = np.bincount(sizes, minlength=length + 1)
    weight = np.cumsum(count * np.arange(length + 1))
    number = np.cumsum(count)
    t = np.arange(length // 2 + 1)
    below = np.where(t > 0, weight[np.maximum(t - 1, 0)], 0)
    large = number[-1] - number[length - t]
    bound = large + np.ceil((weight[length - t] - below) / length).astype(np.int64)
    return int(bound.max())


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and how full each sequence is."""
    bins = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    filled: list[int] = []
    rooms: list[int] = []                 # distinct free rooms, ascending
    having: dict[int, list[int]] = {}     # sequences with that room
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        k = bisect_left(rooms, size)
        if k < len(rooms):
            room = rooms[k]
            target = having[room].pop()
            if not having[room]:
                del having[room], rooms[k]
        else:
            room, target = length, len(filled)
            filled.append(0)
        bins[i], offsets[i] = target, filled[target]
        filled[target] += size
        if room > size:
            if room - size not in having:
                insort(rooms, room - size)
                having[room - size] = []
            having[room - size].append(target)
    return bins, offsets, np.array(filled, np.int64)


def _pack_parts(pieces: DataFrame, parts: int, step: int, length: int) -> DataFrame:
    """Pack evenly dealt parts; ``done`` marks sequences that stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not sum(b.num_rows for b in rows):
            return
        own = pa.Table.from_batches(rows).combine_chunks()
        sizes = own["length"].to_numpy()
        bins, offsets, filled = best_fit(sizes, length)
        certified = len(filled) == lower_bound(sizes, length)
        done = certified | (filled >= FULL * length)
        first = (step << 56) + (TaskContext.get().partitionId() << 32)
        yield from (own.append_column("sequence_id", pa.array(first + bins))
                    .append_column("offset", pa.array(offsets))
                    .append_column("done", pa.array(done[bins])).to_batches())

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return pieces.repartition(parts).mapInArrow(run, f"{schema}, sequence_id long, offset long, done boolean")


def pack_pieces(pieces: DataFrame, length: int = LENGTH, part_pieces: int = PART_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, filling as few sequences as possible."""
    columns = pieces.columns
    left, packed, count = pieces, None, pieces.count()
    for step in range(ROUNDS):
        parts = -(-max(count, 1) // part_pieces)
        now = stored(_pack_parts(left, parts, step, length), "packing")
        left = now.where("NOT done").select(columns)
        rest = left.count()
        # A last part alone has nobody to exchange with: its result is final.
        final = parts == 1 or rest == 0 or step == ROUNDS - 1
        kept = (now if final else now.where("done")).drop("done")
        packed = kept if packed is None else packed.unionByName(kept)
        if final:
            return packed
        count = rest
    return packed


def pack_documents(docs: DataFrame, length: int = LENGTH, folder: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", part_pieces: int = PART_PIECES) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    Returns one row per piece: ``id_col``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  ``folder`` holds the
    vocabulary file on every executor (default: the environment variable
    TOKENIZER_DIR).  Null and repeated ids are packed like any other row; an
    empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, length, folder, id_col, text_col), "packing")
    return pack_pieces(pieces, length, part_pieces).withColumnRenamed("id", id_col)
