"""BPE ids through a table of distinct words, and texts from ids through a table of pieces.

Documents are dealt to blocks.  Each block lists its distinct words; the lists
meet by word, where every distinct word is encoded once; its ids go back to the
blocks that hold it, and each text is put together by the position of its words.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .hashing import PrefixHash, text_blocks
from .word_names import cut, words_of

#: Bytes of text in a block, roughly; a longer text is in a block whole.
BLOCK_TEXT = 16 << 20
#: Bytes of text cut into words at a time.
SOME_TEXT = 1 << 20
#: Texts decoded at a time.
ROWS = 500


class Vocabulary:
    """What a byte-level BPE tokenizer never splits, how wide its ids are, and the bytes of each id."""

    def __init__(self, tokenizer: str):
        library = Tokenizer.from_str(tokenizer)
        added = library.get_added_tokens_decoder()
        self.added = [token.content for token in added.values()]
        tokens = {i: token for token, i in library.get_vocab().items()}
        self.kind = np.dtype("<u2" if max(tokens) < 1 << 16 else "<u4")
        byte = _byte_of_sign()
        data = [b""] * (max(tokens) + 1)
        for i, token in tokens.items():
            data[i] = token.encode() if i in added or not byte.keys() >= set(token) else bytes(map(byte.get, token))
        self.pieces = pa.array(data, pa.binary())


def _byte_of_sign() -> dict[str, int]:
    """The byte that each printable sign of a byte-level vocabulary stands for:
    printable Latin-1 characters for themselves, the other bytes for signs from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


@functools.lru_cache(maxsize=2)
def _vocabulary(tokenizer: str) -> Vocabulary:
    return Vocabulary(tokenizer)


def _dealt(names: pa.Array, lists: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of distinct names by the list that each belongs to, and where each
    list begins in it.  It depends on the names alone: two hashes tell them apart."""
    one, two = (np.concatenate([np.empty(0, np.uint64), *(PrefixHash(data, seed=seed).stretches(ends[:-1], ends[1:])
                                                          for _, data, ends in text_blocks(names))]) for seed in (0, 1))
    of = (one % np.uint64(lists)).astype(np.int64)
    order = np.lexsort((two, one, of))
    return order, np.searchsorted(of[order], np.arange(lists + 1))


def _packed(data: pa.Array) -> bytes:
    """An array as one byte string, compressed."""
    rows = pa.record_batch([data], ["data"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=1))) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_next_batch().column(0)


def _compressed(texts: pa.Array) -> pa.Array:
    pa.default_memory_pool().release_unused()
    codec = pa.Codec("zstd", compression_level=1)
    data = ((text.as_py() or "").encode() for text in texts)
    return pa.array((len(t).to_bytes(4, "little") + codec.compress(t, asbytes=True) for t in data), pa.binary())


def _texts(compressed: pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """The texts of a block, some at a time, and the row of the first."""
    start, held, size = 0, [], 0
    for row, data in enumerate(value.as_py() for value in compressed):
        held.append(pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True))
        size += len(held[-1])
        if size >= SOME_TEXT or row == len(compressed) - 1:
            # Several workers share an executor, so what earlier work has freed goes back to it.
            pa.default_memory_pool().release_unused()
            yield start, pa.array(held, pa.binary()).cast(pa.string())
            start, held, size = row + 1, [], 0


def _names(added: list[str], compressed: pa.ChunkedArray) -> pa.Array:
    """The distinct words of a block."""
    return pa.concat_arrays([cut(texts, added)[0].unique() for _, texts in _texts(compressed)]).unique()


def encode(spark: SparkSession, docs: DataFrame, tokenizer: Broadcast,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ids) of every row: the ids of the whole text, each a little-endian 32-bit integer.

    They equal those of the tokenizers library without special tokens added;
    ``tokenizer`` holds the text of its file (see ``tokenizer_file``), whose
    split pattern must be the one of byte-level BPE.

    A null or empty text has no ids.  Rows stay as many as they are, those with
    a null or repeated id too; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_TEXT
    texts = rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block"), "id", F.arrow_udf(_compressed, "binary")("text").alias("text"))

    # Several workers share an executor, so only those that encode load the tokenizer, and none keeps it.
    vocabulary = _vocabulary(tokenizer.value)
    added, kind = vocabulary.added, vocabulary.kind

    def list_words(block: pa.Table) -> pa.Table:
        names = _names(added, block.column("text"))
        order, starts = _dealt(names, blocks)
        names, some = names.take(pa.array(order)), np.flatnonzero(np.diff(starts))
        return pa.table({"block": pa.array([block.column("block")[0].as_py()] * len(some), pa.int64()), "list": pa.array(some, pa.int64()),
                         "words": pa.array([_packed(names[starts[i]:starts[i + 1]]) for i in some], pa.binary())})

    def encode_list(lists: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        held = [_unpacked(words.as_py()) for words in lists.column("words")]
        each = pa.concat_arrays(held).dictionary_encode()
        library = Tokenizer.from_str(tokenizer.value)
        ids = pa.array((np.array(library.encode(word, add_special_tokens=False).ids, kind).tobytes()
                        for word in words_of(each.dictionary.to_pylist())), pa.binary())
        starts = np.cumsum([0, *map(len, held)]).tolist()
        return pa.table({"block": lists.column("block"), "list": lists.column("list"), "ids": pa.array(
            [_packed(ids.take(each.indices[a:b])) for a, b in pairwise(starts)], pa.binary())})

    def put_together(block: pa.Table, lists: pa.Table) -> pa.Table:
        names = _names(added, block.column("text"))
        # The lists come back in any order; each holds its words in the order of _dealt.
        found = dict(zip(lists.column("list").to_pylist(), lists.column("ids")))
        known = pa.concat_arrays([_unpacked(found[number].as_py()) for number in sorted(found)])
        names, out = names.take(pa.array(_dealt(names, blocks)[0])), []
        for start, texts in _texts(block.column("text")):
            parts, ends, order = cut(texts, added)
            ids = known.take(pc.index_in(parts, value_set=names))
            _, cuts, data = ids.buffers()
            cuts = np.frombuffer(cuts, np.int32)[ends] // kind.itemsize
            data = np.frombuffer(data or b"", kind, cuts[-1]).astype("<u4")
            out.append(pa.table({"id": block.column("id").slice(start, len(texts)).take(pa.array(order)),
                                 "ids": pa.array([data[a:b].tobytes() for a, b in pairwise(cuts.tolist())], pa.binary())}))
        return pa.concat_tables(out)

    lists = texts.groupBy("block").applyInArrow(list_words, "block long, list long, words binary")
    lists = lists.groupBy("list").applyInArrow(encode_list, "block long, list long, ids binary")
    id_type = rows.schema["id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(lists.groupBy("block")).applyInArrow(
        put_together, f"id {id_type}, ids binary").withColumnRenamed("id", id_col)


def _decoded(pieces: pa.Array, ids: pa.Array) -> pa.Array:
    pa.default_memory_pool().release_unused()
    rows = ids.fill_null(b"").to_pylist()
    pieces = pieces.take(pa.array(np.frombuffer(b"".join(rows), "<u4")))
    _, ends, data = pieces.buffers()
    cuts = np.frombuffer(ends, np.int32)[np.cumsum([0, *map(len, rows)]) // 4].tolist()
    data = memoryview(data or b"")
    return pa.array([str(data[a:b], "utf-8", "replace") for a, b in pairwise(cuts)], pa.string())


def _in_parts(pieces: pa.Array, columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The texts of some rows at a time, so that nobody holds those of a whole Arrow batch."""
    for column in columns:
        for start in range(0, len(column), ROWS):
            yield _decoded(pieces, column.slice(start, ROWS))


def decode(tokenizer: Broadcast, ids: str):
    """A column: the text of a column of little-endian 32-bit ids, special tokens included.

    Every id is joined with its piece.  The table of pieces has one row for each
    id of the vocabulary, in order, so each task holds it and joins by row number.
    Bytes that are no UTF-8 become the replacement character; null ids are an empty text.
    """
    # Tasks need the pieces alone, not the tokenizer.
    pieces = _vocabulary(tokenizer.value).pieces

    @F.arrow_udf("string")
    def text(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_parts(pieces, columns)

    return text(F.col(ids))


def tokenizer_file(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file at ``path``, a local file where the application starts, for all tasks."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
