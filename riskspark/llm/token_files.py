"""Binary token files: concatenated ids with Elias-Fano document boundaries.

A file holds, in order:

- the ids of its documents, each a little-endian unsigned integer of 16 bits if
  every id of the vocabulary fits, else of 32;
- the documents' ends, counted in ids, as an Elias-Fano sequence;
- the documents' keys, less the first one, as another;
- a footer of six little-endian 64-bit integers: bytes of the ids, of the ends,
  of the keys and of a single id, the first key, and the format's mark.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskspark.session import run_dir

from .bpe import TextEncoder
from .elias_fano import EliasFano
from .storage import stored

MARK = 0x32304B4F54534652
#: Bytes of text that go into one file, roughly.
FILE_TEXT = 32 << 20
#: Ids read at a time.
READ_IDS = 4 << 20


@functools.lru_cache(maxsize=2)
def text_encoder(tokenizer: str, end_id: int = 0):
    """Texts to ids as the library gives them; it encodes only words that are not remembered.

    Returns the encoder and the type of the ids in the bytes that it gives, the
    smaller one that holds the whole vocabulary and ``end_id``.
    """
    library = Tokenizer.from_str(tokenizer)
    kind = np.dtype("<u2" if max(end_id, *library.get_vocab().values()) < 1 << 16 else "<u4")
    added = [token.content for token in library.get_added_tokens_decoder().values()]

    def encode_words(words: list[str]) -> list[bytes]:
        found = library.encode(words, is_pretokenized=True, add_special_tokens=False)
        ends = kind.itemsize * np.searchsorted(np.array(found.word_ids), np.arange(len(words) + 1))
        ids = np.array(found.ids, dtype=kind).tobytes()
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    return TextEncoder(encode_words, added).encode, kind


def _write(folder: str, tokenizer: Broadcast, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(folder)
        path, out, lengths, keys = f"{root}/{uuid.uuid4().hex}.tokens", None, [], []
        for batch in batches:
            if out is None and batch.num_rows:
                encode, kind = text_encoder(tokenizer.value, end_id)
                end, out = np.array([end_id], dtype=kind).tobytes(), place.open_output_stream(path)
            keys.append(batch.column(0).to_numpy())
            for ids in encode(batch.column(1)) if batch.num_rows else ():
                out.write(ids + end)
                lengths.append(len(ids) // kind.itemsize + 1)
        if out is None:
            return
        keys = np.concatenate(keys)
        parts = [EliasFano.encode(np.cumsum(lengths)).to_bytes(), EliasFano.encode(keys - keys[0]).to_bytes()]
        out.write(parts[0])
        out.write(parts[1])
        footer = [kind.itemsize * sum(lengths), *map(len, parts), kind.itemsize, keys[0], MARK]
        out.write(np.array(footer, dtype="<i8").tobytes())
        out.close()
        yield pa.RecordBatch.from_pydict(
            {"file": [path.removeprefix(root + "/")], "first_key": [int(keys[0])], "last_key": [int(keys[-1])], "n_ids": [sum(lengths)]})

    return run


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> tuple[str, DataFrame]:
    """Encode every whole text and write the ids in ascending ``id_col`` order.

    Returns the folder and its list of files: file, first_key, last_key, n_ids
    and start, the number of ids in all files before it.  The list names the
    files of finished tasks only, so what a lost executor left behind is never
    read.  ``tokenizer_path`` is a local file where the application starts; its
    split pattern must be the one of byte-level BPE.  ``end_id`` ends each document.

    A null or empty text is just the end id.  Rows with a null id are left out;
    rows with equal ids stay, in any order.  Other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    folder = run_dir(spark, "token-files")
    place, root = fs.FileSystem.from_uri(folder)
    place.create_dir(root, recursive=True)
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text")).where("key is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = stored(spark, rows.repartitionByRange(1 + size // FILE_TEXT, "key").sortWithinPartitions("key").mapInArrow(
        _write(folder, tokenizer, end_id), "file string, first_key long, last_key long, n_ids long"), "token-file-list")
    before = Window.orderBy("first_key", "last_key").rowsBetween(Window.unboundedPreceding, -1)
    return folder, stored(spark, files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))), "token-file-list")


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for entry in batch.to_pylist():
                with place.open_input_file(f"{root}/{entry['file']}") as f:
                    size = f.size()
                    ids, ends, keys, width, first, mark = np.frombuffer(f.read_at(48, size - 48), "<i8").tolist()
                    if mark != MARK:
                        raise ValueError(f"{entry['file']} is no token file")
                    ends = np.concatenate([[0], EliasFano.from_bytes(f.read_at(ends, ids)).values()])
                    keys = EliasFano.from_bytes(f.read_at(keys, size - 48 - keys)).values() + first
                    at = 0
                    while at < len(keys):
                        to = max(int(np.searchsorted(ends, ends[at] + READ_IDS, side="right")) - 1, at + 1)
                        data = f.read_at(width * int(ends[to] - ends[at]), width * int(ends[at]))
                        data = np.frombuffer(data, f"<u{width}").astype("<u4")
                        cuts = (4 * (ends[at:to + 1] - ends[at])).astype(np.int32)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(keys[at:to]), pa.array(ends[at:to] + entry["start"]),
                            pa.BinaryArray.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(cuts), pa.py_buffer(data)])],
                            ["key", "start", "ids"])
                        at = to

    return run


def read_token_files(folder: str, files: DataFrame) -> DataFrame:
    """(key, start, ids) of every document: ``start`` counts the ids of all
    documents before it, ``ids`` are its little-endian 32-bit ids."""
    tasks = files.select("file", "start").repartition(max(files.count(), 1), "file")
    return tasks.mapInArrow(_read(folder), "key long, start long, ids binary")
