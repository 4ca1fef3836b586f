"""Token ids in length-delimited binary files with an offset index.

A data file is a row of records:

    uint64 length | uint32 masked CRC-32 of those 8 bytes | ids | uint32 masked CRC-32 of the ids

all little-endian; ids take two bytes each where the vocabulary fits, else
four. Its index (same name, ``.index``) has one 32-byte entry per record:
document id, byte offset, byte length of the ids, ids in the records before it.
The index lets a reader fetch records in any order.

Checksums are zlib's CRC-32 with the usual rotation and constant, as no fast
CRC-32C comes with the installed libraries.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hazardlake.llm.tables import keep
from hazardlake.llm.textbytes import slices
from hazardlake.session import job_dir

INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("length", "<u8"), ("before", "<u8")])


def masked(data: bytes) -> bytes:
    """CRC-32, rotated and shifted so that a checksum of checksums stays sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF).to_bytes(4, "little")


def record(ids: bytes) -> bytes:
    length = len(ids).to_bytes(8, "little")
    return length + masked(length) + ids + masked(ids)


def read_record(file) -> bytes | None:
    """The ids of the next record, None at the end; a damaged record is an error."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or masked(head[:8]) != head[8:]:
        raise ValueError("damaged record length")
    ids, check = file.read(int.from_bytes(head[:8], "little")), file.read(4)
    if masked(ids) != check:
        raise ValueError("damaged record")
    return ids


# How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
# White space next to a space may belong to the same part; at either end of a text it may seem to.
SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
WIDE_SPACE = f"{SPACE} | {SPACE}|^{SPACE}|{SPACE}$"


def byte_characters() -> np.ndarray:
    """The character that stands for each byte: itself where it is visible, else the next free one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    table = np.arange(256, dtype="<u4")
    hidden = [b for b in range(256) if b not in visible]
    table[hidden] = np.arange(256, 256 + len(hidden))
    return table


class TextEncoder:
    """Encodes columns of texts, each different part of them once per cache.

    A byte-level vocabulary merges only inside the parts that ``SPLIT`` gives,
    and a part starts at each single space. So a column is cut at spaces, its
    distinct words into parts, and the ids are put together by word number.
    Texts with wider white space, or some at an end, are cut into parts whole.
    The library encodes texts that hold an added token, such as <|endoftext|>,
    and every text of other kinds of vocabulary. ``cached_parts`` bounds the memory.
    """

    def __init__(self, tokenizer: str, width: int, cached_parts: int = 300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        content = json.loads(tokenizer)
        before = content.get("pre_tokenizer") or {}
        self.in_parts = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                         and not content.get("normalizer") and content["model"]["type"] == "BPE")
        self.added = "|".join(re.escape(token["content"]) for token in content.get("added_tokens") or ()) if self.in_parts else ""
        self.model, self.characters = self.tokenizer.model, byte_characters()
        self.kind = np.dtype(f"<u{width}")
        self.cached_parts = cached_parts
        self.parts: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _merged(self, parts: list[str]) -> list[bytes]:
        """The ids of parts that are not cached."""
        # 0xFF is no byte of UTF-8, so it tells the parts apart.
        spelled = self.characters[np.frombuffer(b"\xff".join(map(str.encode, parts)), np.uint8)].tobytes().decode("utf-32-le").split("\xff")
        tokens = [[token.id for token in self.model.tokenize(part)] for part in spelled]
        return self._packed(tokens)

    def _by_library(self, texts: list[str]) -> list[bytes]:
        return self._packed([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _packed(self, tokens: list[list[int]]) -> list[bytes]:
        data = np.fromiter(chain.from_iterable(tokens), self.kind).tobytes()
        ends = [0, *accumulate(len(t) * self.kind.itemsize for t in tokens)]
        return [data[low:high] for low, high in pairwise(ends)]

    def _parts(self, parts: list[str]) -> list[bytes]:
        found = list(map(self.parts.get, parts))
        missing = {part for part, ids in zip(parts, found) if ids is None}
        if missing:
            self.parts.update((part, self.older[part]) for part in missing if part in self.older)
            new = [part for part in missing if part not in self.older]
            self.parts.update(zip(new, self._merged(new)) if new else ())
            found = list(map(self.parts.__getitem__, parts))
        return found

    def _spelled(self, words: list[str], texts: list[str]) -> tuple[bytes, np.ndarray]:
        """Ids of all ``words``, each after a space, then of all ``texts``; and how many ids each has."""
        if not self.in_parts:
            found = self._by_library([*(" " + w for w in words), *texts])
            return b"".join(found), np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        # No word holds a space or ends in white space, so a space tells where the next one starts.
        parts = SPLIT.findall("".join([" " + word for word in words]))
        first = [k for k, part in enumerate(parts) if part[0] == " "]
        for text in texts:
            first.append(len(parts))
            parts += SPLIT.findall(text)
        found = self._parts(parts)
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize)])
        return b"".join(found), np.diff(ends[[*first, len(parts)]])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        if self.added and pc.any(marked := pc.match_substring_regex(texts, self.added)).as_py():
            ids = self.encode(pc.if_else(marked, "", texts))
            for row, own in zip(np.flatnonzero(marked), self._by_library(texts.filter(marked).to_pylist())):
                ids[row] = own
            return ids
        whole = pc.match_substring_regex(texts, WIDE_SPACE) if self.in_parts else pa.array([True] * len(texts), pa.bool_())
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        words = cut.flatten().dictionary_encode()
        number = words.indices.to_numpy().astype(np.int64)
        first = np.cumsum([0, *pc.list_value_length(cut).to_pylist()])
        # No space stands before a text's first word, which may be the whole text.
        starts = pc.if_else(whole, texts, words.take(pa.array(first[:-1])).cast(texts.type)).dictionary_encode()
        number[first[:-1]] = starts.indices.to_numpy() + len(words.dictionary)
        data, sizes = self._spelled(words.dictionary.to_pylist(), starts.dictionary.to_pylist())
        ids = np.frombuffer(data, self.kind)
        size, start = sizes[number], (np.cumsum(sizes) - sizes)[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        joined = ids[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
        if len(self.parts) > self.cached_parts:
            self.parts, self.older = {}, self.parts
        return [joined[low:high].tobytes() for low, high in zip(ends[first[:-1]], ends[first[1:]])]


_ENCODERS: dict[tuple[int, int], TextEncoder] = {}


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and write every text in ascending id order; returns one row per file.

    Columns: file (without folder), number (place in the order), documents,
    tokens. Null texts count as empty; ``end_id`` ends each sequence. Null ids
    come first and are written as -1; rows that repeat an id stay side by side.
    ``folder`` is any location that pyarrow's file systems reach. A task writes
    under a name of its own, so a repeated or lost attempt leaves a file that
    nothing refers to.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    size = Tokenizer.from_str(content).get_vocab_size()
    width = 2 if max(size, end_id or 0) <= 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(content)
    ending = b"" if end_id is None else end_id.to_bytes(width, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (zlib.crc32(shared.value.encode()), width)
        if key not in _ENCODERS:
            _ENCODERS[key] = TextEncoder(shared.value, width)
        encoder, store, name = _ENCODERS[key], None, f"{uuid.uuid4().hex}.tokens"
        number, entries, offset, before = None, [], 0, 0
        for batch in slices(batches, 1):
            for key, place, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), encoder.encode(batch.column(1))):
                if store is None:
                    system, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")
                    system.create_dir(path, recursive=True)
                    store, number = system.open_output_stream(f"{path}/{name}"), place
                ids += ending
                store.write(record(ids))
                entries.append((-1 if key is None else key, offset, len(ids), before))
                offset, before = offset + len(ids) + 16, before + len(ids) // width
        if store is not None:
            store.close()
            with system.open_output_stream(f"{path}/{name.replace('.tokens', '.index')}") as index:
                index.write(np.array(entries, INDEX).tobytes())
            yield pa.RecordBatch.from_pydict({"file": [name], "number": [number], "documents": [len(entries)], "tokens": [before], "width": [width]})

    # Ranges of ids, cut into more where an id repeats often.
    spread = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = spread.repartitionByRange("id").sortWithinPartitions("id").withColumn("number", F.spark_partition_id().cast("long"))
    return ordered.mapInArrow(run, "file string, number long, documents long, tokens long, width long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """The records of ``files`` (from :func:`write_token_files`), each file in a task of its own:
    doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of the ids as 32-bit integers)."""
    files = files.withColumn("start", F.coalesce(F.sum("tokens").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, width, start in zip(*(batch.column(c).to_pylist() for c in ("file", "width", "start"))):
                system, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}")
                with system.open_input_stream(f"{path}/{name.replace('.tokens', '.index')}") as file:
                    index = np.frombuffer(file.read(), INDEX)
                with system.open_input_stream(f"{path}/{name}", buffer_size=1 << 20) as file:
                    rows = []
                    for entry in index:
                        ids = np.frombuffer(read_record(file), f"<u{width}").astype("<u4")
                        rows.append((int(entry["doc_id"]), start + int(entry["before"]), len(ids), zlib.crc32(ids.tobytes())))
                        if len(rows) == 4096:
                            yield _rows(rows)
                            rows = []
                    if rows:
                        yield _rows(rows)

    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "file").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_tokens(docs: DataFrame, tokenizer_file: str, end_id: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and read them back."""
    folder = job_dir(docs.sparkSession, "token_files")
    return read_token_files(keep(write_token_files(docs, tokenizer_file, folder, end_id, doc_id, text), "token_file_list"), folder)
