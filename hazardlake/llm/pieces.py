"""Byte-pair encoding into sentence pieces with a table of last tokens, and decoding.

Every prefix of a word has exactly one last token: the vocabulary match ending
there that is compatible with the last token of what comes before it. An
automaton finds the matches, the table is filled left to right, and the ids are
read back from the end. Two tokens are compatible when merging their joined
text gives the two of them again. Merges follow the vocabulary's scores, the
leftmost pair first among equals.

Spaces only ever start a token, so texts are encoded word by word and each
different word once per cache.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from hazardlake.llm.textbytes import TEXT_SLICE, slices

SPACE = "▁"  # what a space is in the vocabulary
SPACED_WORD = re.compile(" +[^ ]*")


class PieceEncoder:
    """Encodes and decodes like the vocabulary's own library, without begin or end ids.

    ``cached_words`` bounds the memory: when so many words are cached, those not
    met since the last time are forgotten.
    """

    def __init__(self, model: bytes, cached_words: int = 300_000):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [library.id_to_piece(k) for k in range(library.get_piece_size())]
        self.bytes_of = [p.replace(SPACE, " ").encode() for p in self.pieces]
        self.byte_ids = {}
        self.scores, self.ids = {}, {}
        for k, piece in enumerate(self.pieces):
            if library.is_byte(k):
                self.byte_ids[int(piece[1:-1], 16)] = k
                self.bytes_of[k] = bytes([int(piece[1:-1], 16)])
            elif not (library.is_control(k) or library.is_unknown(k) or library.is_unused(k)):
                self.scores[piece], self.ids[piece] = library.get_score(k), k
            elif library.is_control(k):
                self.bytes_of[k] = b""
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.decimal = [str(k).encode() for k in range(len(self.pieces))]
        self.cached_words = cached_words
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.lossy: set[str] = set()  # words that their ids do not give back

    def merged(self, text: str) -> list[str]:
        """The pieces left after all merges; meant for the few characters of a pair."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None)
            if best is None:
                return parts
            k = -best[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``left`` stays apart from ``right``; no text on the left: whether ``right`` can arise at all."""
        joined = left + right
        found = self.compatible[left, right] = not (left and joined in self.scores) and self.merged(joined) == [left, right][not left:]
        return found

    def last_tokens(self, word: str) -> list[str]:
        """The last token of each non-empty prefix of ``word``."""
        last, compatible, done = list(word), self.compatible, -1  # a character outside the vocabulary stands alone
        for end, piece in self.matches.iter(word):
            if end != done:
                start = end + 1 - len(piece)
                left = last[start - 1] if start else ""
                fits = compatible.get((left, piece))
                if fits or fits is None and self._fits(left, piece):
                    last[end], done = piece, end
        return last

    def encode_word(self, word: str) -> list[int]:
        last, at, found = self.last_tokens(word), len(word), []
        while at:
            piece = last[at - 1]
            found += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in reversed(piece.encode())]
            at -= len(piece)
        return found[::-1]

    def _word(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            ids = self.encode_word(SPACE + word.replace(" ", SPACE))
            found = b",".join([self.decimal[k] for k in ids])
            if self.decode_bytes(ids) != b" " + word.encode():
                self.lossy.add(word)
        if len(self.words) >= self.cached_words:
            self.words, self.older = {}, self.words
        self.words[word] = found
        return found

    def _words(self, text: str) -> tuple[list[str], bytes]:
        """The words of a text, and its ids in decimal joined by commas."""
        text = text.replace(SPACE, " ")
        parts = text.split(" ")
        if "" in parts:  # spaces in a row, or at an end, go with the word after them
            parts = [p[1:] for p in SPACED_WORD.findall(" " + text)] if text else []
        new = self._word
        return parts, b",".join([self.words.get(p) or new(p) for p in parts])

    def encode(self, text: str) -> list[int]:
        ids = self._words(text)[1]
        return [int(k) for k in ids.split(b",")] if ids else []

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes_of[k] for k in ids])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space put before every text."""
        return self.decode_bytes(ids).removeprefix(b" ").decode(errors="replace")

    def there_and_back(self, text: str) -> tuple[bytes, str]:
        """The ids of a text in decimal joined by commas, and the text that they decode to."""
        parts, ids = self._words(text)
        if self.lossy.isdisjoint(parts):  # each word came back from its ids when it was first met
            return ids, " ".join(parts)
        return ids, self.decode([int(k) for k in ids.split(b",")])


_ENCODERS: dict[bytes, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process and model, whose cache outlives a task."""
    key = hashlib.sha256(model).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", ids: bool = True, digests: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids`` (array of int) and ``piece_text`` (decoded again),
    or with ``digests`` their number and SHA-256 values instead.

    Null texts count as empty and give no ids. Columns of ``docs`` with the
    names of the results are replaced. The model is read by the driver.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    added = ([("piece_ids", pa.list_(pa.int32()), "array<int>"), ("piece_text", pa.string(), "string")] if ids else []) + (
        [("n_tokens", pa.int64(), "long"), ("ids_sha256", pa.string(), "string"), ("decoded_sha256", pa.string(), "string")] if digests else [])
    names = [name for name, _, _ in added]
    docs = docs.select(*[f"`{c}`" for c in docs.columns if c.lower() not in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model.value)
        for batch in slices(batches, text, TEXT_SLICE):
            columns = [[] for _ in added]
            for value in batch.column(text):
                found, back = pieces.there_and_back(value.as_py() or "")
                row = (np.fromstring(found, np.int32, sep=",") if found else np.zeros(0, np.int32), back) if ids else ()
                if digests:
                    row += (found.count(b",") + bool(found), hashlib.sha256(found).hexdigest(), hashlib.sha256(back.encode()).hexdigest())
                for column, item in zip(columns, row):
                    column.append(item)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, t) for c, (_, t, _) in zip(columns, added))], names=[*batch.schema.names, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{n} {t}" for n, _, t in added)])
    return docs.mapInArrow(run, schema)
