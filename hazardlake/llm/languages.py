"""Language identification by compression.

A text is compressed once per language, each time with a raw-content
dictionary of sample texts in that language; the language whose dictionary
leaves the fewest bytes wins. Long texts are compressed in blocks, so that the
dictionary keeps counting however long a text is, and every block counts.
Texts and dictionaries are reduced to their distinct words in first order, in
lower case and without ASCII digits and signs, so that neither repetition nor
markup outweighs the vocabulary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hazardlake.llm.tables import bounded_sample

# Share of bytes that the best language's dictionary must save against the
# runner-up; texts in a language that none teaches mostly save less.
LEAST_MARGIN = 0.03
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
NOT_WORDS = bytes(c for c in range(128) if not (chr(c).islower() or chr(c).isspace()))
PREDICTION = "lang_pred string, score double, margin double, accepted boolean"


def vocabulary(text: str) -> bytes:
    """The distinct words of a text, in order."""
    return b" ".join(dict.fromkeys(text.lower().encode().translate(None, NOT_WORDS).split()))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       texts_per_language: int = 64, dictionary_bytes: int = 110_000) -> dict[str, bytes]:
    """One dictionary per language of ``labelled`` (rows without text or language are skipped).

    ``texts_per_language`` bounds the sample and ``dictionary_bytes`` the
    dictionary, into which each sampled text puts an equal share.
    """
    usable = labelled.where(f"{lang} is not null and length({text}) > 0")
    samples: dict[str, list[bytes]] = {}
    share = dictionary_bytes // texts_per_language
    rows = bounded_sample(usable.select(lang, text), lang, text, texts_per_language)
    for name, sampled in rows.toLocalIterator():
        samples.setdefault(name, []).append(vocabulary(sampled)[:share])
    return {name: b" ".join(sorted(parts))[-dictionary_bytes:] for name, parts in sorted(samples.items())}


class Identifier:
    """Compares the compressed sizes of a text under each dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], block_bytes: int = 4096, level: int = 6):
        self.block_bytes = block_bytes
        self.compressors = []
        for name, content in dictionaries.items():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=level)
            self.compressors.append((name, zstandard.ZstdCompressor(level=level, dict_data=shared, write_content_size=False)))

    def sizes(self, text: str) -> list[tuple[int, str]]:
        data = vocabulary(text)
        blocks = [data[k:k + self.block_bytes] for k in range(0, len(data), self.block_bytes)]
        return sorted((sum(len(c.compress(b)) for b in blocks), name) for name, c in self.compressors)

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        """(language, score from 0 to 1, share of bytes saved against the runner-up)."""
        if not text or not LETTER.search(text) or not self.compressors:
            return UNDETERMINED, 0.0, 0.0
        best, *others = self.sizes(text)
        if not others:
            return best[1], 1.0, 1.0
        margin = (others[0][0] - best[0]) / others[0][0]
        return best[1], min(1.0, 0.5 + 5 * margin), margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = 0.0) -> DataFrame:
    """``docs`` with lang_pred, score, margin and accepted.

    Texts that are null or hold no letter are ``und`` and never accepted;
    others are accepted when the best dictionary saves at least ``min_margin``
    of the runner-up's bytes. Ties go to the first language by name. Columns of
    ``docs`` with the names of the results are replaced.
    """
    added = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("margin", pa.float64()), ("accepted", pa.bool_())])
    kept = [c for c in docs.columns if c.lower() not in added.names]
    docs = docs.select(*[f"`{c}`" for c in kept])
    content = docs.sparkSession.sparkContext.broadcast(dictionaries)  # bounded by languages x dictionary_bytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guess = Identifier(content.value)
        for batch in batches:
            found = [guess(t.as_py()) for t in batch.column(text)]
            names, scores, margins = zip(*found) if found else ((), (), ())
            ok = [n != UNDETERMINED and m >= min_margin for n, m in zip(names, margins)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64()), pa.array(ok, pa.bool_())],
                names=[*batch.schema.names, *added.names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), PREDICTION])
    return docs.mapInArrow(run, schema)
