"""Text operators against brute force and the vocabularies' own libraries, on made-up texts.

The rows hold null, empty and repeated texts, repeated ids and columns whose
names clash with those of the results.
"""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from hazardlake.llm import (decontaminate, exact_dedup, languages, near_dedup, pieces, quality, repeated_passages,
                            token_files, toxicity, url_rules)
from hazardlake.llm.components import components

SCHEMA = "doc_id long, text string, lang string, score double, kept boolean, component_id long"
SYLLABLES = {"xx": "ba lo mi tu ren sol pa".split(), "yy": "kra zsh vot gun drim ek ush".split()}


def invented(seed: int, words: int, lang: str = "xx") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def texts() -> list[str | None]:
    base = [invented(k, 30 + 12 * k) for k in range(12)]
    edited = []
    for k in range(6):  # near copies with a few words changed
        words = base[11].split()
        for at in range(k, len(words), 60):
            words[at] = f"new{k}"
        edited.append(" ".join(words))
    shared = invented(99, 90)
    return [*base, *edited, base[3], base[3].upper(), base[4] + " " + shared, base[5] + " " + shared, "ba ba " * 300,
            None, "", " ", "\n", "one", "One", "ß 漢字 é", "tail  ", invented(7, 9000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "xx", 0.5, True, 1) for k, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("bits", [62, 3])
def test_exact_copies_even_when_fingerprints_collide(docs, rows, bits):
    groups: dict[bytes, list] = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    found = exact_dedup.exact_copies(docs, bits=bits).collect()
    assert len(found) == len(rows)
    by_text = {sha(t): ids for t, ids in groups.items()}
    for r in found:
        ids = by_text[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), max((i for i in ids if i is not None), default=None))
    assert sum(r.kept for r in found) == len(groups)


def test_without_copies_keeps_one_row_of_each_text(docs, rows, none):
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "").lower() for r in left.collect()) == sorted({(t or "").lower() for _, t in rows})
    assert exact_dedup.without_copies(none).count() == 0


def test_fingerprints_combine_in_any_grouping():
    data = os.urandom(200_000)
    parts = [exact_dedup.fingerprint(data[a:b]) for a, b in ((0, 7), (7, 90_001), (90_001, 200_000))]
    assert (parts[0] + parts[1]) + parts[2] == parts[0] + (parts[1] + parts[2]) == exact_dedup.fingerprint(data)


def shingle_set(text: str | None, size: int) -> set:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, rows, none, words, percent):
    sets = {i: shingle_set(t, words) for i, t in rows if i is not None}
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = near_dedup.near_duplicates(docs, words=words, percent=percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), lowest[i], lowest[i] == i) for i in sets}
    assert near_dedup.near_duplicates(none).count() == 0


def test_large_group_of_near_copies_is_one_component(spark):
    words = invented(5, 200).split()
    many = [(k, " ".join(w if at != k % 200 else f"w{k}" for at, w in enumerate(words))) for k in range(300)]
    found = near_dedup.near_duplicates(spark.createDataFrame(many, "doc_id long, text string"), words=3, percent=85).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({roots[k] for k in range(41)}) == 1 and len({roots[k] for k in range(100, 140)}) == 1 and len(set(roots.values())) == 2


def test_repeated_passages_match_brute_force(docs, rows, none):
    length, starts = 400, Counter()
    data = [(i, (t or "").encode()) for i, t in rows]
    for _, b in data:
        starts.update(b[k:k + length] for k in range(len(b) - length + 1))
    want = Counter()
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if starts[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        want[i, len(b), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(c for c, g in zip(b, gone) if not g))] += 1
    assert Counter(map(tuple, repeated_passages.repeated_passages(docs).collect())) == want
    assert any(removed for _, _, removed, _, _ in want)
    assert repeated_passages.repeated_passages(none).count() == 0


def test_decontamination_tolerates_substitutions(spark, none):
    item = invented(1, 40)
    changed = " ".join("other" if k % 9 == 4 else w for k, w in enumerate(item.split()))
    docs = spark.createDataFrame([(1, f"{invented(2, 80)} {item.upper()}!"), (2, f"{changed}, {invented(3, 50)}"), (3, invented(4, 500)), (4, None), (5, ""),
                                  (6, " ".join(item.split()[:8]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "ba lo")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()) == [(1, 7), (2, 7)]
    assert sorted(r.doc_id for r in decontaminate.without_contaminated(docs, items).collect()) == [3, 4, 5, 6]
    assert decontaminate.contaminated(none, items).count() == decontaminate.contaminated(docs, items.limit(0)).count() == 0


def test_decontamination_matches_brute_force_wherever_words_differ(spark):
    """Passages of 5 to 40 words with substitutions, at their edges too, between words of their own."""
    draw, items, docs, want = random.Random(3), [], [], {}
    for k in range(600):
        size = draw.choice([*range(5, 26), 40])
        item = [f"w{k}x{n}" for n in range(size)]
        changed = {0: set(range(4, size, 5)), 1: {0, size - 1}}.get(k % 4, set(draw.sample(range(size), draw.randint(0, size // 3))))
        low, high = (0, size) if k % 3 else sorted(draw.sample(range(size + 1), 2))
        words = [f"other{n}" if n in changed else item[n] for n in range(low, high)]
        stretches = [(b - a, sum(n not in changed for n in range(a, b))) for a in range(low, high) for b in range(a + 1, high + 1)]
        fit = [(length, agree) for length, agree in stretches if 10 * agree >= 8 * length and (length >= 13 or 10 * length >= 8 * size)]
        if fit:
            want[k] = max(fit)
        items.append((k, " ".join(item)))
        docs.append((k, " ".join(words)))
    found = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.overlap_words, r.matched_words) for r in found} == {(k, k): v for k, v in want.items()}
    assert 200 < len(want) < 600


def test_every_overlap_holds_a_seed():
    groups = list(decontaminate.SEEDS)
    # From 26 words on, one half of an overlap is an overlap itself.
    for words in (*range(groups[0], 17), 25):
        seeds = [(len(s), int(s, 2)) for s in decontaminate.SEEDS[max(g for g in groups if g <= words)]]
        for length in range(int(decontaminate.least_overlap(words)), words + 1):
            for changed in itertools.combinations(range(length), length // 5):
                same = (1 << length) - 1 - sum(1 << n for n in changed)
                assert any(same >> k & seed == seed for span, seed in seeds for k in range(length - span + 1))


def test_languages_by_compression(spark, none):
    known = spark.createDataFrame([(invented(k, 200, lang), lang) for k in range(20) for lang in SYLLABLES] + [(None, "xx"), ("x", None)], "text string, lang string")
    dictionaries = languages.learn_dictionaries(known)
    asked = spark.createDataFrame([(invented(100 + k, 60, lang), lang, "clash") for k in range(20) for lang in SYLLABLES] + [(None, "und", ""), ("12 !", "und", "")], "text string, lang string, lang_pred string")
    found = languages.identify(asked, dictionaries, min_margin=0.01).collect()
    assert all(r.lang_pred == r.lang and r.accepted == (r.lang != "und") and 0 <= r.score <= 1 for r in found) and len(found) == 42
    assert languages.identify(none, {}).count() == 0


def test_corpus_leaves_out_languages_that_no_document_teaches(spark):
    """Words of random letters stand for a language without labelled documents."""
    draw = random.Random(8)
    unknown = [" ".join("".join(draw.choices("abdefgiklmnoprstuvz", k=draw.randint(2, 9))) for _ in range(draw.choice([50, 300]))) for _ in range(200)]
    known = [(invented(k, 60, lang), lang) for k in range(100) for lang in SYLLABLES]
    docs = spark.createDataFrame([*known, *((t, None) for t in unknown)], "text string, lang string")
    left = Counter(r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect())
    assert left["xx"] == left["yy"] == 100 and left[None] <= 10


def test_quality_and_toxicity_on_held_out_rows(spark, none):
    draw = random.Random(1)
    rows = []
    for k in range(400):
        words = invented(k, 60).split()
        if k % 2:  # junk signs after each word
            words = [w + "#$%" for w in words]
        if k % 4 > 1:  # made-up insults
            for _ in range(3):
                words[draw.randrange(60)] = draw.choice(["snorkfle", "grubbly"])
        rows.append((k, " ".join(words), 1 - k % 2, int(k % 4 > 1)))
    table = spark.createDataFrame([*rows, (400, None, None, None), (401, "", None, None)], "doc_id long, text string, quality int, toxic int")
    labels = table.where("doc_id % 5 > 0").drop("text")
    for score, label in ((quality.quality_scores(table, labels), 2), (toxicity.toxicity_scores(table, labels), 3)):
        found = {r.doc_id: r.score for r in score.collect()}
        assert len(found) == 402 and all(0 <= s <= 1 for s in found.values())
        assert sum((found[r[0]] >= 0.5) == r[label] for r in rows if r[0] % 5 == 0) >= 0.95 * 80
    assert quality.quality_scores(none, labels).count() == toxicity.toxicity_scores(none, labels).count() == 0


def test_url_rules_match_a_plain_search(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("com", "/x", "block"), ("b.com", "/", "allow"), ("a.org", "/x", "allow")]
    hosts, paths = ["org", "a.org", "W.A.org", "za.org", "b.com", "c.b.com", "com", "net", ""], ["", "/", "/x", "/x/y/z?q=/x", "/z#/x", "/é"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] * 3 + ["https://a.org/x"] * 500 + [None, "", "a.org/x"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, rule string")

    def plain(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0].lower()
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[:1:-1] if fits else (None, "allow")))

    found = url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, action string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in found} == {k: plain(u) for k, u in enumerate(urls)} and len(found) == len(urls)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_pieces_equal_the_library(docs, rows, none, vocabularies):
    import sentencepiece
    file = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    found = pieces.encode_documents(docs, file).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = library.encode(r.text or "")
        assert r.piece_ids == ids and r.piece_text == library.decode(ids)
    assert pieces.encode_documents(none, file).count() == 0


def test_token_files_come_back_in_order(docs, rows, vocabularies):
    import numpy as np
    from tokenizers import Tokenizer
    file = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    found = sorted(map(tuple, token_files.stored_tokens(docs, file, end_id=2).collect()), key=lambda r: r[1])
    assert [r[0] for r in found] == sorted(-1 if i is None else i for i, _ in rows)
    sizes = Counter((-1 if i is None else i, zlib.crc32(np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes())) for i, t in rows)
    assert Counter((r[0], r[3]) for r in found) == sizes
    assert all(b[1] == a[1] + a[2] for a, b in zip(found, found[1:]))


def test_texts_encode_like_the_library(vocabularies):
    """Random strings of awkward characters, made up for the test."""
    import random
    import pyarrow as pa
    from tokenizers import Tokenizer
    draw = random.Random(5)
    signs = ["a", "b", "é", "e\u0301", "²", "7", "٣", "'s", "'", " ", " ", "\n", "\t", "\u00a0", "\u3000", "\x85", "\x1c", "\u200b", "漢字", "😀", "<|endoftext|>", ".", "_", "\0", "Ⅷ"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(15))) for _ in range(5000)] + [None, "", " ", "a" * 5000]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library = Tokenizer.from_file(os.path.join(vocabularies, name))
        with open(os.path.join(vocabularies, name), encoding="utf-8") as file:
            encoder = token_files.TextEncoder(file.read(), 2, cached_parts=100)
        for start in (0, 2000):  # the second pass finds parts of the first in the cache
            expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts[start:]]
            assert [list(memoryview(ids).cast("H")) for ids in encoder.encode(pa.array(texts[start:], pa.string()))] == expected
    assert encoder.encode(pa.array([], pa.string())) == []


def test_added_tokens_in_a_text_become_their_ids(vocabularies):
    import pyarrow as pa
    with open(os.path.join(vocabularies, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read(), 2)
    found = [list(memoryview(ids).cast("H")) for ids in encoder.encode(pa.array([" <|endoftext|>", None, "<|endoftext|>"]))]
    assert found == [[220, 50256], [], [50256]]


def test_damaged_records_are_found():
    import io
    good = token_files.record(b"\1\2\3\4")
    assert token_files.read_record(io.BytesIO(good)) == b"\1\2\3\4"
    for at in range(len(good)):
        with pytest.raises(ValueError):
            token_files.read_record(io.BytesIO(good[:at] + bytes([good[at] ^ 1]) + good[at + 1:]))
