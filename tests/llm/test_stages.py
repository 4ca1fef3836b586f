"""Pipeline stages keep the documents' own columns; clauses decide what an insult counts for."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hazardlake.llm import near_dedup, toxicity
from hazardlake.llm.tables import bounded_sample
from tests.llm.test_texts import invented

CLASHING = ["_id", "_key", "score", "margin", "accepted", "lang_pred", "kept", "id", "text_sha256", "_kept", "component_id", "node"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = [invented(k, 80, "xx" if k % 2 else "yy") for k in range(60)]
    texts += [texts[0].upper(), texts[1] + " end", "", None]
    rows = [(k, t, "xx" if k % 2 else "yy", *[f"own {k} {c}" for c in CLASHING]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], ", ".join(f"`{c}` string" for c in ("doc_id", "text", "lang", *CLASHING)).replace("`doc_id` string", "doc_id long"))
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, texts[4])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs, folder


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_whatever_their_names(spark, corpus, name, stage):
    docs, folder = corpus
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    rows = left.collect()
    assert 55 <= len(rows) < 65
    assert all(r[c] == f"own {r.doc_id} {c}" for r in rows for c in CLASHING)


def test_denied_and_reported_insults_count_less_and_nothing_counts_without_the_grammar(spark, monkeypatch):
    draw, rows = random.Random(1), []
    for k in range(300):  # made-up insults in half of the texts
        words = invented(k, 40).split()
        if k % 2:
            words[draw.randrange(40)] = draw.choice(["snorkfle", "grubbly"])
        rows.append((k, " ".join(words), k % 2))
    trials = ["{} ba lo.", "you {} ba lo.", "ba not a {} lo.", "ba wrote lo mi tu {}.", "not ba lo mi tu {}.", "ba lo."]
    probes = [(1000 + k, t.format("snorkfle"), None) for k, t in enumerate(trials)]
    table = spark.createDataFrame([*rows, *rows[:5], *probes, (2000, "ba snorkfle lo. " * 20_000, None)], "doc_id long, text string, toxic int")
    labels = table.where("toxic is not null").select("doc_id", "toxic")

    def scores():
        return {r.doc_id: r.score for r in toxicity.toxicity_scores(table.withColumn("score", F.lit("own")), labels).collect()}
    found = scores()
    plain, aimed, denied, reported, far, none = (found[1000 + k] for k in range(6))
    assert aimed > plain > reported > denied > none
    assert far == pytest.approx(plain, abs=0.05)  # the negation is too far away
    assert found[2000] > 0.5
    right = sum((found[k] >= 0.5) == bool(toxic) for k, _, toxic in rows)
    monkeypatch.setattr(toxicity, "clause_weight", lambda symbols, insults: 0.0)
    blind = toxicity.Scorer({"snor": 5.0})
    assert (blind.counts("you snorkfle")[:2] == 0).all() and right >= 290


def test_samples_hold_all_rows_of_small_groups(spark):
    rows = spark.range(900).select(F.when(F.col("id") < 100, "few").otherwise("many").alias("g"), F.col("id").cast("string").alias("t"))
    found = {r.g: r["count"] for r in bounded_sample(rows, "g", "t", 200).groupBy("g").count().collect()}
    assert found["few"] == 100 and 150 < found["many"] <= 200


def test_common_paragraphs_hold_no_unlike_documents_together(spark):
    """Made-up pages with shared paragraphs: unlike ones leave the groups before any full text is read."""
    draw = random.Random(4)
    common = [invented(10_000 + k, 60) for k in range(20)]
    pages = [" ".join([*draw.sample(common, 3), invented(k, 90)]) for k in range(500)]
    pages += [pages[k] + f" copy{n}" for k in range(3) for n in range(90)]  # three groups of near copies
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string").repartition(4)
    sets = near_dedup.shingle_sets(docs, "doc_id", "text", 5).withColumnRenamed("doc_id", "node")
    joined = near_dedup.components(near_dedup.candidate_links(sets, 0.8))
    assert joined.groupBy("root").count().agg(F.max("count")).first()[0] > 400
    sizes = sorted(r["count"] for r in near_dedup.supported_groups(docs, "doc_id", "text", 5, 80, joined).groupBy("root").count().collect())
    assert sizes[-3:] == [91, 91, 91] and sum(sizes[:-3]) < 50
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert all(found[500 + 90 * k + n] == found[k] == k for k in range(3) for n in range(90))
    assert len(set(found.values())) == 500


def test_large_blocks_are_compared_in_little_memory():
    """Made-up sets, every eighth of them alike: two full blocks meet without several whole matrices at once."""
    sets = [np.array([*range(100 * (k % 8), 100 * (k % 8) + 60), 10_000 + k]) for k in range(2048)]
    tracemalloc.start()
    links = near_dedup.joined(sets, 80, 1024)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(links) == 2048 - 8 and all(a < 1024 <= b and a % 8 == b % 8 for a, b in links)
    assert peak < 64 << 20
