"""The hash tree against one built in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hazardlake.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings as (left, right) per level."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, at in zip(paths, places):
            run = at // 3 * 3
            path.append(("".join(level[run:at]), "".join(level[at + 1:run + 3])))
        level = [sha(*level[k:k + 3]) for k in range(0, len(level), 3)]
        places = [at // 3 for at in places]
    return level[0], paths


def expected(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for doc_id, source, text, claimed in rows:
        groups[source].append((doc_id is not None, doc_id or 0, sha(written(doc_id), written(text)), sha(written(doc_id), written(claimed)), doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, _, leaf, _, _ in sorted(groups[s], key=lambda r: r[:4])]) for s in names]
    root, above = tree([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, paths), upper in zip(names, trees, above):
        for (_, _, leaf, claimed, doc_id), path in zip(sorted(groups[name], key=lambda r: r[:4]), paths):
            for left, right in path + upper:
                claimed = sha(left, claimed, right)
            found.append((doc_id, leaf, subroot, root, sha(*[x for step in path + upper for x in step]), claimed, claimed == root))
    return sorted(found, key=repr)


def digests(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, claimed_text string").repartition(5)
    return docs.select("doc_id", "source", merkle.record_digest(F.col("doc_id"), F.col("text")).alias("leaf"),
                       merkle.record_digest(F.col("doc_id"), F.col("claimed_text")).alias("claimed"),
                       F.lit("x").alias("root"), F.lit(1).alias("rank"), F.lit(2).alias("tree"))


@pytest.mark.parametrize("count", [1, 4, 2300])
def test_proofs_equal_a_tree_built_in_memory(spark, count):
    # Made-up rows: one group holds most of them, some texts were changed afterwards.
    rows = [(k, "big" if k % 8 else f"ö{k % 5}", f"é text {k}", f"é text {k}" if k % 3 else "changed") for k in range(count)]
    rows += [(count, None, None, None), (None, "z", "", ""), (None, "z", "", None), (count + 1, "", "twice", "twice"), (count + 1, "", "twice", "twice")]
    found = merkle.proofs(digests(spark, rows)).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected(rows)


def test_a_single_document_is_its_own_root(spark):
    row = merkle.proofs(digests(spark, [(7, "a", "t", "t")]), paths=True).first()
    assert (row.subroot, row.root, row.folded_root, row.proof_sha256, row.path) == (row.leaf, row.leaf, row.leaf, sha(), "")


def test_no_documents_give_no_rows(spark):
    found = merkle.proofs(digests(spark, [(7, "a", "t", "t")]).limit(0))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert found.count() == 0
