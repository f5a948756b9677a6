"""The manifest against trees hashed one node after the other."""

from hashlib import sha256

import pytest

from tripmart.llm.manifest import FIELDS, build_manifest, document_proofs, folded, prove, row_digest

# Made up for the test: a repeated row, NULLs in every column, an empty text and one that imitates a size mark.
ROWS = [(i, "a", "en" if i % 3 else "de", i, f"text {i}") for i in range(40)] + [
    (7, "a", "en", 7, "text 7"), (None, None, None, None, None), (41, "b", None, 0, ""), (42, "ü", "", -1, "1:a2:bb-"),
    (43, None, "fr", 3, "née\n" * 5000)]
KINDS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes, fan_out):
    """The root over ``nodes`` and each one's siblings, left and right of it in turn, from below."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % fan_out
            paths[i] += ["".join(nodes[run:place]), "".join(nodes[place + 1: run + fan_out])]
            at[i] = place // fan_out
        nodes = [digest("".join(nodes[i: i + fan_out])) for i in range(0, len(nodes), fan_out)]
    return nodes[0], paths


def plain_manifest(rows, fan_out):
    subsets = {}
    for row in rows:
        subsets.setdefault(row[2], []).append(row)
    names = sorted(subsets, key=lambda name: (name is not None, (name or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(subsets[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        leaves = [leaf_of(r) for r in ordered]
        trees.append((ordered, leaves, *plain_tree(leaves, fan_out)))
    root, above = plain_tree([t[2] for t in trees], fan_out)
    return root, sorted(((r[0], leaf, subroot, path + more) for (ordered, leaves, subroot, paths), more in zip(trees, above)
                         for r, leaf, path in zip(ordered, leaves, paths)), key=repr)


@pytest.mark.parametrize("fan_out,levels", [(2, 8), (2, 1), (2, 2), (3, 1), (5, 2)])
def test_paths_equal_a_plain_tree(spark, fan_out, levels):
    docs = spark.createDataFrame(ROWS, KINDS)
    leaves = docs.select("doc_id", "lang", row_digest(*FIELDS).alias("leaf"))
    manifest = build_manifest(leaves, "lang", "doc_id", fan_out, levels)
    root, expected = plain_manifest(ROWS, fan_out)
    found = prove(manifest, manifest.leaves, fan_out=fan_out).collect()
    assert manifest.root == root
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.siblings) for r in found), key=repr) == expected
    assert {r.folded_root for r in found} == {root}


def test_only_changed_rows_fail(spark):
    docs = spark.createDataFrame(ROWS, KINDS)
    claimed = row_digest("doc_id", "source", "lang", (docs.n_chars + (docs.doc_id == 5).cast("int")), "text")
    found = document_proofs(docs.withColumn("claimed", claimed).withColumn("root", docs.text)).collect()
    assert len(found) == len(ROWS)
    assert [r.doc_id for r in found if r.folded_root != r.root] == [5]
    assert all(r.verified == (r.doc_id != 5) for r in found)


def test_single_and_missing_rows(spark):
    one = spark.createDataFrame(ROWS[:1], KINDS).withColumn("claimed", row_digest(*FIELDS))
    row = document_proofs(one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of(ROWS[0])
    assert row.proof_sha256 == digest("") and row.verified
    assert document_proofs(one.limit(0)).count() == 0


def test_a_foreign_leaf_folds_elsewhere():
    nodes = [digest(str(i)) for i in range(6)]
    root, paths = plain_tree(nodes, 2)
    from_top = [[s for i in range(len(p) - 2, -1, -2) for s in p[i: i + 2]] for p in paths]
    assert [folded(n, p) == root for n, p in zip(nodes, from_top)] == [True] * 6
    assert folded(nodes[0], from_top[1]) != root
