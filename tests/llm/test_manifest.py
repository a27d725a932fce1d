"""The manifest against a tree built row by row."""

import hashlib

import pytest

from vinlake.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def grown(nodes):
    """(root, per node its neighbours' digests on the way up as (left, right) pairs)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for i in members[at]:
                    paths[i].append(("".join(nodes[j] for j in run if j < at), "".join(nodes[j] for j in run if j > at)))
        members = [[i for at in run for i in members[at]] for run in runs]
        nodes = [sha(*(nodes[at] for at in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0], leaf(r, r[4])))
        trees.append((own, *grown([leaf(r, r[4]) for r in own])))
    root, above = grown([subroot for _, subroot, _ in trees])
    found = []
    for (own, subroot, paths), more in zip(trees, above):
        for row, path in zip(own, paths):
            digest = leaf(row, row[5])
            for left, right in path + more:
                digest = sha(left, digest, right)
            proof = sha(*[x for pair in path + more for x in pair])
            found.append((row[0], leaf(row, row[4]), subroot, root, proof, digest, digest == root))
    return sorted(found)


def rows_of(sizes):
    rows, n = [], 0
    for source, size in sizes:
        for _ in range(size):
            text = None if n % 11 == 5 else f"Größe {n}\nline"
            rows.append((n * 7 % 1009, source, None if n % 5 == 0 else "de", n, text,
                         text if n % 3 else text and text.replace("\n", ""), "x"))
            n += 1
    return rows


@pytest.mark.parametrize("digits", [1, 2, 6])
def test_manifest_equals_a_tree_built_row_by_row(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** digits)
    rows = rows_of([("b", 28), (None, 4), ("é", 1), ("", 3), ("a", 10)])
    rows += rows[:2]  # repeated rows
    found = manifest.audit(spark.createDataFrame(rows, DOCS).repartition(4), "received")
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_manifest_of_one_row_and_of_none(spark):
    row = rows_of([("a", 1)])[0]
    found = manifest.audit(spark.createDataFrame([row], DOCS), "text").first()
    assert found["leaf"] == found["subroot"] == found["root"] == leaf(row, row[4]) and found["verified"]
    assert found["proof_sha256"] == sha()
    assert manifest.audit(spark.createDataFrame([], DOCS), "received").count() == 0
