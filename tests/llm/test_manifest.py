"""The Merkle manifest against a plain one in Python."""

from __future__ import annotations

import hashlib

import pytest

from strata.llm.manifest import leaf_digest, verify_rows


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root of ``leaves``, and each one's proof as runs of siblings with its own place in them."""
    nodes, at, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8:place // 8 * 8 + 8]
            proofs[i].append((run[:place % 8], run[place % 8 + 1:]))
            at[i] = place // 8
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows):
    """Rows are ``(id, tree, leaf, claimed)``."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([r[2] for r in group]) for group in groups.values()]
    root, above = tree([t[0] for t in trees])
    out = []
    for group, (subroot, proofs), upper in zip(groups.values(), trees, above, strict=True):
        for (i, _, leaf, claimed), proof in zip(group, proofs, strict=True):
            folded = claimed
            for left, right in proof + upper:
                folded = sha("".join([*left, folded, *right]))
            siblings = "".join("".join(left + right) for left, right in proof + upper)
            out.append((i, leaf, subroot, root, sha(siblings), folded, folded == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("levels", [4, 1])
def test_proofs_and_roots_equal_a_plain_tree(spark, levels):
    rows = [(i, name, sha(f"{name} {i}"), sha(f"{name} {i}") if i % 3 else "changed")
            for name, n in ((None, 1), ("", 8), ("de", 9), ("en", 700), ("ü", 65)) for i in range(n)]
    rows += [(None, "en", sha("x"), sha("x")), (5, "de", sha("y"), sha("y")), (5, "de", sha("y"), sha("y"))]
    rows += [(1, f"tree {i}", sha(str(i)), sha(str(i))) for i in range(9)]
    df = spark.createDataFrame(rows, "id long, tree string, leaf string, claimed string").repartition(5)
    assert sorted(map(tuple, verify_rows(df, levels).collect()), key=repr) == expected(rows)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    df = spark.createDataFrame([(1, "en", sha("a"), sha("a"))], "id long, tree string, leaf string, claimed string")
    assert [tuple(r) for r in verify_rows(df).collect()] == [(1, sha("a"), sha("a"), sha("a"), sha(""), sha("a"), True)]
    assert verify_rows(df.limit(0)).count() == 0


def test_leaf_digests_tell_fields_apart(spark):
    df = spark.createDataFrame([(12, None), (1, "2é"), (None, "")], "n long, text string")
    found = [r[0] for r in df.select(leaf_digest(df.n, df.text)).collect()]
    assert found == [sha("2:12-"), sha("1:13:2é"), sha("-0:")]
