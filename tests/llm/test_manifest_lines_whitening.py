"""Dataset manifests, shared lines and whitening against brute-force versions."""

import hashlib
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tripyard.llm.line_dedup import CuckooFilter, LineIndex, drop_shared_lines
from tripyard.llm.merkle import folded_root, leaf_digest, merkle_proofs, proof_digest
from tripyard.llm.whitening import one_sided_jacobi, pivoted_cholesky, principal_axes, whiten_embeddings


def H(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes):
    """The root and every node's siblings from the leaf up, by the definition."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(at):
            run = nodes[p // 16 * 16:p // 16 * 16 + 16]
            proofs[k].append((run[:p % 16], run[p % 16 + 1:]))
            at[k] = p // 16
        nodes = [H(nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], proofs


def test_manifest_matches_its_definition(spark):
    sizes = {None: 3, "": 1, "a": 16, "B": 17, "é": 300, "b": 257}
    rows = [(n * 7 % 1009, s, f"text {n}\nÄ" if n % 9 else None) for n, s in
            enumerate(s for s, size in sizes.items() for _ in range(size))] + [(5, "a", "x"), (5, "a", "x"), (None, "a", "no id")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn(
        "root", F.lit("a column of the input")).repartition(5)
    got = (merkle_proofs(docs.withColumn("leaf", leaf_digest("doc_id", "source", "text")))
           .select("*", proof_digest().alias("proof"), folded_root("leaf").alias("again"),
                   folded_root(F.sha2(F.lit("other"), 256)).alias("other")).collect())
    assert len(got) == len(rows)

    def leaf(row):
        return H("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)

    groups = {}
    for s in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        groups[s] = [leaf(r) for r in own]
    subs = {s: tree_root(leaves) for s, leaves in groups.items()}
    root, above = tree_root([sub for sub, _ in subs.values()])
    want = {}
    for (s, leaves), up in zip(groups.items(), above):
        for digest, path in zip(leaves, subs[s][1]):
            want.setdefault((s, digest), set()).add(H("".join(a + b) for a, b in path + up))
    for r in got:
        assert (r.subroot, r.root, r.again) == (subs[r.source][0], root, root) and r.other != root
        assert r.proof in want[r.source, r.leaf]


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, None, None)], "doc_id long, source string, text string")
    one = merkle_proofs(docs.withColumn("leaf", leaf_digest("doc_id", "text"))).first()
    assert one.leaf == one.subroot == one.root == H(["1:1", "-"]) and one.siblings == []
    assert merkle_proofs(docs.limit(0).withColumn("leaf", F.lit("x"))).count() == 0


def test_cuckoo_filter_takes_in_and_forgets():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 60_000, dtype=np.uint64)
    cuckoo = CuckooFilter()
    cuckoo.add(hashes)
    assert len(cuckoo.tables) > 1 and cuckoo.contains(hashes).all()
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    cuckoo.remove(hashes[:50_000])
    assert cuckoo.contains(hashes[50_000:]).all() and cuckoo.contains(hashes[:50_000]).mean() < 0.01
    cuckoo.remove(hashes[50_000:])
    assert not any(t.any() for t in cuckoo.tables)


def key_of(line):
    line = line.strip(" \t\n\x0b\f\r")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)


def brute_force_lines(rows):
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= 20:
                holders.setdefault(key_of(line), set()).add(doc_id)
    crowded = {k: max(ids, key=lambda i: -1 if i is None else i) for k, ids in holders.items() if len(ids) >= 3}
    return sorted((str(d), "\n".join(ln for ln in (t or "").split("\n") if crowded.get(key_of(ln), d) == d)) for d, t in rows)


def line_rows():
    """Invented texts with shared lines, nulls, a repeated ID and one very long text."""
    draw, lines = random.Random(5), [f"a shared line, number {n}" for n in range(30)] + ["short one", "", "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ"]
    rows = [(n, "\n".join(draw.choice([" {} ", "{}\t", "{}\r"]).format(draw.choice([str.upper, str])(draw.choice(lines)))
                          for _ in range(draw.randint(1, 12)))) for n in range(60)]
    return rows + [(61, None), (62, ""), (3, lines[0] + "\nits own line, long enough"), (None, lines[1]),
                   (63, "\n".join(lines * 3000)), (64, " " + lines[0])]


@pytest.mark.parametrize("max_filter_bytes", [1 << 26, 0])
def test_shared_lines_match_brute_force_and_removal_restores(spark, scratch, max_filter_bytes):
    rows = line_rows()
    docs = spark.createDataFrame([(d, t, 7) for d, t in rows], "doc_id long, text string, n_lines int").repartition(4)

    def cleaned(index, documents):
        return sorted((str(r.doc_id), r.text) for r in index.clean(documents).collect())

    index = LineIndex(spark, scratch, max_filter_bytes=max_filter_bytes, shards=4)
    early = F.coalesce("doc_id", F.lit(0)) < 30
    index.add(docs.where(early))
    first = cleaned(index, docs.where(early))
    assert first == brute_force_lines([r for r in rows if (r[0] or 0) < 30])
    index.add(docs.where(~early))
    assert cleaned(index, docs) == brute_force_lines(rows)
    index.remove(docs.where(~early).select("doc_id"))
    assert cleaned(index, docs.where(early)) == first
    index.remove(docs.select("doc_id"))
    assert index.shared_lines().count() == 0


def test_shared_lines_in_one_go(spark):
    rows = line_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_shared_lines(docs).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == brute_force_lines(rows)
    assert all(r.n_lines - r.n_dropped == r.text.count("\n") + 1 or r.n_lines == r.n_dropped and not r.text for r in got)
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_cholesky_and_jacobi_on_a_singular_matrix():
    a = np.random.default_rng(0).normal(size=(9, 6))
    matrix = a @ a.T
    factor, order = pivoted_cholesky(matrix)
    assert factor.shape == (9, 6) and np.allclose(factor @ factor.T, matrix[np.ix_(order, order)])
    turned = one_sided_jacobi(factor)
    assert np.allclose(turned.T @ turned, np.diag(np.square(turned).sum(axis=0)))
    values, axes = principal_axes(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:6]) and np.allclose(matrix @ axes, axes * values)
    assert principal_axes(np.zeros((3, 3)))[0].size == 0


def test_whitening_matches_a_direct_solution(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.normal(size=(500, 40)) @ draw.normal(size=(40, 40))).astype(np.float32)
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 40, "x"), (902, [float("nan")] * 40, "x"), (903, [float("inf")] * 40, "x"),
           (904, [1.0], "x"), (905, [], "x"), (7, rows[7][1], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(3)
    got = whiten_embeddings(table).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[7]]).astype(float)).astype(np.int64) + 1_000_000
    n, s = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert len(got) == n * 32 and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert np.allclose(got.groupby("component").explained.first(), values[:32] / np.trace(covariance), rtol=1e-9)
    exact = {k: sum(int(n * a - b) ** 2 for a, b in zip(x[k].tolist(), s.tolist())) for k in range(20)}
    assert all(int(d) == exact[k] for k, d in zip(got.vec_id, got.deviation) if k in exact)
    w = got[got.vec_id == 3].sort_values("component").whitened.to_numpy()
    _, axes = np.linalg.eigh(covariance)
    assert np.allclose(np.abs(w), np.abs((x[3] - s / n) @ axes[:, ::-1][:, :32] / np.sqrt(values[:32])), atol=1e-8)


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0
    huge = whiten_embeddings(spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 0.0])], schema)).collect()
    assert [int(r.deviation) for r in huge] == [(128 * 10**12) ** 2] * 2
