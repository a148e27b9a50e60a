"""Manifest proofs, hard negatives and neighbours against plain versions, on small tables made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from subledger.llm import hard_negatives, merkle_manifest, neighbour_graph


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(rows, received):
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified of every row, one by one."""
    def leaf(row, text):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])

    def levels(nodes):
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([digest(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
        return out

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf(r, r[4]))) for s in sources}
    trees = {s: levels([leaf(r, r[4]) for r in order[s]]) for s in sources}
    joint = levels([trees[s][-1][0] for s in sources])
    out = []
    for rank, s in enumerate(sources):
        for place, row in enumerate(order[s]):
            folded, siblings = leaf(row, received(row)), []
            for tree, at in ((trees[s], place), (joint, rank)):
                for level in tree[:-1]:
                    run, own = level[at // 16 * 16:at // 16 * 16 + 16], at % 16
                    siblings += run[:own] + run[own + 1:]
                    folded, at = digest(*run[:own], folded, *run[own + 1:]), at // 16
            root = joint[-1][0]
            out.append((row[0], trees[s][0][place], trees[s][-1][0], root, digest(*siblings), folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("sizes", [[1], [3, 1], [16], [17, 300, 1, 40], [2] * 20])
def test_proofs_match_a_plain_tree(spark, sizes):
    rng = random.Random(len(sizes))
    ids = iter(rng.sample(range(10_000), sum(sizes)))
    rows = [
        (next(ids), f"é{n}" if n else None, rng.choice(["en", None]), rng.choice([7, None]), rng.choice([None, "", "Ab", "ü 漢", "X" * 9999]))
        for n, size in enumerate(sizes) for _ in range(size)
    ]
    rows.append(rows[-1])
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, tree string")
    proofs = merkle_manifest.prove_documents(documents, F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    lowered = lambda r: r[4].lower() if r[4] and r[0] % 3 == 0 else r[4]
    assert sorted(tuple(r) for r in proofs.collect()) == plain_proofs(rows, lowered)


def test_an_empty_table_has_no_proofs(spark):
    documents = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle_manifest.prove_documents(documents).count() == 0


# Vectors that can't be compared, one of huge numbers, a short one, a zero one and a repeated row.
ODD = [(900, 1, None), (901, 1, [1.0, None]), (902, 2, [float("nan")] * 8), (903, 2, [float("inf")] * 8), (None, 1, [0.5] * 8),
       (904, 1, [0.25, 0.5]), (905, 3, [0.0] * 8), (906, 3, []), (907, None, [0.5] * 8), (908, 2, [1e30] * 8)]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    points = np.round(rng.standard_normal((700, 8)) + 2 * rng.standard_normal((5, 8))[np.arange(700) % 5], 2)
    points[300:400] = points[0]  # many copies
    rows = [(i, int(i % 3), p.tolist()) for i, p in enumerate(points)] + ODD + ODD[5:6]
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], "vec_id long, label int, embedding array<float>, score string, id int").cache()


def usable(vectors, biggest):
    rows = {r["vec_id"]: r for r in vectors.collect() if r["vec_id"] is not None and r["embedding"] is not None}
    fit = [r for r in rows.values() if all(x is not None and abs(x) < biggest for x in r["embedding"])]
    return fit, np.array([r["embedding"] + [0.0] * (8 - len(r["embedding"])) for r in fit])


def test_hard_negatives_match_all_pairs(vectors):
    rows, points = usable(vectors, 1e6)
    rows, points = zip(*[(r, p) for r, p in zip(rows, points) if r["label"] is not None])
    scores = (np.floor(np.array(points) * 256) @ np.floor(np.array(points) * 256).T).astype(int)
    want = []
    for a, anchor in enumerate(rows):
        if anchor["vec_id"] % 10:
            continue
        order = sorted((x for x in range(len(rows)) if x != a), key=lambda x: (-scores[a, x], rows[x]["vec_id"]))
        for p in [x for x in order if rows[x]["label"] == anchor["label"]][:5]:
            fits = [x for x in order if rows[x]["label"] != anchor["label"] and 80 * scores[a, p] <= 100 * scores[a, x] <= 100 * scores[a, p]]
            want += [
                (anchor["vec_id"], rows[p]["vec_id"], rank, rows[x]["vec_id"], scores[a, p], scores[a, x]) for rank, x in enumerate(fits[:5], 1)
            ]
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_neighbours_are_nearly_those_of_all_pairs(vectors):
    rows, points = usable(vectors, float("inf"))
    keep = points.any(axis=1)
    ids, points = np.array([r["vec_id"] for r in rows])[keep], points[keep]
    unit = points / np.abs(points).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    got = {}
    for r in neighbour_graph.nearest_neighbours(vectors, F.col("vec_id") % 7 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r)
    hits = total = 0
    for q in np.flatnonzero(ids % 7 == 0):
        near = np.round(unit @ unit[q], 9)
        near[q] = -2
        fifth = np.sort(near)[-5]
        answers = got[ids[q]]
        assert [r["rank"] for r in answers] == [1, 2, 3, 4, 5] and len({r["vec_id"] for r in answers}) == 5
        assert all(abs(r["score"] - near[list(ids).index(r["vec_id"])]) < 1e-6 for r in answers)
        hits += sum(r["score"] >= fifth - 1e-6 for r in answers)
        total += 5
    assert hits >= 0.9 * total


def test_few_or_no_vectors(vectors):
    few = vectors.where("vec_id < 3")
    assert neighbour_graph.nearest_neighbours(few, F.lit(True)).count() == 6
    for none in (vectors.where("vec_id = 0"), vectors.limit(0)):
        assert neighbour_graph.nearest_neighbours(none, F.lit(True)).count() == 0
        assert hard_negatives.mine_hard_negatives(none, F.lit(True)).count() == 0
