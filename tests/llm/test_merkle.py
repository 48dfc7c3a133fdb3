import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from rowscore.llm.merkle import document_proofs, fold, proofs, row_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree_of(nodes):
    """The top of a tree, and for every leaf its siblings from the lowest level up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, held = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for k in range(len(run)):
                for leaf in members[at + k]:
                    paths[leaf].append((run[:k], run[k + 1 :]))
            upper.append(h(*run))
            held.append(sum(members[at : at + 16], []))
        nodes, members = upper, held
    return nodes[0], paths


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "a": 700, "b": 16, "é": 17, "z": 256} | {f"s{i}": 1 + i % 2 for i in range(20)}
    rows = [(1000 * n + i, s, None if i % 3 else "en", i, None if i % 50 == 7 else f"Text {i}|é" * (i % 4)) for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    leaves = docs.repartition(5).select("doc_id", "source", row_digest(*[F.col(c) for c in docs.columns]).alias("leaf"), F.lit(1).alias("size"))
    got = {r.doc_id: r for r in proofs(leaves.withColumnRenamed("size", "extra")).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()}
    by_source = defaultdict(list)
    for r in sorted(rows):
        by_source[r[1]].append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_of([leaf_of(r) for r in by_source[s]]) for s in names}
    root, above = tree_of([trees[s][0] for s in names])
    assert len(got) == len(rows)
    for s, upper in zip(names, above):
        for r, path in zip(by_source[s], trees[s][1]):
            g = got[r[0]]
            assert (g.source, g.leaf, g.subroot, g.root, g.folded) == (s, leaf_of(r), trees[s][0], root, root)
            assert [(p.before, p.after) for p in g.proof] == path + upper


def test_repeated_rows_single_leaves_and_empty_tables(spark):
    leaves = spark.createDataFrame([(5, "a", h("x"))] * 40 + [(None, "a", h("y"))], "doc_id long, source string, leaf string")
    got = proofs(leaves).withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == 41 and {r.folded for r in got} == {r.root for r in got} == {tree_of([h("y")] + [h("x")] * 40)[0]}
    alone = proofs(leaves.limit(1)).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in alone] == [(h("x"), h("x"), h("x"), [])]
    assert proofs(leaves.limit(0)).count() == 0


def test_altered_documents_lead_to_another_root(spark, scratch_dir):
    # Made-up rows; documents 0 to 39 with and without capitals.
    rows = [(i, "src", "en", 5, "Plain" if i % 2 else "plain") for i in range(40)] + [(40, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("leaf", F.lit(1))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    failed = {r.doc_id for r in document_proofs(spark, scratch_dir).collect() if not r.verified}
    assert failed == {i for i in range(40) if i % 2 and zlib.crc32(str(i).encode()) % 5 == 0}
