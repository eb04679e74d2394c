"""The whole pipeline on a small corpus with odd rows. All texts are made up."""

import random

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "s", "ra", "lo", "mi")]


def test_one_document_keeps_what_near_copies_share(spark, tmp_path):
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    shared = [prose(20) for _ in range(8)]
    copy = "\n".join(prose(15) for _ in range(5))
    item = prose(50)
    docs = [(i, "\n".join([*shared, prose(12)])) for i in range(12)]
    docs += [(i, copy) for i in range(20, 40)]
    docs += [(50, None), (51, ""), (52, prose(9000)), (53, prose(60)), (53, prose(60)), (60, f"{prose(30)} {item} {prose(30)}")]
    docs += [(i, " ".join(rng.choices(["vile", "rotten", "scum"], k=3)) + " " + prose(30)) for i in range(100, 130)]
    docs += [(i, prose(33)) for i in range(130, 160)]
    labels = [(i, 1, int(i < 130)) for i in range(100, 160)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in docs], columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    tables = spark.read.parquet(str(tmp_path / "documents.parquet"))
    lines = corpus_pipeline.drop_shared_lines(spark, tables, str(tmp_path))
    assert lines.columns == tables.columns
    kept = {r.doc_id: r.text for r in lines.where("doc_id < 40").collect()}
    assert all(kept[i].startswith("\n".join(shared)) for i in range(12))
    assert all(kept[i] == copy for i in range(20, 40))

    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r.doc_id for r in placed}
    assert left & set(range(12)) == {0} and left & set(range(20, 40)) == {20}
    assert {0, 50, 52, 53} <= left and 60 not in left
    assert not left & set(range(100, 130)) and len(left & set(range(130, 160))) >= 28
    assert {r.piece for r in placed if r.doc_id == 52} >= {0, 1, 2}
