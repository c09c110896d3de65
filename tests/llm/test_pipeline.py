"""The chain from raw documents to packed sequences, over invented documents."""

import random

import corpus_pipeline


def test_stages_drop_cut_and_pack(spark, scratch):
    rng = random.Random(3)

    def text(n):
        return " ".join(f"word{rng.randrange(5000)}" for _ in range(n))

    bad = "$$$ ### click click click"
    passage, long = text(70), text(200)
    rows = [(n, text(120), "en", "web", None) for n in range(60)] + [(n, f"{bad} {n}", "en", "web", 9) for n in range(100, 140)]
    rows += [(200, long, "en", "a", 1), (201, long.upper().lower(), None, None, 1), (202, long + " more", "en", "a", 1),
             (203, f"{text(60)} {passage} {text(60)}", "en", "b", 1), (204, f"{text(50)} {passage} {text(70)}", "en", "b", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    labels = [(n, 1, 0) for n in range(60)] + [(n, 0, 0) for n in range(100, 140)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert set(left[0]) == {r[0] for r in rows if not r[1].startswith(bad)}
    assert set(left[0]) - set(left[1]) == {200} and set(left[1]) - set(left[2]) == {202}
    assert passage in left[3][203] and passage not in left[3][204] and len(left[3][204].split()) == 120
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == set(left[3])
