"""The corpus pipeline on a small made-up corpus: toxic texts, copies, repeated rows and personal data."""

import os

import corpus_pipeline
from tests.llm.test_text_operators import prose

INSULTS = "you are a worthless idiot and a pathetic moron"  # made up for the test


def test_stages_keep_one_clean_row_of_each_text(spark, workdir):
    clean = {i: prose(i, 60) for i in range(40)}
    toxic = {100 + i: f"{prose(100 + i, 8)} {INSULTS} {prose(200 + i, 4)}" for i in range(40)}
    personal = {300: prose(300, 30) + " mail john.smith@example.com " + prose(301, 30)}
    edited = clean[3].split()
    edited[20] = "changed"
    copies = {400: clean[1], 401: clean[2].replace(" ", "  "), 402: " ".join(edited)}
    rows = [(i, text, "en", "own", len(text)) for i, text in (clean | toxic | personal | copies).items()]
    rows += [rows[5], rows[5]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in clean | toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")

    docs = corpus_pipeline.documents(spark, workdir)
    for (_, stage), expected in zip(corpus_pipeline.STAGES[:4], ([*clean, 300, 400, 401, 402, 5, 5], [*clean, 300, 402], [*clean, 300], [*clean, 300])):
        docs = stage(spark, docs, workdir)
        docs.write.parquet(os.path.join(workdir, stage.__name__))
        docs = spark.read.parquet(os.path.join(workdir, stage.__name__))
        assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == sorted(expected), stage.__name__
    text = docs.filter("doc_id = 300").first().text
    assert "john.smith" not in text and "@example.com" in text and text.startswith(prose(300, 30))
    packed = corpus_pipeline.packed(spark, docs, workdir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*clean, 300}
