"""The pipeline's stages on small made-up documents."""

import numpy as np

import corpus_pipeline


def sentence(seed, n):
    return " ".join(f"{a}{b}" for a, b in np.random.default_rng(seed).choice(list("abcdefghijklmnoprstu"), (n, 2)))


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    own, item = sentence(1, 200), sentence(2, 40)
    near = own.split()
    near[100] = "changed"
    rows = [(1, own, "xx"), (2, own.upper(), "xx"), (3, " ".join(near), None), (4, f"{sentence(3, 50)} {item}", "xx"),
            (5, sentence(4, 80), "xx"), (6, "123 !!", "xx"), (7, None, None), (5, sentence(4, 80), "xx"), (None, sentence(5, 60), "xx")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        docs = after
        left.append(sorted((r.doc_id for r in docs.collect()), key=str))
    assert left == [[1, 2, 3, 4, 5, 5, None], [2, 3, 4, 5, None], [2, 4, 5, None], [2, 5, None]]
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({r.doc_id for r in packed}, key=str) == [2, 5, None]


def test_rows_without_an_id_or_labels_all_come_through(spark, scratch):
    text = sentence(7, 60)
    rows = [(None, text, None), (None, text, None), (3, text, None), (3, text, None), (4, sentence(8, 60), None), (5, "123", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted((r.doc_id for r in packed), key=str) == [3, 4, None, None]


def test_an_empty_table_gives_an_empty_result(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
