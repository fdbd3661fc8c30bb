"""The corpus pipeline on the smallest tables."""

import corpus_pipeline
from cohortlens.llm import quality
from cohortlens.sources.tables import load_table


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = load_table(spark, sf0001, "documents")
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality classifier"
    packed = corpus_pipeline.run(spark, sf0001)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept < {r.doc_id for r in docs.select("doc_id").collect()} and len(kept) > docs.count() / 2
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, sf0001).columns == docs.columns


def test_cutting_repeats_keeps_the_layout_of_the_rest(spark):
    # Texts are made up for the test.
    passage = "\n".join(f"p{i}" for i in range(15))
    texts = {1: "def f():\n\treturn  1\n", 2: f"{passage}\n", 3: f"One\n\n  {passage}\n\n\tlast  é\n", 4: passage, 5: None, 6: f"{passage} end"}
    rows = [(i, t, None if t is None else len(t)) for i, t in texts.items()]
    found = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars int").coalesce(1), "")
    want = {**texts, 3: "One\n\n  \n\n\tlast  é\n", 6: " end"}
    del want[4]
    assert {r.doc_id: (r.text, r.n_chars) for r in found.collect()} == {i: (t, None if t is None else len(t)) for i, t in want.items()}


def test_the_first_stage_learns_from_all_labels(spark, tmp_path, monkeypatch):
    # Made-up rows. Whatever is passed on to the model besides the tables is a limit on the labels.
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    seen = []
    monkeypatch.setattr(quality, "preference_model", lambda docs, labels, *limits: seen.append((labels.count(), limits)))
    corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert seen == [(2, (None,))]
