import corpus_pipeline
from tests.llm.rows import ODD, documents, prose


def test_a_passage_of_51_short_words_is_cut_from_both_texts(spark):
    passage = " ".join(f"{w[:4]:x<4}" for w in prose(51).split())
    texts = [f"{prose(80)} {passage} {prose(70)}", prose(200), f"{prose(90)}\n{passage}\n{prose(60)}"]
    docs = documents(spark, texts)
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in left.collect()}
    assert found[1] == (texts[1], len(texts[1]))
    for k in (0, 2):
        before, after = texts[k].split(passage)
        assert found[k] == (before + after, len(before + after))


def _folder(path, docs):
    docs.write.parquet(f"{path}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_empty_tables_and_odd_texts_pass_all_stages(spark, tmp_path):
    same = prose(300)
    docs = documents(spark, [*ODD, same, same, prose(250)])
    assert corpus_pipeline.run(spark, _folder(tmp_path / "empty", docs.filter("doc_id < 0"))).count() == 0
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, _folder(tmp_path / "odd", docs)).collect()}
    first = len(ODD)
    assert {first, first + 2} <= packed and first + 1 not in packed
