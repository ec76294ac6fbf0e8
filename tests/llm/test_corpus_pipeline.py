import corpus_pipeline

SCHEMA = "doc_id long, source string, text string"


def story(name):
    return " ".join(f"{name}{i}" for i in range(40))


def test_one_of_each_text_stays_whatever_its_id(spark):
    rows = [(5, "a", story("x")), (3, "a", story("x")), (None, "a", story("x")), (7, "a", story("y")), (7, "b", story("z")), (7, "b", story("z")),
            (None, "a", story("v")), (None, "b", story("v")), (None, "a", story("w")), (9, "a", None), (8, "a", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.schema == docs.schema
    want = [(3, story("x")), (7, story("y")), (7, story("z")), (None, story("v")), (None, story("w")), (8, "")]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.text)) for r in kept.collect())
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_a_text_copied_often_is_left_once(spark):
    texts = [story(f"page{i}x") for i in range(60)] + [story("often")] * 20 + [story("again")] * 20
    docs = spark.createDataFrame([(i, "site", t) for i, t in enumerate(texts)], SCHEMA)
    cleaned = corpus_pipeline.drop_site_boilerplate(spark, docs, "")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, cleaned, "")
    assert sorted(r.text for r in kept.collect()) == sorted(set(texts))


def test_all_stages_take_odd_rows(spark, out_dir):
    rows = [(i, f"src{i % 3}", "en", story(f"page{i}x")) for i in range(40)] + [(50, None, None, None), (51, "src1", "en", ""), (None, "src1", None, story("n")), (3, "src0", "en", story("page3x"))]
    docs = spark.createDataFrame([(*r, len(r[3] or "")) for r in rows], "doc_id long, source string, lang string, text string, n_chars long")
    docs.write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, out_dir).checkpoint()
        assert kept.schema == docs.schema and kept.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
    pieces = corpus_pipeline.run(spark, out_dir).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in kept.collect()} and len({p.doc_id for p in pieces}) > 20
