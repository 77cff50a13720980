import corpus_pipeline
from gridtally.llm.corpus import SCHEMAS
from gridtally.operators.bounded import create_local_df
from tests.llm.samples import documents, generate_text


def write_labels(spark, data_dir, high_quality_ids):
    rows = [(doc_id, 1, 0) for doc_id in high_quality_ids]
    create_local_df(spark, rows, SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    langs = ["kor", "vel"] * 25
    clean_texts = {
        doc_id: generate_text(lang, 300, doc_id) for doc_id, lang in enumerate(langs)
    }
    clean_texts[50] = generate_text("kor", 20_000, 50)
    # Synthetic low-quality and duplicate documents, keyed by the stage that should drop them.
    drops_by_stage = {
        "language_id": {100: None, 101: "", 102: "12 34 !!"},
        "quality": {110: clean_texts[0].upper().replace(" ", "### "), 111: "ko " * 300},
        "exact_dedup": {120: clean_texts[2], 121: clean_texts[4].replace(" ", "", 1)},
        "simhash_near_dedup": {
            130: clean_texts[50] + " ko",
            131: clean_texts[6].capitalize(),
        },
    }
    texts = {
        **clean_texts,
        **{
            doc_id: text
            for drops in drops_by_stage.values()
            for doc_id, text in drops.items()
        },
    }
    doc_langs = [*langs, None, *["kor"] * (len(texts) - 50)]
    docs_df = documents(
        spark, [*texts.values(), clean_texts[8]], doc_langs, [*texts, 8]
    )
    write_labels(spark, tmp_path, range(40))

    remaining_ids = set(texts)
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        remaining_ids -= set(drops_by_stage.get(name, ()))
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids
    assert docs_df.filter("start = 0").count() == len(clean_texts)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
