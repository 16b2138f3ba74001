"""The whole chain of stages on a small table."""

import corpus_pipeline
import pytest
from llm_helpers import SCHEMA, make_documents


def test_pipeline(spark, odd_texts, tmp_path):
    rows = [(i, t, "en" if i and i % 3 else None, f"s{(i or 0) % 4}" if i else None, None) for i, t in odd_texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(r.offset + r.length <= 2048 and len(r.ids) == r.length for r in packed)
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_of_any_name(spark, tmp_path, name, stage):
    text = "A few plain words that say nothing of note about anybody at all"
    documents = make_documents(spark, [(i, f"{text} {i}") for i in range(10)] + [(None, text), (50, None)])
    extra = ("email", "term", "copies", "document", "count", "place", "rejected", "kept", "found", "group", "size", "score")
    documents = documents.selectExpr("*", *(f"{i} AS {c}" for i, c in enumerate(extra)))
    rows = stage(spark, documents, str(tmp_path))
    assert rows.columns == documents.columns and all(tuple(r)[-len(extra):] == tuple(range(len(extra))) for r in rows.collect())


def test_one_of_repeated_rows_stays(spark, tmp_path):
    text = lambda k: " ".join(f"{k}{i}" for i in range(40))
    rows = [(5, text("a")), (5, text("a")), (6, text("a")), (7, text("b")), (7, text("c")), (8, text("c")), (None, text("d")), (None, text("d")), (9, None), (9, None)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, make_documents(spark, rows), str(tmp_path)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["5", "7", "9", "None", "None"]
