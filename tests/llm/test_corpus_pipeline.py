"""The whole corpus job on small tables.  All texts, insults included, are made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus_operators import made_up_text

DOCS = "doc_id long, text string, predicted string, score string, row string, id string, kept string"
ITEM = "Which of the seven rivers runs through the old town? The narrow green one."


def write_tables(spark, folder, docs, labels, items) -> str:
    rows = [(i, t, "p", "s", "r", "i", "k") for i, t in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    toxic = set(range(0, 90, 3))
    docs = [(i, made_up_text(i, 60) + (" you utter nitwit" if i in toxic else "")) for i in range(90)]
    texts = dict(docs)
    near = texts[2].split()
    near[30] = "changed"
    docs += [(100, made_up_text(100, 60) + " you utter nitwit"),  # toxic without a label
             (101, texts[1].replace(" ", "  ")), (102, texts[1]), (103, " ".join(near)),
             (104, f"{made_up_text(104, 80)} {ITEM} {made_up_text(105, 80)}"),
             (105, None), (106, ""), (107, made_up_text(107, 9000)), (None, made_up_text(108, 60))]
    labels = [(i, int(i in toxic)) for i in range(90)] + [(None, 1), (1, None)]
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, labels, [(1, ITEM), (2, None)]))
    left = {r["doc_id"] for r in result.select("doc_id").distinct().collect()}
    assert left == {i for i in range(90) if i not in toxic} | {105, 107, None}
    assert result.where("not decoded").count() == 0


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count() == 0
