"""Test the corpus pipeline on a small corpus seeded with known cases. The toxic word is made up."""

import pytest

import corpus_pipeline
from tests.llm.support import random_text, with_clashing_columns
from tests.support import write_parquet_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = random_text(25, "question")
PASSAGE = "\n".join(random_text(10, f"line {n}") for n in range(30))


def write_tables(data_dir, texts, toxic_ids):
    docs = [
        (n, text, None, f"s{n % 3}", text and len(text) or 0)
        for n, text in texts.items()
    ]
    labels = [(n, int(n in toxic_ids)) for n in texts if n < 200]
    write_parquet_file(data_dir / "documents.parquet", docs, DOCUMENTS)
    write_parquet_file(data_dir / "labels.parquet", labels, "doc_id long, toxic int")
    items = [(1, QUESTION), (2, None)]
    write_parquet_file(
        data_dir / "benchmark.parquet", items, "item_id long, text string"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the toxic doc IDs and the rows of the input and each stage."""
    toxic_ids = {*range(0, 200, 8), 300}
    texts = {
        n: random_text(60, n) + " gronk" * 3 * (n in toxic_ids)
        for n in [*range(200), 300]
    }
    texts |= {
        301: f"{random_text(300, 301)}\n{PASSAGE}",
        302: f"{PASSAGE}\n{random_text(300, 302)}",
    }
    texts |= {
        303: texts[1],
        304: random_text(30_000, 304),
        305: random_text(30_000, 304) + " more",
    }
    texts |= {306: f"{random_text(50, 306)} {QUESTION}", 307: None, 308: ""}
    base_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_tables(base_dir, texts, toxic_ids)

    docs_df = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(base_dir / name))
        docs_df = spark.read.parquet(str(base_dir / name))
        rows_by_stage[name] = docs_df.collect()
    return toxic_ids, rows_by_stage


def test_each_stage_drops_only_expected_documents(stages):
    toxic_ids, rows_by_stage = stages
    ids = [{row.doc_id for row in rows} for rows in rows_by_stage.values()]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [toxic_ids, set(), {303, 305, 308}, {306}, set()]


def test_all_stages_except_last_preserve_columns(stages):
    *filtered, _ = stages[1].values()
    assert len({tuple(rows[0].asDict()) for rows in filtered}) == 1


def test_removes_duplicate_passage_only_from_later_document(stages):
    before = {row.doc_id: row.text for row in stages[1]["input"]}
    [changed] = [
        row for row in stages[1]["decontamination"] if row.text != before[row.doc_id]
    ]
    assert changed.doc_id == 302 and changed.text == random_text(300, 302)
    assert changed.n_chars == len(changed.text)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, {}, set())).isEmpty()
