"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from pathlib import Path

import pytest

import corpus_pipeline
from slotcast.llm.frames import store
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, generate_text
from tests.rows import values

CLEAN_DOCUMENTS = [
    (n, generate_text(n + 100, 80, lang), lang, "web" if n % 4 else "books")
    for n, lang in enumerate(["en", "fi"] * 20)
]
INJECTED_DUPLICATES = [
    (50, CLEAN_DOCUMENTS[0][1].replace(" ", "\n"), "en", "web"),
    (51, CLEAN_DOCUMENTS[1][1] + " kaa", None, "web"),
]


def write_tables(spark, data_dir: Path, rows):
    make_documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    labels = [(row[0], 1, int(row[2] == "fi")) for row in rows[:20]] + [
        (None, None, None)
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_stages_handle_edge_cases_and_injected_duplicates(
    spark, tmp_path, piece_library
):
    rows = (
        CLEAN_DOCUMENTS
        + INJECTED_DUPLICATES
        + [row for row in EDGE_CASE_DOCUMENTS if row[0] != 9008]
    )
    data_dir = write_tables(spark, tmp_path, rows)
    docs = original = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        stage_input, docs = docs, store(stage(spark, docs, data_dir), name)
        ids[name] = [doc_id for (doc_id,) in values(docs, "doc_id")]

    assert {*range(40), 50, 51} <= set(ids["language_id"]) and not {
        9001,
        9002,
        9003,
        9004,
    } & set(ids["language_id"])
    assert (
        set(ids["language_id"]) - set(ids["exact_dedup"]) == {50}
        and ids["exact_dedup"].count(9009) == 1
    )
    assert set(ids["exact_dedup"]) - set(ids["near_dedup"]) == {51}
    non_toxic_count, toxic_count = (
        sum(map(ids["source_mixing"].count, range(start, 40, 2))) for start in (0, 1)
    )
    assert non_toxic_count > 3 * toxic_count
    encoded = [
        piece_library.encode(text, add_bos=True, add_eos=True)
        for (text,) in values(stage_input, "text")
    ]
    assert [token_ids for (token_ids,) in values(docs, "token_ids")] == sorted(encoded)
    assert docs.filter("NOT round_trips AND doc_id != 9006").isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["empty", "all rejected"]
)
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).collect() == []
    )
