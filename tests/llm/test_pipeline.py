import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from citylens.llm.frames import load
from citylens.session import stage
from tests.llm.corpus import apply_random_edits, collect_sorted_rows, generate_text

# The credential and the low-quality documents are synthetic test data.
SECRET_LINE = " password = madeup123"
TEXTS = {
    **{doc_id: generate_text(doc_id, 200) for doc_id in range(12)},
    **{
        doc_id: generate_text(doc_id, 200).replace(" ", "$$$ ")
        for doc_id in range(20, 32)
    },
    40: generate_text(0, 200),
    41: apply_random_edits(generate_text(1, 200), 0, 1),
    42: f"{generate_text(42, 100)} {generate_text(500, 30)}",
    43: generate_text(43, 200) + SECRET_LINE,
    44: generate_text(44, 30_000),
    45: None,
    46: "",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    doc_ids = [*TEXTS, 2]
    data_dir = tmp_path_factory.mktemp("corpus")
    null_column_types = {
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    tables = {
        "documents": {"doc_id": doc_ids, "text": list(map(TEXTS.get, doc_ids))}
        | {
            name: pa.nulls(len(doc_ids), data_type)
            for name, data_type in null_column_types.items()
        },
        "labels": {
            "doc_id": [*range(10), *range(20, 30)],
            "quality": pa.array([1] * 10 + [0] * 10, pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [generate_text(500, 30)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs_df, ids_by_stage = load(spark, folder, "documents"), []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(
            run_stage(
                spark,
                docs_df.withColumns(dict.fromkeys(["kept", "rank", "spans"], F.lit(0))),
                folder,
            )
        )
        assert tuple(docs_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    clean_ids = list(range(12))
    assert ids_by_stage == [
        sorted([*clean_ids, 2, 40, 41, 42, 43, 44]),
        [*clean_ids, 42, 43, 44],
        [*clean_ids, 43, 44],
        [*clean_ids, 43, 44],
    ]
    redacted_texts = {
        doc_id: TEXTS[doc_id].replace(SECRET_LINE, " [ASSIGN]")
        for doc_id in ids_by_stage[-1]
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in redacted_texts.items()]
    assert collect_sorted_rows(
        docs_df.select("doc_id", "text", "n_chars")
    ) == collect_sorted_rows(expected)

    chunks = collect_sorted_rows(corpus_pipeline.run(spark, folder))
    assert chunks == collect_sorted_rows(
        corpus_pipeline.packing(spark, docs_df, folder)
    )
    assert {chunk[0] for chunk in chunks} == set(ids_by_stage[-1])


@pytest.mark.parametrize(("position", "n_rows"), list(enumerate([0, 1, 3, 3, 3])))
def test_stages_handle_null_rows_and_empty_tables(spark, folder, position, n_rows):
    _, run_stage = corpus_pipeline.STAGES[position]
    blank_df = spark.createDataFrame(
        [(None,) * 5] * 2 + [(1, "", "", "", 0)],
        load(spark, folder, "documents").schema,
    )
    assert len(run_stage(spark, blank_df, folder).collect()) == n_rows
    assert (
        run_stage(spark, stage(blank_df.filter("doc_id < 0")), folder).collect() == []
    )
