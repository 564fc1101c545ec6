"""Test the corpus pipeline on synthetic clean, toxic, duplicate, contaminated and edge-case rows."""

import pytest

import corpus_pipeline
from skyledger.llm.queries import read_table
from skyledger.session import materialize
from tests.llm.corpus import (
    SYLLABLES,
    write_data_dir,
    replace_words,
    in_order,
    make_edge_case_rows,
    prose,
)

CLEAN_ROWS = [
    (i, prose(i, 120, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 30)
]
# The insults are synthetic test data.
TOXIC_ROWS = [
    (200 + i, f"{prose(200 + i, 120)} numbskull dolt", "en") for i in range(60)
]
BENCHMARK_ITEM = prose("item", 30)
DUPLICATE_ROWS = [
    (300, CLEAN_ROWS[0][1], "en"),
    (301, replace_words(CLEAN_ROWS[4][1], 1, 1), "en"),
]
CONTAMINATED_ROW = (400, f"{prose(400, 100)} {BENCHMARK_ITEM}", "en")
LABELS = (
    [(row[0], 1, 0) for row in CLEAN_ROWS]
    + [(row[0], 1, 1) for row in TOXIC_ROWS[:40]]
    + [(None, 1, 1), (903, None, None)]
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows = [
        *CLEAN_ROWS,
        *TOXIC_ROWS,
        *DUPLICATE_ROWS,
        CONTAMINATED_ROW,
        *make_edge_case_rows()[:8],
        *make_edge_case_rows()[9:],
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("corpus"),
        rows,
        [(1, BENCHMARK_ITEM), (None, None)],
        LABELS,
    )


def test_each_stage_drops_expected_rows_and_keeps_clean_rows(spark, folder):
    docs, dropped_ids = read_table(spark, folder), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name], docs = {
            row.doc_id for row in docs.exceptAll(output_df).collect()
        }, output_df

    assert (
        {900, 901, 902, 906} <= dropped_ids["language_id"] <= {None, *range(900, 910)}
    )
    assert dropped_ids["near_duplicates"] - {905} == {300, 301, 910}
    assert dropped_ids["decontamination"] == {400}
    assert len(dropped_ids["mixing"] & {row[0] for row in TOXIC_ROWS}) > 45
    assert not dropped_ids["mixing"] & {row[0] for row in CLEAN_ROWS}

    result = corpus_pipeline.run(spark, folder)
    assert in_order(result.drop("n_bytes", "depth", "shard")) == in_order(
        docs.drop("shard")
    )


def test_empty_tables_produce_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).collect() == []
