"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import pytest

import corpus_pipeline
from clippulse.llm import plans
from clippulse.llm.segmentation import decode_pieces, load_vocabulary
from clippulse.sources.archive import table_path
from tests.helpers import assert_rows, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, with_clashing_columns

QUESTION = random_text(99, 12)
ROWS = [
    *EDGE_CASE_ROWS,
    (10, random_text(10, 200)),
    (11, f"{random_text(10, 200)} and a new ending"),
    *[(12, random_text(12, 80))] * 2,
    (13, "buy now and save " * 40),
    (14, f"{random_text(14, 80)} {QUESTION.upper()}"),
    (15, f"{random_text(15, 80)} me@example.com"),
    (None, random_text(16, 100_000)),
]


@pytest.fixture
def corpus(frame, tmp_path):
    """Return a function that writes documents to a temporary archive and returns its path."""

    def write_archive(rows):
        documents = [(*row, None, None, None) for row in rows]
        for name, table_rows in {
            "documents": documents,
            "benchmark": [(1, QUESTION)],
        }.items():
            frame(plans.TABLE_SCHEMAS[name], table_rows).write.parquet(
                table_path(str(tmp_path), name)
            )
        return str(tmp_path)

    return write_archive


def test_each_stage_keeps_expected_rows_and_preserves_schema(spark, corpus):
    archive_dir = corpus(ROWS)
    docs = with_clashing_columns(plans.load(spark, archive_dir, "documents"))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, archive_dir).write.parquet(f"{archive_dir}/{name}")
        docs = spark.read.parquet(f"{archive_dir}/{name}")
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in to_sorted_rows(docs.select("doc_id"))]
        )
    assert ids_by_stage[:2] == [[10, 11, 12, 12, 14, 15, None], [10, 12, 14, 15, None]]
    assert ids_by_stage[2] == ids_by_stage[3] == [10, 12, 15, None]
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()


def test_token_ids_decode_to_cleaned_documents(spark, corpus):
    vocabulary = load_vocabulary(plans.tokenizer_path(plans.PIECE_MODEL))
    samples_df = corpus_pipeline.run(spark, corpus(ROWS))
    cleaned_rows = [ROWS[8], ROWS[10], (15, f"{random_text(15, 80)} [EMAIL]"), ROWS[-1]]
    assert_rows(
        samples_df.select("doc_id", decode_pieces("ids", vocabulary)), cleaned_rows * 3
    )


def test_handles_empty_corpus(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
