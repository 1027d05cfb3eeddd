"""Per-stage and end-to-end tests for the corpus pipeline."""

from hashlib import sha256

import pyarrow as pa
import pytest

import corpus_pipeline
from hourahead.session import materialize
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    get_executed_plan,
    random_text,
    add_conflicting_columns,
)
from tests.plans import count_shuffled_rows, no_automatic_broadcasts, written_frames

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_STAGES = [
    corpus_pipeline.drop_near_duplicates,
    corpus_pipeline.cut_repeated_passages,
    corpus_pipeline.tokenise,
]

PASSAGE = random_text("passage", 60)
TEXTS = {
    1: f"{random_text(1, 100)} {PASSAGE}",
    2: f"{random_text(1, 100)} {PASSAGE}",
    3: f"{random_text(1, 100)} {PASSAGE} again",
    4: f"{PASSAGE}\n{random_text(4, 100)}",
    5: PASSAGE,
    6: random_text(6, 100).replace(" ", " | "),
    7: "too short",
    8: None,
    9: "",
    10: random_text(10, 20_000),
    **{n: random_text(n, 100) for n in range(11, 20)},
}
ROWS = [(doc_id, text, "en", "src1", len(text or "")) for doc_id, text in TEXTS.items()]


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark):
    rows, stage_outputs = [*ROWS, ROWS[0], (None, random_text("no id", 100))], []
    for _, apply_stage in corpus_pipeline.STAGES:
        docs = add_conflicting_columns(
            create_documents_df(spark, rows), "kept", "n_removed", "domain", "token_ids"
        )
        result = apply_stage(spark, docs, "")
        stage_outputs.append((result.columns, rows := collect_rows(result)))
    assert [columns for columns, _ in stage_outputs[:4]] == [
        corpus_pipeline.COLUMNS
    ] * 4
    filtered, deduplicated, trimmed, mixed, encoded = (
        rows for _, rows in stage_outputs
    )

    assert {row[0] for row in filtered} == {None, *TEXTS} - {6, 7, 8, 9}
    assert_rows(
        [row[:1] for row in deduplicated],
        [(n,) for n in (None, 1, 4, 5, *range(10, 20))],
    )
    trimmed_row = (4, random_text(4, 100), "en", "src1", len(random_text(4, 100)))
    assert_rows(
        trimmed, [trimmed_row, *(row for row in deduplicated if row[0] not in (4, 5))]
    )
    assert set(mixed) <= set(trimmed) and [row[0] for row in mixed].count(None) == 2
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text, *_ in mixed
    ]
    assert_rows([(row[0], row[3]) for row in encoded], digests)


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_null_rows(spark, name, apply_stage):
    assert apply_stage(spark, create_documents_df(spark, []), "").collect() == []
    expected_count = 0 if name in ("quality_rules", "mix_sources") else 3
    assert (
        len(
            apply_stage(
                spark, create_documents_df(spark, [(), (), (1, "")]), ""
            ).collect()
        )
        == expected_count
    )


def test_run_reads_input_directory_and_returns_tokens(spark, tmp_path):
    create_documents_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert result and {row.doc_id for row in result} <= {1, 4, *range(10, 20)}
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)


def test_quality_filter_evaluates_duplicate_ids_separately_without_materializing_text(
    spark,
):
    valid_rows = [
        (doc_id, random_text(0, 100), None, "src1", 1) for doc_id in (1, 1, None)
    ]
    invalid_rows = [(doc_id, "too short", None, "src1", 1) for doc_id in (1, None)]
    with written_frames() as written_dfs:
        result = corpus_pipeline.filter_by_quality(
            spark, create_documents_df(spark, valid_rows + invalid_rows), ""
        )
    assert_rows(result, valid_rows)
    assert not any("text:" in df.schema.simpleString() for df in written_dfs)


@pytest.mark.parametrize(
    "apply_stage",
    [corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages],
)
def test_unchanged_texts_are_not_shuffled(spark, apply_stage):
    rows = [(n, random_text(n % 60, 80), "en", "src1", 1) for n in range(62)]
    with no_automatic_broadcasts():
        result = apply_stage(spark, materialize(create_documents_df(spark, rows)), "")
        assert count_shuffled_rows(result, "text") < 10
    assert_rows(result, rows[:60])


def test_passage_removal_evaluates_udf_once_despite_downstream_filter(spark):
    docs = create_documents_df(spark, [(n, TEXTS[n]) for n in (1, 4, 5)])
    result = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    assert_rows(
        result.select("doc_id", "text"), [(1, TEXTS[1]), (4, random_text(4, 100))]
    )


@pytest.mark.parametrize("apply_stage", PYTHON_STAGES)
def test_python_stages_limit_arrow_batch_bytes(spark, apply_stage):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    session = spark.newSession()
    apply_stage(session, create_documents_df(session, []), "")
    texts = session.range(0, 100, 1, 1).selectExpr(
        "repeat('word ', 20000 + int(id)) as text"
    )
    batches = texts.mapInArrow(measure_batches, "n_rows long, n_bytes long").collect()
    assert sum(batch.n_rows for batch in batches) == 100
    assert max(batch.n_bytes for batch in batches) < 3 << 20


def test_preserves_configured_batch_size_and_fully_encodes_oversized_texts(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000")
    encoded = corpus_pipeline.tokenise(session, create_documents_df(session, ROWS), "")
    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in TEXTS.items()
    ]
    assert_rows(encoded.select("doc_id", "decoded_sha256"), digests)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1000"
