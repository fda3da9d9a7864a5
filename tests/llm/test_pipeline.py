import pytest

import corpus_pipeline
from tests.llm.corpora import TextGenerator, create_dirty_documents_df
from tests.support import create_df, rows
from ticketlake.scratch import materialize, get_scratch_root
from ticketlake.sinks.files import FileSystemClient
from ticketlake.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
text_generator = TextGenerator(1)
LEAKED = text_generator.line(30)
FOOTER = text_generator.line(8)
CLEAN_TEXTS = {doc_id: text_generator.text(8) for doc_id in range(30)}
DEFECTIVE_TEXTS = {
    40: "Too short.",
    41: " ".join(f"{word}###" for word in text_generator.line(200).upper().split()),
    42: f"{text_generator.text(8)}\n{FOOTER}",
    43: f"{FOOTER.lower()}\n{text_generator.text(8)}",
    44: CLEAN_TEXTS[1],
    45: text_generator.reworded(CLEAN_TEXTS[2], 1).replace("\n", " "),
    46: f"{text_generator.text(8)} {text_generator.misspelled(LEAKED, 3)}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [
        (doc_id, text, "xx", None, len(text))
        for doc_id, text in (CLEAN_TEXTS | DEFECTIVE_TEXTS).items()
    ]
    create_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        table_path(path, "documents")
    )
    create_df(spark, "item_id long, text string", [(1, LEAKED)]).write.parquet(
        table_path(path, "benchmark")
    )
    return path


def test_each_stage_removes_only_its_target_defects(spark, folder):
    docs_df = input_df = spark.read.parquet(table_path(folder, "documents"))
    expected = CLEAN_TEXTS | DEFECTIVE_TEXTS
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{40, 41}, {44}, {45}, {46}]
    ):
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        if name == "line_dedup":
            expected[43] = expected[43].partition("\n")[2]
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert rows(docs_df) == [
            (doc_id, text, "xx", None, len(text)) for doc_id, text in expected.items()
        ]


def test_run_packs_retained_documents_and_cleans_up_intermediate_output(spark, folder):
    def list_scratch_dirs() -> set[str]:
        return set(
            FileSystemClient(spark, get_scratch_root(spark)).names(
                f"{get_scratch_root(spark)}/*"
            )
        )

    initial_dirs = list_scratch_dirs()
    assert {
        doc_id for doc_id, in rows(corpus_pipeline.run(spark, folder), "doc_id")
    } == {*CLEAN_TEXTS, 42, 43}
    assert len(list_scratch_dirs() - initial_dirs) == 1


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def pack_with_failure(spark, docs_df, data_dir):
        return corpus_pipeline.pack_tokens(spark, docs_df, data_dir).filter(
            "assert_true(doc_id != 7, 'stopped') IS NULL"
        )

    def run_stages(decontamination_stage, packing_stage, data_dir=folder):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("decontamination", decontamination_stage), ("packing", packing_stage)],
        )
        return corpus_pipeline.run_resumable(spark, data_dir, str(tmp_path))

    def fail_if_called(*_):
        pytest.fail("a finished stage was run again")

    with pytest.raises(Exception, match="stopped"):
        run_stages(corpus_pipeline.drop_contaminated, pack_with_failure)
    packed_df = run_stages(fail_if_called, corpus_pipeline.pack_tokens)
    assert {doc_id for doc_id, in rows(packed_df, "doc_id")} == {
        *CLEAN_TEXTS,
        *DEFECTIVE_TEXTS,
    } - {46}
    assert rows(run_stages(fail_if_called, fail_if_called), "doc_id", "piece") == rows(
        packed_df, "doc_id", "piece"
    )
    with pytest.raises(ValueError, match="holds the stages of"):
        run_stages(fail_if_called, fail_if_called, f"{folder}/.")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_dirty_and_empty_input(spark, folder, name, stage):
    texts = TextGenerator(2).numbered(CLEAN_TEXTS.values())
    docs_df = create_dirty_documents_df(spark, texts).selectExpr(
        "*", "STRING(NULL) AS lang", "BIGINT(NULL) AS n_chars", "1 AS `a.b`"
    )
    result_df = stage(spark, docs_df, folder)
    retained_ids = [
        doc_id
        for doc_id, in rows(
            result_df.filter("piece = 0") if name == "packing" else result_df, "doc_id"
        )
    ]
    assert len(retained_ids) == len(set(retained_ids)) and {
        doc_id for doc_id in texts if texts[doc_id] in CLEAN_TEXTS.values()
    } <= set(retained_ids)
    assert all(
        (doc_id in retained_ids) == (name != "quality_rules")
        for doc_id in texts
        if not texts[doc_id]
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.filter("false"), folder).isEmpty()
