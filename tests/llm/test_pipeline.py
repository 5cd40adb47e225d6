"""Tests for the corpus pipeline and its CLI, using a synthetic corpus with one case per stage."""

import corpus_pipeline
from termlens.llm.__main__ import main
from termlens.sources.scratch import stored
from tests.llm.corpus import generate_text
from tests.support import create_df

INPUT_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, fingerprint string, document string, score string"


def test_applies_each_stage_and_preserves_clean_documents(spark, byte_bpe):
    base_text = generate_text(1, 4000)
    long_text = generate_text(2, 30_000)
    # The email address is synthetic.
    texts = [
        None,
        "12 34",
        base_text,
        base_text + "\n",
        base_text.upper() + "end",
        "ka lo ann@example.com mi",
        long_text,
        "ren tu",
    ]
    rows = [
        (doc_id, text, "xx" if doc_id % 2 else None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    unlabelled = [
        (None, "sha ve on", None, None),
        (8, generate_text(3, 30, "ка ло ми рен ту"), None, None),
    ]
    docs_df = input_df = create_df(spark, [*rows, rows[-1], *unlabelled], INPUT_SCHEMA)

    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""))
        doc_ids_by_stage[name] = [
            row.doc_id for row in docs_df.sort("doc_id").collect()
        ]
        assert docs_df.dtypes == input_df.dtypes
    assert doc_ids_by_stage == {
        "language_id": [None, 2, 3, 4, 5, 6, 7, 7],
        "exact_dedup": [None, 3, 4, 5, 6, 7],
        "simhash_near_dedup": [None, 3, 5, 6, 7],
        "pii": [None, 3, 5, 6, 7],
    }
    assert docs_df.filter("doc_id = 5").first()[1:4] == ("ka lo <EMAIL> mi", "xx", 16)

    segments = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
        .sort("sequence_id", "offset")
        .collect()
    )
    expected_texts = [texts[3], "ka lo <EMAIL> mi", long_text, "ren tu", "sha ve on"]
    assert [id_ for segment in segments for id_ in segment.ids] == [
        id_ for t in expected_texts for id_ in [*byte_bpe.encode(t), 1]
    ]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    create_df(spark, [], INPUT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_result_to_parquet(spark, tmp_path):
    create_df(spark, [(1, "the cat")], INPUT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["token_counts", "--data", str(tmp_path), "--output", str(tmp_path / "counts")]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).collect() == [(1, 2, 2)]
