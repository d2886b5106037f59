from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lapflow.errors import InsufficientDataError
from lapflow.llm import queries
from lapflow.llm.language_model import LanguageModel
from lapflow.runtime import spool
from tests.llm.building import make_documents_df, read, collect_sorted_rows, write


def test_each_stage_transforms_previous_stage_output(spark, data_root, tmp_path):
    sample = [tuple(doc.values()) for doc in read(f"{data_root}/sf0.001", "documents")]
    text = max((row[1] for row in sample), key=lambda text: len(set(text.split())))
    injected_rows = [
        (900, "1234 !!!"),
        (901, None),
        (902, "漢字とかな" * 9),
        (903, text),
        (904, f"{text} the end"),
        sample[0],
    ]
    folder = write(tmp_path, documents=sample + injected_rows)

    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(spool(stage(spark, stage_dfs[-1], folder)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, language_filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs
    )

    assert language_filtered == [row for row in raw if row[0] not in (900, 901, 902)]
    assert exact_deduped == sorted(
        (doc_id, text)
        for text, doc_id in {text: i for i, text in language_filtered}.items()
    )
    assert (
        set(near_deduped) < set(exact_deduped)
        and 904 not in dict(near_deduped)
        and len(near_deduped) > 0.8 * len(exact_deduped)
    )
    repeat_counts = Counter(doc_id for doc_id, _ in mixed)
    assert (
        set(repeat_counts) < set(dict(near_deduped))
        and 1 < max(repeat_counts.values()) <= 3
    )

    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    expected = sorted(
        (doc_id, tokenizer.encode(text, add_eos=True)) for doc_id, text in mixed
    )
    expected = [
        (doc_id, ids, sha256(tokenizer.decode(ids).encode()).hexdigest())
        for doc_id, ids in expected
    ]
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, folder), "doc_id", "ids", "decoded_sha256"
        )
        == expected
    )


def test_every_stage_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, "unused")
        assert result_df.isEmpty() and (
            name == "sentence_pieces" or result_df.dtypes == empty_df.dtypes
        )


def test_unlabelled_corpus_raises_unless_saved_model_is_configured(
    spark, tmp_path, configure
):
    docs_df = make_documents_df(spark, [(1, "skarn vestr holmg"), (2, "1234")])
    with pytest.raises(InsufficientDataError, match="saved language model"):
        corpus_pipeline.language_id(spark, docs_df, "unused")
    LanguageModel.fit(make_documents_df(spark, [(1, "holmg vestr skarn", "no")])).save(
        spark, str(tmp_path)
    )
    configure({corpus_pipeline.LANGUAGE_MODEL_CONF_KEY: str(tmp_path)})
    assert collect_sorted_rows(
        corpus_pipeline.language_id(spark, docs_df, "unused"), "doc_id"
    ) == [(1,)]
