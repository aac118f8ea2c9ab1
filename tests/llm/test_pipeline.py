"""End-to-end tests for the five-stage pipeline. The injected low-quality and toxic texts are synthetic."""

from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import to_pandas, read_table
from tests.llm.corpora import DOCUMENT_SCHEMA, make_document_table, write_corpus
from tickerloom.llm import queries
from tickerloom.sources.tables import Table


def test_each_stage_filters_expected_injected_documents(
    spark, larger_dir, tmp_path, monkeypatch
):
    docs = read_table(larger_dir, "documents").cast(DOCUMENT_SCHEMA)
    labels = read_table(larger_dir, "labels")
    labelled = to_pandas(docs).merge(to_pandas(labels))
    clean_texts = labelled.query(
        "quality == 1 and toxic == 0 and lang == 'en' and 1500 < n_chars < 3000"
    )["text"]
    # Reverse the word order so these texts do not duplicate any document in the sample.
    text_a, text_b = (" ".join(reversed(text.split(" "))) for text in clean_texts[:2])
    injected = [
        text_a,
        text_b.upper().replace(" ", "!! "),
        f"{text_b} You idiot, scum.",
        text_a,
        f"{text_a} The end.",
    ]
    docs = pa.concat_tables([docs, make_document_table(injected, range(5_000, 5_005))])
    result = to_pandas(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path / "in", docs, labels), tmp_path / "out"
        )
    )

    outputs = [
        Table(spark, tmp_path / "out", name).read().toArrow()
        for name, _ in corpus_pipeline.STAGES
    ]
    ids = [set(output["doc_id"].to_pylist()) for output in outputs]
    assert [
        sorted(n - 5_000 for n in stage_ids if n >= 5_000) for stage_ids in ids[:3]
    ] == [[0, 2, 3, 4], [0, 3, 4], [0]]
    assert (
        ids[0] > ids[1] > ids[2] > ids[3] == ids[4]
        and 0.35 < len(ids[3]) / len(ids[2]) < 0.65
    )
    assert (
        labelled.query("quality == 1 and toxic == 0")["doc_id"].isin(ids[1]).mean()
        > 0.98
    )
    input_rows = docs.to_pylist()
    assert all(
        row in input_rows for output in outputs[:4] for row in output.to_pylist()
    )
    assert (result["n_tokens"] == result["ids"].map(len)).all() and result[
        "decoded"
    ].str.endswith("</w>").all()

    tokenizer_path = Path(queries.get_tokenizer_path(queries.TRAINING_TOKENIZER))
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    texts = to_pandas(docs).set_index("doc_id")["text"][result["doc_id"]]
    tokenizer.no_truncation()
    tokenizer.no_padding()
    assert list(map(list, result["ids"])) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]

    # A tokenizer file with the same name but different contents reruns only the last stage.
    (tmp_path / tokenizer_path.name).write_bytes(tokenizer_path.read_bytes() + b"\n")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    corpus_pipeline.run(spark, str(tmp_path / "in"), tmp_path / "out")
    assert [
        len(Table(spark, tmp_path / "out", name).labels())
        for name, _ in corpus_pipeline.STAGES
    ] == [1, 1, 1, 1, 2]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_dirty_rows_and_preserves_columns(
    spark, unruly_corpus, name, stage
):
    docs = queries.read_table(spark, unruly_corpus, "documents")
    result = stage(spark, docs, unruly_corpus)
    input_rows = docs.collect()
    if stage is corpus_pipeline.encode_tokens:
        assert len(result.collect()) == len(input_rows)
    else:
        output_rows = result.collect()
        assert (
            result.dtypes == docs.dtypes
            and output_rows
            and all(row in input_rows for row in output_rows)
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
