"""Tests for the corpus pipeline. The texts, placeholder insult and password are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse import session
from tallyhouse.llm.queries import read_table
from tallyhouse.storage.scratch import materialize
from tests.compare import create_df
from tests.llm.corpus import random_text, add_conflicting_columns


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(docs, labels, items):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        rows = [
            (n, text, None, source, text and len(text) or None)
            for n, text, source in docs
        ]
        tables = {
            "documents": add_conflicting_columns(create_df(spark, schema, rows)),
            "labels": create_df(spark, "doc_id long, toxic int", labels),
            "benchmark": create_df(spark, "item_id long, text string", items),
        }
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_each_stage_affects_only_expected_documents(spark, write_corpus):
    texts = {n: random_text(n) for n in range(100)}
    texts |= {
        n: f"{random_text(n, 20)} grrblat {random_text(-n - 500, 20)}"
        for n in range(100, 131)
    }
    texts |= {
        200: texts[1].replace(" ", "\n"),
        201: f"{random_text(201)} {random_text('item', 10)}",
    }
    texts |= {
        202: f"{random_text(202)} password=made-up-1",
        203: None,
        204: "",
        None: random_text(205, 50_000),
    }
    docs = [(n, texts[n], [None, "a", "b"][(n or 0) % 3]) for n in [*texts, 2]]
    labels = [(n, int(n >= 100)) for n in range(130)]
    source = write_corpus(docs, labels, [(1, random_text("item", 30))])
    df = spark.read.parquet(f"{source}/documents.parquet")
    columns, remaining_ids = df.columns, set(texts)
    dropped_by_stage = [range(100, 131), [200, 204], [201], [], [203]]

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        assert df.columns == columns
        df = materialize(stage(spark, df, source))
        remaining_ids -= set(dropped_ids)
        assert {row.doc_id for row in df.select("doc_id").collect()} == remaining_ids

    redacted_row = df.filter("doc_id = 202").first()
    assert redacted_row.text.endswith(
        " password=<SECRET>"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert df.filter("doc_id = 2").count() == 2


def test_run_retains_only_final_corpus_checkpoint(spark, write_corpus):
    def list_corpus_checkpoints():
        files = Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*.parquet")
        return {file.parent for file in files if "lang" in pq.read_schema(file).names}

    source = write_corpus(
        [(n, random_text(n % 20), "a") for n in range(30)], [], [(1, random_text(0))]
    )
    existing_checkpoints = list_corpus_checkpoints()

    mix_df = corpus_pipeline.run(spark, source)

    assert len(list_corpus_checkpoints() - existing_checkpoints) == 1
    assert {row.doc_id for row in mix_df.collect()} == set(range(1, 20))


def test_shuffle_partitions_scale_with_corpus_size(spark, write_corpus, monkeypatch):
    monkeypatch.setattr(session, "PARQUET_BYTES_PER_PARTITION", 10)
    source = write_corpus([(1, random_text(1, 1000), "a")], [], [])
    new_session = spark.newSession()

    read_table(new_session, source, "documents")

    assert int(new_session.conf.get(session.INITIAL_PARTITIONS_KEY)) > 100


def test_empty_tables_return_empty_mix(spark, write_corpus):
    mix_df = corpus_pipeline.run(spark, write_corpus([], [], []))

    assert mix_df.columns[-2:] == ["epoch", "position"] and mix_df.collect() == []
