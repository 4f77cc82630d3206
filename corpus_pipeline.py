"""Turn raw documents into an ordered training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

``SOURCE`` contains the tables ``documents``, ``labels`` and ``benchmark``. Each stage processes
the full output of the previous one. Intermediate results are checkpointed as Parquet under
``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage. Each
checkpoint is deleted once the next is written, so no more than two exist at a time.

Every stage treats null text as empty, reads texts without truncation, passes extra columns
through regardless of their names, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyhouse.llm.credentials import fit_secret_model, redact_secrets
from tallyhouse.llm.curriculum import build_training_order
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.queries import (
    read_table,
    default_curriculum,
    fit_default_toxicity_model,
)
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import create_session
from tallyhouse.storage.scratch import materialize, scratch_copy


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents scoring 0.3 or more.

    Texts without words are kept, and nothing is dropped if there are no labels. Duplicate rows
    get the same result.
    """
    return drop_toxic(
        docs, fit_default_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster rows linked by a SimHash distance of at most 3 bits and keep each smallest id.

    Duplicate rows collapse to a single row, as do all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a 10-word n-gram of a benchmark item, or the whole item if shorter."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars``. No rows are dropped."""
    redacted_df = redact_secrets(docs, fit_secret_model(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each as many times as the curriculum samples it.

    Adds or replaces ``epoch`` and ``position``. Texts without words are excluded.
    """
    return build_training_order(docs, default_curriculum())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *early_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as checkpoint_stack:
        for stage in early_stages:
            with checkpoint_stack.pop_all():
                docs = checkpoint_stack.enter_context(
                    scratch_copy(spark, stage(spark, docs, sf_dir))
                )
        docs = materialize(penultimate_stage(spark, docs, sf_dir))
    # Reading the final result back would lose its order, so it is left for the caller to write.
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder, whose files will be in training order"
    )
    args = parser.parse_args()
    run(create_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
