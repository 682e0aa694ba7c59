"""From raw documents to token ids: drop toxic texts, copies and near copies; mix; encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last return unmodified input rows, regardless of schema. Null text is treated as an empty
string, long texts are never truncated, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from waitmart.llm import byte_bpe, mixing, queries, simhash, toxicity
from waitmart.llm.digest_index import DigestIndex
from waitmart.llm.documents import null_to_empty, read_table
from waitmart.session import start_session
from waitmart.sources.files import Folder
from waitmart.sources.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic using the training labels in ``sf_dir``.

    Duplicate rows get the same prediction.
    """
    return toxicity.drop_toxic(docs, queries.training_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the smallest id."""
    return DigestIndex(spark, new_scratch_path(spark, "digest-index")).drop_seen(
        docs, batch=sf_dir
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave all rows, weighting the sources by the square root of their size.

    When a source is exhausted, mixing continues with the rest. Null is treated as a source, and
    ties are broken by source sort order.
    """
    return mixing.mix(docs, mixing.compute_temperature_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``lossless`` flags rows that round-trip exactly."""
    tokenizer = byte_bpe.ByteBpe(queries.resolve_tokenizer_path(queries.ENCODING_RANKS))
    return (
        byte_bpe.encode_and_decode(docs, tokenizer)
        .withColumns(
            {
                "n_tokens": size("token_ids").cast("long"),
                "lossless": col("decoded") == null_to_empty().cast("binary"),
            }
        )
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, writing each result as a table under ``output_dir``.

    ``resume`` is the output directory of an interrupted run. If set, the pipeline restarts from
    the last table committed there, without modifying that directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    remaining_stages = STAGES
    for stage_number, (name, _) in enumerate(STAGES, start=1):
        if resume and Folder(spark, resume).exists(f"{name}.parquet/_SUCCESS"):
            docs = read_table(spark, resume, name)
            remaining_stages = STAGES[stage_number:]
    for name, stage in remaining_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    parser.add_argument(
        "--resume", help="output folder of an interrupted run to go on from"
    )
    options = parser.parse_args()
    run(
        start_session("corpus pipeline"), options.corpus, options.output, options.resume
    )
