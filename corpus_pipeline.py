"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input data directory.
All stages except the last preserve the input columns, including any extra ones. Nulls in
columns other than the text pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.packing import assemble_sequences, pack_chunks
from starloom.llm.pii import mask_pii
from starloom.llm.quality_classifier import QUALITY_THRESHOLD, quality_score
from starloom.llm.quality_rules import quality_report
from starloom.llm.queries import (
    build_checksummed_chunks,
    train_quality_network,
    read_table,
)
from starloom.llm.simhash import drop_near_duplicates
from starloom.scratch import materialize
from starloom.session import build_session
from starloom.warehouse import Warehouse


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null, empty, too short or repetitive texts. Rows are evaluated independently."""
    return docs.filter(quality_report("text")["kept"])


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts scoring below 0.5. Rows are scored independently, with null treated as an empty string.

    The classifier is trained on the documents in `sf_dir`, since the rules leave few negative examples in `docs`.
    """
    return docs.filter(
        quality_score("text", train_quality_network(spark, sf_dir)) >= QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster.

    Exact duplicates share a cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`. Rows without PII are unchanged."""
    masked = mask_pii("text")
    return docs.withColumns(
        {
            "text": F.coalesce(masked, "text"),
            "n_chars": F.coalesce(F.length(masked), "n_chars"),
        }
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its sequence position and `token_ids`, as input for `assemble_sequences`.

    Null or empty text produces only the end token. Duplicate rows are packed separately.
    """
    packed = pack_chunks(build_checksummed_chunks(docs))
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(warehouse: Warehouse, sf_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage to the table `corpus.<stage>` and skip completed stages.

    This lets a new Spark application resume the run. Checkpoints are tied to one input directory,
    whose files must not change between runs.
    """
    spark = warehouse.spark
    source_metadata = {"source": sf_dir.rstrip("/")}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = warehouse.table(f"corpus.{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir), progress=source_metadata)
        elif table.progress() != source_metadata:
            raise ValueError(f"{table.location} was not made from {sf_dir}")
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="a folder that does not exist yet, for one row per training sequence",
    )
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, and resume after the last one kept",
    )
    arguments = parser.parse_args()
    if arguments.work_dir:
        pieces = run_with_checkpoints(
            Warehouse(build_session(), arguments.work_dir), arguments.data_dir
        )
    else:
        pieces = run(build_session(), arguments.data_dir)
    assemble_sequences(pieces).write.parquet(arguments.output)
