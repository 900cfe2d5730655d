"""Build a training data mix from a raw corpus.

The pipeline filters out toxic documents, near duplicates and benchmark-contaminated documents, in
that order. It then redacts secrets and resamples the sources to their target weights.

Each stage takes the Spark session, the previous stage's output and the directory containing the
``labels`` and ``benchmark`` tables, and preserves the input columns. Rows with null or empty text
never count as duplicates or as contaminated. All stages handle nulls, duplicate rows and empty
tables.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderlake.llm.decontamination import drop_contaminated
from orderlake.llm.jaccard_join import drop_near_duplicates
from orderlake.llm.mixing import mix_sources
from orderlake.llm.secret_scan import redact_secrets
from orderlake.llm.tables import stage
from orderlake.llm.toxicity import train_toxicity_model
from orderlake.session import start_session
from orderlake.sources.tables import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags."""
    return train_toxicity_model(docs, load_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to source weights of 5, 2 and 1, assigned in turn."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("ngram_jaccard_join", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_text),
    ("secret_scans", with_secrets_redacted),
    ("mix_sources", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn a raw corpus into a training mix.")
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder to write the mix to, as Parquet")
    args = parser.parse_args()
    run(start_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
