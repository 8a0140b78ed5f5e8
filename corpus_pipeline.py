"""Build a training mix from raw documents in five stages, each consuming the previous stage's full output.

Each stage takes the session, the documents and the data directory. It requires the columns in ``COLUMNS``
and ignores any others. All stages support nulls, duplicate rows and empty tables, and process texts of
any length without truncation.

Usage: ``spark-submit corpus_pipeline.py <data folder> <output folder>``.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from supplyplan.llm import language, mixing, secrets
from supplyplan.llm.decontamination import find_contamination
from supplyplan.llm.frames import join_by_size, row_key
from supplyplan.llm.near_duplicates import group_near_duplicates
from supplyplan.llm.queries import MIX_BUDGET, MIX_EPOCHS, SOURCE_WEIGHTS, read
from supplyplan.llm.set_links import Similarity
from supplyplan.operators.joins import union_all
from supplyplan.session import build_session, tune_shuffle_partitions
from supplyplan.storage import checkpoint, get_output_folder

log = logging.getLogger(__name__)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

NEAR_DUPLICATE_SIMILARITY = Similarity(percent=80, width=5)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language and set ``lang`` to the predicted language.

    Every label in ``lang``, however rare, is a known language; a document's source determines its prior.
    Texts that are null, contain no letters or match no language are dropped. If there is no labelled
    text to train on, all documents are kept and labelled ``und``.

    Each text is scored once, and only rejections and label changes are joined back to the documents.
    """
    docs = docs.select(*COLUMNS)
    model = language.fit_language_model(docs)
    if model.languages == (language.UNDETERMINED,):
        log.warning(
            "no text has a language label, so all documents stay as %s",
            language.UNDETERMINED,
        )
        return docs.withColumn("lang", lit(language.UNDETERMINED))
    keyed = docs.withColumn(
        "key", struct(row_key().alias("document"), xxhash64("source").alias("source"))
    )
    scored = language.with_text_likelihoods(
        keyed.selectExpr("key", "text", "lang", "source AS host"), model
    )
    predictions = language.predict_language(
        checkpoint(scored.drop("text")).withColumn("declared", lit("")), model
    )
    changes = (
        predictions.where("NOT accepted OR NOT language <=> lang")
        .select("key", "language", "accepted")
        .distinct()
    )
    accepted_docs = join_by_size(keyed, checkpoint(changes), ["key"], "left").where(
        "accepted IS NOT FALSE"
    )
    return accepted_docs.withColumn("lang", coalesce("language", "lang")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each group of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 80% over five-word shingles. Texts without
    words are never grouped. Among rows with the same id and text, the row that sorts first is kept.
    """
    keyed = docs.select(*COLUMNS, row_key().alias("row_key"))
    status_counts = (
        group_near_duplicates(keyed, NEAR_DUPLICATE_SIMILARITY)
        .groupBy("row_key", "kept")
        .count()
    )
    duplicate_keys = checkpoint(status_counts.where("NOT kept OR count > 1"))
    unique_docs = join_by_size(keyed, duplicate_keys, ["row_key"], "left_anti").select(
        *COLUMNS
    )
    if duplicate_keys.where("kept").isEmpty():
        return unique_docs
    duplicates = join_by_size(
        keyed, duplicate_keys.where("kept"), ["row_key"], "left_semi"
    )
    return union_all(
        unique_docs,
        duplicates.groupBy("row_key")
        .agg(F.min(struct(*COLUMNS)).alias("one"))
        .select("one.*"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table.

    Each row is evaluated on its own text; a text without words is never contaminated.
    """
    keyed = docs.select(*COLUMNS, row_key().alias("row_key"))
    report = find_contamination(
        keyed, read(spark, sf_dir, "benchmark"), key="row_key", slop=0
    )
    return join_by_size(
        keyed, report.where("contaminated").select("row_key"), ["row_key"], "left_anti"
    ).drop("row_key")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. Keeps all rows; clean rows are unchanged."""
    docs = docs.select(*COLUMNS)
    scanned = secrets.scan_secrets(
        docs, secrets.fit_randomness_model(secrets.build_weakly_labelled_samples(docs))
    )
    redacted_docs = scanned.withColumn(
        "text", secrets.redacted(col("text"), col("secrets"))
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_docs.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, adding an ``epoch`` column.

    Null is treated as a separate source. Texts without words contribute nothing and are dropped.
    """
    sized = docs.select(*COLUMNS, mixing.word_count(col("text")).alias("size"))
    plan = mixing.plan_mix(
        sized,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MIX_EPOCHS,
    )
    # Avoid a second word count: repeating whole documents only requires knowing whether they contain a word.
    unit_sized = sized.withColumn(
        "size", col("text").rlike(mixing.WORD_PATTERN).cast("int")
    )
    return mixing.repeat_documents(mixing.apply_mix(unit_sized, plan)).select(
        *COLUMNS, "epoch"
    )


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage's output is written to a new Parquet table named after the stage, under ``output_dir``
    or in a new shared folder, and read back as the next stage's input.
    """
    output = get_output_folder(spark, output_dir)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.write_table(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the table of each stage")
    args = parser.parse_args()
    spark = build_session()
    tune_shuffle_partitions(spark, args.data_dir)
    print(f"the mix has {run(spark, args.data_dir, args.output_dir).count()} rows")


if __name__ == "__main__":
    main()
