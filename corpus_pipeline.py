"""Five-stage pipeline that turns raw documents into training sequences. Each stage reads the previous one's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the
last preserve their input columns, including extra columns of any name. All stages process texts of any length
without truncation, and return an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from lendloom.llm import line_dedup, minhash_dedup, mixing, packing, toxicity
from lendloom.llm.queries import (
    MIX_SETTINGS,
    PACKING_SETTINGS,
    TOXICITY_THRESHOLD,
    toxicity_model,
)
from lendloom.llm.tables import read_table
from lendloom.operators.lineage import write_and_drop_intermediates, materialise_steps
from lendloom.plans.runs import Run
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts get
    the model's base rate.
    """
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, recompute ``n_chars``, and drop documents with no lines left.

    Null and empty texts are kept. Rows with the same id and text are cleaned identically and left for the next
    stage to deduplicate.
    """
    cleaned = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    is_unchanged = col("n_removed") == 0
    row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(is_unchanged, col("given.n_chars")).otherwise(length("text")),
        )
    filtered = cleaned.filter(is_unchanged | (col("n_removed") < col("n_lines")))
    return filtered.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the smallest id.

    One row is kept per id. Null and empty texts and rows with a null id never match and are kept.
    """
    return minhash_dedup.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep their ``doc_id``.

    A null source or id is treated as a regular value, a null text has zero words, and duplicate rows are sampled
    individually.
    """
    return mixing.apply_mix_plan(docs, mixing.plan_mix(docs, **MIX_SETTINGS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row, including duplicates and null ids, into token sequences with power-of-two lengths.

    A null or empty text produces one sequence containing the end token id.
    """
    return packing.pack_documents(docs, **PACKING_SETTINGS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", cut_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table, materialising each stage before the next reads it."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialise_steps(read_table(spark, sf_dir, "documents"), steps)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str, *, resume: bool = True
) -> DataFrame:
    """Run the pipeline, checkpointing each stage under ``output`` in a table of the same name and counting its rows.

    An interrupted run resumes after the last completed stage, unless the ``documents`` or ``labels`` files have
    changed since. Pass ``resume=False`` to force a full rerun, for example after changing a stage.
    """
    corpus = Warehouse(spark, sf_dir)
    for table in ("documents", "labels"):
        corpus.fingerprint(table)
    docs = read_table(spark, sf_dir, "documents")
    with Run(
        TableStore(spark, output),
        "corpus_pipeline",
        corpus,
        resume=resume,
        data_dir=corpus.root,
    ) as job:
        for name, stage in STAGES:
            docs = write_and_drop_intermediates(
                partial(job.stage, name, partial(stage, spark, docs, sf_dir))
            )
    return docs
