"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to later stages. PII is pseudonymized after deduplication and
decontamination, which both compare texts, and before tokenization. Each stage takes the Spark session, the output of
the previous stage, and the directory containing the ``labels`` and ``benchmark`` tables.

Every stage except the last preserves its input columns, regardless of their names and values. Each row is treated as
a separate document, even if its id is null or duplicated. Long texts are never truncated, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm import jobs
from loadwright.llm.decontamination import drop_contaminated
from loadwright.llm.packing import tokenize_and_chunk, pack_chunks
from loadwright.llm.pii import pseudonymize_pii
from loadwright.llm.quality import filter_by_quality
from loadwright.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or anomalous.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs, jobs.read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Only one row is kept on a tie. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and recompute ``n_chars`` if present.

    No rows are dropped. Null and empty texts are left unchanged.
    """
    pseudonymized_df = pseudonymize_pii(
        docs, jobs.get_surrogate_key(spark), report=False
    )
    return pseudonymized_df.withColumns(
        {
            "n_chars": F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each document, returning each chunk's token ``ids`` and position in a packed sequence.

    A null or empty text produces a single end-of-text token.
    """
    packed_df = pack_chunks(tokenize_and_chunk(docs, jobs.get_tokenizer_path()))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared storage.

    A stage's intermediate files are deleted as soon as the next stage has written its output.
    """

    def run_stages(stages: list, materialize: storage.Materializer) -> DataFrame:
        if not stages:
            return jobs.read_documents(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        with storage.scratch_space(spark) as materialize_temp:
            return materialize(
                stage(spark, run_stages(upstream_stages, materialize_temp), sf_dir)
            )

    return run_stages(STAGES, storage.materialize)
