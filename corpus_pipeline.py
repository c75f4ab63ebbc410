"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the other standard tables. Its result is checkpointed as Parquet in
the shared checkpoint directory, so losing an executor recomputes at most part of one stage.

Every stage except the last preserves its input columns. Null and empty texts are treated as clean
and as duplicates of each other, so one of them reaches packing, as does one copy of any duplicate
row. Long texts are not truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallyfence.llm.decontamination import decontaminate
from tallyfence.llm.line_chunks import remove_repeated_chunks
from tallyfence.llm.packing import pack_documents
from tallyfence.llm.queries import read_table, toxicity_lexicon
from tallyfence.llm.simhash import drop_near_duplicates
from tallyfence.llm.toxicity import drop_toxic
from tallyfence.storage.scratch import store


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the labels."""
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that appear in an earlier document and recompute ``n_chars``."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return remove_repeated_chunks(docs, length_column=length_column)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed training sequence segments with their token ids and a CRC32 of the ids."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = store(stage(spark, df, sf_dir))
    return df
