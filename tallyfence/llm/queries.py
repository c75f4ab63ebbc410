"""Named queries that run the corpus operators on a directory of standard tables.

Each takes ``(spark, data_dir)`` and applies one operator, with its defaults, to a whole table:
``documents``, ``embeddings``, ``pages``, ``benchmark`` or ``labels``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    struct,
    substring_index,
    transform,
)

from tallyfence.llm import embeddings, shards, simhash
from tallyfence.llm.chat import format_conversations
from tallyfence.llm.chat_template import ChatTemplate
from tallyfence.llm.decontamination import find_contamination
from tallyfence.llm.lexicon import Lexicon
from tallyfence.llm.lexicon_training import learn_lexicon
from tallyfence.llm.line_chunks import remove_repeated_chunks
from tallyfence.llm.packing import pack_documents
from tallyfence.llm.pii import find_pii
from tallyfence.llm.toxicity import THRESHOLD, score_toxicity
from tallyfence.llm.url_rules import ALLOW, BLOCK, evaluate_url_rules
from tallyfence.storage import files
from tallyfence.storage.scratch import scratch_folder

# Crawl policy for the standard pages table, as (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
LABEL_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard Parquet table from ``data_dir``."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule from ``URL_RULES`` and verdict."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return evaluate_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster, and whether to keep it."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and reparse conversations, returning digests that verify round-trip integrity.

    ``turns_sha256`` covers the roles and texts parsed from the formatted text, and ``loss_sha256``
    covers the unescaped segments selected by the loss mask.
    """
    loss_segments = F.filter("segments", lambda segment: segment.loss)
    loss_texts = transform(
        loss_segments, lambda segment: template.unescaped(segment.text)
    )
    parsed = format_conversations(turns, template).withColumns(
        {"turns": template.parse(col("text")), "loss_text": array_join(loss_texts, "")}
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "first_error",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, and the removed line count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs, count_column="n_removed_lines")


def hash_shards(
    spark: SparkSession, data_dir: str, output_base: str | None = None
) -> DataFrame:
    """Write the documents as shards and return each document's shard, prefix length and size."""
    output_dir = files.join_path(
        output_base or scratch_folder(spark, "shards"), "shards"
    )
    sharded = shards.write_shards(read_table(spark, data_dir, "documents"), output_dir)
    depth = length(substring_index("shard", "-", 1)) - 1
    size = shards.row_bytes(col("text"))
    return sharded.select(
        "doc_id", "shard", depth.alias("depth"), size.alias("n_bytes")
    )


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return learn_lexicon(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_lexicon(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        col("longest").alias("longest_match"),
        "longest_start",
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for ``COUNTED_PII_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents using the corpus's source distribution and return each piece's position."""
    return piece_digests(pack_documents(read_table(spark, data_dir, "documents")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Return the layout of packed pieces, replacing their token ids with a CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % LABEL_FOLDS == 0
