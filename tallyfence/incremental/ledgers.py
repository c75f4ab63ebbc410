"""Persisted ledgers that ingest batches of transactions without rewriting existing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, collect_set, lit, struct
from pyspark.sql.types import LongType, StringType, StructType

from tallyfence import schemas
from tallyfence.functions.bits import bit_mask, word_index
from tallyfence.operators.id_sets import (
    ID_BITMAP_SCHEMA,
    build_id_bitmap,
    members,
    non_members,
    exclude_known_ids,
)
from tallyfence.operators.ordering import first_per_key, last_per_key
from tallyfence.operators.transactions import with_finite_amounts
from tallyfence.storage.commits import Commit, CommitFolder
from tallyfence.storage.scratch import snapshot, store

KEY = "transaction_id"
ARRIVAL_ORDER = ("received_at", "arrival_id")

_CONFLICT_COLUMNS = ("winner", "replaces")
_FILE_NAME = "_metadata.file_name"
_IDS_BY_FILE = schemas.build_schema(ID_BITMAP_SCHEMA, file_name=StringType())


def get_new_transactions(batch: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the first arrival of each transaction id that is not in ``known_ids``.

    ``known_ids`` is a bitmap from :func:`build_id_bitmap`.
    """
    return exclude_known_ids(first_per_key(batch, KEY, ARRIVAL_ORDER), known_ids, KEY)


class AppendLedger:
    """An append-only ledger that keeps the first arrival of each new transaction id.

    Batches must be appended in the order they were received. Each commit also stores a bitmap of
    its ids, so an append never scans the existing rows.
    """

    _SCHEMA = schemas.build_schema(schemas.TRANSACTIONS, arrival_id=LongType())

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._commits = CommitFolder(spark, path)

    def create(self, transactions: DataFrame) -> None:
        """Write the initial rows, including duplicates, unless the ledger already exists."""
        if not self._commits.finished():
            self._add(transactions.withColumn("arrival_id", lit(None).cast("bigint")))

    def append(self, batch: DataFrame) -> None:
        """Append only transactions with new ids, so replaying a batch is idempotent."""
        self._commits.require()
        self._add(
            get_new_transactions(batch, self._commits.read_all("ids", ID_BITMAP_SCHEMA))
        )

    def read(self) -> DataFrame:
        """Return all rows; ``arrival_id`` is null for the initial rows."""
        return self._commits.read_all("rows", self._SCHEMA)

    def _add(self, df: DataFrame) -> None:
        with self._commits.commit() as commit:
            written = commit.write("rows", with_finite_amounts(df).to(self._SCHEMA))
            commit.write("ids", build_id_bitmap(written, KEY))


class UpsertLedger:
    """A merge-on-read ledger in which a transaction id's latest arrival replaces all its rows.

    A merge only appends the batch's latest row per id, so it never writes more than it receives.
    Reads filter out superseded rows, and :meth:`compact` removes them permanently. Batches may
    arrive out of order or more than once. ``schema`` defines the columns to keep.

    The ids in each base (``opening``) file are stored as a bitmap index. It identifies which
    incoming ids are corrections, and which files they affect, without scanning any base rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = schemas.TRANSACTIONS
    ) -> None:
        self.commits = CommitFolder(spark, path)
        self._schema = schema
        order_schema = StructType([schemas.ARRIVALS[name] for name in ARRIVAL_ORDER])
        self._arrival_schema = schemas.build_schema(schema, order_schema)

    def create(self, transactions: DataFrame) -> None:
        """Write the base rows, including duplicates, unless the ledger already exists."""
        if not self.commits.finished():
            with self.commits.commit() as commit:
                self.write_opening(commit, transactions)

    def merge(self, batch: DataFrame) -> None:
        """Write the batch's latest row for each id, without reading existing data."""
        self.commits.require()
        incoming = with_finite_amounts(batch).to(self._arrival_schema)
        with self.commits.commit() as commit:
            commit.write("arrivals", last_per_key(incoming, KEY, ARRIVAL_ORDER))

    def read(self, scratch_dir: str | None = None) -> DataFrame:
        """Return the current rows; ``arrival_id`` is null for base rows.

        Every scan shuffles the arrivals to deduplicate them. Pass an empty directory as
        ``scratch_dir`` to deduplicate once and materialise the result there.
        """
        base_rows, arrivals = self._current_rows()
        latest = arrivals.drop("received_at")
        if scratch_dir:
            latest = store(latest, scratch_dir)
        return base_rows.unionByName(latest, allowMissingColumns=True)

    def compact(self) -> None:
        """Rewrite the ledger without superseded rows, leaving earlier commits unused."""
        base_rows, arrivals = self._current_rows()
        with self.commits.commit() as commit:
            self.write_opening(commit, base_rows)
            commit.write("arrivals", arrivals)

    def write_opening(self, commit: Commit, transactions: DataFrame) -> DataFrame:
        """Write the base rows and their bitmap index in ``commit`` and return the written rows."""
        written = commit.write(
            "opening", with_finite_amounts(transactions).to(self._schema)
        )
        words = written.groupBy(
            col(_FILE_NAME).alias("file_name"), word_index(KEY).alias("_word")
        )
        commit.write("opening_ids", words.agg(bit_or(bit_mask(KEY)).alias("_bits")))
        return written

    def write_winners(
        self, commit: Commit, batch: DataFrame, ids: DataFrame
    ) -> DataFrame:
        """Upsert a batch in ``commit``, writing and returning only the rows that become current.

        Each row's ``replaces`` column holds the stored arrival it supersedes, if any. ``ids`` is
        the batch itself, or a DataFrame with the same ids that is cheaper to read.
        """
        value_columns = [name for name in self._schema.names if name != KEY]
        version = struct(*ARRIVAL_ORDER, *value_columns)
        incoming = with_finite_amounts(batch).to(self._arrival_schema)
        existing = self._arrivals().select(KEY, version.alias("replaces"))
        candidates = incoming.select(KEY, version.alias("winner")).unionByName(
            members(existing, build_id_bitmap(ids, KEY), KEY), allowMissingColumns=True
        )
        latest = candidates.groupBy(KEY).agg(
            *[F.max(side).alias(side) for side in _CONFLICT_COLUMNS]
        )
        new, old = (
            struct(*[f"{side}.{name}" for name in ARRIVAL_ORDER])
            for side in _CONFLICT_COLUMNS
        )
        upserts = latest.filter(col("replaces").isNull() | (new > old))
        return commit.write("arrivals", upserts.select(KEY, "winner.*", "replaces"))

    def replaced_by(self, upserts: DataFrame) -> DataFrame:
        """Return the rows superseded by ``upserts``, the output of :meth:`write_winners`."""
        is_first_arrival = col("replaces").isNull()
        matched_ids = self._corrected_ids(upserts.filter(is_first_arrival))
        corrected = snapshot(matched_ids, file_names=collect_set("file_name"))
        in_affected_file = col(_FILE_NAME).isin(list(corrected.metrics["file_names"]))
        base_rows = members(
            self._opening().filter(in_affected_file),
            _merge_id_bitmaps(corrected.table),
            KEY,
        )
        arrivals = upserts.filter(~is_first_arrival).select(KEY, "replaces.*")
        return base_rows.unionByName(arrivals.select(*self._schema.names))

    def _current_rows(self) -> tuple[DataFrame, DataFrame]:
        arrivals = self._arrivals()
        base_rows = non_members(
            self._opening(), _merge_id_bitmaps(self._corrected_ids(arrivals)), KEY
        )
        return base_rows, last_per_key(arrivals, KEY, ARRIVAL_ORDER)

    def _corrected_ids(self, arrivals: DataFrame) -> DataFrame:
        """Return per-file bitmaps of the base ids that also appear in ``arrivals``."""
        arrival_bitmap = build_id_bitmap(arrivals, KEY).withColumnRenamed(
            "_bits", "_arrived"
        )
        joined = self.commits.read_latest("opening_ids", _IDS_BY_FILE).join(
            arrival_bitmap, "_word"
        )
        intersection = col("_bits").bitwiseAND(col("_arrived")).alias("_bits")
        return joined.select("_word", intersection, "file_name").filter(
            col("_bits") != 0
        )

    def _opening(self) -> DataFrame:
        return self.commits.read_latest("opening", self._schema)

    def _arrivals(self) -> DataFrame:
        base_commit = self.commits.require("opening_ids")
        return self.commits.read_all("arrivals", self._arrival_schema, base_commit)


def _merge_id_bitmaps(ids_by_file: DataFrame) -> DataFrame:
    return ids_by_file.groupBy("_word").agg(bit_or("_bits").alias("_bits"))
