"""The star-schema warehouse as Parquet tables with a batch commit protocol.

Layout under ``root`` (``E`` counts the upkeeps before a batch, ``A`` is a fresh id for every attempt at it)::

    dim_coin/epoch=E/batch_id=N/attempt=A/...       new coin rows of load batch N
    dim_date/epoch=E/batch_id=N/attempt=A/...       (likewise for dim_date, dim_time, dim_market)
    fact_prices/epoch=E/batch_id=N/attempt=A/fact_date=D/...   new facts, split by UTC date
    quarantine/epoch=E/batch_id=N/attempt=A/...     rejected messages with their reason
    consumed/epoch=E/batch_id=N/attempt=A/...       source positions the batch consumed
    batch_audit/epoch=E/batch_id=N/attempt=A/...    one audit row, written last
    folds/F/<table>/...                             the rows of many batches, folded together
    manifest/version=E/attempt=A/...                which folds hold which batches

A batch becomes visible only when an audit row names its attempt, so an
attempt that fails part-way stays invisible and a retry writes a new
attempt beside it; nothing is ever overwritten or deleted. Readers keep only
committed attempts, which Spark turns into partition pruning.

``fold_batches`` keeps reads fast for a loader that never stops. It writes the
rows of all batches since the last upkeep into one fold, together with older
folds that are not much larger, so the number of folds grows with the logarithm
of the facts and each fact is rewritten as seldom. The new manifest is one row,
written last: readers switch to the fold at once, or not at all if the upkeep
stopped before. They list only the folds and the two newest epochs. The
older of these two may still get a batch that began before the upkeep.

Tables written earlier by another loader can be attached as a read-only
*seed*: they are read in place and unioned with the committed batches.

``rewrite`` changes rows that are already there. It writes everything, the
seed's rows included, into one new fold, and readers switch to it in the same way.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.sources.literal import literal_frame

DIMENSIONS = ["dim_coin", "dim_date", "dim_time", "dim_market"]

QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("response_position", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value_text", T.StringType()),
        # The tick's coin id, or else the message key; null when both are missing or empty.
        T.StructField("coin_id", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("sent_at", T.TimestampType()),
        # True in a row that takes earlier rejects of its position out, as they have been loaded after all.
        T.StructField("recovered", T.BooleanType()),
    ]
)
CONSUMED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        # Which of a bucket's offsets were read, one bit for each.
        T.StructField("bucket", T.LongType()),
        T.StructField("offsets", T.BinaryType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("messages", T.LongType()),
    ]
)
# Dimension rows of coins that were merged into others, with the number of facts that moved.
COIN_MERGES = T.StructType(
    [
        T.StructField("coin_key", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("kept_key", T.LongType()),
        T.StructField("facts", T.LongType()),
    ]
)


def _dated(value: T.DataType) -> T.StructType:
    """A fact's value with what orders it among others."""
    fields = [("recorded_at", T.TimestampNTZType()), ("fact_id", T.LongType()), ("value", value)]
    return T.StructType([T.StructField(*each) for each in fields])


# Hourly candles of facts that are no longer kept one by one. First and last values keep their place in time,
# so that facts which come late can join an hour's candle.
CANDLES = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("open", _dated(T.DoubleType())),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close", _dated(T.DoubleType())),
        T.StructField("market_cap", _dated(T.LongType())),
        T.StructField("volume", _dated(T.LongType())),
        T.StructField("facts", T.LongType()),
    ]
)
_LINEAGE_TYPES = {"batch_id": T.LongType(), **{f.name: f.dataType for f in schemas.FACT_LINEAGE.fields}}
# Folds from the largest to the newest, and what readers must know about the batches in them.
MANIFEST = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folds", T.ArrayType(T.StringType())),
        T.StructField("fold_facts", T.ArrayType(T.LongType())),
        # Attempts of the epoch before this version that are in a fold.
        T.StructField("folded_attempts", T.ArrayType(T.StringType())),
        T.StructField("last_batch", T.LongType()),
        T.StructField("max_fact_id", T.LongType()),
        T.StructField("writers", T.ArrayType(T.StringType())),
        # Whether a rewrite has put the seed's rows into the folds.
        T.StructField("rewritten", T.BooleanType()),
    ]
)
# An older fold joins the next one unless it has more than this many times its facts.
FOLD_RATIO = 2
AUDIT_FILE = T.StructType(
    [f for f in schemas.BATCH_AUDIT.fields if f.name != "batch_id"] + [T.StructField("writer", T.StringType())]
)


class StaleAttempt(RuntimeError):
    """The warehouse was folded twice, or rewritten, while a batch was being written; the batch must be retried."""


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Fail unless every declared column exists with its declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A warehouse table's Parquet files, failing unless they have the declared columns and types."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schemas.WAREHOUSE[table], table)
    return df


def _fact_file_schema() -> T.StructType:
    return T.StructType(list(schemas.FACT_PRICES.fields) + list(schemas.FACT_LINEAGE.fields))


_FILE_SCHEMAS = {
    **{name: schema for name, schema in schemas.WAREHOUSE.items() if name != "fact_prices"},
    "fact_prices": _fact_file_schema(),
    "quarantine": QUARANTINE,
    "consumed": CONSUMED,
    "batch_audit": AUDIT_FILE,
    "coin_merges": COIN_MERGES,
    "candles": CANDLES,
}
# Tables that no batch writes to: they exist from the first rewrite on.
_REWRITE_ONLY = {"coin_merges", "candles"}


@dataclass
class _State:
    """What a reader needs to find the committed rows: the manifest and the committed batches after it."""

    version: int = 0
    folds: list[str] = field(default_factory=list)
    fold_facts: list[int] = field(default_factory=list)
    last_batch: int = -1
    max_fact_id: int = 0
    writers: set[str] = field(default_factory=set)
    rewritten: bool = False
    # One audit row per batch since the last upkeep.
    batches: list = field(default_factory=list)


@dataclass
class Warehouse:
    """A warehouse root folder, optionally seeded with tables written by another loader."""

    spark: SparkSession
    root: str
    seed: dict[str, str] = field(default_factory=dict)
    _known: _State | None = field(default=None, init=False, repr=False)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    # ---- reading -------------------------------------------------------
    def new_attempt(self) -> str:
        """A fresh attempt id, led by the epoch that its files go to."""
        return f"e{self._state().version}-{uuid.uuid4().hex}"

    def _parquet(self, schema: T.StructType, base: str, *paths: str) -> DataFrame | None:
        """Parquet files of a declared schema, or None where there are none yet."""
        try:
            return self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def _unfolded(self, table: str, version: int) -> DataFrame | None:
        """Rows of a table in the two newest epochs, those of failed attempts among them."""
        places = [("epoch", T.LongType()), ("batch_id", T.LongType()), ("attempt", T.StringType())]
        if table == "fact_prices":
            places.append(("fact_date", T.DateType()))
        schema = T.StructType([*_FILE_SCHEMAS[table].fields, *[T.StructField(*place) for place in places]])
        base = self.path(table)
        stored = self._parquet(schema, base, f"{base}/epoch={{{max(version - 1, 0)},{version}}}")
        return None if stored is None else stored.drop("fact_date")

    def _folded(self, table: str, folds: list[str]) -> DataFrame:
        places = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
        schema = T.StructType([*_FILE_SCHEMAS[table].fields, *places])
        return self.spark.read.schema(schema).parquet(*[f"{self.path('folds')}/{fold}/{table}" for fold in folds])

    def _manifest(self):
        """The newest manifest row, or None before the first upkeep."""
        stored = self._parquet(T.StructType([*MANIFEST.fields, T.StructField("attempt", T.StringType())]), self.path("manifest"), self.path("manifest"))
        return None if stored is None else stored.orderBy(F.col("version").desc(), "attempt").first()

    def _state(self) -> _State:
        """Where the committed rows are, read once until this loader's next commit."""
        if self._known is None:
            newest = self._manifest()
            state = _State()
            folded: list[str] = []
            if newest is not None:
                state = _State(newest["version"], newest["folds"], newest["fold_facts"], newest["last_batch"],
                               newest["max_fact_id"], {*newest["writers"]}, bool(newest["rewritten"]))
                folded = newest["folded_attempts"]
            audit = self._unfolded("batch_audit", state.version)
            if audit is not None:
                first: dict[int, object] = {}
                for row in audit.where(~F.col("attempt").isin(folded)).orderBy("attempt").collect():
                    first.setdefault(row["batch_id"], row)
                state.batches = list(first.values())
            self._known = state
        return self._known

    def refresh(self) -> None:
        """See what other processes have committed since the last read."""
        self._known = None

    def _committed(self, table: str, before: int | None = None) -> DataFrame | None:
        """Rows of committed batches (those before ``before``) with their ``batch_id`` and ``attempt``."""
        state = self._state()
        if table in _REWRITE_ONLY:
            return self._folded(table, state.folds) if state.rewritten else None
        parts = []
        if state.folds:
            folded = self._folded(table, state.folds)
            if before is not None and before <= state.last_batch:
                folded = folded.where(F.col("batch_id").isNull() | (F.col("batch_id") < before))
            parts.append(folded)
        attempts = [row["attempt"] for row in state.batches if before is None or row["batch_id"] < before]
        unfolded = self._unfolded(table, state.version) if attempts else None
        if unfolded is not None:
            parts.append(unfolded.where(F.col("attempt").isin(attempts)).drop("epoch"))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def audit(self) -> DataFrame:
        """Audit rows of committed batches (the first committed attempt of each)."""
        rows = self._committed("batch_audit")
        return self._nothing("batch_audit") if rows is None else rows

    def committed_batches(self) -> list[int]:
        """Ids of all committed batches, for inspection."""
        return sorted(row[0] for row in self.audit().select("batch_id").collect())

    def next_batch_id(self) -> int:
        """The id after the highest committed one."""
        state = self._state()
        return max([state.last_batch, *[row["batch_id"] for row in state.batches]]) + 1

    def rewritten(self) -> bool:
        """Whether rows have ever been changed by ``rewrite``."""
        return self._state().rewritten

    def seed_table(self, table: str) -> DataFrame | None:
        """A seed table read in place, checked against its declared schema; None once a rewrite has taken it over."""
        path = self.seed.get(table)
        if path is None or self._state().rewritten:
            return None
        return read_checked(self.spark, path, table)

    def read(
        self, table: str, lineage: bool = False, before: int | None = None, include_seed: bool = True
    ) -> DataFrame:
        """A warehouse table: seed rows plus rows of committed batches.

        ``lineage`` adds the source position of facts and the batch id.
        ``before`` keeps only batches with a smaller id (what a retry of batch
        ``before`` must see).
        """
        declared = schemas.WAREHOUSE[table] if table in schemas.WAREHOUSE else _FILE_SCHEMAS[table]
        columns = [f.name for f in declared.fields]
        extra: list[str] = []
        if lineage:
            extra = ["batch_id"] + ([f.name for f in schemas.FACT_LINEAGE.fields] if table == "fact_prices" else [])
        parts: list[DataFrame] = []
        seed = self.seed_table(table) if include_seed and table in schemas.WAREHOUSE else None
        if seed is not None:
            parts.append(seed.select(*columns, *[F.lit(None).cast(_LINEAGE_TYPES[n]).alias(n) for n in extra]))
        batches = self._committed(table, before)
        if batches is not None:
            if not include_seed:
                batches = batches.where(F.col("batch_id").isNotNull())
            if table == "quarantine":
                batches = _still_rejected(batches)
            parts.append(batches.select(*columns, *extra))
        if not parts:
            empty = T.StructType(list(declared.fields) + [T.StructField(n, _LINEAGE_TYPES[n]) for n in extra])
            return literal_frame(self.spark, [], empty)
        return reduce(DataFrame.unionByName, parts)

    def stored(self, table: str) -> DataFrame:
        """All rows of a table with all their columns, ``batch_id`` and ``attempt`` (null: from the seed)."""
        nothing = self._nothing(table)
        seed = self.seed_table(table) if table in schemas.WAREHOUSE else None
        batches = self._committed(table)
        parts = [part for part in (seed, batches) if part is not None]
        return reduce(lambda whole, part: whole.unionByName(part, allowMissingColumns=True), parts, nothing)

    def max_fact_id(self, before: int | None = None, seed_max: int | None = None) -> int:
        """Highest fact id, from the seed's id column and the committed audit rows.

        ``seed_max`` passes the seed's highest id when the caller already has it.
        """
        if seed_max is None:
            seed = self.seed_table("fact_prices")
            seed_max = 0 if seed is None else seed.agg(F.max("fact_id")).first()[0]
        state = self._state()
        found = [seed_max, *[row["max_fact_id"] for row in state.batches if before is None or row["batch_id"] < before]]
        if before is None or before > state.last_batch or state.rewritten:
            found.append(state.max_fact_id)
        else:
            folded = self._folded("batch_audit", state.folds).where(F.col("batch_id") < before)
            found.append(folded.agg(F.max("max_fact_id")).first()[0])
        return max(int(top or 0) for top in found)

    # ---- writing -------------------------------------------------------
    def write_batch(self, table: str, df: DataFrame, batch_id: int, attempt: str) -> None:
        """Write this attempt's rows of a table into a folder of their own."""
        have = set(df.columns)
        cols = [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in _FILE_SCHEMAS[table].fields
        ]
        rows = df.select(*cols)
        if table == "fact_prices":
            writer = rows.withColumn("fact_date", F.to_date("recorded_at")).write.partitionBy("fact_date")
        else:
            writer = rows.write
        writer.mode("errorifexists").parquet(self._attempt_path(table, batch_id, attempt))

    def _attempt_path(self, table: str, batch_id: int, attempt: str) -> str:
        return f"{self.path(table)}/epoch={_epoch(attempt)}/batch_id={batch_id}/attempt={attempt}"

    def commit(
        self, batch_id: int, attempt: str, received: int, rejected: int, inserted: int, max_fact_id: int, writer: str
    ) -> None:
        """Write the audit row last: from now on the batch's attempt is visible."""
        newest = self._manifest()
        if newest is not None and newest["version"] > _epoch(attempt) + 1:
            self._known = None
            raise StaleAttempt(f"batch {batch_id} began before the last two upkeeps of {self.root}")
        row = [(received, rejected, inserted, max_fact_id, writer)]
        literal_frame(self.spark, row, AUDIT_FILE).coalesce(1).write.mode("errorifexists").parquet(
            self._attempt_path("batch_audit", batch_id, attempt)
        )
        self._known = None

    def fold_batches(self) -> bool:
        """Fold the batches since the last upkeep together; False when there are none, and nothing changes.

        Call it between batches, or beside a running loader. One upkeep may run at a time.
        """
        self._known = None
        state = self._state()
        if not state.batches:
            return False
        folds, sizes = [*state.folds], [*state.fold_facts]
        facts, joined = sum(row["inserted"] for row in state.batches), []
        while folds and sizes[-1] <= FOLD_RATIO * facts:
            joined.append(folds.pop())
            facts += sizes.pop()
        fold = "f" + uuid.uuid4().hex
        attempts = [row["attempt"] for row in state.batches]
        for table in _FILE_SCHEMAS:
            if table in _REWRITE_ONLY and not state.rewritten:
                continue
            parts = [self._folded(table, joined)] if joined else []
            fresh = self._unfolded(table, state.version)
            if fresh is not None:
                parts.append(fresh.where(F.col("attempt").isin(attempts)).drop("epoch"))
            if not parts:  # no batch has written to this table yet
                parts = [self._nothing(table)]
            self._write_fold(fold, table, reduce(DataFrame.unionByName, parts))
        folded = [attempt for attempt in attempts if _epoch(attempt) == state.version]
        self._publish(state.version + 1, [*folds, fold], [*sizes, facts], folded, state.rewritten)
        return True

    def rewrite(self, changed: dict[str, DataFrame]) -> None:
        """Replace whole tables at once; readers see all of the changes or none.

        ``changed`` maps table names to their new rows, built from ``stored``. Call it between batches:
        a batch that began before must be retried. A rewrite stopped part-way changes nothing.
        """
        state = self._state()
        fold = "f" + uuid.uuid4().hex
        for table in _FILE_SCHEMAS:
            rows = changed[table] if table in changed else self.stored(table)
            self._write_fold(fold, table, rows.select(self._nothing(table).columns))
        # Two versions on, no batch that knew the old rows can still be committed.
        self._publish(state.version + 2, [fold], [self._folded("fact_prices", [fold]).count()], [], True)

    def _write_fold(self, fold: str, table: str, rows: DataFrame) -> None:
        # Files of an even size; those of the facts cover a span of time each, which lets readers skip them.
        even = rows.repartitionByRange("recorded_at", "fact_id") if table == "fact_prices" else rows.hint("rebalance")
        even.write.mode("errorifexists").parquet(f"{self.path('folds')}/{fold}/{table}")

    def _publish(self, version: int, folds: list[str], sizes: list[int], folded: list[str], rewritten: bool) -> None:
        """Write the manifest of a new version: from now on readers use its folds."""
        top = self.max_fact_id(seed_max=None if rewritten else 0)
        row = (version, folds, sizes, folded, self.next_batch_id() - 1, top, sorted(self.writers()), rewritten)
        literal_frame(self.spark, [row], MANIFEST).drop("version").coalesce(1).write.mode("errorifexists").parquet(
            f"{self.path('manifest')}/version={version}/attempt={folds[-1]}"
        )
        self._known = None

    def _nothing(self, table: str) -> DataFrame:
        places = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
        return literal_frame(self.spark, [], T.StructType([*_FILE_SCHEMAS[table].fields, *places]))

    def committed_row(self, batch_id: int):
        """The audit row of a committed batch, or None."""
        state = self._state()
        if batch_id <= state.last_batch:  # perhaps in a fold: only a replayed batch asks this
            folded = self._folded("batch_audit", state.folds).where(F.col("batch_id") == batch_id).first()
            if folded is not None:
                return folded
        return next((row for row in state.batches if row["batch_id"] == batch_id), None)

    def writers(self) -> set[str]:
        state = self._state()
        return state.writers | {row["writer"] for row in state.batches if row["writer"] is not None}


def _epoch(attempt: str) -> int:
    return int(attempt[1:].split("-")[0])


def _still_rejected(quarantine: DataFrame) -> DataFrame:
    """Rejects that no later batch has recovered."""
    position = ["partition", "offset"]
    loaded = quarantine.where("recovered").select(*position).distinct()
    return quarantine.where(F.col("recovered").isNull()).join(loaded, position, "left_anti")
