"""Shared DataFrame helpers for the corpus operators: batched text processing and low-shuffle document selection."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.columns import temp_column_name
from tickerloom.operators.arrow import Columns, to_arrow_table
from tickerloom.runtime import materialize

# Maximum number of document keys to broadcast; above this, a shuffle join is used.
MAX_BROADCAST_KEYS = 500_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The prefilter bitmap used above the broadcast limit has 8 bits per key, capped at this many 64-bit words.
_KEYS_PER_WORD, _MOST_WORDS = 8, 2**21
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Columns], inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Add the columns computed by ``func``, run as a scalar Arrow UDF that takes one array per input.

    Existing columns of the same name are replaced. All other columns stay in the JVM, regardless of name or type.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return (
            to_arrow_table(func(*columns), arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # Only marking the UDF nondeterministic stops Spark from inlining it into a filter on its result and running it twice.
    udf = F.arrow_udf(process_batch, spark_schema).asNondeterministic()
    result_column = temp_column_name()
    computed = limit_arrow_batch_size(df).withColumn(result_column, udf(*inputs))
    return computed.withColumns(
        {name: F.col(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def map_arrow_batches(
    df: DataFrame, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch, passed as one Arrow array per column, and return the resulting rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from to_arrow_table(func(*batch.columns), arrow_schema).to_batches()

    return limit_arrow_batch_size(df).mapInArrow(process_batches, schema)


def lookup_literal(key: Column, mapping: Mapping, default: object) -> Column:
    """Look up ``key`` in a mapping small enough to embed in the query plan, falling back to ``default``."""
    if not mapping:
        return F.lit(default)
    literal_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(literal_map, key), F.lit(default))


def document_key() -> Column:
    """Build a key that distinguishes rows by ``doc_id`` and ``text``. It sorts by ``doc_id``, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_representatives(df: DataFrame, *group_columns: str) -> DataFrame:
    """Return each group's ``n_rows``, its minimum document ``key``, and whether that key is ``repeated``."""
    key_counts = df.groupBy(*group_columns, "key").agg(F.count("*").alias("n_rows"))
    min_key = F.min(F.struct("key", (F.col("n_rows") > 1).alias("repeated"))).alias(
        "first"
    )
    return (
        key_counts.groupBy(*group_columns)
        .agg(F.sum("n_rows").alias("n_rows"), min_key)
        .select(*group_columns, "n_rows", "first.*")
    )


def fetch_representative_rows(
    documents: DataFrame,
    representatives: DataFrame,
    *extra_columns: str,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return one row of ``documents`` per representative, with the representative's ``extra_columns`` added.

    Up to ``broadcast_keys`` representatives are broadcast to avoid shuffling the texts. Above that, documents are
    prefiltered with a bitmap of the keys and shuffled once, without sorting, on a key that spreads duplicate texts
    across partitions.
    """
    representatives, match_column = (
        materialize(representatives.select("key", "repeated", *extra_columns)),
        temp_column_name(),
    )
    key_counts = dict(representatives.groupBy("repeated").count().collect())

    def fetch_rows(repeated: bool) -> DataFrame:
        keys = representatives.where(F.col("repeated") == repeated).select(
            F.struct("key", *extra_columns).alias(match_column)
        )
        if key_counts.get(repeated, 0) <= broadcast_keys:
            candidates, keys = documents, F.broadcast(keys)
        else:
            candidates = _prefilter_by_bitmap(
                documents, representatives, sum(key_counts.values())
            )
            keys = keys.hint("shuffle_hash")
        matched = candidates.join(keys, document_key() == F.col(match_column)["key"])
        return matched.dropDuplicates([match_column]) if repeated else matched

    matched = (
        fetch_rows(False).union(fetch_rows(True))
        if True in key_counts
        else fetch_rows(False)
    )
    return matched.select(
        "*", *(F.col(match_column)[name].alias(name) for name in extra_columns)
    ).drop(match_column)


def get_consistent_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one ``label``, 0 or 1, per labelled ``doc_id`` in ``documents``, dropping other values and conflicts."""
    mean_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    consistent_labels = mean_labels.where(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    return consistent_labels.join(documents.select("doc_id").distinct(), "doc_id")


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows by the hash of their ``doc_id``."""
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless already set, since UDFs need many times their input size in memory."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return df


def _prefilter_by_bitmap(
    documents: DataFrame, representatives: DataFrame, n_keys: int
) -> DataFrame:
    """Keep the documents whose key hashes to the same bit as a representative's ``key``, using a size-capped bitmap."""
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_column = temp_column_name()
    bits_column = temp_column_name()

    def get_word_and_mask(key: Column) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64(key), n_words), F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.hash(key)
        )

    (build_word, build_mask), (probe_word, probe_mask) = get_word_and_mask(
        F.col("key")
    ), get_word_and_mask(document_key())
    bitmap = representatives.groupBy(build_word.alias(word_column)).agg(
        F.bit_or(build_mask).alias(bits_column)
    )
    is_set = (probe_word == F.col(word_column)) & (
        probe_mask.bitwiseAND(F.col(bits_column)) != 0
    )
    return documents.join(F.broadcast(bitmap), is_set, "left_semi")
