"""Landing zone for raw CSV files, laid out as ``source=<feed>/symbol=<symbol>/<response_id>.csv``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.sources import commits
from tickerloom.sources.feeds import HTTP_OK

_LANDING_PATH_PATTERN = r"/source=([^/]*)/symbol=([^/]*)/([^/]*)\.csv\z"


def land_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Write each successful response body verbatim to its own file and return one row per file.

    Writes are lazy and run when the result is evaluated. Tasks write the files directly because
    Spark's text writer would append a newline. Each write is atomic and skips existing files,
    so task retries are idempotent.
    """
    root_uri = re.sub(
        r"\As3[an]:", "s3:", commits.make_folder(responses.sparkSession, folder)
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for response in batch.to_pylist():
                source, symbol = (
                    quote(response[name], safe="") for name in ("source", "symbol")
                )
                partition_path = f"{base_path}/source={source}/symbol={symbol}"
                _write_once(
                    file_system,
                    partition_path,
                    f"{response['response_id']}.csv",
                    response["body"].encode(),
                )
            yield batch.drop_columns(["body"])

    successful_responses = responses.filter(
        (F.col("status") == HTTP_OK) & F.isnotnull("body")
    ).select(
        "response_id",
        "source",
        "symbol",
        F.octet_length("body").alias("n_bytes"),
        "body",
    )
    return successful_responses.mapInArrow(
        write_batches, successful_responses.drop("body").schema
    )


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-empty landing files as feed responses, parsing source and symbol from the partition path.

    The response ID is the file stem if it is an integer without leading zeros, otherwise a hash of the path.
    """
    files = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    path = F.col("_metadata.file_path")
    source, symbol, stem = (
        _url_decode(F.regexp_extract(_url_decode(path), _LANDING_PATH_PATTERN, group))
        for group in (1, 2, 3)
    )
    parsed_id = F.when(
        stem.try_cast("bigint").cast("string") == stem, stem.try_cast("bigint")
    )
    return files.select(
        F.coalesce(parsed_id, F.shiftrightunsigned(F.xxhash64(path), 1)).alias(
            "response_id"
        ),
        source.alias("source"),
        symbol.alias("symbol"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.lit(HTTP_OK).alias("status"),
        F.col("value").alias("body"),
    )


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _write_once(
    file_system: fs.FileSystem, folder: str, filename: str, content: bytes
) -> None:
    if file_system.get_file_info(f"{folder}/{filename}").is_file:
        return
    file_system.create_dir(folder)
    staging_path = f"{folder}/.{uuid4().hex}"
    with file_system.open_output_stream(staging_path) as stream:
        stream.write(content)
    file_system.move(staging_path, f"{folder}/{filename}")
