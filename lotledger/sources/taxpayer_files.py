"""Write one CSV file per taxpayer and report, with a file name suitable for delivery.

Spark's writers do not support custom file names. Instead, Spark formats and sorts the lines, and each task streams
its accounts' lines to their files through Arrow's file systems, which support local, HDFS, S3 and GCS paths.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger import storage
from lotledger.operators.rows import union_all
from lotledger.sources.report_files import (
    CSV_OPTIONS,
    COLUMN_HEADERS,
    select_file_columns,
)


def write_taxpayer_files(
    reports: Mapping[str, DataFrame], folder: str, return_cols: Sequence[str]
) -> DataFrame:
    """Write each account's rows of each report to ``<folder>/<account id>/<file name>``, in ``row_index`` order.

    Files are written lazily, when the result is evaluated. Each is written to a temporary path and then moved over
    any existing file, so task retries are idempotent and other accounts' files are unaffected.

    Returns:
        One row per line read back from the written files, with ``account_id``, ``file_name`` and ``return_cols``.
    """
    first_df = select_file_columns(next(iter(reports.values())))
    columns = first_df.columns
    dtypes = dict(first_df.dtypes)
    header = ",".join(COLUMN_HEADERS[col] for col in columns)
    csv_cols = [COLUMN_HEADERS[col] for col in return_cols]
    # Convert the path for Arrow: Hadoop does not URI-escape local paths, and uses the s3a scheme for S3.
    location = re.sub(
        "^s3a:",
        "s3:",
        storage.qualify_path(first_df.sparkSession, folder).removeprefix("file:"),
    )

    def split_batches_by_path(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, list[str]]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            lines = batch["line"].to_pylist()
            for path, (start, stop) in zip(
                runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
            ):
                yield path, lines[start:stop]

    def write_and_read_back(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(location)
        convert_opts = csv.ConvertOptions(
            include_columns=csv_cols, column_types=dict.fromkeys(csv_cols, pa.string())
        )
        reader_opts = (
            csv.ReadOptions(use_threads=False),
            csv.ParseOptions(newlines_in_values=True),
            convert_opts,
        )
        for path, chunks in groupby(split_batches_by_path(batches), itemgetter(0)):
            target_path = f"{root}/{path}"
            account_folder = f"{root}/{path.partition('/')[0]}"
            temp_path = f"{account_folder}/.{uuid.uuid4().hex}"
            file_system.create_dir(account_folder)
            with file_system.open_output_stream(temp_path) as output_stream:
                output_stream.write(f"{header}\n".encode())
                for _, lines in chunks:
                    output_stream.write("\n".join([*lines, ""]).encode())
            file_system.move(temp_path, target_path)
            with file_system.open_input_stream(target_path) as input_stream:
                for batch in csv.open_csv(input_stream, *reader_opts):
                    yield batch.rename_columns(list(return_cols)).append_column(
                        "path", pa.repeat(path, len(batch))
                    )

    lines_df = union_all(
        report_df.select(
            F.concat_ws("/", "account_id", F.lit(file_name)).alias("path"),
            "row_index",
            F.to_csv(F.struct(columns), CSV_OPTIONS).alias("line"),
        )
        for file_name, report_df in reports.items()
    )
    return (
        lines_df.repartition("path")
        .sortWithinPartitions("path", "row_index")
        .mapInArrow(
            write_and_read_back,
            ", ".join(f"{col} string" for col in [*return_cols, "path"]),
        )
        .select(
            F.substring_index("path", "/", 1)
            .cast(dtypes["account_id"])
            .alias("account_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            *(F.col(col).cast(dtypes[col]) for col in return_cols),
        )
    )
