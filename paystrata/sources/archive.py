"""Restore a landing zone from an archive table containing the contents of its files.

Millions of small files are cheaper to store as table rows. To reload them, executors write them back
as ``<path>@<part>``. The path is percent-encoded to prevent path traversal and to stop Spark from
skipping it as a hidden file. A zone marked as ``restored`` reports the original paths as lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, substring_index, url_encode

from paystrata.functions.text import percent_decode
from paystrata.operators.sizes import estimate_task_count
from paystrata.storage.files import Folder

LINES_PER_PART = 50_000


def restore_lines(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write rows of ``file_path``, ``line_no`` and ``raw_line`` as text files under ``folder``.

    Large files are split into parts so that no single task has to write one in full.
    """
    part_sql = f"line_no div {lines_per_part}"
    _write_files(
        lines_df.selectExpr(
            "STRING(NULL)", "file_path", part_sql, "line_no", r"raw_line || '\n'"
        ),
        folder,
    )


def restore_files(files_df: DataFrame, folder: str) -> None:
    """Write rows of ``source_system``, ``file_path`` and ``body`` as files, in one folder per source system."""
    # Spark does not list zero-byte files. An empty binary file is corrupt, so write one byte to get it reported.
    body_sql = (
        "IF(length(body) = 0, X'00', body)"
        if dict(files_df.dtypes)["body"] == "binary"
        else "body"
    )
    _write_files(
        files_df.selectExpr("source_system", "file_path", "0", "1", body_sql), folder
    )


def archived_name(restored_name: Column) -> Column:
    """Decode a restored file or system name to its original name in the archive."""
    return percent_decode(substring_index(restored_name, "@", 1))


def _write_files(chunks_df: DataFrame, folder: str) -> None:
    """Write one file per (system, path, part) from numbered text chunks, holding one Arrow batch at a time.

    A file's chunks are contiguous in the batch's buffer, so they are written as a single slice.
    """
    target = Folder(chunks_df.sparkSession, folder)
    target.make()
    root = target.path
    file_key = ("system", "path", "part")

    # Nested and self-contained so that executors do not need this package installed.
    def write_partition(batches):
        import itertools
        import posixpath
        import re
        import uuid
        from urllib.parse import quote

        import pyarrow.compute as pc
        from pyarrow import fs, large_binary

        def percent_encode(name, safe):
            return re.sub(
                r"(?<![^/])[._/]+",
                lambda match: "%" + match[0].encode().hex("%"),
                quote(name, safe),
            )

        def iter_file_slices():
            for batch in batches:
                text_array, start = batch["text"].cast(large_binary()), 0
                _, offsets, data = text_array.buffers()
                offsets = memoryview(offsets).cast("q")[text_array.offset :]
                for end in pc.run_end_encode(batch["file"]).run_ends.to_pylist():
                    yield [batch[name][start].as_py() for name in file_key], data[
                        offsets[start] : offsets[end]
                    ]
                    start = end

        filesystem, base_path = fs.FileSystem.from_uri(
            quote(root.replace("s3a://", "s3://", 1), safe="/:@")
        )
        for (system, path, part), file_slices in itertools.groupby(
            iter_file_slices(), lambda file_slice: file_slice[0]
        ):
            system_dir = (
                base_path
                if system is None
                else f"{base_path}/{percent_encode(system, '')}@"
            )
            output_path = f"{system_dir}/{percent_encode(path, '/')}@{part}"
            filesystem.create_dir(posixpath.dirname(output_path))
            # Write to a hidden temp file first so that streams never read partial files and task retries are safe.
            temp_path = f"{posixpath.dirname(output_path)}/.pending-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, buffer_size=2**16) as stream:
                for _, content in file_slices:
                    stream.write(content)
            filesystem.move(temp_path, output_path)
        yield from ()

    chunks_df = chunks_df.toDF(*file_key, "line_no", "text")
    sorted_df = chunks_df.repartition(
        estimate_task_count(chunks_df), *file_key
    ).sortWithinPartitions(*file_key, "line_no")
    file_id = concat_ws("/", "part", url_encode("system"), "path").alias("file")
    result_df = sorted_df.select(
        *file_key, file_id, col("text").cast("binary")
    ).mapInArrow(write_partition, "path string")
    result_df.write.format("noop").mode("append").save()
