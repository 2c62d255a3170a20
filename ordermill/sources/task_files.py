"""Direct text file I/O on executors, for cases that Spark's readers and writers do not support."""

import codecs
import io
import sys
from collections.abc import Iterator
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTE_ORDER_MARK = "\ufeff"
_NAME_CHARS = (
    200  # Restored file name characters per path segment; most file systems allow 255.
)
_BATCH_LINES = 10_000
_COMPRESSED_SUFFIXES = (
    ".bz2",
    ".gz",
    ".lz4",
    ".zst",
)  # Decompressed by PyArrow; not splittable.


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_ranges(
    range_bytes: int, paths: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield byte ranges (`path`, `start`, `end`) covering the files at each input URI `path`.

    Directories are listed recursively if `descend` is set. A file that is compressed, or no
    larger than `range_bytes`, produces a single range with a null `end`.
    """
    schema = pa.schema({"path": pa.string(), "start": pa.int64(), "end": pa.int64()})
    for uri, recursive in (
        row.values() for batch in paths for row in batch.to_pylist()
    ):
        filesystem, root = _resolve_uri(uri)
        file_infos = [filesystem.get_file_info(root)]
        if recursive and not file_infos[0].is_file:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        ranges = (
            {
                "path": uri + quote(file.path.removeprefix(root)),
                "start": start,
                "end": end,
            }
            for file in file_infos
            if file.is_file
            for start, end in _split_byte_ranges(file, range_bytes)
        )
        while rows := list(islice(ranges, _BATCH_LINES)):
            yield pa.RecordBatch.from_pylist(rows, schema)


def _split_byte_ranges(
    file: fs.FileInfo, range_bytes: int
) -> list[tuple[int, int | None]]:
    if file.size <= range_bytes or file.path.endswith(_COMPRESSED_SUFFIXES):
        return [(0, None)]
    return [(start, start + range_bytes) for start in range(0, file.size, range_bytes)]


def read_ranges(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `path`, `start`, `file_line` and `line_text` for the lines that begin in each range.

    `file_line` is offset by `start`, so it preserves line order across a file's ranges. Each file
    also gets a sentinel row with null text, so that empty files appear in the output.
    """
    for uri, start, end in (
        row.values() for batch in ranges for row in batch.to_pylist()
    ):
        line_iter = (
            _read_all_lines(uri)
            if end is None
            else _read_lines_in_range(uri, start, end)
        )
        line_iter, line_no = (
            (line_iter, start + 1) if start else (chain([None], line_iter), 0)
        )
        while lines := list(islice(line_iter, _BATCH_LINES)):
            yield pa.record_batch(
                {
                    "path": [uri] * len(lines),
                    "start": [start] * len(lines),
                    "file_line": range(line_no, line_no := line_no + len(lines)),
                    "line_text": pa.array(lines, pa.string()),
                }
            )


def _read_all_lines(uri: str) -> Iterator[str]:
    filesystem, path = _resolve_uri(uri)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8-sig", "replace"
    ) as reader:
        yield from (line.removesuffix("\n") for line in reader)


def _read_lines_in_range(uri: str, start: int, end: int) -> Iterator[str]:
    """Yield each complete line whose first byte is in the range [`start`, `end`)."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        file.seek(max(start - 1, 0))
        # Latin-1 has one character per byte, so line lengths can be used to track byte offsets.
        reader = io.TextIOWrapper(file, "latin-1", newline="")
        offset = start - 1 + len(reader.readline(end - start + 1)) if start else 0
        while offset < end and (line := reader.readline().encode("latin-1")):
            if content := line if offset else line.removeprefix(codecs.BOM_UTF8):
                yield content.rstrip(b"\r\n").decode(errors="replace")
            offset += len(line)


def write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted lines to one file per `batch_date`, `file_name` and `part`, yielding no rows.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    filesystem, folder = _resolve_uri(folder_uri)
    for (batch_date, name, part), chunks in groupby(
        _group_lines_by_file(batches), key=lambda x: x[0]
    ):
        encoded = quote(name, safe="")
        segments = [
            encoded[i : i + _NAME_CHARS] for i in range(0, len(encoded), _NAME_CHARS)
        ]
        path = f"{folder}/batch_date={batch_date}/name={'/name='.join(segments)}@part={part}"
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path, compression=None) as file:
            for i, (_, text) in enumerate(chunks):
                # Readers strip the leading BOM, so prepend another if the data starts with one.
                bom = (
                    _BYTE_ORDER_MARK
                    if i == 0 and text.startswith(_BYTE_ORDER_MARK)
                    else ""
                )
                file.write((bom + text).encode())
    yield from ()


def _group_lines_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, str]]:
    """Yield (file key, text) for each group of consecutive rows with the same output file."""
    for batch in batches:
        key_cols = [batch[column] for column in ("batch_date", "file_name", "part")]
        ends = sorted(
            {end for c in key_cols for end in pc.run_end_encode(c).run_ends.to_pylist()}
        )
        for start, end in zip([0, *ends], ends):
            lines = (
                batch["line_text"][start:end].drop_null().to_numpy(zero_copy_only=False)
            )
            yield tuple(column[start].as_py() for column in key_cols), "\n".join(
                [*lines, ""]
            )
