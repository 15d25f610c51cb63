"""Write each row as a standalone file, which DataFrameWriter does not support. Runs on executors."""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

MAX_NAME_BYTES = 255


def write_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``path`` and replace both columns with the stored path, size and checksum.

    Files are written under a temporary name and then renamed, so task retries are safe and concurrent readers never
    see a partial file.
    """
    file_system, root = FileSystem.from_uri(quote(folder_uri, safe=":/@"))
    for batch in batches:
        paths, sizes, checksums = [], [], []
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            paths.append("/".join(map(safe_name, path.split("/"))))
            target_path = posixpath.join(root, paths[-1])
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f".{uuid.uuid4().hex}"
            )
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, target_path)
            with file_system.open_input_file(target_path) as stream:
                stored_content = stream.read_buffer()
            sizes.append(stored_content.size)
            checksums.append(
                hashlib.md5(stored_content, usedforsecurity=False).hexdigest()
            )
        yield (
            batch.append_column("stored_as", pa.array(paths, pa.string()))
            .append_column("size_bytes", pa.array(sizes, pa.int64()))
            .append_column("md5", pa.array(checksums, pa.string()))
            .drop_columns(["path", "content"])
        )


def safe_name(name: str) -> str:
    """Return ``name``, or a hash-based replacement if it allows path traversal or is not a valid file name."""
    if name in ("", ".", "..") or "\0" in name or len(name.encode()) > MAX_NAME_BYTES:
        return "renamed-" + hashlib.sha256(name.encode()).hexdigest()[:32]
    return name
