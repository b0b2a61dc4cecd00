"""Decode images in strips on the executors that read them, using Java's built-in PNG and JPEG decoders.

Spark's ``image`` source uses the same decoders but loads a whole image into one row, so a large image either
fails the job or is dropped, depending on heap size. Here each task runs the decoders in a small subprocess with
a fixed heap. An image decodes to the same pixels on any cluster, and a decoder crash affects only that image.
"""

from __future__ import annotations

import hashlib
import os
import struct
import subprocess
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import closing, suppress
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, isnull, when
from pyspark.sql.pandas.types import from_arrow_type

from leafline.functions.headers import png_has_iend
from leafline.functions.pixels import DecodedImage
from leafline.sources import filesystem
from leafline.sources.java import get_class_bytecode
from leafline.sources.storage import open_content

DECODE_ERROR_MESSAGE = "Image could not be decoded"

_DECODER_CLASS_NAME = "StripDecoder"
_WANTS_BLOCK = b"B"
_STRIP = b"S"
_DONE = b"D"
_FAILED = b"F"
_BLOCK_BYTES = 1 << 20
# Maximum decoded bytes buffered per image. The heap is sized to fit this plus rows that are millions of pixels wide.
_HELD_BYTES = 128 << 20
_JAVA_OPTIONS = "-Xms16m -Xmx384m -XX:+UseSerialGC -XX:-UsePerfData -Djava.awt.headless=true -Duser.language=en"
_JAVA_QUIET_OPTIONS = (
    "-Xlog:disable -XX:+DisplayVMOutputToStderr -XX:+SuppressFatalErrorMessage"
)


class DecodingError(Exception):
    """Raised when an image is corrupt or unsupported by the decoder."""

    def __str__(self) -> str:
        return f"{DECODE_ERROR_MESSAGE}: {self.args[0]}"


class _DecoderExitedError(DecodingError):
    """Raised when the subprocess exits while decoding. The current image is not necessarily the cause."""


def with_pixel_summary(
    images_df: DataFrame,
    output_column: str,
    summarize: Callable[[DecodedImage], object],
    summary_type: pa.DataType,
) -> DataFrame:
    """Replace the ``content`` column of validated image rows with the ``summarize`` result and a ``failure`` column.

    Each valid image gets either a summary or a failure. An image fails if it is corrupt or has no end marker,
    or if ``summarize`` raises. No shuffle, staging or file listing is needed.
    """
    bytecode = get_class_bytecode(
        images_df.sparkSession.sparkContext, _DECODER_CLASS_NAME
    )
    max_buffer_bytes = _HELD_BYTES
    result_type = pa.struct({output_column: summary_type, "failure": pa.string()})

    def summarize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_DecoderProcess(bytecode, max_buffer_bytes)) as decoder:
            for batch in batches:
                rows = (row.as_py() for row in batch)
                yield pa.array(
                    [image and decoder.outcome(summarize, **image) for image in rows],
                    result_type,
                )

    valid_image = when(isnull("validation_error"), F.struct("content", "header"))
    result = arrow_udf(
        summarize_batches, from_arrow_type(result_type)
    ).asNondeterministic()(valid_image)
    return images_df.withColumn("outcome", result).select(
        *images_df.drop("content").columns, "outcome.*"
    )


class _DecoderProcess:
    """A per-task decoder subprocess, started lazily and restarted after it exits."""

    def __init__(self, bytecode: bytes, max_buffer_bytes: int) -> None:
        self._program = bytecode
        self._held_bytes = max_buffer_bytes
        self._process: subprocess.Popen | None = None

    def outcome(
        self,
        summarize: Callable[[DecodedImage], object],
        content: dict[str, Any],
        header: dict[str, Any],
        max_attempts: int = 2,
    ) -> tuple[object, str | None]:
        """Return ``(summary, None)`` or ``(None, error message)``. Raises only if the subprocess cannot start."""
        self._start()
        try:
            with open_content(content) as source:
                return self._summary(summarize, source, header), None
        except Exception as error:
            if isinstance(error, _DecoderExitedError) and max_attempts > 1:
                return self.outcome(summarize, content, header, max_attempts - 1)
            return None, str(error) or type(error).__name__

    def close(self) -> None:
        if self._process is not None:
            with suppress(BrokenPipeError), self._process:
                self._process.kill()
            self._process = None

    def _start(self) -> None:
        if self._process is not None:
            return
        # Store the class file alongside the other code that Spark has distributed to this executor.
        class_dir = f"{SparkFiles.getRootDirectory()}/{_DECODER_CLASS_NAME}-{hashlib.sha256(self._program).hexdigest()[:12]}"
        if not filesystem.exists(
            class_file := f"{class_dir}/{_DECODER_CLASS_NAME}.class"
        ):
            filesystem.write_bytes(class_file, self._program)
        java = (
            f"{java_home}/bin/java"
            if (java_home := os.environ.get("JAVA_HOME"))
            else "java"
        )
        command = [
            java,
            *_JAVA_OPTIONS.split(),
            *_JAVA_QUIET_OPTIONS.split(),
            "-cp",
            class_dir,
            _DECODER_CLASS_NAME,
            str(self._held_bytes),
        ]
        environment = {
            key: value
            for key, value in os.environ.items()
            if not ("JAVA" in key and "OPTIONS" in key)
        }
        self._process = subprocess.Popen(
            command, stdin=subprocess.PIPE, stdout=subprocess.PIPE, env=environment
        )
        try:
            self._exchange()
        except _DecoderExitedError as error:
            raise RuntimeError(
                f"{java} could not start the image decoder; see this executor's log"
            ) from error

    def _summary(
        self,
        summarize: Callable[[DecodedImage], object],
        source: BinaryIO,
        header: dict[str, Any],
    ) -> object:
        """Decode and summarize one image.

        The image is always fully decoded, so corruption raises even if ``summarize`` stops early or catches the error.
        """
        if header["format"] == "PNG" and not png_has_iend(source):
            raise DecodingError("It lacks its end marker")
        errors: list[Exception] = []
        strips = self._strips(source, header["width"], errors)
        try:
            return summarize(DecodedImage(**header, strips=strips))
        finally:
            deque(strips, maxlen=0)
            if errors:
                raise errors[0]

    def _strips(
        self, source: BinaryIO, width: int, errors: list[Exception]
    ) -> Iterator[np.ndarray]:
        message_type = None
        try:
            message_type, payload = self._exchange(
                b"\1" + _read_length_prefixed_block(source, 0)
            )
            while message_type != _DONE:
                if message_type == _FAILED:
                    raise DecodingError(payload.decode())
                if message_type == _STRIP:
                    yield np.frombuffer(payload, np.uint8).reshape(-1, width, 3)
                message_type, payload = self._exchange(
                    _read_length_prefixed_block(source, int.from_bytes(payload))
                    if message_type == _WANTS_BLOCK
                    else b""
                )
        except Exception as error:
            errors.append(error)
            raise
        finally:
            if message_type not in (_DONE, _FAILED):
                self.close()

    def _exchange(self, request: bytes = b"") -> tuple[bytes, bytes]:
        """Send a request, block until the next message arrives, and return its type and payload."""
        with suppress(BrokenPipeError, struct.error):
            self._process.stdin.write(request)
            self._process.stdin.flush()
            message_type, length = struct.unpack(">cI", self._process.stdout.read(5))
            if len(payload := self._process.stdout.read(length)) == length:
                return message_type, payload
        raise _DecoderExitedError(
            f"The decoder ended with status {self._process.wait()}"
        )


def _read_length_prefixed_block(source: BinaryIO, position: int) -> bytes:
    """Read the block at ``position`` and prefix it with its length. The block is empty past the end of the file."""
    source.seek(min(position, source.seek(0, os.SEEK_END)))
    block = source.read(_BLOCK_BYTES)
    return len(block).to_bytes(4) + block
