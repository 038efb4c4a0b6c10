"""Page archive made of ``bundles/*.warc.zst`` files and an ``index`` table of record locations.

Tasks stream bundles directly to storage, using unique file names for each attempt. A bundle becomes
part of the archive only when Spark commits the index, so a failed or retried task leaves at most
orphan files that are never read.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from watchtide.llm import arrays, corpus
from watchtide.llm.archive import records
from watchtide.llm.archive.seekable import SeekableReader, SeekableWriter
from watchtide.operators.primitives.joins import get_shuffle_partitions
from watchtide.sources.files import Location
from watchtide.sources.scratch import Workspace

_LONG, _TEXT = pa.int64(), pa.string()
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "page_id": _LONG,
        "bundle": _TEXT,
        "frame": _LONG,
        "offset": _LONG,
        "length": _LONG,
    }
)
_RECORD_SCHEMA = pa.schema(
    zip(records.Record._fields, [_LONG, _TEXT, _TEXT, _LONG, _LONG, _TEXT, pa.binary()])
)
_ROWS_PER_BATCH = 256
_FRAMES_PER_READ = 16


@dataclass(frozen=True)
class BundleConfig:
    """Rollover thresholds: uncompressed bytes per frame and compressed bytes per bundle."""

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 30


def _iter_rows(batches: arrays.Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_bundles(
    pages: Iterator[dict], folder: str, date: str, layout: BundleConfig
) -> Iterator[tuple]:
    """Write pages to bundles, rolling over at the size threshold, and yield their index entries."""
    for first_page in pages:
        filesystem, path = _resolve_filesystem(folder)
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        with filesystem.open_output_stream(
            f"{path}/{bundle_name}", compression=None
        ) as file:
            writer = SeekableWriter(file, layout.frame_bytes)
            for page in chain([first_page], pages):
                record_id, record = records.encode(**page, date=date)
                yield record_id, page["page_id"], bundle_name, *writer.append(
                    record
                ), len(record)
                if file.tell() >= layout.bundle_bytes:
                    break
            writer.finish()


def _read_records(entries: Iterable[dict], folder: str) -> Iterator[records.Record]:
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        filesystem, path = _resolve_filesystem(folder)
        with filesystem.open_input_file(f"{path}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for entry in bundle_entries:
                record = reader.read(entry["frame"], entry["offset"], entry["length"])
                yield records.decode(record, entry["record_id"])


def _find_revisits(pages: DataFrame, min_bytes: int, workspace: Workspace) -> DataFrame:
    """Map each duplicate page's ``page_id`` to ``refers_to``, the smallest id with the same payload."""
    eligible_pages = pages.where(F.octet_length("payload") >= min_bytes)
    digests = workspace.keep(
        eligible_pages.select(
            "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("pages")
    )
    duplicate_digests = workspace.keep(digest_groups.where("pages > 1"))
    return workspace.keep(
        digests.join(duplicate_digests, "digest")
        .where("page_id > refers_to")
        .select("page_id", "refers_to")
    )


class Archive:
    """A WARC archive rooted at ``folder``, a shared path or URI that both Hadoop and PyArrow can open."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._index = Location(spark, folder) / "index"
        self._bundles = Location(spark, folder) / "bundles"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        layout: BundleConfig = BundleConfig(),
    ) -> None:
        """Write one record per page (``page_id``, ``url``, ``html``). The archive must not already exist.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
        stored as a response record and the rest as revisit records. Null html is treated as empty, a
        missing url becomes ``about:blank``, and spaces and control characters in urls are
        percent-encoded. Rows with a null id are dropped and the rest are deduplicated by id. Empty
        input produces an empty archive.
        """
        if self._index.exists():
            raise FileExistsError(f"{self._index} exists already")
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        write_pages = partial(
            _write_bundles, folder=self._bundles.uri(), date=date, layout=layout
        )
        pages = corpus.deduplicate_by_id(pages, "page_id", "html").select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            corpus.coalesce_to_empty("html").cast("binary").alias("payload"),
        )
        self._bundles.make_folder()
        with Workspace() as workspace:
            entries = pages.join(
                _find_revisits(pages, min_revisit_bytes, workspace), "page_id", "left"
            ).mapInArrow(
                lambda batches: _to_record_batches(
                    write_pages(
                        _iter_rows(arrays.split_batches_by_size(batches, "payload"))
                    ),
                    _INDEX_SCHEMA,
                ),
                from_arrow_schema(_INDEX_SCHEMA),
            )
            entries.write.parquet(str(self._index))

    def index(self) -> DataFrame:
        """Return the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.

        ``offset`` and ``length`` locate the record within the decompressed frame.
        """
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            str(self._index)
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read and verify the records for the index ``entries`` (default: all), fetching only their frames."""
        read_entries = partial(_read_records, folder=self._bundles.uri())
        entries = self.index() if entries is None else entries
        return (
            # Set the partition count explicitly: each small index entry expands to a full page,
            # so parallelism must not be derived from the input size.
            entries.repartition(
                get_shuffle_partitions(entries),
                "bundle",
                F.floor(F.col("frame") / _FRAMES_PER_READ),
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(
                lambda batches: _to_record_batches(
                    read_entries(_iter_rows(batches)), _RECORD_SCHEMA
                ),
                from_arrow_schema(_RECORD_SCHEMA),
            )
        )
