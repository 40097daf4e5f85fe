"""Store a corpus as a single stream of token ids with random access to any token.

Directory layout::

    pages/part-00000-<attempt>.dac   concatenated pages of directly addressable codes (see `dac`)
    index.parquet                    `file`, `offset`, `start` and `n_tokens` for each page

Each task encodes one range partition of the documents into its own file. The index is written last
and references only files from successful attempts, so failed tasks and aborted jobs cannot corrupt
the store. Tasks access the directory through `pyarrow.fs`, so it must be on a shared mount, HDFS
or an object store.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import to_binary_array, chunks
from tillbook.llm.corpus import sanitize_text, settle
from tillbook.llm.dac import Page, encode_page
from tillbook.llm.tokenizing import TextEncoder, WordEncoder
from tillbook.operators.joins import lookup_join
from tillbook.operators.ordering import with_running_totals
from tillbook.session import get_shuffle_partitions
from tillbook.sources.files import Folder
from tillbook.sources.scratch import scratch_scope

INDEX_FILE = "index.parquet"
# Approximate number of input text bytes encoded per page.
PAGE_BYTES = 4 << 20
# Bin size, in tokens, for the range join between positions and pages.
_STRETCH = 1 << 20


def write_tokens(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    order: Sequence[Column | str] = ("doc_id",),
    by_word: bool = False,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the documents in the given `order`.

    Rows are not deduplicated, so a document repeated in a mix is stored multiple times; only rows
    with a null `doc_id` are dropped. Ties are broken by `doc_id`, then by a hash of the text.
    A null or empty text is stored as just `end_id`, and empty input produces an empty store.
    Other columns are ignored unless `order` references them.

    `by_word` is much faster, but requires a tokenizer that splits on whitespace and discards it.
    """
    folder = Folder(docs.sparkSession, location)
    if folder.exists(INDEX_FILE):
        raise FileExistsError(f"{folder.location} holds a token store already.")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = WordEncoder if by_word else TextEncoder
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    sort_keys = [f"key_{i}" for i in range(len(order))]
    keyed_docs = docs.select(
        *order, F.col("doc_id").cast("long"), sanitize_text("text")
    )
    sorted_docs = (
        keyed_docs.toDF(*sort_keys, "doc_id", "text")
        .dropna(subset="doc_id")
        .repartitionByRange(*sort_keys, "doc_id")
        .sortWithinPartitions(*sort_keys, "doc_id", F.xxhash64("text"))
        .select("doc_id", "text")
    )
    write_partition = partial(
        _write_pages,
        folder.location,
        partial(_get_worker_encoder, encoder_cls, broadcast),
        end_id,
    )
    with scratch_scope():
        schema = "part int, file string, offset long, n_tokens long"
        pages = settle(sorted_docs.mapInArrow(write_partition, schema))
        pages_with_totals = with_running_totals(
            pages, [], ["part", "offset"], {"stop": "n_tokens"}
        )
        index = pages_with_totals.selectExpr(
            "file", "offset", "stop - n_tokens AS start", "n_tokens"
        )
        index.write.parquet(folder / INDEX_FILE)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return `doc_id`, `start` (stream position), `n_tokens` and `ids` for each stored document.

    `ids` contains little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
    """
    folder = Folder(spark, location)
    pages = spark.read.parquet(folder / INDEX_FILE).repartition(
        get_shuffle_partitions(spark)
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return pages.mapInArrow(partial(_read_pages, folder.location), schema)


def lookup_tokens(positions: DataFrame, location: str) -> DataFrame:
    """Return `position` and `token_id` for each distinct `position` within the stream.

    Reads only the bytes needed for each token, without decoding entire pages.
    """
    folder = Folder(positions.sparkSession, location)
    bins_expr = f"sequence(start div {_STRETCH}, (start + n_tokens - 1) div {_STRETCH})"
    pages = positions.sparkSession.read.parquet(folder / INDEX_FILE)
    binned_positions = positions.selectExpr(
        "bigint(position)", f"position div {_STRETCH} AS stretch"
    )
    matched = (
        lookup_join(
            binned_positions.distinct(),
            pages.selectExpr("*", f"explode({bins_expr}) stretch"),
            "stretch",
        )
        .filter("position >= start AND position < start + n_tokens")
        .sortWithinPartitions("position")
    )
    return matched.mapInArrow(
        partial(_read_tokens, folder.location), "position long, token_id long"
    )


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))


def _get_worker_encoder(kind: type[TextEncoder], shared: Broadcast) -> TextEncoder:
    """Return this worker's encoder, creating it on first use.

    Workers reuse broadcast values across tasks, so storing it there preserves its word cache.
    """
    if "encoder" not in shared.value:
        shared.value["encoder"] = kind(shared.value["definition"])
    return shared.value["encoder"]


def _write_pages(
    location: str, get_encoder: Callable, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    text_chunks = chunks(batches, limit=PAGE_BYTES)
    if (first_chunk := next(text_chunks, None)) is None:
        return
    encoder = get_encoder()
    partition_id = TaskContext.get().partitionId()
    fs, root = _resolve_file_system(location)
    fs.create_dir(f"{root}/pages")
    file_name = f"pages/part-{partition_id:05d}-{uuid.uuid4().hex}.dac"
    page_offsets, token_counts = [], []
    with fs.open_output_stream(f"{root}/{file_name}") as file:
        for chunk in chain([first_chunk], text_chunks):
            ids, doc_offsets = encoder.encode(chunk["text"])
            ids, doc_offsets = np.insert(
                ids, doc_offsets[1:], end_id
            ), doc_offsets + np.arange(len(doc_offsets))
            page_offsets.append(file.tell())
            token_counts.append(len(ids))
            file.write(encode_page(chunk["doc_id"].to_numpy(), ids, doc_offsets))
    partition_ids = np.full(len(token_counts), partition_id, np.int32)
    file_names = [file_name] * len(token_counts)
    yield pa.record_batch(
        {
            "part": partition_ids,
            "file": file_names,
            "offset": page_offsets,
            "n_tokens": token_counts,
        }
    )


def _open_pages(
    location: str, batch: pa.RecordBatch
) -> Iterator[tuple[Page, Iterator[dict]]]:
    """Group consecutive rows by `file` and `offset`, and yield each page with its rows."""
    fs, root = _resolve_file_system(location)
    for (file_name, offset), rows in groupby(
        batch.to_pylist(), itemgetter("file", "offset")
    ):
        with fs.open_input_file(f"{root}/{file_name}") as file:
            yield Page(partial(_read_from, file, offset)), rows


def _read_from(file: pa.NativeFile, base: int, size: int, offset: int) -> bytes:
    return file.read_at(size, base + offset)


def _read_pages(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page, (entry,) in _open_pages(location, batch):
            doc_ids, doc_offsets = page.documents()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": entry["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_binary_array(
                        page.ids(0, entry["n_tokens"]).astype("<u4"), doc_offsets
                    ),
                }
            )


def _read_tokens(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [
            page.ids(row["position"] - row["start"], 1)[0]
            for page, rows in _open_pages(location, batch)
            for row in rows
        ]
        token_ids = np.array(tokens, np.int64)
        yield pa.record_batch({"position": batch["position"], "token_id": token_ids})
