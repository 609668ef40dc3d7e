"""Token shards in training order: shuffled once on disk, so that a trainer reads them sequentially.

Documents are concatenated and packed into fixed-length sequences. A keyed Feistel permutation assigns each
sequence a slot, and each slot range is written as a file of fixed-size records. An interrupted trainer needs
only its slot number to resume.
"""

from __future__ import annotations

import hashlib
import itertools
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from wardlake.llm.corpus import KEY_COLUMNS
from wardlake.llm.tokens import Vocabulary, tokenize_into_chunks
from wardlake.llm.workers import map_tuples, ship_library
from wardlake.runtime import session_defaults, create_literal_df, stage
from wardlake.sources.location import Location

DOCUMENTS_PER_STREAM = 256
MAX_STREAMS = 1 << 20
_UNLIMITED_CHUNK_LENGTH = 1 << 40
_FEISTEL_ROUNDS = 8
_MANIFEST = "manifest.json"

# Scratch storage holds every token, so use strong compression and delete shuffle files as soon as they are read.
_LOW_DISK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class Permutation:
    """A keyed, pseudo-random bijection of ``range(size)`` that needs no lookup table.

    A Feistel network permutes a domain rounded up to the next power of four. Cycle walking brings out-of-range
    results back below ``size`` (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    key: str

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._step_keys())

    def backward(self, slots: np.ndarray) -> np.ndarray:
        return self._walk(slots, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_256(self.key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(numbers).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        low_mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & low_mask
            for round_key in round_keys:
                left, right = right, left ^ (_splitmix64(right ^ round_key) & low_mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@dataclass(frozen=True)
class ShardLayout:
    """Metadata stored in a shard folder's manifest. ``checksum`` identifies the token data."""

    n_sequences: int
    sequence_tokens: int
    sequences_per_shard: int
    id_type: str
    key: str
    checksum: int

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.id_type).itemsize

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)


@dataclass(frozen=True)
class Shards:
    """A folder of shard files, given as an absolute path or a URI. Can be read without a Spark session."""

    folder: str
    layout: ShardLayout

    @classmethod
    def open(cls, folder: str) -> Shards:
        fs, path = _resolve_file_system(folder)
        with fs.open_input_stream(f"{path}/{_MANIFEST}") as manifest:
            return cls(folder, ShardLayout(**json.loads(manifest.read())))

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield the sequences in training order, starting at ``first_slot``."""
        first_shard, skip_records = divmod(first_slot, self.layout.sequences_per_shard)
        for shard in range(first_shard, self.layout.n_shards):
            for record in self._records(
                shard, skip_records if shard == first_shard else 0
            ):
                yield np.frombuffer(record, self.layout.id_type)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the ``slot`` and padded ``ids`` of every stored sequence."""

        def read_records(shards: Iterator[tuple[int]]) -> Iterator[tuple[int, bytes]]:
            for (shard,) in shards:
                yield from enumerate(
                    self._records(shard), start=shard * self.layout.sequences_per_shard
                )

        return map_tuples(
            spark.range(self.layout.n_shards), read_records, "slot bigint, ids binary"
        )

    def _records(self, shard: int, skip_records: int = 0) -> Iterator[bytes]:
        fs, path = _resolve_file_system(self.folder)
        with fs.open_input_file(f"{path}/{_shard_name(shard)}") as file:
            file.seek(skip_records * self.layout.stride)
            buffered = pa.BufferedInputStream(file, 4 << 20)
            while record := buffered.read(self.layout.stride):
                yield record

    def write(self, rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int]]:
        """Write whole shards from sorted records. Each goes to a temporary file that is renamed on completion."""
        fs, path = _resolve_file_system(self.folder)
        for shard, records in itertools.groupby(rows, itemgetter(0)):
            temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=4 << 20) as file:
                for _, token_bytes in records:
                    file.write(token_bytes.ljust(self.layout.stride, b"\0"))
            fs.move(temp_path, f"{path}/{_shard_name(shard)}")
            yield (shard,)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    uri = (
        f"file:{folder}"
        if folder.startswith("/")
        else folder.replace("s3a://", "s3://", 1)
    )
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def write_training_order(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    key: str,
    sequence_tokens: int = 2048,
    sequences_per_shard: int = 8192,
    passes: int = 3,
) -> tuple[Shards, DataFrame]:
    """Write the shards, and return them with an index of the sequences.

    The index has ``slot``, ``sequence_id``, ``shard``, ``byte_offset``, ``doc_ids`` and ``n_tokens``. Records are
    padded with token id 0 after ``n_tokens``. Rows are not deduplicated, and a null or empty text produces only
    the end-of-text token. Long texts span multiple sequences. Empty input produces a manifest and no shards. The
    output depends on the document ids, texts and parameters, not on other columns or the input partitioning.

    Writing is split into ``passes`` so that only a fraction of the tokens is shuffled at a time.
    A rerun writes only the missing shards. Raises ``FileExistsError`` if the folder contains different data.
    """
    spark = documents.sparkSession
    id_type = vocabulary.narrowest_type()
    target = Location(spark, folder)
    with session_defaults(spark, _LOW_DISK_SETTINGS):
        sequences = _with_sequence_ids(
            stage(
                _build_sequences(documents, vocabulary, sequence_tokens, id_type),
                "sequences",
            )
        )
        n_sequences, checksum = sequences.agg(
            count("*"), bit_xor(xxhash64("sequence_id", "ids_hash"))
        ).first()
        layout = ShardLayout(
            n_sequences,
            sequence_tokens,
            sequences_per_shard,
            id_type,
            key,
            checksum or 0,
        )
        shards = _claim_shard_folder(target, layout)
        sharded_df = (
            sequences.withColumn(
                "slot", _slot_column(spark, Permutation(n_sequences, key))
            )
            .withColumn(
                "shard",
                call_function("div", col("slot"), lit(sequences_per_shard)).cast("int"),
            )
            .withColumn(
                "byte_offset", col("slot") % sequences_per_shard * layout.stride
            )
        )
        existing_files = set(target.names("shard-*.bin"))
        missing_shards = [
            shard
            for shard in range(layout.n_shards)
            if _shard_name(shard) not in existing_files
        ]
        shards_per_pass = max(1, math.ceil(len(missing_shards) / passes))
        for start in range(0, len(missing_shards), shards_per_pass):
            _write_shards(
                sharded_df, shards, missing_shards[start : start + shards_per_pass]
            )
    return shards, sharded_df.select(
        "slot", "sequence_id", "shard", "byte_offset", "n_tokens", "doc_ids"
    )


def _build_sequences(
    documents: DataFrame, vocabulary: Vocabulary, sequence_tokens: int, id_type: str
) -> DataFrame:
    """Hash-partition documents into streams and pack them into sequences. A stream's last sequence may be short."""
    n_streams = min(MAX_STREAMS, documents.count() // DOCUMENTS_PER_STREAM + 1)
    bytes_per_token = np.dtype(id_type).itemsize

    def pack_streams(rows: Iterator[tuple[int, int, bytes]]) -> Iterator[tuple]:
        for stream, stream_rows in itertools.groupby(rows, itemgetter(0)):
            records = _pack_documents(
                (row[1:] for row in stream_rows), sequence_tokens * bytes_per_token
            )
            for index, (doc_ids, token_bytes) in enumerate(records):
                yield stream, index, len(
                    token_bytes
                ) // bytes_per_token, doc_ids, token_bytes

    partitioned_df = (
        tokenize_into_chunks(documents, vocabulary, _UNLIMITED_CHUNK_LENGTH, id_type)
        .withColumn("stream", pmod(xxhash64(*KEY_COLUMNS), lit(n_streams)))
        .repartition("stream")
        .sortWithinPartitions("stream", *KEY_COLUMNS)
        .select("stream", "doc_id", "ids")
    )
    schema = (
        "stream bigint, number bigint, n_tokens int, doc_ids array<bigint>, ids binary"
    )
    return map_tuples(partitioned_df, pack_streams, schema).withColumn(
        "ids_hash", xxhash64("ids")
    )


def _pack_documents(
    documents: Iterable[tuple[int, bytes]], stride: int
) -> Iterator[tuple[list[int], bytes]]:
    """Pack documents into records of up to ``stride`` bytes, yielding each record with its document ids."""
    doc_ids, record = [], b""
    for doc_id, token_bytes in documents:
        remaining = memoryview(token_bytes)
        while remaining:
            free_bytes = stride - len(record)
            doc_ids.append(doc_id)
            record = record + remaining[:free_bytes]
            remaining = remaining[free_bytes:]
            if len(record) == stride:
                yield doc_ids, record
                doc_ids, record = [], b""
    if record:
        yield doc_ids, record


def _with_sequence_ids(sequences: DataFrame) -> DataFrame:
    """Add a gapless ``sequence_id``. Collects one count per stream to the driver, at most ``MAX_STREAMS`` rows."""
    counts = sequences.groupBy("stream").count().toArrow().sort_by("stream")
    offsets = zip(
        counts["stream"].to_pylist(),
        itertools.accumulate(counts["count"].to_pylist(), initial=0),
    )
    offsets_df = create_literal_df(
        sequences.sparkSession, list(offsets), "stream bigint, first bigint"
    )
    return sequences.join(broadcast(offsets_df), "stream").withColumn(
        "sequence_id", col("first") + col("number")
    )


def _slot_column(spark: SparkSession, order: Permutation) -> Column:
    ship_library(spark)

    def permute(numbers: pa.Array) -> pa.Array:
        return pa.array(order.forward(numbers.to_numpy()))

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF in inferred filters.
    return arrow_udf(permute, "bigint").asNondeterministic()("sequence_id")


def _claim_shard_folder(folder: Location, layout: ShardLayout) -> Shards:
    if not (folder / _MANIFEST).exists() and not folder.names("*"):
        folder.publish_text(_MANIFEST, json.dumps(asdict(layout)))
    if not (folder / _MANIFEST).exists() or json.loads(
        (folder / _MANIFEST).read_text()
    ) != asdict(layout):
        raise FileExistsError(
            f"{folder.path} holds other data, or the same data in another order"
        )
    return Shards(folder.uri, layout)


def _write_shards(placed: DataFrame, shards: Shards, numbers: list[int]) -> None:
    """Write the shards listed in ``numbers``, using one partition per shard."""
    task_assignments = create_literal_df(
        placed.sparkSession, list(enumerate(numbers)), "task int, shard int"
    )
    sorted_df = (
        placed.join(broadcast(task_assignments), "shard")
        .repartitionById(len(numbers), "task")
        .sortWithinPartitions("slot")
        .select("shard", "ids")
    )
    map_tuples(sorted_df, shards.write, "shard int").count()
