"""Tokenize a corpus and write it as shards of token ids in training order.

Documents are ordered by ``doc_id``, terminated with an end-of-text token and concatenated into one stream, which is
split into fixed-length sequences. A keyed permutation assigns each sequence a *slot* (its position in training order)
without a sort or a lookup table, and each range of slots becomes a shard file of little-endian ids. All sequences
have the same byte size, so training reads the shards sequentially and can resume at any slot by computing its offset.

The folder also contains ``documents.parquet``, with each document's offset in the stream, and ``layout.json``, which
is written last as the success marker. Shard contents are deterministic across task attempts.
"""

import base64
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from tiktoken import Encoding

from pitchlake.llm.arrays import (
    sizes_to_offsets,
    from_binary_array,
    sizes_to_parent_indices,
    concat_ranges,
    slice_batches,
    to_binary_array,
    to_list_array,
)
from pitchlake.llm.feistel import FeistelPermutation
from pitchlake.llm.files import (
    Folder,
    RangeReader,
    resolve_folder,
    resolve_output_folder,
)
from pitchlake.llm.tables import (
    ScratchTables,
    deduplicate_by_key,
    store,
    select_text_columns,
)
from pitchlake.session import get_full_parallelism

# Pre-tokenization regex used by the public 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LAYOUT_FILE = "layout.json"
_READ_BYTES = 2**21


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a sequence. The stream's last sequence is padded with ``end_of_text``."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    end_of_text: int
    key: int

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def id_type(self) -> np.dtype:
        """The storage dtype of a token id."""
        return _choose_token_dtype(self.end_of_text)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.id_type.itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def locate(self, slot: int) -> tuple[str, int]:
        """Return the shard file name and byte offset of a slot."""
        shard, index_in_shard = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:06d}.bin", index_in_shard * self.stride


def _choose_token_dtype(max_token_id: int) -> np.dtype:
    return np.dtype("<u2" if max_token_id < 2**16 else "<u4")


def load_ranks(rank_file: str) -> dict[bytes, int]:
    """Load the token-to-rank vocabulary from a ``.tiktoken`` file."""
    entries = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    ranks: dict[bytes, int],
    pattern: str,
    end_of_text: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's tokens and their offset in the partition. ``run`` is the partition's first ``doc_id``."""
    encoding = Encoding(
        "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    run_id, batch_offset = None, 0
    for docs in slice_batches(batches):
        run_id = docs["doc_id"][0] if run_id is None else run_id
        token_ids = [
            encoding.encode_to_numpy(text or "", disallowed_special=())
            for text in docs["text"].to_pylist()
        ]
        offsets = sizes_to_offsets([len(doc_tokens) + 1 for doc_tokens in token_ids])
        stream = np.insert(
            np.concatenate(token_ids),
            offsets[1:] - np.arange(1, len(offsets)),
            end_of_text,
        )
        stream = stream.astype(_choose_token_dtype(end_of_text))
        yield pa.record_batch(
            {
                "run": pa.repeat(run_id, len(docs)),
                "doc_id": docs["doc_id"],
                "place": batch_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "tokens": to_binary_array(
                    stream.view(np.uint8), offsets * stream.itemsize
                ),
            }
        )
        batch_offset += len(stream)


def _assign_token_offsets(tokenized_df: DataFrame) -> tuple[DataFrame, int]:
    """Add each document's global offset, ``first_token``, and count the tokens. There is one ``run`` per task."""
    run_totals = (
        tokenized_df.groupBy("run")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("run")
    )
    offsets = sizes_to_offsets(run_totals["n"].to_numpy())
    run_offsets_df = tokenized_df.sparkSession.createDataFrame(
        pa.table({"run": run_totals["run"], "start": offsets[:-1]})
    )
    joined_df = tokenized_df.join(broadcast(run_offsets_df), "run")
    return joined_df.selectExpr(
        "doc_id", "start + place AS first_token", "n_tokens", "tokens"
    ), int(offsets[-1])


def _split_into_sequences(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, shards: range
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the segments whose slot falls in one of ``shards``."""
    seq_len = layout.sequence_length
    for docs in slice_batches(batches, "tokens", _READ_BYTES):
        doc_starts = docs["first_token"].to_numpy()
        segment_counts = (
            (doc_starts + docs["n_tokens"].to_numpy() - 1) // seq_len
            - doc_starts // seq_len
            + 1
        )
        doc_indices = sizes_to_parent_indices(segment_counts)
        seq_indices = concat_ranges(doc_starts // seq_len, segment_counts)
        segment_starts = np.maximum(seq_indices * seq_len, doc_starts[doc_indices])
        data, doc_offsets = from_binary_array(docs["tokens"])
        byte_offsets = (
            doc_offsets[doc_indices]
            + (segment_starts - doc_starts[doc_indices]) * layout.id_type.itemsize
        )
        slots = layout.order.apply(seq_indices)
        shard_ids = slots // layout.sequences_per_shard
        segments = {
            "shard": shard_ids,
            "slot": slots,
            "start": segment_starts,
            "tokens": to_binary_array(data, np.append(byte_offsets, len(data))),
        }
        yield pa.record_batch(segments).filter(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: Folder, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    padding = np.full(
        -layout.tokens % layout.sequence_length, layout.end_of_text, layout.id_type
    ).tobytes()
    segments = (
        segment
        for batch in slice_batches(batches, "tokens")
        for segment in batch.to_pylist()
    )
    for shard, shard_segments in groupby(
        segments, key=lambda segment: segment["shard"]
    ):
        first_slot = shard * layout.sequences_per_shard
        with folder.create(layout.locate(first_slot)[0]) as file:
            for segment in shard_segments:
                file.write(segment["tokens"])
                if (
                    segment["start"] + len(segment["tokens"]) // layout.id_type.itemsize
                    == layout.tokens
                ):
                    file.write(padding)
            if (
                file.tell()
                != min(layout.sequences_per_shard, layout.sequences - first_slot)
                * layout.stride
            ):
                raise RuntimeError(f"shard {shard} did not get exactly its sequences")
        yield pa.record_batch({"shard": [shard]})


def write_training_order(
    docs: DataFrame,
    path: str,
    ranks: dict[bytes, int],
    key: int = 0,
    sequence_length: int = 2_048,
    sequences_per_shard: int = 4_096,
    waves: int = 4,
    pattern: str = SPLIT_PATTERN,
) -> ShardLayout:
    """Tokenize the full texts with the byte-level BPE ``ranks`` and write them to ``path``, permuted by ``key``.

    The output folder must be new. The end-of-text id is the highest rank plus one; the token's literal string in
    a document is encoded as ordinary text. Shards are written in ``waves`` passes to limit how many tokens are in
    the shuffle at once. The output does not depend on ``waves``, or on the order or partitioning of the input.

    A null or empty text produces only an end-of-text token, and a long text spans as many sequences as needed.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the greatest text. Other columns
    are ignored. Empty input produces a layout with no shards.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be at least 1"
        )
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, path)
    num_partitions = get_full_parallelism(spark)
    end_of_text = max(ranks.values()) + 1
    partitioned_docs = deduplicate_by_key(
        select_text_columns(docs), "doc_id", "text"
    ).repartitionByRange(num_partitions, "doc_id")
    tokenized_df = partitioned_docs.sortWithinPartitions("doc_id").mapInArrow(
        partial(_tokenize, ranks=ranks, pattern=pattern, end_of_text=end_of_text),
        "run long, doc_id long, place long, n_tokens long, tokens binary",
    )
    with ScratchTables(spark) as scratch:
        doc_tokens_df, total_tokens = _assign_token_offsets(scratch.store(tokenized_df))
        layout = ShardLayout(
            total_tokens, sequence_length, sequences_per_shard, end_of_text, key
        )
        shards_per_wave = max(1, math.ceil(layout.shards / waves))
        for first_shard in range(0, layout.shards, shards_per_wave):
            shards = range(
                first_shard, min(first_shard + shards_per_wave, layout.shards)
            )
            split_fn = partial(_split_into_sequences, layout=layout, shards=shards)
            segments_df = doc_tokens_df.mapInArrow(
                split_fn, "shard long, slot long, start long, tokens binary"
            )
            # Slots are uniformly distributed, so the partition ranges can be computed without sampling.
            num_writers = min(num_partitions, len(shards))
            partitioned_segments = segments_df.repartitionById(
                num_writers,
                expr(f"int((shard - {first_shard}) * {num_writers} DIV {len(shards)})"),
            )
            write_fn = partial(_write_shards, folder=folder, layout=layout)
            scratch.store(
                partitioned_segments.sortWithinPartitions("slot", "start").mapInArrow(
                    write_fn, "shard long"
                )
            )
        store(doc_tokens_df.drop("tokens"), f"{path}/documents.parquet")
    with folder.create(_LAYOUT_FILE) as file:
        file.write(json.dumps(asdict(layout)).encode())
    return layout


def _read_shards(
    batches: Iterator[pa.RecordBatch],
    folder: Folder,
    layout: ShardLayout,
    first_slot: int,
) -> Iterator[pa.RecordBatch]:
    slots_per_read = max(1, _READ_BYTES // layout.stride)
    seq_len = layout.sequence_length
    with RangeReader(folder) as reader:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            stop = min((shard + 1) * layout.sequences_per_shard, layout.sequences)
            for start in range(
                max(shard * layout.sequences_per_shard, first_slot),
                stop,
                slots_per_read,
            ):
                slots = np.arange(start, min(start + slots_per_read, stop))
                token_ids = np.frombuffer(
                    reader.read(*layout.locate(start), len(slots) * layout.stride),
                    layout.id_type,
                )
                seq_indices = layout.order.invert(slots)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": np.full(len(slots), shard),
                        "sequence_no": seq_indices,
                        "n_tokens": np.minimum(
                            layout.tokens - seq_indices * seq_len, seq_len
                        ),
                        "token_ids": to_list_array(
                            token_ids.astype(np.int32),
                            np.arange(len(slots) + 1) * seq_len,
                        ),
                    }
                )


def read_training_order(
    spark: SparkSession, path: str, first_slot: int = 0
) -> DataFrame:
    """Read the sequences from ``first_slot`` onwards, without reading any earlier bytes.

    Returns ``slot``, ``shard``, ``sequence_no`` (stream index), ``n_tokens`` (excluding padding) and ``token_ids``.
    """
    folder = resolve_folder(spark, path)
    layout = ShardLayout(**json.loads(folder.read(_LAYOUT_FILE)))
    shard_ids_df = spark.range(first_slot // layout.sequences_per_shard, layout.shards)
    return shard_ids_df.mapInArrow(
        partial(_read_shards, folder=folder, layout=layout, first_slot=first_slot),
        "slot long, shard long, sequence_no long, n_tokens long, token_ids array<int>",
    )
