"""On-disk storage of token ids, Huffman-coded using corpus-wide token frequencies.

A token directory contains ``shard=<n>`` partitions of Parquet files. Shards, and the rows within them, are
sorted by ``doc_id``. Each row is one document:

- ``doc_id``, ``n_tokens``, and ``start``, the total number of tokens in all preceding documents;
- ``bits``, the encoded ids, and ``checkpoints``, the bit offset of each block.

``_code.json`` stores the code length of each id and the block size. It is written last, so it also serves as
a success marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, length, lit, struct, substr

from footfall.functions.ranges import Ranges
from footfall.llm.arrays import integer_divide
from footfall.llm.corpus import CheckpointManager, doc_id
from footfall.llm.huffman import HuffmanCode, compute_code_lengths
from footfall.llm.ordering import get_shuffle_partitions, with_exclusive_prefix_sum
from footfall.llm.ragged import Ragged
from footfall.llm.vocabulary import Vocabulary, encoder_of, token_ids
from footfall.llm.workers import apply_batch_udf, sum_count_vectors
from footfall.sinks.files import Location

_CODE_FILE = "_code.json"
_TOKEN_FILE_SCHEMA = (
    "doc_id long, start long, n_tokens long, checkpoints array<long>, bits binary"
)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_bits: int = 20,
    block_size: int = 256,
) -> None:
    """Tokenise every row, append ``end_id``, and write a token directory to ``path``, which must not exist yet.

    Writes one shard per shuffle partition. Null or empty text is encoded as just ``end_id``. Null document ids
    sort first, rows with the same id are ordered by their encoded bytes, and duplicates are kept. Token ids are
    shuffled only once, in compressed form.
    """
    spark = docs_df.sparkSession
    encoder = encoder_of(vocabulary)
    vocab_size, dtype = encoder.size, encoder.dtype
    output_dir = Location(spark, path)
    if output_dir.exists():
        raise FileExistsError(path)

    def count_token_ids(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                Ragged.of_bytes(batch["ids"], dtype).values, minlength=vocab_size
            )
        return counts

    with CheckpointManager(spark, "token-ids") as checkpoint_manager:
        tokenised_df = docs_df.select(
            doc_id(), token_ids("text", vocabulary, end_id).alias("ids")
        )
        tokens_df = checkpoint_manager.save(
            tokenised_df.withColumn(
                "n_tokens", integer_divide(length("ids"), dtype.itemsize)
            )
        )
        codec = HuffmanCode(
            compute_code_lengths(
                sum_count_vectors(tokens_df.select("ids"), count_token_ids, vocab_size),
                max_bits,
            ),
            block_size,
        )

        def encode(ids: pa.Array) -> pa.Array:
            bits, checkpoints = codec.encode(Ragged.of_bytes(ids, dtype))
            return pa.StructArray.from_arrays(
                [checkpoints.to_lists(), bits.to_binary()], ["checkpoints", "bits"]
            )

        shard = Ranges.of_keys(
            tokens_df, col("doc_id"), get_shuffle_partitions(spark)
        ).number(col("doc_id"))
        encoded_df = tokens_df.withColumn(
            "coded",
            apply_batch_udf(encode, col("ids"), "checkpoints array<long>, bits binary"),
        )
        sharded_df = encoded_df.select(
            "doc_id", "n_tokens", "coded.*", shard.alias("shard")
        )
        sort_keys = [col("doc_id"), col("bits"), col("n_tokens")]
        output_df = with_exclusive_prefix_sum(
            sharded_df, "start", col("n_tokens"), col("shard"), sort_keys
        )
        output_df.sortWithinPartitions("shard", "start").write.parquet(
            path, partitionBy="shard"
        )
    output_dir.write_record(
        _CODE_FILE, {"lengths": codec.lengths.tolist(), "block_ids": block_size}
    )


def read_token_files(
    spark: SparkSession, path: str, start_offset: int = 0, end_offset: int = 2**63 - 1
) -> DataFrame:
    """Read the tokens in ``[start_offset, end_offset)``, by default all, as ``doc_id, start, n_tokens, ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. Documents that partially overlap the
    range are trimmed to it, and only the overlapping blocks are decoded.
    """
    metadata = Location(spark, path).read_record(_CODE_FILE)
    codec = HuffmanCode(np.array(metadata["lengths"], np.uint8), metadata["block_ids"])

    def decode(batch: pa.StructArray) -> pa.Array:
        bits, checkpoints, counts = batch.flatten()
        return codec.decode(
            Ragged.of_bytes(bits), checkpoints.flatten().to_numpy(), counts.to_numpy()
        ).to_binary()

    doc_start = col("start")
    slice_start = greatest(start_offset - doc_start, lit(0))
    slice_end = least(end_offset - doc_start, "n_tokens")
    first_block = integer_divide(slice_start, codec.block_ids).cast("int")
    offset_in_block = slice_start % codec.block_ids
    num_blocks = (
        integer_divide(slice_end - 1, codec.block_ids).cast("int") - first_block + 1
    )
    decode_input = struct(
        "bits",
        F.slice("checkpoints", first_block + 1, num_blocks),
        slice_end - slice_start + offset_in_block,
    )
    encoded_df = (
        spark.read.schema(_TOKEN_FILE_SCHEMA)
        .parquet(path)
        .filter((doc_start < end_offset) & (slice_start < slice_end))
    )
    return encoded_df.withColumn(
        "ids", apply_batch_udf(decode, decode_input, "binary")
    ).select(
        "doc_id",
        (doc_start + slice_start).alias("start"),
        (slice_end - slice_start).alias("n_tokens"),
        substr("ids", (4 * offset_in_block + 1).cast("int")).alias("ids"),
    )
