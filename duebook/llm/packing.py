"""Pack documents into training sequences by concatenating their tokens and chunking the stream.

Documents are tokenized once, in their input partitions, and never shuffled. Prefix sums over the
per-partition token counts give each document an offset in a global token stream, and chunk
boundaries are computed from that offset.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duebook.llm.offsets import assign_offsets
from duebook.llm.tokenizer import Tokenizer
from duebook.llm.word_memo import ID_BYTES
from duebook.llm.workers import to_utf8


def pack(
    docs: DataFrame, tokenizer: Tokenizer, sequence_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``doc_id``'s ``text``, append ``eos_id`` and split at sequence boundaries.

    Every sequence except the last has exactly ``sequence_length`` tokens. A null or empty text
    produces only the EOS token, and a long text spans as many sequences as needed. Every row is
    packed, including those with a duplicate or null ``doc_id``. An empty input produces no chunks.
    Other columns are ignored.

    Returns:
        One boundary record per chunk: ``doc_id``; ``start`` and ``length`` within the document's
        ``doc_tokens`` tokens; the packed ``ids``; and the ``sequence_id`` and ``offset`` within
        that sequence.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    eos_bytes = _pack_token_id(eos_id)

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pc.binary_join_element_wise(
            broadcast_tokenizer.value.encode(batch["text"]), eos_bytes, b""
        )
        sizes = pc.divide(pc.binary_length(ids).cast(pa.int64()), ID_BYTES)
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, "size": sizes})

    texts = docs.select("doc_id", to_utf8("text").alias("text"))
    tokenized_schema = (
        StructType([texts.schema["doc_id"]]).add("ids", "binary").add("size", "long")
    )
    tokenized = assign_offsets(texts, tokenize, tokenized_schema).rows

    def get_sequence_id(position: Column) -> Column:
        return F.call_function("div", position, F.lit(sequence_length))

    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    sequence_ids = F.sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest(doc_start, sequence_start)
    start = chunk_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - chunk_start
    return tokenized.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
        F.col("size").alias("doc_tokens"),
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids`` and document ``boundaries``.

    A short sequence is padded to ``sequence_length`` unless its length is a power of two, which
    accelerators already handle efficiently. Each aggregation group holds at most one sequence.
    """
    chunk_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(chunk_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(ids, sequence_length * ID_BYTES, F.lit(_pack_token_id(pad_id)))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")
