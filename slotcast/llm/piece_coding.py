"""SentencePiece encoding and decoding of document DataFrames, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from slotcast.llm.arrays import binary_array, flat_lists, list_array
from slotcast.llm.frames import (
    map_texts,
    struct_array,
    sanitize_text,
    with_struct_fields,
)
from slotcast.llm.piece_model import PieceModel


def with_token_ids(
    docs: DataFrame, model: PieceModel, *, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, including the BOS and EOS ids, and the token count ``n_tokens``.

    The ids match the sentencepiece library's output. Null or empty text yields only BOS and EOS, and long text is
    never truncated. With ``packed``, the ids are stored as little-endian uint32 in a single binary value, the
    layout that training data loaders memory-map. With ``decode``, they are also decoded to ``decoded_text`` in
    the same pass, so callers can check that the round trip is lossless.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = model.with_ends(*model.encode(texts))
        token_ids = (
            binary_array(ids.astype("<u4"), offsets)
            if packed
            else list_array(ids, offsets)
        )
        decoded = {"decoded_text": model.decode(ids, offsets)} if decode else {}
        return struct_array(
            n_tokens=offsets[1:] - offsets[:-1], token_ids=token_ids, **decoded
        )

    fields = ["n_tokens long", "token_ids binary" if packed else "token_ids array<int>"]
    fields += ["decoded_text string"] if decode else []
    return with_struct_fields(
        docs, map_texts(encode_batch, ", ".join(fields), sanitize_text())
    )


def with_decoded_text(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``token_ids`` array into a ``decoded_text`` column, matching the sentencepiece library.

    A null array decodes to an empty string and null ids are skipped. An out-of-range id fails the job.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return model.decode(*flat_lists(token_ids))

    token_ids = coalesce(
        array_compact(col("token_ids").cast("array<int>")), array().cast("array<int>")
    )
    return df.withColumn("decoded_text", map_texts(decode_batch, "string", token_ids))
