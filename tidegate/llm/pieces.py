"""Encode documents as SentencePiece ids and decode them back to text.

The ids match the SentencePiece library's; see :mod:`tidegate.llm.piece_transducer` for details.

Edge cases: null text maps to null ids and empty text to an empty array, and vice versa. Each row is
processed independently and without truncation, and an empty table produces no rows. Invalid UTF-8
bytes are encoded as U+FFFD. Other columns pass through unless an output column has the same name.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidegate.llm.batches import map_column
from tidegate.llm.piece_model import PieceModel
from tidegate.llm.piece_transducer import Decoder, Encoder
from tidegate.storage import read_bytes


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize ``text``, replacing it with the columns ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to exactly the original text. It is false if the
    normaliser changes the text, or if it contains the space marker U+2581, which becomes a space.
    """
    load_codecs = _broadcast_model_loader(
        docs.sparkSession, model_path, Encoder, Decoder
    )

    def encode_batch(texts: pa.Array) -> list:
        encoder, decoder = load_codecs()
        strings = texts.fill_null("").to_pylist()
        ids, offsets = encoder.encode(strings)
        return [
            pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
            ),
            np.diff(offsets),
            [
                decoder.decode(row) == text
                for row, text in zip(np.split(ids, offsets[1:]), strings)
            ],
        ]

    output_schema = "ids array<int>, n_tokens long, round_trip boolean"
    return map_column(docs, "text", encode_batch, output_schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``. Null and out-of-range ids decode as unknown."""
    load_codecs = _broadcast_model_loader(encoded.sparkSession, model_path, Decoder)

    def decode_batch(rows: pa.Array) -> list:
        (decoder,) = load_codecs()
        id_arrays = (
            row.values.fill_null(-1).to_numpy() if row.is_valid else None
            for row in rows
        )
        return [[None if ids is None else decoder.decode(ids) for ids in id_arrays]]

    return map_column(encoded, "ids", decode_batch, "text string")


def _broadcast_model_loader(
    spark: SparkSession, model_path: str, *codec_classes: type
) -> Callable[[], list]:
    """Broadcast the model and return a loader that lazily instantiates ``codec_classes`` from it.

    Python workers reuse broadcast values across tasks, which also preserves the word cache. Only
    the model file is broadcast. It is parsed on the driver first so an invalid model fails fast.
    """
    data = read_bytes(spark, model_path)
    PieceModel.parse(data)
    model_broadcast = spark.sparkContext.broadcast((data, []))

    def load_codecs() -> list:
        model_bytes, cached_codecs = model_broadcast.value
        if not cached_codecs:
            model = PieceModel.parse(model_bytes)
            cached_codecs += [codec_cls(model) for codec_cls in codec_classes]
        return cached_codecs

    return load_codecs
