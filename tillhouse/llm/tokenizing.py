"""Encode texts as SentencePiece ids and decode them, within the scan stage and with no shuffle."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import derive_columns, to_utf8_bytes
from tillhouse.llm.piece_model import parse_model
from tillhouse.llm.transducer import Transducer

DEFAULT_MODEL = "piece_bpe_32k.model"

# Limits the size of the transducer broadcast to every executor. 250,000 pieces take 5 MB.
MAX_MODEL_BYTES = 32 * 2**20

# Each distinct word is encoded once per batch slice, so larger slices reduce repeated work.
_SLICE_BYTES = 2**22


def load_transducer(model_file: str | None = None) -> Transducer:
    """Load and compile a local model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    path = Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return Transducer(parse_model(path.read_bytes()))


def encode(docs: DataFrame, transducer: Transducer) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false when normalisation
    changes the text, or when the text contains the model's whitespace marker, U+2581.

    Texts are never truncated. A null or empty text has no ids and counts as a successful round
    trip. Duplicate rows are kept. Existing columns with the output names are overwritten; all
    others are preserved. Empty input returns no rows.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(transducer)

    def compute(values: pa.Array) -> list[pa.Array]:
        ids = broadcast.value.encode(texts := to_utf8_bytes(values))
        round_trip = [
            text == decoded for text, decoded in zip(texts, broadcast.value.decode(ids))
        ]
        return [ids, ids.value_lengths().cast(pa.int64()), pa.array(round_trip)]

    schema = "token_ids array<int>, n_tokens long, round_trip boolean"
    return derive_columns(docs, ["text"], compute, schema, piece_length=_SLICE_BYTES)


def decode(encoded: DataFrame, transducer: Transducer) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, overwriting any existing text column.

    A null list decodes to null. Control ids decode to an empty string, null or out-of-range ids to
    the model's unknown marker, and invalid UTF-8 bytes to U+FFFD.
    """
    broadcast = encoded.sparkSession.sparkContext.broadcast(transducer)

    def compute(ids: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                broadcast.value.decode(ids), pa.string(), mask=np.asarray(ids.is_null())
            )
        ]

    return derive_columns(encoded, ["token_ids"], compute, "text string")
