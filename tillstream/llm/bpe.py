"""Byte-level BPE: encode documents into token ids and decode them back to text."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit
from pyspark.sql.types import StructType

from tillstream.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    byte_slices,
    map_texts,
    pack,
    limit_arrow_batch_size,
    unpack,
)
from tillstream.llm.documents import sanitize_text
from tillstream.llm.pieces import SPLIT_PATTERN, PreTokens, split
from tillstream.llm.transducer import StreamDecoder, Transducer, compile_merges

_IDS_PER_BATCH = 1 << 16


@dataclass(frozen=True, eq=False)
class Tokenizer:
    """A token-to-rank vocabulary and a pre-tokenization regex whose matches are encoded independently.

    Each worker caches at most ``max_transitions`` transitions, at about 120 bytes each including their states.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    max_transitions: int = 1 << 19

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a tokenizer from a local file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document into a row with its id, ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    With ``round_trip``, token ids are also decoded into ``decoded`` in the same pass. There are no special tokens.
    Null text is treated as empty and yields no tokens. Document ids are passed through even if null or duplicated.
    Other columns are ignored, and empty input yields no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    # Workers reuse broadcast values across tasks, so the transducer added by a worker's first task stays cached.
    worker_cache = docs.sparkSession.sparkContext.broadcast(
        {"compiled": (tokenizer.ranks, compile_merges(tokenizer.ranks))}
    )
    pattern = tokenizer.pattern
    max_transitions = tokenizer.max_transitions

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, merges = worker_cache.value["compiled"]
        if "transducer" not in worker_cache.value:
            worker_cache.value["transducer"] = Transducer(
                ranks, merges, max_transitions
            )
            worker_cache.value["spellings"] = StreamDecoder.spellings(ranks)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in byte_slices(batch["text"])
        ):
            columns = {
                "id": chunk["id"],
                "token_ids": _encode(
                    split(chunk["text"], pattern), worker_cache.value["transducer"]
                ),
            }
            if round_trip:
                columns["decoded"] = _decode(
                    columns["token_ids"], worker_cache.value["spellings"]
                )
            yield pa.record_batch(columns)

    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    schema = StructType([texts.schema["id"]]).add("token_ids", "binary")
    tokens = texts.mapInArrow(
        encode_batches, schema.add("decoded", "string") if round_trip else schema
    )
    return tokens.withColumn(
        "n_tokens", (length("token_ids") / 4).cast("long")
    ).withColumnRenamed("id", id_col)


def decode(
    tokens: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode token ids packed by :func:`encode` into ``text_col``, replacing that column if it exists.

    Null ids decode to an empty string. Unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    token_bytes = StreamDecoder.spellings(tokenizer.ranks)
    packed_ids = coalesce(col(ids_col), lit(b""))
    return tokens.withColumn(
        text_col, map_texts(lambda ids: _decode(ids, token_bytes), packed_ids, "string")
    )


def _encode(pre_tokens: PreTokens, transducer: Transducer) -> pa.Array:
    """Return the packed token ids of each text, deduplicating pre-tokens before running the transducer."""
    dict_encoded = pre_tokens.values.dictionary_encode()
    ids = transducer.encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pack(
        unpack(ids, np.uint8), lengths_to_offsets(byte_lengths(ids))[pre_tokens.bounds]
    )


def _decode(packed_ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    decoder, texts = StreamDecoder(token_bytes), []
    for value in packed_ids.to_numpy(zero_copy_only=False):
        ids = np.frombuffer(value, "<u4")
        chunks = [
            decoder.feed(ids[start : start + _IDS_PER_BATCH])
            for start in range(0, len(ids), _IDS_PER_BATCH)
        ]
        texts.append("".join(chunks) + decoder.finish())
    return pa.array(texts, pa.string())
