"""Encoding texts to token ids and decoding ids to text.

Both directions stream: see :mod:`.bpe` for how many bytes of lookahead make a
token final and how unfinished characters are held back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from . import bpe
from .columns import keyed_text, per_text


def encode(docs: DataFrame, key: str, text: str, vocabulary: str) -> DataFrame:
    """``key`` and ``ids``: the token ids of each whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Repeated rows are encoded each. Other
    columns are not read. ``vocabulary`` is the path of a byte-level BPE file that
    every executor can open.
    """

    def make():
        encoder = bpe.load(vocabulary)
        return lambda t: (b"".join(encoder.encode(t)),)

    return per_text(keyed_text(docs, key, text), "ids binary", make)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``key``, ``ids`` and ``decoded``: the text that the ids of :func:`encode` stand for.

    Bytes that form no character become U+FFFD, as in the common decoders.
    """
    import pyarrow as pa

    key = encoded.schema["key"].dataType.simpleString()

    def run(batches):
        decoder = bpe.load(vocabulary)
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                text = pa.array(["".join(decoder.decode([row.column("ids")[0].as_py() or b""]))])
                yield pa.RecordBatch.from_arrays([row.column("key"), row.column("ids"), text], names=["key", "ids", "decoded"])

    return encoded.select("key", "ids").mapInArrow(run, f"key {key}, ids binary, decoded string")


def round_trip_digests(docs: DataFrame, key: str, text: str, vocabulary: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, one row for each document.

    Ids are hashed, decoded and forgotten as soon as they are final, so that a
    text of any length takes no more memory than one piece of it.
    """

    def make():
        codec = bpe.load(vocabulary)

        def one(t: str) -> tuple[int, str, str]:
            ids, decoded, size = hashlib.sha256(), hashlib.sha256(), 0

            def hashed():
                nonlocal size
                for piece in codec.encode(t):
                    ids.update(piece)
                    size += len(piece)
                    yield piece

            for part in codec.decode(hashed()):
                decoded.update(part.encode())
            return size // 4, ids.hexdigest(), decoded.hexdigest()

        return one

    digests = per_text(keyed_text(docs, key, text), "n_tokens long, ids_sha256 string, decoded_sha256 string", make)
    return digests.withColumnRenamed("key", key)
