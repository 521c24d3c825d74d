"""Digests of formatted conversations, used to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from clickweir.llm.chat_template import FORMATTED_SCHEMA, ChatTemplate, read_pieces
from clickweir.llm.tasks import map_rows

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text from `format_conversations` output.

    Each turn is hashed as its role and its text, both newline-terminated. SHA-256 can't be computed in parallel, so
    the pieces of a split conversation are streamed sequentially through one task. Other conversations aren't shuffled.
    """
    rows = formatted_df.select(*FORMATTED_SCHEMA.names)
    compute_digests = partial(_compute_digests, template=template)
    pieces = (
        rows.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "piece")
    )
    return map_rows(rows.where("is_whole"), compute_digests, _DIGEST_SCHEMA).union(
        map_rows(pieces, compute_digests, _DIGEST_SCHEMA)
    )


def _compute_digests(rows: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for conv_id, pieces in groupby(read_pieces(rows, template), itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, turns, loss_text, length in pieces:
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += length
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
