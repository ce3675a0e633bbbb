"""Token counts of whole texts.

Texts are cut where no token can continue, every different part is encoded once
per worker, and a text's count is the sum over its parts (see ``piece_encoder``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.piece_encoder import encoder_of
from tidemark.llm.stages import id_type, map_texts, sized_batches


def count_tokens(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes`` (of the text in UTF-8) and
    ``n_tokens``, as the tokenizer gives them without added tokens.

    NULL texts count as empty ones, repeated rows are counted each, and an
    empty table gives no rows. There is no shuffle.
    """

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_path)
        for batch in sized_batches(batches):
            _, tokens = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    chosen = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"), F.octet_length(whole).cast("long").alias("n_bytes"))
    return map_texts(chosen, counts, f"doc_id {id_type(docs, doc_id)}, n_bytes long, n_tokens long")
