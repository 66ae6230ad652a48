"""Token counts of documents by looking up the lengths of their pieces."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tokenizing import Encoder, Pieces
from cinerank.llm.words import chunks

SAMPLE_ROWS = 2_000
FREQUENT = 50_000


def frequent_lengths(documents: DataFrame, tokenizer: str) -> dict[str, int]:
    """Token counts of the commonest pieces in a sample of about 2,000 documents, 50,000 pieces at most.

    The table only saves work: a piece that it lacks is encoded where it occurs.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, documents.count()))
    pieces = documents.sample(share, seed=1).select(F.explode(F.split("text", " ")).alias("piece"))
    common = pieces.where("length(piece) BETWEEN 1 AND 48 AND piece NOT RLIKE '^\\\\s'").groupBy("piece").count()
    encoder = Encoder(tokenizer, len)
    special = tuple(encoder.special)
    return {r.piece: encoder.after_space(r.piece) for r in common.orderBy(F.desc("count"), "piece").limit(FREQUENT).collect()
            if not any(s in r.piece for s in special)}


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text as the tokenizers or sentencepiece library gives them.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  The
    result has ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (no tokens are
    added at the ends) and ``over_limit`` (more than ``limit`` tokens), one row per input row.  A null
    text counts as empty.

    For a byte-level vocabulary, a broadcast table holds the commonest pieces'
    lengths and each worker remembers the others it meets, so no piece is ever
    shuffled.  Any other vocabulary encodes the texts whole.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if tokenizer.endswith(".model"):
        return docs.mapInArrow(_counted(tokenizer, None, limit), _COUNTS)
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer))
    return docs.mapInArrow(_counted(tokenizer, table, limit), _COUNTS)


_COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def _counted(tokenizer: str, table, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _sentence_pieces(tokenizer) if table is None else _piece_lengths(tokenizer, table.value)
        for batch in chunks(batches):
            texts = pc.fill_null(batch.column("text"), "")
            tokens = pa.array([count(t) for t in texts.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), tokens, pc.greater(tokens, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return run


def _sentence_pieces(tokenizer: str):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=tokenizer)
    return lambda text: len(processor.encode(text, add_bos=False, add_eos=False))


def _piece_lengths(tokenizer: str, frequent: dict[str, int]):
    encoder = Encoder(tokenizer, len)
    known = Pieces(encoder, frequent)

    def count(text: str) -> int:
        pieces = encoder.pieces(text) if text else []
        if pieces is None:
            return encoder.whole(text)
        return (encoder.whole(pieces[0]) if pieces else 0) + sum(map(known.__getitem__, pieces[1:]))
    return count
