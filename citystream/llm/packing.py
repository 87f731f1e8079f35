"""Lexical retrieval packing: training sequences made of related documents.

Documents are tokenized where they are read and gathered into shards.  A
shard has a BM25 inverted index over its documents.  The first document of a
sequence is the seed; the unused documents that BM25 ranks next to it fill
the window, best first, until none of them shares a term with it.  The one
that runs over is cut and opens the next sequence.  So every sequence but a shard's last is full.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.llm.rolling import ranges, slices

WINDOW = 1024
SHARD_TOKENS = 4 << 20   # tokens of a shard; its ids take 16 MB
ASKED = 32               # neighbours that one search returns; a window may need several
K1, B = 1.2, 0.75        # BM25: saturation of repeated terms, weight of the document length

VOCABULARY = "byte_bpe_50k.tiktoken"
# How that vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0
SPECIAL = {"<|endoftext|>": 50256}  # strings that are one token wherever they stand

PIECES = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, ids binary"


def load_tokenizer(folder: str):
    """The 50k byte-pair vocabulary in ``folder`` with its SPECIAL strings."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Bm25Index:
    """Inverted index of one shard.

    Terms in more than half of its documents tell none of them apart, and
    those of a single document lead nowhere; all others count.
    """

    def __init__(self, docs: list[np.ndarray]):
        n = len(docs)
        sizes = np.array([len(d) for d in docs])
        found = [np.unique(d, return_counts=True) for d in docs]
        terms = np.concatenate([t for t, _ in found])
        tf = np.concatenate([c for _, c in found]).astype(np.float32)
        doc = np.repeat(np.arange(n), [len(t) for t, _ in found])
        df = np.bincount(terms)
        idf = np.log1p((n - df + 0.5) / (df + 0.5)).astype(np.float32)
        weight = idf[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[doc] / sizes.mean()).astype(np.float32))
        keep = np.flatnonzero((df[terms] > 1) & (2 * df[terms] <= n))
        self.of_doc = np.searchsorted(doc[keep], np.arange(n + 1))
        self.terms = terms[keep]
        by_term = keep[np.argsort(terms[keep], kind="stable")]
        self.first = np.searchsorted(terms[by_term], np.arange(len(df) + 1))
        self.docs, self.weights = doc[by_term], weight[by_term]

    def neighbours(self, seed: int, free: np.ndarray, most: int = ASKED) -> list[int]:
        """Up to ``most`` free documents that share terms with ``seed``, best first; ties by order in the shard."""
        query = self.terms[self.of_doc[seed]:self.of_doc[seed + 1]]
        at = ranges(self.first[query], self.first[query + 1] - self.first[query])
        score = np.bincount(self.docs[at], self.weights[at], len(free)) * free
        top = np.argpartition(-score, most)[:most] if len(score) > most else np.arange(len(score))
        top = top[score[top] > 0]
        return top[np.lexsort((top, -score[top]))].tolist()


def fill(docs: list[np.ndarray], window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack a shard: yields document, start, length, sequence and offset of every piece."""
    index = Bm25Index(docs)
    free = np.ones(len(docs), bool)
    sequence = used = following = 0
    rest: tuple[int, int] | None = None  # a cut document and where it goes on
    seed: int | None = None  # the document whose neighbours fill the sequence, while it has any left
    waiting: list[int] = []
    while True:
        if rest is None:
            if not waiting and seed is not None:
                waiting = index.neighbours(seed, free)
                seed = seed if waiting else None
            if waiting:
                doc = waiting.pop(0)
            else:
                while following < len(docs) and not free[following]:
                    following += 1
                if following == len(docs):
                    return
                doc = following
            rest = doc, 0
            free[doc] = False
        doc, start = rest
        size = min(len(docs[doc]) - start, window - used)
        yield doc, start, size, sequence, used
        if used == 0:
            seed, waiting = doc, []
        used += size
        rest = (doc, start + size) if start + size < len(docs[doc]) else None
        if used == window:
            sequence, used = sequence + 1, 0


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their place in a sequence and their token ids (little-endian uint32).

    A document is its token ids and an end id.  A null or empty text is the
    end id alone; repeated rows and null ids are packed like others.  Each
    task closes its last sequence short, to be padded.  ``tokenizer_dir``
    must exist on every executor and defaults to TOKENIZER_DIR there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        next_sequence = TaskContext.get().partitionId() << 36
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            nonlocal next_sequence
            rows = np.array(list(fill(tokens, window)), np.int64).reshape(-1, 5)
            doc, start, size, sequence, offset = rows.T
            out = pa.RecordBatch.from_arrays(
                [pa.array([ids[d] for d in doc], pa.int64()), pa.array(start),
                 pa.array(np.array([len(t) for t in tokens], np.int64)[doc]), pa.array(sequence + next_sequence),
                 pa.array(offset), pa.array([tokens[d][s:s + n].tobytes() for d, s, n in zip(doc, start, size)],
                                            pa.binary())],
                ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"])
            next_sequence += int(sequence[-1]) + 1
            return out

        held = 0
        for batch in (part for b in batches for part in slices(b, "text")):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                tokens.append(np.array(tokenizer.encode(text or "", allowed_special="all") + [END], "<u4"))
                held += len(tokens[-1])
                if held >= SHARD_TOKENS:
                    yield shard()
                    ids, tokens, held = [], [], 0
        if tokens:
            yield shard()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES)


def packing_report(pieces: DataFrame) -> DataFrame:
    """Pieces with the length and checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
