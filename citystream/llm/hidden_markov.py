"""Hidden Markov language model: how likely each document is, given the others.

Every word is known by its share of the training text and by how much more
often each latent state says it than the text as a whole.  Documents are
held in blocks; a block fetches what it needs to know of its own words by a
join, so the vocabulary may grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.llm import rolling
from citystream.operators.components import stored

STATES = 8
BLOCK_TOKENS = 1 << 20  # tokens of a block, unless a single document has more
PIECE_TOKENS = 1 << 17  # tokens that are worked on together
SEGMENT = 2048  # longer documents are learned from in segments; they are scored whole
GROUPS = 1 << 10  # words are dealt into groups, and what follows what gives the states their first meaning
START_PASSES = 300
FINE_GROUPS = 1 << 15  # smaller groups, by which all training documents are then read again
FINE_PASSES = 2
PARTS = 16  # expected counts are kept to a sixteenth
WEIGHT = 0.5  # a word leans to the average of all words as if that had been seen this often
END = np.uint64(1)  # the word that ends every document

_INSIDE = np.ones(256, bool)
_INSIDE[[9, 10, 11, 12, 13, 32]] = False
_FOLD = np.arange(256)
_FOLD[65:91] += 32

COUNTS = [f"k{k}" for k in range(STATES)]
BLOCK = "block long, docs array<long>, learns array<boolean>, sizes array<long>, words array<long>, ids binary"


# ------------------------------------------------------------------ blocks of documents

def _pack_ids(ids: np.ndarray) -> bytes:
    """Word numbers as compressed bytes, the low ones of all first."""
    return pa.compress(np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _unpack_ids(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, count * 4, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4")[:, 0].astype(np.int64)


def _to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    docs, learns, sizes, tokens = [], [], [], []

    def block() -> pa.RecordBatch:
        words, ids, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        often = np.argsort(-counts, kind="stable")  # low numbers for frequent words
        place = np.empty(len(often), np.int64)
        place[often] = np.arange(len(often))
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number]), "docs": pa.array([docs], pa.list_(pa.int64())),
            "learns": pa.array([learns], pa.list_(pa.bool_())), "sizes": pa.array([np.concatenate(sizes)]),
            "words": pa.array([words[often].view(np.int64)]), "ids": pa.array([_pack_ids(place[ids])], pa.binary())})
    held = 0
    for batch in batches:
        for part in rolling.slices(batch, "text", 1 << 20):
            data, bounds = rolling.text_bytes(part.column("text"))
            _, _, digest, word_bounds = rolling.words(data, bounds, _INSIDE, _FOLD)
            tokens.append(np.insert(digest, word_bounds[1:], END))
            sizes.append(np.diff(word_bounds) + 1)
            docs += part.column("doc_id").to_pylist()
            learns += part.column("learns").to_pylist()
            held += len(tokens[-1])
            if held >= BLOCK_TOKENS:
                yield block()
                number += 1
                docs, learns, sizes, tokens, held = [], [], [], [], 0
    if docs:
        yield block()


def _blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number, document sizes, which documents are learned from, and word numbers of every block."""
    for batch in batches:
        for i in range(len(batch)):
            sizes, learns = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("sizes", "learns"))
            yield (batch.column("block")[i].as_py(), sizes, learns,
                   _unpack_ids(batch.column("ids")[i].as_py(), int(sizes.sum())))


# ------------------------------------------------------------------ the model on arrays

class Sequences:
    """Sequences of words laid out by position: all first words, all second words and so on, longest first."""

    def __init__(self, begins: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        begins, sizes = begins[self.order], sizes[self.order]
        position = rolling.ranges(np.zeros(len(sizes), np.int64), sizes)
        by_position = np.argsort(position.astype(np.uint16) if sizes[0] < 1 << 16 else position, kind="stable")
        self.at = rolling.ranges(begins, sizes)[by_position]
        self.active = np.bincount(position)  # sequences that have a first, second, ... word
        self.rank = np.repeat(np.arange(len(sizes)), sizes)[by_position]


def forward(said: np.ndarray, active: np.ndarray, first: np.ndarray, moves: np.ndarray,
            keep: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Scaled forward recursion: the factor of every word, and if asked for the state shares after it."""
    scale, shares = np.empty(len(said), np.float32), np.empty_like(said) if keep else None
    begin, now = 0, first
    for count in active.tolist():
        end = begin + count
        now = (now[:count] @ moves if begin else now) * said[begin:end]
        total = now.sum(1)
        now /= total[:, None]
        scale[begin:end] = total
        if keep:
            shares[begin:end] = now
        begin = end
    return scale, shares


def expected_counts(ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray, opens: np.ndarray, said: np.ndarray,
                    start: np.ndarray, share: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of some sequences: words by state, moves between states, states of openings.

    ``said[word, state]`` is how much more often the state says the word than the text as a whole.
    """
    rows = Sequences(begins, sizes)
    words = ids[rows.at]
    said = said[words]
    opens = opens[rows.order]
    scale, shares = forward(said, rows.active, np.where(opens[:, None], start, share).astype(np.float32), moves, True)
    moved = np.zeros((STATES, STATES))
    end, later, ahead = len(words), 0, None
    for count in rows.active[::-1].tolist():
        begin = end - count
        back = np.ones((count, STATES), np.float32)
        if later:
            back[:later] = ahead @ moves.T
            moved += shares[begin:begin + later].T @ ahead
        ahead = said[begin:end] * back / scale[begin:end, None]
        shares[begin:end] *= back
        end, later = begin, count
    by_word = np.stack([np.bincount(words, shares[:, k], int(ids.max()) + 1) for k in range(STATES)], 1)
    return by_word, moved * moves, shares[:len(opens)][opens].sum(0)


def _segments(sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, size and whether it opens its document, for every segment of the chosen documents."""
    begins = (np.cumsum(sizes) - sizes)[chosen]
    sizes = sizes[chosen]
    parts = -(-sizes // SEGMENT)
    nth = rolling.ranges(np.zeros(len(parts), np.int64), parts)
    return (np.repeat(begins, parts) + nth * SEGMENT, np.minimum(np.repeat(sizes, parts) - nth * SEGMENT, SEGMENT), nth == 0)


def _pieces(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Sequences of similar length together, in pieces of about PIECE_TOKENS words."""
    order = np.argsort(-sizes, kind="stable")
    part = np.cumsum(sizes[order]) // PIECE_TOKENS
    yield from np.split(order, np.flatnonzero(np.diff(part)) + 1)


def learn(ids: np.ndarray, words: int, segments: tuple[np.ndarray, np.ndarray, np.ndarray],
          model: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of all ``segments``, piece by piece."""
    begins, sizes, opens = segments
    totals = np.zeros((words, STATES)), np.zeros((STATES, STATES)), np.zeros(STATES)
    for piece in _pieces(sizes) if len(sizes) else ():
        for total, more in zip(totals, expected_counts(ids, begins[piece], sizes[piece], opens[piece], *model)):
            total[:len(more)] += more
    return totals


def leanings(by_word: np.ndarray, count: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The states' shares of each word, drawn to the average for rare words."""
    return (by_word + WEIGHT * share) / (count + WEIGHT)[:, None]


def _group(words: np.ndarray, groups: int) -> np.ndarray:
    """The group of each word; the end of a document has one of its own."""
    words = words.view(np.uint64)
    return np.where(words == END, 0, 1 + (rolling.mix(words) % np.uint64(groups - 1)).astype(np.int64))


def first_meaning(pairs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """States under which words follow each other as they do, from ``n`` of each pair of groups.

    Returns how much more often each state says a group than the text as a
    whole, the states' shares at the beginning and overall, and the moves between them.  Expectation
    maximization, beginning with a random leaning for every group.
    """
    if not len(pairs):
        return np.ones((GROUPS, STATES)), *[np.full(STATES, 1 / STATES)] * 2, np.full((STATES, STATES), 1 / STATES)
    seen = np.zeros((GROUPS, GROUPS))
    seen.flat[pairs] = n / n.sum()
    part = (seen.sum(0) + seen.sum(1)) / 2
    said = np.random.default_rng(7).dirichlet(np.ones(STATES), GROUPS) * part[:, None]
    said /= said.sum(0)
    joint = (np.full((STATES, STATES), 0.1 / STATES) + np.eye(STATES) * 0.9) / STATES
    for _ in range(START_PASSES):
        ratio = seen / np.maximum(said @ joint @ said.T, 1e-300)
        ahead, back = ratio @ said, ratio.T @ said
        by_group, joint = said * (ahead @ joint.T + back @ joint), joint * (said.T @ ahead)
        said = by_group / np.maximum(by_group.sum(0), 1e-300)
    share = _shares(joint.sum(1) * n.sum())
    lean = (said * share * n.sum() + WEIGHT * share) / (part * n.sum() + WEIGHT)[:, None]
    return lean / share, share, share, _shares(joint * n.sum())


def _shares(counts: np.ndarray) -> np.ndarray:
    counts = counts + 0.01
    return counts / counts.sum(-1, keepdims=True)


# ------------------------------------------------------------------ training and scoring on blocks

def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a word of one group follows one of another, over all training documents."""
    total = np.zeros(GROUPS * GROUPS, np.int64)
    for batch in batches:
        for (_, sizes, learns, ids), words in zip(_blocks([batch]), batch.column("words")):
            group = _group(words.values.to_numpy(), GROUPS)[ids]
            followed = np.repeat(learns, sizes)
            followed[np.cumsum(sizes) - 1] = False
            at = np.flatnonzero(followed)
            total += np.bincount(group[at] * GROUPS + group[at + 1], minlength=len(total))
    pairs = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs), "n": pa.array(total[pairs])})


def _count_groups(model: tuple):
    said, start, share, moves = (x.astype(np.float32) for x in model)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Baum-Welch counts of all training documents by fine group; the last rows hold moves and openings."""
        total = np.zeros((FINE_GROUPS + STATES + 1, STATES))
        for batch in batches:
            for (_, sizes, learns, ids), words in zip(_blocks([batch]), batch.column("words")):
                words = words.values.to_numpy()
                by_word, moved, opened = learn(ids, len(words), _segments(sizes, learns),
                                               (said[_group(words, len(said))], start, share, moves))
                group = _group(words, FINE_GROUPS)
                for k in range(STATES):
                    total[:FINE_GROUPS, k] += np.bincount(group, by_word[:, k], FINE_GROUPS)
                total[FINE_GROUPS:-1] += moved
                total[-1] += opened
        seen = np.flatnonzero(total.sum(1))
        counts = np.rint(total[seen] * PARTS).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"place": pa.array(seen)} | {c: pa.array(counts[:, k]) for k, c in enumerate(COUNTS)})
    return count


def _read_again(blocks: DataFrame, model: tuple) -> tuple:
    """The model by fine groups of words, after one pass over all training documents."""
    found = (blocks.mapInArrow(_count_groups(model), f"place long, {', '.join(c + ' long' for c in COUNTS)}")
             .groupBy("place").agg(*[F.sum(c).alias(c) for c in COUNTS]).toArrow())
    if not len(found):
        return model
    total = np.zeros((FINE_GROUPS + STATES + 1, STATES))
    total[found.column("place").to_numpy()] = np.stack([found.column(c).to_numpy() for c in COUNTS], 1) / PARTS
    by_group = total[:FINE_GROUPS]
    count, share = by_group.sum(1), _shares(by_group.sum(0))
    lean = leanings(by_group, count, share)
    return lean / (count @ lean / count.sum()), _shares(total[-1]), share, _shares(total[FINE_GROUPS:-1])


def _count(first: tuple):
    said0, start, share, moves = (x.astype(np.float32) for x in first)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Baum-Welch counts of each block's training documents; two rows without a word hold moves and openings."""
        for batch in batches:
            for (_, sizes, learns, ids), words in zip(_blocks([batch]), batch.column("words")):
                words = words.values.to_numpy()
                model = said0[_group(words, len(said0))], start, share, moves
                by_word, moved, opened = learn(ids, len(words), _segments(sizes, learns), model)
                n = np.bincount(ids[np.repeat(learns, sizes)], minlength=len(words))
                seen = n > 0
                table = np.concatenate((by_word[seen], moved, opened[None])) * PARTS
                columns = {"word": pa.array(np.append(words[seen], np.zeros(STATES + 1, np.int64))),
                           "part": pa.array(np.append(np.full(seen.sum(), -1), np.arange(STATES + 1)).astype(np.int32)),
                           "n": pa.array(np.append(n[seen], np.zeros(STATES + 1, np.int64)))}
                yield pa.RecordBatch.from_pydict(
                    columns | {c: pa.array(np.rint(table[:, k]).astype(np.int64)) for k, c in enumerate(COUNTS)})
    return count


def _score(start: np.ndarray, moves: np.ndarray, often: np.ndarray, other: np.ndarray, tokens: int, different: int):
    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        """Exact likelihood of every document of a block."""
        _, sizes, learns, ids = next(_blocks([block]))
        at = known.column("at").to_numpy()
        n = np.zeros(int(ids.max()) + 1)
        said = np.tile((other / often).astype(np.float32), (len(n), 1))
        n[at] = known.column("n").to_numpy()
        lean = known.column("lean").to_numpy().astype("<i8").view(np.uint8).reshape(-1, STATES)
        said[at] = (lean + np.float32(1)) / often.astype(np.float32)
        base = np.log10((n + 0.5) / (tokens + 0.5 * (different + 1)))
        begins = np.cumsum(sizes) - sizes
        gain = np.zeros(len(sizes))
        for piece in _pieces(sizes):
            rows = Sequences(begins[piece], sizes[piece])
            first = np.tile(start.astype(np.float32), (len(piece), 1))
            scale, _ = forward(said[ids[rows.at]], rows.active, first, moves)
            gain[piece[rows.order]] = np.bincount(rows.rank, np.log10(scale), len(piece))
        basic = np.add.reduceat(base[ids], begins)
        return pa.table({
            "doc_id": block.column("docs")[0].values, "held_out": pa.array(~learns),
            "n_tokens": pa.array(sizes), "n_known": pa.array(np.add.reduceat((n[ids] > 0).astype(np.int64), begins)),
            "train_tokens": pa.array(np.full(len(sizes), tokens)), "base_score": pa.array(basic), "score": pa.array(basic + gain)})
    return score


def _packed_leaning(share: list[float]) -> Column:
    """The states' shares of a word in 255ths, a byte for each state."""
    packed = F.lit(0).cast("long")
    for k, c in enumerate(COUNTS):
        lean = (F.col(c) / PARTS + WEIGHT * share[k]) / (F.col("n") + WEIGHT)
        packed = packed.bitwiseOR(F.shiftleft(F.least(F.rint(lean * 255), F.lit(255)).cast("long"), 8 * k))
    return packed


def likelihoods(docs: DataFrame, learns: Column) -> DataFrame:
    """log10 probability of every text under a model learned from the rows for which ``learns`` is true.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs without white space, A to Z in lower case, and every document
    ends with one more token; a null or empty text is that token alone.
    Repeated rows count again and are scored again, and without rows there
    is no result.  Without training rows all words are unknown.

    ``base_score`` is that of single words by their frequency, ``score`` that
    of the hidden Markov model.  Both spread all probability over the known
    words and one unknown.  Training documents have seen themselves.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learns, F.lit(False)).alias("learns"))
    blocks = stored(rows.mapInArrow(_to_blocks, BLOCK), "word_blocks")
    used = F.aggregate(F.zip_with("sizes", "learns", lambda n, l: F.when(l, n).otherwise(0)), F.lit(0).cast("long"), lambda a, b: a + b)
    tokens = blocks.agg(F.coalesce(F.sum(used), F.lit(0))).first()[0]
    pairs = blocks.mapInArrow(_neighbours, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    first = first_meaning(*(pairs.column(c).to_numpy() for c in ("pair", "n")))
    for _ in range(FINE_PASSES):
        first = _read_again(blocks, first)
    counts = stored(blocks.mapInArrow(_count(first),
                                      f"word long, part int, n long, {', '.join(c + ' long' for c in COUNTS)}")
                    .groupBy("word", "part").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in COUNTS]), "word_counts")
    model = np.array([r[3:] for r in counts.filter("part >= 0").orderBy("part").collect()], float).reshape(-1, STATES)
    words = counts.filter("part < 0")
    total = words.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(c), F.lit(0)) for c in COUNTS]).first()
    different, share = total[0], _shares(np.array(total[1:], float))
    moves, start = first[3].astype(np.float32), first[1]
    if len(model):
        moves, start = _shares(model[:STATES]).astype(np.float32), _shares(model[STATES])
    known = words.select("word", "n", _packed_leaning(share.tolist()).alias("lean"))
    # What a state says sums to one over all words: each word's leaning is divided by the average leaning.
    lean = [F.shiftright("lean", 8 * k).bitwiseAND(255) + 1 for k in range(STATES)]
    average = known.agg(*[F.coalesce(F.sum((F.col("n") + 0.5) * x), F.lit(0.0)) for x in lean]).first()
    other = share * 255 + 1
    often = (np.array(average) + 0.5 * other) / (tokens + 0.5 * (different + 1))
    places = blocks.select(F.col("block").alias("of_block"), F.posexplode("words").alias("at", "word"))
    found = places.join(known, "word").select("of_block", "at", "n", "lean")
    score = _score(start, moves, often, other, tokens, different)
    return blocks.drop("words").groupBy("block").cogroup(found.groupBy("of_block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
