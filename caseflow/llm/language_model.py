"""Katz backoff scores of whole texts from an n-gram model of the corpus.

Seen n-grams have Good-Turing discounted counts. The mass that a history has left goes to the words never
seen after it, in proportion to their probability after the history without its first word, by a weight that
makes the probabilities sum to one. Scores follow that recursion from the longest history to the single word.

The count tables are too large for one machine, so documents are dealt into blocks of bounded size and tables
into ranges of keys. A block asks for the counts of its distinct n-grams, one entry each however often they
occur, and gets them in the order in which it asked. Each order builds on the one below: an n-gram that holds a
shorter one found only once in the whole corpus, or never in training, has a known count and is not asked for.
Only histories that a held-out text holds need a weight. Requests are sorted hashes, as differences, compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.spans import mix, word_hashes
from caseflow.llm.tables import written

ORDER = 3
"""Words in the longest n-grams."""

BLOCK_BYTES = 7 << 20
"""Text that is dealt into one block, on average."""

DISCOUNTED = 5
"""Counts up to this one are discounted by Good-Turing."""

KEPT_BACK = 0.1
"""What larger counts lose, so that every history leaves something for unseen words."""

ADDED = 0.1
"""Added to the count of every word, known or not."""

SPARE_BITS = 17
"""Bits of a key beyond those that number all bytes of text; in prose, fewer than one n-gram in a million shares its key."""

START, END = np.uint64(0x9AE16A3B2F90404F), np.uint64(0xC2B2AE3D27D4EB4F)
MESSAGES = "level int, part int, block int, keys binary, answers binary"
CLASSES = DISCOUNTED + 1
"""Counts of 1 to DISCOUNTED, and all larger ones together."""


def press(values: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers by planes of bytes, compressed: small numbers take little room."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T))


def unpress(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(raw), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def press_keys(keys: np.ndarray) -> bytes:
    return press(np.diff(keys, prepend=np.uint64(0)))


def unpress_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(unpress(raw), dtype=np.uint64)


def ranges_of(keys: np.ndarray, bits: int, parts: int) -> Iterator[tuple[int, int, int]]:
    """Number, start and end of every part's range that some of the sorted keys fall in."""
    part = ((keys >> np.uint64(bits - 32)) * np.uint64(parts)) >> np.uint64(32)
    begin = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    return zip(part[begin].tolist(), begin.tolist(), [*begin[1:].tolist(), len(keys)], strict=True) if len(keys) else iter(())


def message_table(rows: list[tuple]) -> pa.Table:
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["level", "part", "block", "keys", "answers"])


class Grams:
    """The tokens of a block's texts and, for each order, what is known of the n-gram that ends at each token.

    `count` is how often it occurs in training, `alone` that it occurs once in all texts, `wanted` that a held-out
    text holds it, and `mine` has one token for each n-gram of the training texts that this block speaks for.
    """

    def __init__(self, docs: pa.Table, order: int, bits: int):
        self.batch = docs.combine_chunks().to_batches()[0]
        self.block, self.bits = docs["block"][0].as_py(), bits
        words, first = word_hashes(self.batch.column("text"), lower=True)
        self.size = np.diff(first) + 1  # every text has an end token
        self.ends = np.cumsum(self.size) - 1
        self.starts = self.ends - self.size + 1
        token = np.full(int(self.size.sum()), END)
        inside = np.ones(len(token), bool)
        inside[self.ends] = False
        token[inside] = words
        self.train_texts = self.batch.column("train").to_numpy(zero_copy_only=False).astype(bool)
        self.train = np.repeat(self.train_texts, self.size)
        self.keys = [token]
        for _ in range(order - 1):
            self.keys.append(mix(self.before(self.keys[-1], START) * np.uint64(0x9E3779B97F4A7C15) + token))
        self.count: list[np.ndarray] = []
        self.alone: list[np.ndarray] = []
        self.wanted: list[np.ndarray] = []
        self.mine: list[np.ndarray] = []

    def before(self, values: np.ndarray, first: object) -> np.ndarray:
        """Each token's value of the token before it; `first` where a text starts."""
        moved = np.roll(values, 1)
        moved[self.starts] = first
        return moved

    def history(self, level: int) -> np.ndarray:
        """How often the words before each token, one fewer than `level`, occur in training with any word after them."""
        texts = self.count[0][self.ends[0]]  # each training text starts and ends once
        return self.before(self.count[level - 2], texts) if level > 1 else np.zeros(len(self.train), np.int64)

    def short(self, keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(64 - self.bits)

    def open(self, level: int) -> np.ndarray:
        """The tokens whose n-gram of this order has a count that the order below does not settle."""
        if level < 3:
            return np.arange(len(self.train))
        count, alone = self.count[level - 2], self.alone[level - 2]
        return np.flatnonzero((count > 0) & ~alone & (self.before(count, 1) > 0) & ~self.before(alone, False))

    def ask(self, level: int, parts: int) -> list[tuple]:
        """Messages with the block's distinct n-grams of this order, and how many training and held-out texts' tokens have each."""
        at = self.open(level)
        keys, which = np.unique(self.short(self.keys[level - 1][at]), return_inverse=True)
        both = np.bincount(which, minlength=len(keys)).astype(np.uint64)
        train = np.bincount(which, self.train[at], len(keys)).astype(np.uint64)
        sent = (both - train) << np.uint64(32) | train
        return [(level, k, self.block, press_keys(keys[a:b]), press(sent[a:b])) for k, a, b in ranges_of(keys, self.bits, parts)]

    def learn(self, answers: pa.Table, order: int) -> Grams:
        """Takes in the answers for all orders up to this one."""
        rows = sorted(zip(answers["level"].to_pylist(), answers["part"].to_pylist(), answers["answers"].to_pylist(), strict=True), key=lambda r: r[:2])
        for level in range(1, order + 1):
            at = self.open(level)
            _, example, which = np.unique(self.short(self.keys[level - 1][at]), return_index=True, return_inverse=True)
            told = np.concatenate([unpress(raw) for k, _, raw in rows if k == level] or [np.zeros(0, np.uint64)])
            if level < 3:
                alone, count = np.zeros(len(self.train), bool), np.zeros(len(self.train), np.int64)
            else:
                alone = self.alone[-1] | self.before(self.alone[-1], False)
                count = (alone & self.train).astype(np.int64)
            mine = np.flatnonzero(count)
            wanted = np.zeros(len(self.train), bool)
            count[at] = (told >> np.uint64(3)).astype(np.int64)[which]
            alone[at], wanted[at] = ((told & np.uint64(bit)).astype(bool)[which] for bit in (2, 4))
            speaks = at[example[(told & np.uint64(1)).astype(bool) & (told >= 8)]]
            self.count.append(count)
            self.alone.append(alone)
            self.wanted.append(wanted)
            self.mine.append(np.concatenate([mine, speaks]))
        return self


def count_grams(asked: pa.Table) -> pa.Table:
    """Counts of a part's keys over all blocks, in the order in which each block asked.

    An answer is eight times the count in training, and 4 if held-out texts have the n-gram, 2 if it occurs once in
    all, 1 for the block that speaks for it: the lowest that has it, so that a repeated task chooses the same.
    """
    asked = asked.sort_by("block")
    keys = [unpress_keys(k) for k in asked["keys"].to_pylist()]
    sent = np.concatenate([unpress(c) for c in asked["answers"].to_pylist()])
    _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    train, held = (np.bincount(which, part).astype(np.uint64) for part in (sent & np.uint64(0xFFFFFFFF), sent >> np.uint64(32)))
    told = (train << np.uint64(3) | (held > 0).astype(np.uint64) << np.uint64(2) | (train + held == 1).astype(np.uint64) << np.uint64(1))[which]
    told[first] |= np.uint64(1)
    own = np.split(told, np.cumsum([len(k) for k in keys])[:-1])
    places = zip(asked["level"].to_pylist(), asked["part"].to_pylist(), asked["block"].to_pylist(), own, strict=True)
    return message_table([(level, part, block, None, press(values)) for level, part, block, values in places])


SCORED = "level int, part int, block int, needs boolean, keys binary, answers binary, totals array<long>"


def score_block(grams: Grams, parts: int) -> pa.Table:
    """What the counts settle of a block's scores, its share of the sums of wanted histories, and the histories it needs.

    Level 0 has the texts, with the tokens and distinct words of training as totals, and for each order the n-grams that
    occur once, twice and so on up to one more than DISCOUNTED. The other levels have rows with sums, and rows that need
    weights, which say how often the history without its first word occurs.
    """
    order, texts = len(grams.count), len(grams.size)
    doc = np.repeat(np.arange(texts), grams.size)
    by_text = lambda values: np.add.reduceat(values, grams.starts)
    words = grams.count[0]
    own = np.log10(words + ADDED)
    first = grams.mine[0]
    totals = [int(words[first].sum()), len(first)]
    seen, value, fixed = np.ones(len(words), bool), own, np.zeros(len(words))
    classes, ties, rows, needs = [], [], [], 0
    for level in range(2, order + 1):
        count, history = grams.count[level - 1], grams.history(level)
        kind = np.minimum(count, CLASSES)
        seen = seen & (count > 0)
        value = np.where(seen, np.where(count > DISCOUNTED, np.log10(np.maximum(count, 1) - KEPT_BACK), 0.0) - np.log10(np.maximum(history, 1)), value)
        # a seen n-gram replaces all below it, backoff weights included
        fixed = np.where(seen, 0.0, fixed - np.log10(np.maximum(history, 1)))
        classes.append(np.where(seen, kind, 0))

        keys = grams.short(grams.before(grams.keys[level - 2], START))
        mine = grams.mine[level - 1]
        totals += [int((count[mine] == c).sum()) for c in range(1, CLASSES + 1)]
        at = mine[grams.before(grams.wanted[level - 2], True)[mine]]
        known, which = np.unique(keys[at], return_inverse=True)
        below = grams.count[level - 2][at]
        below_kind = np.minimum(below, CLASSES) if level > 2 else np.full(len(at), CLASSES)  # single words are not discounted
        sums = [np.bincount(which, k == c, len(known)) for k in (kind[at], below_kind) for c in range(1, CLASSES + 1)]
        sums = np.stack([*sums, np.bincount(which, np.where(below_kind == CLASSES, below, 0), len(known))])
        rows += [(level, k, grams.block, False, press_keys(known[a:b]), press(sums[:, a:b].ravel()), None) for k, a, b in ranges_of(known, grams.bits, parts)]

        lacking = np.flatnonzero(~seen & (history > 0))
        needed, example, which = np.unique(keys[lacking], return_index=True, return_inverse=True)
        of_below = grams.history(level - 1)[lacking[example]]
        ties.append(doc[lacking].astype(np.uint64) << np.uint64(32) | (which + needs).astype(np.uint64))
        needs += len(needed)
        rows += [(level, k, grams.block, True, press_keys(needed[a:b]), press(of_below[a:b]), None) for k, a, b in ranges_of(needed, grams.bits, parts)]
    top = np.select([c > 0 for c in reversed(classes)], range(order, 1, -1), 1)
    state = {
        "doc_id": grams.batch.column("doc_id"), "held_out": pa.array(~grams.train_texts), "n_tokens": pa.array(grams.size),
        "n_known": pa.array(by_text((words > 0).astype(np.int64))), "base": pa.array(by_text(own)), "fixed": pa.array(by_text(value + fixed)),
        "single": pa.array(by_text((top == 1).astype(np.int64))),
        **{f"seen{level}_{c}": pa.array(by_text(((top == level) & (classes[level - 2] == c)).astype(np.int64))) for level in range(2, order + 1) for c in range(1, DISCOUNTED + 1)}}
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.table(state).schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(pa.table(state))
    rows.append((0, 0, grams.block, False, press(np.concatenate(ties)), sink.getvalue().to_pybytes(), totals))
    types = [pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["level", "part", "block", "needs", "keys", "answers", "totals"])


def discounted_counts(found: list[int]) -> np.ndarray:
    """What the counts 1 to DISCOUNTED are worth, given how many n-grams have each count up to one more.

    Katz's form of Good-Turing. Where too few n-grams make it fall outside of 0 to the count, half of one is taken off.
    """
    n = np.array([np.nan, *found], float)
    r = np.arange(1, DISCOUNTED + 1)
    with np.errstate(all="ignore"):
        rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        worth = r * ((r + 1) * n[r + 1] / n[r] / r - rest) / (1 - rest)
    return np.where((worth > 0) & (worth < r), worth, r - 0.5)


class Estimates:
    """The few numbers that hold for the whole model: discounted counts of each order, tokens and distinct words."""

    def __init__(self, totals: list[int]):
        self.tokens, words = totals[:2]
        self.whole = self.tokens + ADDED * (words + 1)
        self.worth = {level: discounted_counts(totals[at : at + CLASSES]) for level, at in enumerate(range(2, len(totals), CLASSES), 2)}


def weigh_histories(messages: pa.Table, model: Estimates) -> pa.Table:
    """For each block of a part, the logarithm of the weight times the count of every history that it needs.

    What a history has left is shared among the words never seen after it, by their probability one order below.
    Two n-grams that share a key can make the seen words look as if they took all of that probability, or more. Such
    a history keeps what it has left as its weight, so that every score stays finite.
    """
    rows = messages.to_pylist()
    level, sums = rows[0]["level"], [r for r in rows if not r["needs"]]
    keys, which = np.unique(np.concatenate([unpress_keys(r["keys"]) for r in sums] or [np.zeros(0, np.uint64)]), return_inverse=True)
    sent = np.concatenate([unpress(r["answers"]).reshape(2 * CLASSES + 1, -1) for r in sums] or [np.zeros((2 * CLASSES + 1, 0))], axis=1)
    total = np.stack([np.bincount(which, row, len(keys)) for row in sent])
    left = np.append(np.arange(1, CLASSES) - model.worth[level], KEPT_BACK) @ total[:CLASSES]
    below, large, counts = total[CLASSES:-2], total[-2], total[-1]
    taken = counts + ADDED * large if level == 2 else model.worth[level - 1] @ below + counts - KEPT_BACK * large
    left, taken = np.append(left, 1.0), np.append(taken, 0.0)  # the last is for histories without sums
    found = []
    for r in rows:
        if r["needs"]:
            asked = unpress_keys(r["keys"])
            at = np.searchsorted(keys, asked)
            at[np.append(keys, np.uint64(0))[at] != asked] = len(keys)  # only if two n-grams share a key
            whole = model.whole if level == 2 else unpress(r["answers"])
            unseen = 1 - taken[at] / np.maximum(whole, 1)
            found.append((level, r["part"], r["block"], None, np.log10(left[at] / np.where(unseen > 0, unseen, 1)).astype("<f4").tobytes()))
    return message_table(found)


def finish_block(texts: pa.Table, weights: pa.Table, model: Estimates) -> pa.Table:
    """The scores of a block's texts."""
    state = pa.ipc.open_stream(pa.py_buffer(texts["answers"][0].as_py())).read_all()
    rows = sorted(zip(weights["level"].to_pylist(), weights["part"].to_pylist(), weights["answers"].to_pylist(), strict=True))
    weight = np.concatenate([np.frombuffer(raw, "<f4") for *_, raw in rows] or [np.zeros(0)])
    ties = unpress(texts["keys"][0].as_py())
    backed_off = np.bincount((ties >> np.uint64(32)).astype(np.int64), weight[(ties & np.uint64(0xFFFFFFFF)).astype(np.int64)], len(state))
    column = {name: state[name].to_numpy() for name in state.schema.names if name not in ("doc_id", "held_out")}
    seen = sum(column[f"seen{level}_{c}"] * np.log10(worth[c - 1]) for level, worth in model.worth.items() for c in range(1, CLASSES))
    score = column["fixed"] + seen + backed_off - column["single"] * np.log10(model.whole)
    return pa.table({
        **{name: state[name] for name in ("doc_id", "held_out", "n_tokens", "n_known")}, "train_tokens": pa.array(np.full(len(state), model.tokens)),
        "base_score": column["base"] - column["n_tokens"] * np.log10(model.whole), "score": score})


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """Scores every document with a model of those that are not held out, of n-grams of up to `order` words (2 or more).

    Needs doc_id and text; other columns are ignored. Words are what white space parts, with A-Z in lower case, and
    each text has one end token more; a null text has only that. A null `held_out` counts as false. Repeated rows
    are texts each. Returns doc_id, held_out, n_tokens, n_known (tokens met in training), train_tokens, base_score
    (by word frequency alone) and score, both log10 probabilities of the text. An empty table gives an empty one.
    """
    size = docs.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES) or 1
    parts, bits = blocks // 2 + 1, min(64, max(32, size.bit_length() + SPARE_BITS))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    dealt = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(~held_out, F.lit(True)).alias("train"), block.alias("block")).groupBy("block")

    def first_requests(texts: pa.Table) -> pa.Table:
        grams = Grams(texts, 2, bits)
        return message_table(grams.ask(1, parts) + grams.ask(2, parts))

    def requests(level: int) -> object:
        return lambda texts, known: message_table(Grams(texts, level, bits).learn(known, level - 1).ask(level, parts))

    counts = dealt.applyInArrow(first_requests, MESSAGES).groupBy("level", "part").applyInArrow(count_grams, MESSAGES)
    for level in range(3, order + 1):
        asked = dealt.cogroup(counts.groupBy("block")).applyInArrow(requests(level), MESSAGES)
        counts = counts.unionByName(asked.groupBy("level", "part").applyInArrow(count_grams, MESSAGES))
    scored = written(dealt.cogroup(counts.groupBy("block")).applyInArrow(lambda texts, known: score_block(Grams(texts, order, bits).learn(known, order), parts), SCORED), "scores")
    totals = scored.where("level = 0").agg(*(F.coalesce(F.sum(F.col("totals")[k]), F.lit(0)) for k in range(2 + CLASSES * (order - 1)))).first()
    model = Estimates(list(totals))
    weights = scored.where("level > 0").drop("totals").groupBy("level", "part").applyInArrow(lambda t: weigh_histories(t, model), MESSAGES)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = scored.where("level = 0").select("block", "keys", "answers")
    return texts.groupBy("block").cogroup(weights.groupBy("block")).applyInArrow(lambda a, b: finish_block(a, b, model), schema)
