"""Adaptive range coding of token ids in independent blocks.

A block's ids are cut into up to 4096 equal runs that are coded side by side,
one id of each run per step, by one model that all runs teach.  The model
guesses the next id from the last two ids (order 2) or the last one (order
1).  Three estimates of the guess being right are mixed by how well each has
done so far: that of the order-2 context, that of the order-1 context, and
the id's frequency (order 0).  After a wrong guess the id itself is coded, by
adaptive frequencies, in the same step.

All arithmetic is on integers, so encoder and decoder agree on any machine.
"""

from __future__ import annotations

import zlib

import numpy as np

MAX_RUNS = 4096
HEADER = 20  # magic, number of ids, vocabulary, runs, checksum of the ids
MAGIC = 0x52433244
CHANCE_BITS = 16
ONE = 1 << CHANCE_BITS  # probability 1
WORD = np.uint64(16)
TOP = np.uint64(1 << 48)
BELOW_TOP = np.uint64((1 << 48) - 1)
TOP_BITS = np.uint64(48)


class Model:
    """What the ids coded so far tell about the next ones."""

    PAIR_BITS = 18
    MAX_TOTAL = 1 << 26

    def __init__(self, vocabulary: int):
        self.counts = np.ones(vocabulary, np.int64)
        # All ids share 2**share_bits, by their counts; each has at least 1.
        self.share_bits = max(CHANCE_BITS, (16 * vocabulary).bit_length())
        self.new: list[tuple[np.ndarray, ...]] = []  # coded, not yet in the tables
        # By context: eight times the id that came last, plus how often in a
        # row it was the same, up to 7.
        self.after_one = np.zeros(1 << 16, np.int32)
        self.after_two = np.zeros(1 << self.PAIR_BITS, np.int32)
        self.right = np.ones((16, 16), np.int64)  # by trust in order 2 and 1
        self.tried = np.full((16, 16), 2, np.int64)
        self.error = np.full(3, ONE // 4, np.int64)  # summed per estimate
        self.coded = 1
        self.step = self.refresh_at = 0

    def refresh(self) -> bool:
        """Take what was learned into the coding tables, at ever longer
        distances; tells whether they are new."""
        self.step += 1
        if self.step <= self.refresh_at:
            return False
        if self.new:
            self._count(*map(np.concatenate, zip(*self.new)))
            self.new = []
        if self.counts.sum() > self.MAX_TOTAL:
            self.counts = (self.counts + 1) >> 1
        sums, spare = np.cumsum(self.counts), (1 << self.share_bits) - len(self.counts)
        ends = sums * spare // sums[-1] + np.arange(1, len(sums) + 1)
        # Narrow integers, as these tables are read at random.
        self.sizes = np.diff(ends, prepend=0).astype(np.int32)
        self.starts = ends.astype(np.int32) - self.sizes
        self._mix()
        self.refresh_at = self.step + (self.step - 1) // 8
        return True

    def _count(self, ids: np.ndarray, expected: np.ndarray, level: np.ndarray, right: np.ndarray) -> None:
        self.counts += 16 * np.bincount(ids, minlength=len(self.counts))
        misses, hits = np.bincount(level + 256 * right, minlength=512).reshape(2, 16, 16)
        self.tried += misses + hits
        self.right += hits
        for k, rate in enumerate(self.rates):
            hit, miss = hits.sum(axis=1 - k), misses.sum(axis=1 - k)
            self.error[k] += int((hit * (ONE - rate) + miss * rate).sum())
        frequency = self.frequency[expected]
        self.error[2] += int(np.where(right, ONE - frequency, frequency).sum())
        self.coded += len(ids)

    def _mix(self) -> None:
        """Weigh the estimates of the three orders by their errors so far."""
        by_two = self.right.sum(axis=1) * ONE // self.tried.sum(axis=1)
        by_one = self.right.sum(axis=0) * ONE // self.tried.sum(axis=0)
        weight = [int(w) for w in ((1 << 22) // (self.error // self.coded + 64)) ** 2 >> 12]
        whole = max(1, sum(weight))
        self.rates = by_two, by_one
        self.mixed = np.maximum((weight[0] * by_two[:, None] + weight[1] * by_one) // whole, 16).ravel()
        self.frequency = self.sizes >> (self.share_bits - CHANCE_BITS)
        self.share = (self.frequency.astype(np.int64) * weight[2] // whole).astype(np.int32)

    def guess(self, last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The expected next id of each run and its probability of ``ONE``."""
        self.one = (last & 0xFFFF).astype(np.int64)
        pair = last.view(np.uint32) * np.uint32(0x9E3779B1) + before.view(np.uint32) * np.uint32(0x85EBCA77)
        self.two = (pair >> np.uint32(32 - self.PAIR_BITS)).astype(np.int64)
        self.seen_two, self.seen_one = self.after_two[self.two], self.after_one[self.one]
        trust = self.seen_two & 7
        self.expected = np.where(trust > 0, self.seen_two, self.seen_one) >> 3
        agree = (self.seen_one >> 3) == self.expected
        self.level = (trust + 8 * agree) * 16 + (self.seen_one & 7) + 8 * (trust > 0)
        return self.expected, np.minimum(self.mixed[self.level] + self.share[self.expected], ONE - 16)

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        entry = ids << 3
        for context, seen, after in ((self.one, self.seen_one, self.after_one), (self.two, self.seen_two, self.after_two)):
            after[context] = np.where(seen ^ entry < 8, np.minimum(seen + 1, entry + 7), entry + 1)
        self.new.append((ids, self.expected, self.level, right))


class Intervals:
    """The numbers that may still stand for each run: ``size`` from ``low`` on.
    Every id narrows its run's interval; leading words that all its numbers
    share are moved out."""

    def __init__(self, runs: int):
        self.low = np.zeros(runs, np.uint64)
        self.size = np.full(runs, np.uint64(2**64 - 1))

    def split(self, chance: np.ndarray, share_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers for a right guess, which come first, and for each of the
        ``2**share_bits`` shares of a wrong one."""
        unit = self.size[: len(chance)] >> np.uint64(CHANCE_BITS)
        chance = chance.astype(np.uint64)
        return unit * chance, unit * (np.uint64(ONE) - chance) >> np.uint64(share_bits)

    def narrow(self, right: np.ndarray, hit: np.ndarray, share: np.ndarray, start: np.ndarray, size: np.ndarray) -> None:
        """Keep the numbers for a right guess, or the shares of an id."""
        low, left = self.low[: len(right)], self.size[: len(right)]
        low += np.where(right, np.uint64(0), hit + share * start.astype(np.uint64))
        left[:] = np.where(right, hit, share * size.astype(np.uint64))
        small = np.flatnonzero(left < TOP)
        while len(small):
            lo, width = low[small], left[small]
            # Cut intervals whose numbers do not share the leading word.
            crosses = ((lo + width - np.uint64(1)) ^ lo) >= TOP
            width = np.where(crosses, TOP - (lo & BELOW_TOP), width) << WORD
            low[small], left[small] = lo << WORD, width
            self.move(small, lo >> TOP_BITS)
            small = small[width < TOP]

    def move(self, runs: np.ndarray, words: np.ndarray) -> None:
        raise NotImplementedError


class Encoder(Intervals):
    def __init__(self, runs: int):
        super().__init__(runs)
        self.owners: list[np.ndarray] = []
        self.words: list[np.ndarray] = []

    def move(self, runs: np.ndarray, words: np.ndarray) -> None:
        self.owners.append(runs.astype(np.uint16))
        self.words.append(words.astype("<u2"))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Words per run, and all words, run after run."""
        self.move(np.arange(len(self.low)), (self.low + BELOW_TOP) >> TOP_BITS)
        owner, words = np.concatenate(self.owners), np.concatenate(self.words)
        return np.bincount(owner, minlength=len(self.low)).astype("<u4"), words[np.argsort(owner, kind="stable")]


class Decoder(Intervals):
    def __init__(self, lengths: np.ndarray, words: np.ndarray):
        super().__init__(len(lengths))
        self.words = np.append(words, np.zeros(1, "<u2")).astype(np.uint64)
        self.end = np.cumsum(lengths.astype(np.int64))
        self.at = self.end - lengths
        self.code = np.zeros(len(lengths), np.uint64)
        for _ in range(4):
            self.move(np.arange(len(lengths)), self.code)

    def move(self, runs: np.ndarray, words: np.ndarray) -> None:
        """Take in the next word of each run; zeros after its end."""
        at = self.at[runs]
        self.at[runs] = at + 1
        self.code[runs] = (self.code[runs] << WORD) | self.words[np.where(at < self.end[runs], at, -1)]

    def find(self, hit: np.ndarray, share: np.ndarray, share_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Which guesses were right, and the shares that the others lie in."""
        at = self.code[: len(hit)] - self.low[: len(hit)]
        right = at < hit
        last = np.uint64((1 << share_bits) - 1)
        return right, np.minimum((at - hit) // share, last).astype(np.int64)


def _layout(n: int, runs: int) -> tuple[int, list[int]]:
    """Ids per run, and how many runs have an id at each step."""
    length = -(-n // runs)
    return length, [-(-(n - t) // length) for t in range(length)]


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """``ids`` (below ``vocabulary``) as one self-contained block."""
    ids = np.asarray(ids, np.int64)
    n = len(ids)
    runs = min(MAX_RUNS, -(-n // 64))
    head = np.array([MAGIC, n, vocabulary, runs, zlib.crc32(ids.astype("<u4").tobytes())], "<u4").tobytes()
    if not n:
        return head
    length, active = _layout(n, runs)
    runs = active[0]
    head = head[:12] + np.array([runs], "<u4").tobytes() + head[16:]
    model, coder = Model(vocabulary), Encoder(runs)
    grid = np.zeros(runs * length, np.int32)
    grid[:n] = ids
    steps = np.ascontiguousarray(grid.reshape(runs, length).T)
    last = before = np.zeros(runs, np.int32)
    for step, count in enumerate(active):
        model.refresh()
        now = steps[step, :count]
        expected, chance = model.guess(last[:count], before[:count])
        right = now == expected
        coder.narrow(right, *coder.split(chance, model.share_bits), model.starts[now], model.sizes[now])
        model.learn(now, right)
        before, last = last, now
    lengths, words = coder.finish()
    return head + lengths.tobytes() + words.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if they fail the checksum."""
    magic, n, vocabulary, runs, checksum = (int(x) for x in np.frombuffer(block, "<u4", 5))
    if magic != MAGIC:
        raise ValueError("not a token block")
    ids = np.zeros(n, np.int64)
    if n:
        lengths = np.frombuffer(block, "<u4", runs, HEADER)
        coder = Decoder(lengths, np.frombuffer(block, "<u2", offset=HEADER + 4 * runs))
        model = Model(vocabulary)
        length = -(-n // runs)
        _, active = _layout(n, runs)
        steps = np.zeros((length, runs), np.int32)
        last = before = np.zeros(runs, np.int32)
        for step, count in enumerate(active):
            if model.refresh():
                owners = np.repeat(np.arange(vocabulary, dtype=np.min_scalar_type(vocabulary)), model.sizes)
            expected, chance = model.guess(last[:count], before[:count])
            hit, share = coder.split(chance, model.share_bits)
            right, at = coder.find(hit, share, model.share_bits)
            now = np.where(right, expected, owners[at]).astype(np.int32)
            coder.narrow(right, hit, share, model.starts[now], model.sizes[now])
            model.learn(now, right)
            steps[step, :count] = now
            before, last = last, now
        ids = steps.T.ravel()[:n].astype(np.int64)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("token block is damaged")
    return ids
