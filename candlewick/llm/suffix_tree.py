"""Scores texts with a probabilistic suffix tree over words, learnt from the whole corpus.

The tree predicts the next word from the longest context it holds, up to ``DEPTH`` words. A context
stays if its next-word distribution diverges enough from that of the next shorter one. Each
distribution is smoothed with the shorter one, down to a unigram model over all words, which also
serves as the base to compare with. Runs of words count from ``LEAST`` training occurrences on, in
every corpus, so the tree grows with it.

1. Words are counted. Those that make up at least ``COMMON`` of all tokens (so at most one over
   ``COMMON``, whatever the corpus's size) get short codes.
2. Each token goes, with the words before it, to the branch of the tree that the word before it
   leads to. A branch is grown and its tokens are scored in one place, so the tree is never stored.
   A word before more than ``CROWD`` tokens has several branches, by the second word before; these
   share its counts of next words.
3. What the branches found is added up text by text.

Words are told apart by 64-bit hashes. Repeated rows are learnt from and scored each time, a null text
holds the end token alone, and an empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import text_slices
from candlewick.llm.words import END_WORD, U64, mix, tokens
from candlewick.session import materialize, new_work_dir, remove_own_folder, ship_package

DEPTH = 3           # words in a context, at most
LEAST = 2           # training occurrences of a run that counts
COMMON = 1e-7
DIVERGENCE = 5.0    # training log-likelihood (nats) that earns a context its place
DISCOUNT = 0.8      # taken from each count after a context and given to the shorter one
PRIOR = 1.0         # weight, in tokens, that the shorter context's distribution has at least
UNSEEN = 0.1        # count given to every word of the unigram model
SLICE = 4_000_000
BRANCH = 500_000    # training tokens in a branch, on average
CROWD = 750_000
GATHER = 500_000    # counts that a task adds up before it sends them
BUNDLE = 8          # branches grown by one task, one after the other, so that a text gets one sum for all
MANY = 64           # bundles from which on a text's sums are so many that they are sent as 32-bit numbers
END = END_WORD.view(U64)
RARE, NONE = (1 << 24) - 1, (1 << 24) - 2  # codes of a word without one, and of no word
TEXTS = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64())])
DEALT = "branch long, slice long, size int, data binary"
FOUND = "slice long, size int, data binary, tree binary, rare binary"
RARE_WORDS = np.dtype([("text", np.uint32), ("known", np.uint32), ("base", np.float64)])


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in the sorted ``table``, and whether it does."""
    if not len(table):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def shifted(x: np.ndarray, first) -> np.ndarray:
    """For each token, the value at the token before; ``first`` for the first."""
    return np.concatenate([[first], x[:-1]]).astype(x.dtype, copy=False)


def joined(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Hash of two hashes, in this order."""
    return mix(x * U64(0xD6E8FEB86659FD93) + y)


def paired(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Two 32-bit numbers as one of 64 bits."""
    both = x.astype(U64)
    both <<= U64(32)
    both |= y
    return both


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key a place where it stands, and for each place the number of its key."""
    order = np.argsort(keys)
    keys, new = keys[order], np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    group = np.empty(len(keys), np.int32)
    group[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], group


def packed(columns: np.ndarray) -> bytes:
    """32-bit numbers, one row per column, compressed byte by byte, as high bytes are mostly zero."""
    planes = np.ascontiguousarray(columns, np.uint32).view(np.uint8).reshape(len(columns), -1, 4)
    return pa.compress(np.ascontiguousarray(planes.transpose(0, 2, 1)), "zstd", asbytes=True)


def unpacked(data: bytes, columns: int, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, columns * size * 4, "zstd"), np.uint8).reshape(columns, 4, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint32)[:, :, 0]


@dataclass
class Words:
    """Word counts of the training texts: in all, and of each common word, the most frequent first."""

    size: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.words)
        self.sorted = self.words[self.order]
        self.branches = self.size // BRANCH + 1
        self.bundles = self.branches // BUNDLE + 1
        self.crowded = int((self.counts > CROWD).sum())  # codes below this one have several branches

    def codes(self, words: np.ndarray) -> np.ndarray:
        at, hit = find(self.sorted, words)
        return np.where(hit, self.order[at] if len(self.order) else 0, RARE).astype(np.uint32)

    def chance(self, counts: np.ndarray) -> np.ndarray:
        return (counts + UNSEEN) / (self.size + UNSEEN * (self.distinct + 1))

    def first_branch(self, before: np.ndarray) -> np.ndarray:
        return (joined(before, before) >> U64(32)).astype(np.int64) % self.branches

    def copies(self, code: np.ndarray) -> np.ndarray:
        """How many branches the word with each code has."""
        out = np.ones(len(code), np.int64)
        many = code < self.crowded
        out[many] = -(-self.counts[code[many]] // CROWD)
        return out

    def branch(self, code: np.ndarray, before: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (self.first_branch(before) + (joined(second, second) >> U64(32)).astype(np.int64) % self.copies(code)) % self.branches


def count_words(docs: DataFrame) -> DataFrame:
    """Each word in training and how often it occurs there: word, seen."""

    def run(batches):
        for rows in text_slices(batches, "text", SLICE):
            words, text, _ = tokens(rows.column("text").to_pylist())
            words, n = np.unique(words[~np.array(rows.column("held_out").to_pylist(), bool)[text]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "seen"])

    return docs.mapInArrow(run, "word long, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))


def branch_counts(docs: DataFrame, counted: DataFrame, known: Words) -> DataFrame:
    """What a branch can't count by its own tokens: branch, before, word, n, seen.

    ``seen`` is how often a rare word of the branch occurs in training. Where a word has several branches, each
    is told how often (``n``, else 0) another follows it.
    """

    def added_up(parts):
        branch, copies, before, word, n = (np.concatenate(c) for c in zip(*parts))
        first, group = grouped(joined(joined(before.view(U64), word.view(U64)), branch.view(U64)))
        columns = *[c[first] for c in (branch, copies, before, word)], np.bincount(group, n).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["branch", "copies", "before", "word", "n"])

    def run(batches):
        parts = []
        for rows in text_slices(batches, "text", SLICE):
            words, text, _ = tokens(rows.column("text").to_pylist())
            words = words.view(U64)
            before, code = shifted(words, END), known.codes(words)
            second, code_before = shifted(before, END), shifted(code, known.codes(END[None])[0])
            rare = np.flatnonzero(code == RARE)
            branch = known.branch(code_before[rare], before[rare], second[rare])
            once, _ = grouped(joined(words[rare], branch.view(U64)))
            many = np.flatnonzero((code_before < known.crowded) & ~np.array(rows.column("held_out").to_pylist(), bool)[text])
            first, group = grouped(joined(before[many], words[many]))
            many, n, none = many[first], np.bincount(group), np.zeros(len(once), np.int64)
            columns = ((branch[once], known.first_branch(before[many])), (none, known.copies(code_before[many])),
                       (none, before[many].view(np.int64)), (words[rare[once]].view(np.int64), words[many].view(np.int64)), (none, n))
            parts.append([np.concatenate(c) for c in columns])
            if sum(len(p[0]) for p in parts) >= GATHER:
                yield added_up(parts)
                parts = []
        if parts:
            yield added_up(parts)

    spark = docs.sparkSession
    path = new_work_dir(spark, "sent")
    docs.mapInArrow(run, "branch long, copies long, before long, word long, n long").write.parquet(path)
    sent = spark.read.parquet(path)
    after = sent.where("copies > 0").groupBy("branch", "copies", "before", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST) \
        .withColumn("branch", F.explode(F.expr(f"transform(sequence(0L, copies - 1), i -> (branch + i) % {known.branches})")))
    counts = materialize(sent.where("copies = 0").unionByName(after).join(counted, "word").select("branch", "before", "word", "n", "seen"), "branch-counts")
    remove_own_folder(spark, path)
    return counts


def deal_tokens(docs: DataFrame, known: Words) -> DataFrame:
    """For each slice of texts a row per branch with its tokens, and a row with what is known of the texts themselves."""

    def run(batches):
        for number, rows in enumerate(text_slices(batches, "text", SLICE)):
            place = (TaskContext.get().partitionId() << 32) + number
            words, text, age = tokens(rows.column("text").to_pylist())
            held_out = np.array(rows.column("held_out").to_pylist(), bool)
            words = np.concatenate([np.full(DEPTH, END), words.view(U64)])
            codes = known.codes(words)
            # For each token its word and those before it, without a copy.
            words, codes = ([x[DEPTH - back:len(x) - back] for back in range(DEPTH + 1)] for x in (words, codes))
            common = np.flatnonzero(codes[0] != RARE)
            of = text[common]
            base = np.bincount(of, np.log10(known.chance(known.counts[codes[0][common]])), rows.num_rows)
            texts = pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(held_out), pa.array(np.bincount(text, minlength=rows.num_rows)),
                pa.array(np.bincount(of, minlength=rows.num_rows)), pa.array(base)], schema=TEXTS)
            out = [(-1 - place, place, rows.num_rows, texts.serialize().to_pybytes())]
            # A run that a text repeats is sent once, with its number.
            run = (text * (DEPTH + 1) + np.minimum(age, DEPTH)).view(U64)
            for word in words:
                run = joined(run, word)
            first, group = grouped(run)
            n = np.bincount(group)
            order = np.argsort(first)
            first, n = first[order], n[order]
            branch = known.branch(codes[1][first], words[1][first], words[2][first])
            order = np.argsort(branch.astype(np.uint16 if known.branches < 1 << 16 else np.int64), kind="stable")
            first, n, branch = first[order], n[order], branch[order]
            columns = np.empty((DEPTH + 3, len(first)), np.uint32)
            for back, code in enumerate(codes):
                columns[back] = code[first]
                columns[back, age[first] < back - 1] = NONE
            columns[-2], columns[-1] = text[first], n * 2 + ~held_out[text[first]]
            cuts = np.flatnonzero(np.diff(branch, prepend=-1, append=-1))
            for low, high in zip(cuts[:-1], cuts[1:]):
                part = columns[:, low:high]
                rare = b"".join(h[first[low:high][c == RARE]].tobytes() for h, c in zip(words, part))
                part[-2] = np.diff(part[-2], prepend=np.uint32(0))
                out.append((int(branch[low]), place, high - low, len(rare).to_bytes(8, "little") + rare + packed(part)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                             ["branch", "slice", "size", "data"])

    return docs.mapInArrow(run, DEALT)


def received(known: Words, slices: pa.Table, counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The columns that ``deal_tokens`` packed, and how often each rare word occurs in training.

    Rare words are numbered from ``RARE`` + 1 on, so that 32 bits tell all words of a branch apart. After the tokens
    come the pairs of words in ``counts``, as tokens with one word before them.
    """
    sizes, words = slices.column("size").to_pylist(), counts.column("word").to_numpy().view(U64)
    code, pairs, start = known.codes(words), np.flatnonzero(counts.column("n").to_numpy()), 0
    columns, rare = np.full((DEPTH + 3, sum(sizes) + len(pairs)), NONE, np.uint32), []
    for size, data in zip(sizes, slices.column("data")):
        data = memoryview(data.as_buffer())
        cut = 8 + int.from_bytes(data[:8], "little")
        part = columns[:, start:start + size]
        part[:] = unpacked(data[cut:], DEPTH + 3, size)
        np.cumsum(part[-2], out=part[-2])
        rare.append(np.frombuffer(data[8:cut], U64))
        start += size
    table = np.unique(np.concatenate([words[code == RARE], *rare]))
    start = 0
    for size, hashes in zip(sizes, rare):
        codes = columns[:DEPTH + 1, start:start + size]
        codes[codes == RARE] = np.searchsorted(table, hashes) + (RARE + 1)
        start += size
    seen, at = np.zeros(len(table), np.int64), np.searchsorted(table, words[code == RARE])
    seen[at] = counts.column("seen").to_numpy()[code == RARE]
    code[code == RARE] = at + (RARE + 1)
    columns[0, start:] = code[pairs]
    columns[1, start:] = known.codes(counts.column("before").to_numpy()[pairs].view(U64))
    return columns, seen


def deepen(chance: np.ndarray, context: np.ndarray, word: np.ndarray, n: np.ndarray, total: np.ndarray) -> None:
    """Turns the chance of each token's word after a context into that after the next longer one, ``context``.

    ``n`` says how often each token occurs in training, ``total`` how often each context does.
    """
    run_at, run = grouped(paired(context, word))
    count = np.bincount(run, n)
    kept = np.flatnonzero(count >= LEAST)
    of, low, k = context[run_at[kept]], chance[run_at[kept]], count[kept]
    share = 1 - np.bincount(of, k - DISCOUNT, len(total)) / (total + PRIOR)
    own = (k - DISCOUNT) / (total[of] + PRIOR)
    gain = np.bincount(of, k * np.log(own / low + share[of]), len(total)) + (total - np.bincount(of, k, len(total))) * np.log(share)
    stays = gain >= DIVERGENCE
    added = np.zeros(len(count))
    added[kept] = own * stays[of]
    chance *= np.where(stays, share, 1)[context]
    chance += added[run]


def score_branch(known: Words, place: np.ndarray, slices: pa.Table, counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grows one branch and scores its tokens.

    Returns texts (the slice's ``place``, then 32 bits for the place there) with their sums, and texts with what their
    known rare words add to the base. A text may come several times.
    """
    columns, seen = received(known, slices, counts)
    sizes = slices.column("size").to_numpy()
    size, word = sizes.sum(), columns[0]
    common = word < RARE
    chance = np.empty(len(word))
    chance[common] = known.chance(known.counts)[word[common]]
    chance[~common] = known.chance(seen)[word[~common] - (RARE + 1)]

    # Words with several branches are counted by the pairs that were sent, not by the tokens here.
    after = counts.column("n").to_numpy()
    trained = np.multiply(columns[-1] >> 1, columns[-1] & 1, dtype=float)
    trained[columns[1] < known.crowded] = 0
    trained[size:] = after[after > 0]
    at, context = grouped(columns[1])
    total, before = np.bincount(context, trained), columns[1, at]
    total[before < known.crowded] = known.counts[before[before < known.crowded]]
    deepen(chance, context, word, trained, total)

    columns, word, chance, context, common = columns[:, :size], word[:size], chance[:size], context[:size], common[:size]
    n, trained = columns[-1] >> 1, (columns[-1] >> 1) * (columns[-1] & 1)
    for back in columns[2:DEPTH + 1]:
        trained[back == NONE] = 0
        context = grouped(paired(context, back))[1]
        deepen(chance, context, word, trained, np.bincount(context, trained))

    np.log10(chance, out=chance)
    chance *= n
    key = np.repeat(place << 32, sizes)
    key += columns[-2]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    more = np.flatnonzero(~common)
    count = seen[word[more] - (RARE + 1)]
    more, count = more[count > 0], count[count > 0]
    told = np.zeros(len(more), RARE_WORDS)
    told["text"], told["known"], told["base"] = columns[-2, more], n[more], n[more] * np.log10(known.chance(count))
    return key[starts], np.add.reduceat(chance, starts), key[more], told


def score_bundle(known: Words, slices: pa.Table, counts: pa.Table) -> pa.Table:
    """Scores the tokens of several branches: for each slice, the sums of its texts."""
    names = ["slice", "size", "data", "tree", "rare"]
    if not slices.num_rows or slices.column("branch")[0].as_py() < 0:
        return pa.table([*[slices.column(c) for c in names[:3]], *[pa.nulls(slices.num_rows, pa.binary())] * 2], names)
    places, place = np.unique(slices.column("slice").to_numpy(), return_inverse=True)
    branch, counted = slices.column("branch").to_numpy(), counts.column("branch").to_numpy()
    texts, tree, owners, told = np.zeros(0, np.int64), np.zeros(0), [], []
    for one in np.unique(branch):
        at = branch == one
        more_texts, more, owner, rare = score_branch(known, place[at], slices.filter(pa.array(at)), counts.filter(pa.array(counted == one)))
        texts = np.concatenate([texts, more_texts])
        first, group = grouped(texts.view(U64))
        texts, tree = texts[first], np.bincount(group, np.concatenate([tree, more]))
        owners.append(owner)
        told.append(rare)
    owners, told = np.concatenate(owners), np.concatenate(told)
    order = np.argsort(owners)
    told, tree = told[order], tree.astype(np.float64 if known.bundles < MANY else np.float32)
    ends = np.arange(len(places) + 1) << 32
    cuts, more_cuts = np.searchsorted(texts, ends), np.searchsorted(owners[order], ends)
    texts = (texts & 0xFFFFFFFF).astype(np.uint32)
    parts = list(zip(cuts[:-1], cuts[1:], more_cuts[:-1], more_cuts[1:]))
    return pa.table([
        pa.array(places), pa.array([b - a for a, b, _, _ in parts], pa.int32()),
        pa.array([packed(np.diff(texts[a:b], prepend=np.uint32(0))[None]) for a, b, _, _ in parts], pa.binary()),
        pa.array([tree[a:b].tobytes() for a, b, _, _ in parts], pa.binary()),
        pa.array([told[a:b].tobytes() for _, _, a, b in parts], pa.binary())], names)


def add_up(known: Words, found: pa.Table) -> pa.Table:
    """The scores of one slice's texts, from what was known of them and the sums of all branches."""
    own = found.filter(pc.is_null(found.column("tree")))
    texts = pa.ipc.read_record_batch(own.column("data")[0].as_py(), TEXTS)
    size = texts.num_rows
    n_known, base, tree = texts.column("known").to_numpy().copy(), texts.column("base").to_numpy().copy(), np.zeros(size)
    for part in found.filter(pc.is_valid(found.column("tree"))).to_pylist():
        at = np.cumsum(unpacked(part["data"], 1, part["size"])[0])
        tree[at] += np.frombuffer(part["tree"], np.float64 if known.bundles < MANY else np.float32)
        rare = np.frombuffer(part["rare"], RARE_WORDS)
        n_known += np.bincount(rare["text"], rare["known"], size).astype(np.int64)
        base += np.bincount(rare["text"], rare["base"], size)
    n_tokens = texts.column("n_tokens").to_numpy()
    base += (n_tokens - n_known) * np.log10(known.chance(0))
    return pa.table([texts.column("doc_id"), texts.column("held_out"), texts.column("n_tokens"), pa.array(n_known),
                     pa.array(np.full(size, known.size)), pa.array(base), pa.array(tree)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Scores every whole text of ``docs`` (doc_id, text); rows where ``train`` holds are learnt from.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (the unigram model)
    and score (the tree), both log10. All unknown words count as one.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text", (~F.coalesce(train, F.lit(False))).alias("held_out"))
    counted = materialize(count_words(docs), "words")
    size, distinct = counted.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    common = counted.where(F.col("seen") >= size * COMMON).toArrow().sort_by([("seen", "descending"), ("word", "ascending")])
    known = Words(size, distinct, common.column("word").to_numpy().view(U64), common.column("seen").to_numpy())
    bundle = F.expr(f"if(branch < 0, branch, branch % {known.bundles})").alias("bundle")
    found = deal_tokens(docs, known).groupBy(bundle).cogroup(branch_counts(docs, counted, known).groupBy(bundle)) \
        .applyInArrow(lambda slices, counts: score_bundle(known, slices, counts), FOUND)
    return found.groupBy("slice").applyInArrow(
        lambda parts: add_up(known, parts), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark, root: str) -> DataFrame:
    """Scores all documents; a tenth of them, by the checksum of their id, is held out."""
    train = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), train)
