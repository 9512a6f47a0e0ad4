"""Quality classifier: heuristic labellers vote, a label model weighs them, and a hashed linear scorer learns the result."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopfloor.llm.decontamination import _TO_WORDS
from shopfloor.llm.insults import INSULTS, MILD_INSULTS, labelled_parts, learn_lexicons, learnable_labels
from shopfloor.llm.staging import Stages, read_table
from shopfloor.llm.weak_labels import ABSTAIN, NO, YES, LabelModel, train_linear
from shopfloor.llm.words import text_blocks, word_hashes

#: Documents on which the scorer is trained, chosen by a hash of their ids.
TRAINING_DOCS = 6_000
#: Places of the hashed feature space.
FEATURES = 1 << 16
#: Length of a training step. Longer ones overshoot, as a document has hundreds of features, and end anywhere.
RATE = 0.1
#: Documents are rejected when the chance of being sound, or of being civil, is lower.
LEAST_CHANCE = 0.5

#: Labelled toxic documents that must use a word before it counts as insulting, and how much rarer it must be in others.
#: Both are strict, as a text with any such word no longer passes for clean.
SURE_DOCS, SURE_ODDS = 10, 20.0

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = """
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this
to was were what which with you
als am auch auf aus bei das dass dem den der des die ein eine einen einer es für hat ich im ist mit nicht noch sich sie
sind so und von war wie zu zum zur
au aux avec ce ces cette dans de du elle en est et il la le les mais ne ou par pas pour que qui sa se ses son sont sur
un une
al como con del el ella era ha las lo los más mi muy no para pero por se sin su sus te una y
""".split()
def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(word_hashes([" ".join(words).encode()])[0])


_NO_WORDS = np.empty(0, dtype=np.uint64)
_FUNCTION, _INSULT, _MILD = _hashes(FUNCTION_WORDS), _hashes(INSULTS), _hashes(MILD_INSULTS)
_UPPER, _LOWER, _ODD = (np.zeros(256, dtype=bool) for _ in range(3))
_UPPER[65:91], _LOWER[97:123] = True, True
_ODD[list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = True

#: Labellers of sound text, and those of civil text.
SOUND, CIVIL = 5, 4


def _vote(no: np.ndarray, yes: np.ndarray, known: np.ndarray | bool = True) -> np.ndarray:
    return np.where(known, np.where(no, NO, np.where(yes, YES, ABSTAIN)), ABSTAIN)


def judge(texts: list[bytes], learned: np.ndarray = _NO_WORDS) -> tuple[np.ndarray, list[np.ndarray]]:
    """Every labeller's vote on each text, and the text's distinct hashed features.

    learned: hashes of words that labelled texts show to be insulting.
    """
    plain = [t.translate(_TO_WORDS) for t in texts]
    words, begins = word_hashes(plain)
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    at = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, at, dtype=np.int64)

    def per_words(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[begins[1:]] - total[begins[:-1]]

    n = np.diff(begins)
    many = np.maximum(n, 1)
    upper, lower = per_text(_UPPER[data]), per_text(_LOWER[data])
    odd = per_text(_ODD[data]) / many
    shout = upper / np.maximum(upper + lower, 1)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = words[1:] == words[:-1]
    again[begins[:-1][n > 0]] = False
    again = per_words(again) / many
    common = per_words(np.isin(words, _FUNCTION)) / many
    insults, mild = per_words(np.isin(words, _INSULT)), per_words(np.isin(words, _MILD))
    marked = per_words(np.isin(words, learned))
    # Finding no insult means something only in a language whose insults are listed, and if nobody else finds one.
    clean = (common >= 0.05) & (insults + mild + marked == 0)
    sets = [np.unique(words[a:b]) for a, b in zip(begins[:-1], begins[1:])]
    variety = np.array([len(s) for s in sets]) / np.minimum(many, 200)
    votes = np.stack(
        [
            _vote(odd > 0.4, odd < 0.1, n > 0),
            _vote(shout > 0.5, shout < 0.2, upper + lower >= 20),
            _vote(again > 0.2, again < 0.05, n >= 10),
            _vote(common < 0.02, common > 0.1, n >= 50),
            _vote(variety < 0.25, variety > 0.4, n >= 50),
            _vote(insults >= 1, clean, n > 0),
            _vote(mild >= 2, clean, n > 0),
            _vote(insults + mild > 0.02 * n, clean, n > 0),
            _vote((marked >= 2) & (marked > 0.01 * n), clean, (n > 0) & (len(learned) > 0)),
        ],
        axis=1,
    )
    # Measures enter as one feature each for the band they lie in; words by their hashes.
    bands = np.stack(
        [
            np.digitize(odd, [0.02, 0.1, 0.2, 0.4, 0.8]),
            10 + np.digitize(shout, [0.1, 0.2, 0.35, 0.5, 0.8]),
            20 + np.digitize(again, [0.02, 0.05, 0.1, 0.2, 0.5]),
            30 + np.digitize(common, [0.02, 0.05, 0.1, 0.2]),
            40 + np.digitize(variety, [0.1, 0.25, 0.4, 0.6]),
        ],
        axis=1,
    )
    # Insults enter only where there are some: what all texts have in common unsettles the training.
    found = np.stack([insults >= 1, mild >= 2, (marked >= 2) & (marked > 0.01 * n)], axis=1)
    features = [
        np.concatenate([b, 50 + np.flatnonzero(f), 64 + (np.unique(s % np.uint64(FEATURES - 64))).astype(np.int64)]) for b, f, s in zip(bands, found, sets)
    ]
    return votes, features


def _votes(learned: np.ndarray):
    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_blocks(batch.column(0).cast(pa.binary()).to_pylist()):
                found, counts = np.unique(judge(group, learned)[0], axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.tolist(), pa.list_(pa.int32())), pa.array(counts, pa.int64())], names=["votes", "n"]
                )

    return votes


def _examples(learned: np.ndarray):
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_blocks(batch.column(0).cast(pa.binary()).to_pylist()):
                votes, features = judge(group, learned)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(votes.tolist(), pa.list_(pa.int32())), pa.array([f.astype(np.int32).tobytes() for f in features])],
                    names=["votes", "features"],
                )

    return examples


def _score(texts: list[bytes], scorers: list[tuple[np.ndarray, float]], learned: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The chances that texts are sound and civil, and whether to keep them."""
    features = judge(texts, learned)[1]
    chances = [
        np.array([1 / (1 + np.exp(-np.clip(bias + weights[f].sum(), -50, 50))) for f in features])
        for weights, bias in scorers
    ]
    return chances, (np.minimum(*chances) >= LEAST_CHANCE) & np.array([bool(t.strip()) for t in texts])


def _learned_insults(texts: DataFrame, labels: DataFrame) -> np.ndarray:
    """Hashes of the words that labelled texts show to be insulting."""
    known = Stages(texts.sparkSession, "labelled").write("known", labelled_parts(labels))
    examples = texts.join(F.broadcast(known), "doc_id").select("text", "part", "toxic")
    return _hashes(list(learn_lexicons(examples, SURE_DOCS, SURE_ODDS, beginnings=False)[-1]))


class QualityModel:
    """Scorers of sound and of civil text, each the weights of hashed features and a bias."""

    def __init__(self, docs: DataFrame, labels: DataFrame | None = None):
        """Fit label models to the votes on all documents, and scorers to a bounded number of them.

        labels: `doc_id` and `toxic` (0 or 1) of some documents, from which one labeller learns insulting words.
        """
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        self.learned = _NO_WORDS if labels is None else _learned_insults(texts, labels)
        patterns = (
            texts.select("text").mapInArrow(_votes(self.learned), "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n"))
        ).collect()  # at most three votes to the power of the number of labellers
        votes = np.array([r["votes"] for r in patterns], dtype=np.int64).reshape(len(patterns), SOUND + CIVIL)
        counts = np.array([r["n"] for r in patterns])
        chosen = texts.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
        examples = (
            texts.join(F.broadcast(chosen), "doc_id")
            .select("text")
            .mapInArrow(_examples(self.learned), "votes array<int>, features binary")
            .collect()
        )
        own = np.array([r["votes"] for r in examples], dtype=np.int64).reshape(len(examples), SOUND + CIVIL)
        features = [np.frombuffer(r["features"], dtype=np.int32) for r in examples]
        self.labels, self.scorers = [], []
        for part in (slice(0, SOUND), slice(SOUND, SOUND + CIVIL)):
            self.labels.append(LabelModel(votes[:, part], counts))
            self.scorers.append(train_linear(features, self.labels[-1].probability(own[:, part]), FEATURES, rate=RATE))

    def score(self, docs: DataFrame) -> DataFrame:
        """`doc_id`, the chances `sound` and `civil`, and `kept` for every row."""
        scorers, learned = docs.sparkSession.sparkContext.broadcast(self.scorers), self.learned

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for group in text_blocks(batch.column(1).cast(pa.binary()).to_pylist()):
                    chances, kept = _score(group, scorers.value, learned)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at, len(group)), *(pa.array(c, pa.float64()) for c in chances), pa.array(kept)],
                        names=["doc_id", "sound", "civil", "kept"],
                    )
                    at += len(group)

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        return texts.mapInArrow(score, "doc_id long, sound double, civil double, kept boolean")

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows that `score` would keep, with all their columns."""
        scorers, learned = docs.sparkSession.sparkContext.broadcast(self.scorers), self.learned
        at = docs.columns.index("text")

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [_score(g, scorers.value, learned)[1] for g in text_blocks(batch.column(at).cast(pa.binary()).to_pylist())]
                if kept:
                    yield batch.filter(pa.array(np.concatenate(kept)))

        return docs.mapInArrow(keep, docs.schema)


def classify_quality(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Judge which documents are fit for training: sound prose without insults.

    docs: `doc_id` and `text`; other columns are ignored. Heuristic labellers
    vote on every document (odd symbols, capitals, repetition, function words,
    variety; listed insults in English, German, French and Spanish) or abstain, as
    those for insults do where a text is in none of these languages. With `labels`
    (`doc_id` and `toxic`, 0 or 1, of at most 20,000 documents), one more labeller
    knows the words that toxic texts use; without, it abstains. From how often each combination
    of votes occurs in the whole corpus, expectation-maximisation estimates how
    reliable each labeller is. The resulting chances train a linear scorer of
    hashed words and measures, which judges all documents.

    Returns `doc_id`, `sound`, `civil` and `kept` for every row. Null and blank
    texts are rejected. Rows are judged by their own text, whatever their id.
    """
    return QualityModel(docs, labels).score(docs)


def classify_quality_at(spark: SparkSession, root: str) -> DataFrame:
    """The quality classifier's judgement of all documents under `root`."""
    return classify_quality(read_table(spark, root, "documents"), learnable_labels(spark, root))
