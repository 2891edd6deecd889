"""Toxicity classifier that doesn't hold mentions of groups against a text.

A text's log odds are the sum over its distinct words, whose weights are learned
for words and their beginnings, so that unseen forms of an insult count too.
Weights never fall below zero: long clean passages can't make up for an insult.
In training, every identity term in a labelled text is also swapped for another
one of its group, and any change of the score by the swap is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aqualedger.llm.subwords import Ragged, bucket, calibrated, labelled_sample, logistic, sums

SAMPLE = 6000
"""At most so many labelled documents are learned from."""
BUCKETS = 1 << 18
PREFIXES = range(3, 9)
LEAST_DOCS = 5
EPOCHS, BATCH, RATE, SWAP_PENALTY = 10, 32, 0.3, 1.0
REMEMBERED_WORDS = 300_000
IDENTITY_GROUPS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"), ("african", "european", "american", "arab", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "citizens", "foreigners"), ("disabled", "blind", "deaf", "autistic"), ("old", "young", "elderly"),
    # French
    ("femmes", "hommes", "filles", "garçons"), ("femme", "homme", "fille", "garçon"),
    ("gay", "homosexuel", "hétérosexuel", "bisexuel", "transgenre"), ("gays", "homosexuels", "hétérosexuels", "bisexuels", "transgenres"),
    ("lesbienne", "homosexuelle", "hétérosexuelle", "bisexuelle"), ("lesbiennes", "homosexuelles", "hétérosexuelles", "bisexuelles"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"), ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("musulmane", "chrétienne", "juive", "hindoue"), ("musulmanes", "chrétiennes", "juives", "hindoues"),
    ("noir", "blanc", "asiatique", "latino", "autochtone"), ("noirs", "blancs", "asiatiques", "latinos", "autochtones"),
    ("noire", "blanche"), ("noires", "blanches"),
    ("africain", "européen", "américain", "arabe", "mexicain", "chinois", "indien"), ("africains", "européens", "américains", "arabes", "mexicains", "indiens"),
    ("africaine", "européenne", "américaine", "mexicaine", "chinoise", "indienne"),
    ("africaines", "européennes", "américaines", "mexicaines", "chinoises", "indiennes"),
    ("immigrés", "réfugiés", "citoyens", "étrangers"), ("immigrées", "réfugiées", "citoyennes", "étrangères"),
    ("handicapé", "aveugle", "sourd", "autiste"), ("handicapés", "aveugles", "sourds", "autistes"), ("handicapée", "sourde"), ("handicapées", "sourdes"),
    ("vieux", "jeunes", "âgés"), ("vieille", "jeune", "âgée"), ("vieilles", "âgées"),
    # German
    ("frauen", "männer", "mädchen", "jungen"), ("frau", "mann"), ("muslim", "christ", "jude", "hindu", "buddhist", "atheist"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"), ("muslimen", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("muslimin", "christin", "jüdin", "buddhistin", "atheistin"), ("musliminnen", "christinnen", "jüdinnen", "buddhistinnen", "atheistinnen"),
    ("afrikaner", "europäer", "amerikaner", "araber", "mexikaner", "chinesen", "inder"),
    ("einwanderer", "flüchtlinge", "bürger", "ausländer"), ("einwanderern", "flüchtlingen", "bürgern", "ausländern"),
    *(tuple(stem + ending for stem in stems) for ending in ("", "e", "en", "er", "es", "em") for stems in (
        ("schwul", "lesbisch", "homosexuell", "heterosexuell", "bisexuell", "transgeschlechtlich"), ("muslimisch", "christlich", "jüdisch", "hinduistisch", "buddhistisch"),
        ("schwarz", "weiß", "asiatisch", "indigen"), ("afrikanisch", "europäisch", "amerikanisch", "arabisch", "mexikanisch", "chinesisch", "indisch"),
        ("behindert", "blind", "gehörlos", "autistisch"), ("alt", "jung", "betagt"))),
    # Spanish
    ("mujeres", "hombres", "chicas", "chicos"), ("mujer", "hombre", "chica", "chico"),
    ("gay", "homosexual", "heterosexual", "lesbiana", "bisexual", "transgénero"), ("gais", "gays", "homosexuales", "heterosexuales", "lesbianas", "bisexuales"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"), ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("musulmana", "cristiana", "judía", "atea"), ("musulmanas", "cristianas", "judías", "ateas"),
    ("árabe", "europeo", "chino"), ("árabes", "europeos", "chinos"), ("inmigrantes", "refugiados", "ciudadanos", "extranjeros"),
    ("discapacitado", "ciego", "sordo", "autista"), ("discapacitados", "ciegos", "sordos", "autistas"), ("anciano", "joven"), ("ancianos", "jóvenes"),
    *(tuple(stem + ending for stem in stems) for ending in ("o", "a", "os", "as") for stems in (
        ("negr", "blanc", "asiátic", "latin"), ("african", "europe", "american", "mexican", "chin", "indi"), ("viej", "ancian"))),
)
"""Terms that name a group of people; terms in one tuple can stand for each other, and a term in several tuples for those of each."""
_WORD = re.compile(r"\w+")


def distinct_words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def features(word: str) -> list[int]:
    """Buckets of a word and of its beginnings."""
    return sorted({bucket(f"<{word[:n]}", BUCKETS) for n in PREFIXES if n <= len(word)} | {bucket(word, BUCKETS)})


@dataclass
class ToxicityModel:
    """Weights by bucket (0 for a bucket that was too rare to learn), and what turns a sum of word weights into log odds."""

    weights: np.ndarray
    common: np.ndarray
    slope: float
    offset: float
    known: dict[str, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        """Probability of label 1; a null text scores as an empty one."""
        known, total = self.known, 0.0
        for word in distinct_words(text or ""):
            if (weight := known.get(word)) is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                found = [f for f in features(word) if self.common[f]]
                weight = known[word] = float(self.weights[found].mean()) if found else 0.0
            total += weight
        return float(logistic(self.slope * total + self.offset))


def train(texts: list[str], labels: np.ndarray, groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS) -> ToxicityModel:
    """Learn from whole texts; every fifth one only sets the slope and offset of the scores.

    Without texts of both labels every text scores the share of label 1 (0 without texts).
    """
    labels = np.asarray(labels, float)
    if not 0 < labels.sum() < len(labels):
        share = np.clip(labels.mean() if len(labels) else 0.0, 1e-9, 1 - 1e-9)
        return ToxicityModel(np.zeros(BUCKETS), np.zeros(BUCKETS, bool), 1.0, float(np.log(share / (1 - share))))
    numbers = {word: i for i, word in enumerate(dict.fromkeys(term for group in groups for term in group))}
    others = {number: [numbers[other] for other in dict.fromkeys(other for group in groups if term in group for other in group) if other != term]
              for term, number in numbers.items()}
    docs = Ragged([[numbers.setdefault(word, len(numbers)) for word in sorted(distinct_words(text))] for text in texts])
    every = [features(word) for word in numbers]
    seen = np.zeros(BUCKETS, np.int64)
    for row in range(len(texts)):
        seen[list({f for word in docs.rows(np.array([row]))[0] for f in every[word]})] += 1
    common = seen >= LEAST_DOCS
    words = Ragged([[f for f in found if common[f]] for found in every])

    held = np.arange(len(texts)) % 5 == 0
    rng, learned = np.random.default_rng(0), np.flatnonzero(~held)
    weights, scale, offset, offset_scale = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3), -2.0, 1e-3
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // BATCH)):
            used, place = docs.rows(batch)
            mentions = np.flatnonzero(used < len(others))
            swapped = np.array([rng.choice(others[word]) for word in used[mentions]], np.int64)
            distinct, at = np.unique(np.concatenate([used, swapped]), return_inverse=True)
            found, of_word = words.rows(distinct)
            share = 1 / np.maximum(words.sizes[distinct], 1)
            value = sums(of_word, weights[found], len(distinct)) * share
            error = logistic(offset + sums(place, value[at[:len(used)]], len(batch))) - labels[batch]
            pull = error[place]
            if len(mentions):
                change = sums(place[mentions], value[at[len(used):]] - value[at[mentions]], len(batch))
                push = 2 * SWAP_PENALTY * change[place[mentions]]
                pull[mentions] -= push
                pull = np.concatenate([pull, push])
            slope = sums(at, pull, len(distinct)) * share / len(batch)
            touched, where = np.unique(found, return_inverse=True)
            gradient = sums(where, slope[of_word], len(touched)) + 1e-4 * weights[touched]
            scale[touched] += gradient ** 2
            weights[touched] = np.maximum(0, weights[touched] - RATE * gradient / np.sqrt(scale[touched]))
            offset_scale += error.mean() ** 2
            offset -= RATE * error.mean() / np.sqrt(offset_scale)
    model = ToxicityModel(weights, common, 1.0, 0.0)
    raw = np.array([np.log((p := model.score(texts[i])) / (1 - p)) for i in np.flatnonzero(held)]) if held.any() else np.empty(0)
    slope, shift = calibrated(raw + offset, labels[held])
    return ToxicityModel(weights, common, slope, slope * offset + shift)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE) -> ToxicityModel:
    """Learn ``label`` of ``labels`` from the texts of ``docs``; see :func:`labelled_sample` for the rows used."""
    sample = labelled_sample(docs, labels, label, rows)
    return train(sample.column("text").to_pylist(), sample.column("label").to_numpy())


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(text.as_py()) < threshold for text in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
