"""The feature space in plain Python, as a yardstick for the distributed one."""

import math
import re
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np

from reviewsift.operators.style import STYLE_FEATURES


def term_counts(cleaned):
    """The words and word pairs of a cleaned text."""
    folded = "".join(
        c
        for c in unicodedata.normalize("NFKD", cleaned)
        if not unicodedata.combining(c)
    )
    tokens = re.findall(r"\w+", folded)
    return Counter([*tokens, *map(" ".join, pairwise(tokens))])


class ReferenceFeatureSpace:
    """Vocabulary and scaling, fitted on prepared reviews given as dicts."""

    def __init__(self, rows):
        self.totals, self.documents = Counter(), Counter()
        for counts in (term_counts(row["clean_text"]) for row in rows):
            self.totals.update(counts)
            self.documents.update(counts.keys())
        qualified = [
            term
            for term, count in self.documents.items()
            if 5 <= count <= 0.8 * len(rows)
        ]
        kept = sorted(qualified, key=lambda term: (-self.totals[term], term))[:1000]
        self.index = {term: index for index, term in enumerate(sorted(kept))}
        self.idf = {
            term: math.log((1 + len(rows)) / (1 + self.documents[term])) + 1
            for term in kept
        }

        features = np.array(
            [[row[name] for name in STYLE_FEATURES] for row in rows], float
        )
        self.means = features.mean(axis=0)
        self.deviations = np.where(
            np.ptp(features, axis=0) > 0, features.std(axis=0), 1
        )

    def weights(self, row):
        """A review's unit-length weight for each known term, in order."""
        counts = sorted(term_counts(row["clean_text"]).items())
        raw = {
            term: (1 + math.log(count)) * self.idf[term]
            for term, count in counts
            if term in self.idf
        }
        length = math.hypot(*raw.values())
        return {term: weight / length for term, weight in raw.items()}

    def entries(self, row):
        """A review's sparse vector, from index to value."""
        scaled = (
            np.array([row[name] for name in STYLE_FEATURES]) - self.means
        ) / self.deviations
        terms = {self.index[term]: weight for term, weight in self.weights(row).items()}
        return terms | dict(enumerate(scaled.tolist(), len(self.index)))

    def matrix(self, rows):
        """The dense vectors of some reviews."""
        matrix = np.zeros((len(rows), len(self.index) + len(STYLE_FEATURES)))
        for vector, entries in zip(matrix, map(self.entries, rows), strict=True):
            vector[list(entries)] = list(entries.values())
        return matrix
