"""Cross-entropies against a plain-Python Kneser-Ney model on small made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from trendlens.llm.language_id import DISCOUNT, fit_languages


def runs_of(text):
    """Runs of four lower-case letters, where a blank stands for other characters and only the first of neighbouring ones counts."""
    plain = "   " + "".join(c.lower() if c.isalpha() else " " for c in text)
    return [plain[i - 3 : i + 1] for i in range(3, len(plain)) if plain[i - 1 : i + 1] != "  "]


class PlainModel:
    def __init__(self, texts, characters):
        counts = {4: Counter(run for text in texts for run in runs_of(text))}
        for order in (3, 2, 1):
            counts[order] = Counter(run[1:] for run in counts[order + 1])
        self.counts, self.characters = counts, characters
        self.followers = {order: defaultdict(list) for order in counts}
        for order, seen in counts.items():
            for run, n in seen.items():
                self.followers[order][run[:-1]].append(n)

    def chance(self, run):
        if not run:
            return 1 / self.characters
        lower, after = self.chance(run[1:]), self.followers[len(run)].get(run[:-1])
        if not after:
            return lower
        return (max(self.counts[len(run)][run] - DISCOUNT, 0) + DISCOUNT * len(after) * lower) / sum(after)


@pytest.mark.parametrize("seed", [1, 2])
def test_cross_entropies(spark, seed):
    rng = random.Random(seed)
    letters = {"aa": "abcde ", "bb": "cdefgß, ", "cc": "жшя "}
    texts = [(i, "".join(rng.choices(letters[lang], k=rng.choice([1, 9, 60]))), lang) for i, lang in enumerate(list(letters) * 15)]
    model = fit_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    own = {lang: [t for _, t, of in texts if of == lang] for lang in letters}
    characters = len({run[-1] for _, text, _ in texts for run in runs_of(text)})
    asked = ["abc cde", "fgfg ß", "шя", "xyz", "a7b", "", "жab"] + ["".join(rng.choices("abcfgxя ", k=30)) for _ in range(20)]
    found, counted = model.cross_entropies(asked)
    for i, lang in enumerate(model.langs):
        plain = PlainModel(own[lang], characters)
        for text, entropy, n in zip(asked, found[:, i], counted, strict=True):
            runs = runs_of(text)
            expected = -sum(math.log(plain.chance(run)) for run in runs) / max(1, len(runs))
            assert n == len(runs) and entropy == pytest.approx(expected, rel=1e-4)
