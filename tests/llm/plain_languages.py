"""Reference implementation of language ID that scores one word at a time, without vectorization or batching."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby
from typing import NamedTuple

from bellsift.llm.language_id import (
    MAX_WORD_EVIDENCE,
    MIN_SCRIPT_SHARE,
    SCRIPTS,
    SWITCH_PENALTY,
)

BUCKETS = 1 << 16


class Word(NamedTuple):
    start: int
    end: int
    script: str
    trigrams: tuple[int, ...]


@cache
def script_of(character):
    names = (
        name
        for name, ranges in SCRIPTS.items()
        for low, high in ranges
        if low <= ord(character) <= high
    )
    return next(names, "other") if character.isalpha() else None


@cache
def trigrams_of(word_with_neighbours):
    code_points = [
        ord(character.lower()[0]) if character.isalpha() else 0
        for character in word_with_neighbours
    ]
    trigrams = zip(code_points, code_points[1:], code_points[2:])
    return tuple(
        ((c1 * 65599 + c2) * 65599 + c3) * 0x9E3779B1 % 2**32 // BUCKETS
        for c1, c2, c3 in trigrams
    )


def extract_words(text):
    start, padded = 0, f" {text} "
    for script, letters in groupby(text or "", script_of):
        end = start + len(list(letters))
        if script:
            yield Word(start, end, script, trigrams_of(padded[start : end + 2]))
        start = end


class ReferenceLanguageClassifier:
    """Character trigram language classifier trained on (text, language) pairs."""

    def __init__(self, labelled_texts):
        trigram_counts = defaultdict(Counter)
        script_counts = defaultdict(Counter)
        word_counts = Counter(
            (lang, *word[2:])
            for text, lang in labelled_texts
            if lang is not None
            for word in extract_words(text)
        )
        for (lang, script, word_trigrams), count in word_counts.items():
            script_counts[lang][script] += count
            for trigram in word_trigrams:
                trigram_counts[lang][trigram] += count
        self.languages = sorted(script_counts)
        self.trigrams = trigram_counts
        self.totals = {lang: counts.total() for lang, counts in trigram_counts.items()}
        self.writes = {
            lang: {
                script
                for script, count in counts.items()
                if count / counts.total() >= MIN_SCRIPT_SHARE
            }
            for lang, counts in script_counts.items()
        }
        self.scores = cache(self._scores)

    def _scores(self, script, trigrams):
        def log_likelihood(lang):
            frequencies = (
                self.trigrams[lang][trigram] / self.totals[lang] for trigram in trigrams
            )
            return sum(
                math.log(0.99 * frequency + 0.01 / BUCKETS) for frequency in frequencies
            )

        candidates = [
            lang for lang in self.languages if script in self.writes[lang]
        ] or self.languages
        log_probs = {lang: log_likelihood(lang) for lang in candidates}
        log_odds = {
            lang: max(value - max(log_probs.values()), -MAX_WORD_EVIDENCE)
            for lang, value in log_probs.items()
        }
        return dict.fromkeys(self.languages, -math.inf) | log_odds

    def labels(self, words):
        path_scores, backpointers = dict.fromkeys(self.languages, 0.0), []
        for word in words:
            best_lang = max(path_scores, key=path_scores.get)
            switch_score = path_scores[best_lang] - SWITCH_PENALTY
            backpointers.append(
                {
                    lang: lang if score >= switch_score else best_lang
                    for lang, score in path_scores.items()
                }
            )
            path_scores = {
                lang: max(path_scores[lang], switch_score) + score
                for lang, score in self.scores(*word[2:]).items()
            }
        path = [max(path_scores, key=path_scores.get)]
        for predecessors in backpointers[:0:-1]:
            path.append(predecessors[path[-1]])
        return path[::-1]

    def verdict(self, text):
        """Return the primary language, its confidence score and the language spans."""
        if not (words := list(extract_words(text))):
            return "und", 0.0, []
        labelled_words = list(zip(self.labels(words), words))
        letter_counts = Counter()
        for lang, word in labelled_words:
            letter_counts[lang] += len(word.trigrams)
        primary_lang = max(self.languages, key=letter_counts.__getitem__)
        primary_words = [
            word
            for lang, word in labelled_words
            if lang == primary_lang and word.script in self.writes[lang]
        ]
        log_odds = {
            lang: sum(self.scores(*word[2:])[lang] for word in primary_words)
            for lang in self.languages
        }
        odds = {
            lang: math.exp(value - max(log_odds.values()))
            for lang, value in log_odds.items()
        }
        coverage = (
            sum(len(word.trigrams) for word in primary_words) / letter_counts.total()
        )
        runs = (
            (lang, [word for _, word in run])
            for lang, run in groupby(labelled_words, lambda pair: pair[0])
        )
        spans = [(lang, run[0].start, run[-1].end) for lang, run in runs]
        return primary_lang, coverage * odds[primary_lang] / sum(odds.values()), spans
