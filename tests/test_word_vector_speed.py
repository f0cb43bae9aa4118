"""Learning word vectors stays fast enough for a corpus of many million tokens."""

import time

import numpy as np

from moodlens.operators.word2vec import _Slice


def test_a_core_learns_many_tokens_a_second():
    draw, words, tokens = np.random.default_rng(1), 2000, 60_000
    weights = 1 / np.arange(1, words + 1)
    ids, sentence = draw.choice(words, tokens, p=weights / weights.sum()), np.arange(tokens) // 12
    seconds = []
    for _ in range(3):
        part = _Slice(0, np.full((words, 10), 0.01, np.float32), np.cumsum(weights) / weights.sum(), 1, tokens)
        began = time.process_time()
        part.learn(ids, sentence)
        seconds.append(time.process_time() - began)
    assert part.seen == tokens and np.isfinite(part.vectors).all()
    assert min(seconds) < 1
