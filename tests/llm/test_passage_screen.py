import random

from reeltally.llm import substring_dedup
from tests.llm.corpora import documents, random_words


def test_spurious_matches_are_filtered_before_fetching_words(spark, monkeypatch):
    # Synthetic data: one document combines short phrases from 40 sources, and another has a true duplicate passage.
    rng = random.Random(6)
    fetched = []
    original_with_words = substring_dedup._with_words
    texts = {doc_id: random_words(rng, 61) for doc_id in range(40)}
    texts[100] = [
        word
        for doc_id in range(40)
        for word in texts[doc_id][20:24] + random_words(rng, 3)
    ]
    texts[101] = ["before", *texts[7][11:]]

    def spy_with_words(excerpts, corpus):
        fetched.extend(
            excerpts.where("item % 2 = 1").select("doc_id", "holder").collect()
        )
        return original_with_words(excerpts, corpus)

    monkeypatch.setattr(substring_dedup, "_with_words", spy_with_words)
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    assert substring_dedup.repeated_passages(docs).collect() == [
        (101, 7, 1, 51, 11, 61, 0)
    ]
    assert fetched == [(101, 7)]
