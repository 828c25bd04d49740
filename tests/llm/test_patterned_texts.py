"""Texts built from a pattern and its reverse, which collide under simple polynomial hashes."""

import sentencepiece

from marginalia.llm.pieces import model_path
from marginalia.llm.private_terms import redact
from marginalia.llm.quality import judge
from marginalia.llm.repeats import remove_repeats
from marginalia.llm.similar_texts import similar_texts
from marginalia.llm.token_counts import token_counts


def patterned(a, b, doublings):
    """A sequence over ``a`` and ``b`` whose every part is followed by its reverse, and that with both swapped."""
    s, t = [a], [b]
    for _ in range(doublings):
        s, t = s + t, t + s
    return s, t


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'xx' AS lang").coalesce(1)


def test_words(spark):
    texts = ["".join(x) for x in patterned("a", "q", 10)]
    model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    counts = {r.doc_id: r.n_tokens for r in token_counts(frame(spark, texts), model_path()).collect()}
    assert counts == {i: len(model.encode(t)) for i, t in enumerate(texts)}
    lines = frame(spark, ["\n".join(texts)])
    assert judge(lines).first().n_dup_lines == 0


def test_word_sequences(spark):
    texts = [f"{' '.join(x)}" for x in patterned("one" + "".join(patterned("a", "q", 10)[0]), "one" + "".join(patterned("a", "q", 10)[1]), 0)]
    long = [" ".join([t] * 40) for t in texts]
    assert len({r.component_id for r in similar_texts(frame(spark, long), 85, 4).collect()}) == 2
    own = [" ".join(f"{t}{i}" for i in range(40)) for t in texts]
    assert [r.n_removed for r in remove_repeats(frame(spark, own)).collect()] == [0, 0]


def test_words_at_the_edge_of_a_window_stay_whole(spark):
    # Made-up addresses and names.
    near = "mother " + "x " * 26 + "write to ann@example.org"
    texts = [f"{i} grand{near} {i}" for i in range(4)] + [f"{i} nothing here" for i in range(30)]
    for row in redact(frame(spark, texts)).where("doc_id < 4").collect():
        assert "grandmother" in row.text or "grand" not in row.text
