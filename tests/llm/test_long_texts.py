"""Texts with very many matches and very long words finish in time that grows with their length."""

from stellate.llm import pieces, secrets


def test_text_with_very_many_secrets(spark):
    line = "deadbeef" * 3 + " token=abcdef "  # made up
    count = 250_000
    docs = spark.createDataFrame([(1, line * count), (1, line * count), (2, "é " + line), (3, None)], "doc_id long, text string")
    got = {(r.doc_key, len(r.spans)): r.spans for r in secrets.find_secrets(docs).collect()}
    assert set(got) == {(1, 2 * count), (2, 2), (3, 0)}
    last = got[1, 2 * count][-1]
    assert (last.start, last.end) == (len(line) * count - 13, len(line) * count - 1)
    assert [(s.kind, s.start, s.end) for s in got[2, 2]] == [("hex", 2, 26), ("assign", 27, 39)]


def test_word_of_a_million_letters():
    with open(pieces.default_model(), "rb") as file:
        coder = pieces.PieceCoder(file.read())
    word = "acgtgattaca" * 90_910
    ids = coder.encode([word, word[:50]])
    assert coder.decode(ids[0]) == word and coder.decode(ids[1]) == word[:50]
