import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from routecast.llm.words import Words, iter_chunk_slices
from tests.llm.support import tokenize_words

TEXTS = st.lists(
    st.none()
    | st.text("ab \t\n\x0b\x1f\x00é ", max_size=30)
    | st.text("ab", max_size=80)
)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts().tolist() == [len(tokenize_words(text)) for text in texts]
    assert words.single_spaced()[0].decode() == "".join(
        f"{word} " for text in texts for word in tokenize_words(text)
    )


@given(TEXTS)
def test_hashes_match_iff_words_match(texts):
    words = [word for text in texts for word in tokenize_words(text)]
    hashes = Words.of(pa.array(texts, pa.string())).hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


@given(TEXTS, st.integers(1, 50))
def test_chunk_slices_cover_each_text_once(texts, chunk_size):
    assert [
        text
        for chunk_slice in iter_chunk_slices(pa.array(texts, pa.string()), chunk_size)
        for text in texts[chunk_slice]
    ] == texts
