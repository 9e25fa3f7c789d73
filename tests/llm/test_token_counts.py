import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm import queries
from starmart.llm.token_counts import TokenCounter, Vocabulary, token_count
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.load(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter(vocabulary):
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def count_tokens_with(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def test_query_counts_match_reference_tokenizer(spark, medium_dir, corpus, library):
    counts = zip(corpus.items(), count_tokens_with(library, corpus.values()))
    assert_same_rows(
        queries.token_counts(spark, medium_dir),
        [
            (doc_id, len(text.encode()), count, count > 512)
            for (doc_id, text), count in counts
        ],
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_handles_edge_case_texts_and_duplicate_rows(spark, tokenizer_dir, file):
    vocabulary = Vocabulary.load(tokenizer_dir / file)
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS))

    counts_df = docs.union(docs).select("doc_id", token_count("text", vocabulary))

    expected = count_tokens_with(
        Tokenizer.from_str(vocabulary.definition), EDGE_CASE_TEXTS
    )
    assert_same_rows(counts_df, 2 * list(enumerate(expected)))


def test_handles_empty_table_and_batch_of_empty_texts(spark, vocabulary, counter):
    assert (
        make_documents(spark, []).select(token_count("text", vocabulary)).collect()
        == []
    )
    assert counter(pa.array(["", ""])).to_pylist() == [0, 0]


def test_unicode_whitespace_splitting_matches_reference_tokenizer(counter, library):
    texts = [f"a{c}b {c}{c} 1{c}.{c} {c}  x{c}'s" for c in map(chr, range(0x3100))]
    assert counter(pa.array(texts)).to_pylist() == count_tokens_with(library, texts)


def test_counts_for_characters_adjacent_to_words_match_reference_tokenizer(
    counter, library
):
    texts = [f"ab{c} {c}ab ab{c}. ab.{c} ab{c}{c}" for c in map(chr, range(0x600))]
    assert counter(pa.array(texts)).to_pylist() == count_tokens_with(library, texts)


@pytest.mark.parametrize("added", [[], ["zorp", "?!?"]])
def test_counts_added_tokens_that_look_like_plain_text(vocabulary, added):
    definition = json.loads(vocabulary.definition) | {"added_tokens": []}
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    tokenizer.add_tokens(added)
    texts = ["a zorp unzorped?!? what?!?! <|endoftext|>"]

    counter = TokenCounter(Vocabulary.prove(tokenizer.to_str()))

    assert counter(pa.array(texts)).to_pylist() == count_tokens_with(tokenizer, texts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(" \n\t'sae1.é  語") | st.characters(codec="utf-8"))
    )
)
def test_arbitrary_batch_counts_match_reference_tokenizer(counter, library, texts):
    assert counter(pa.array(texts, pa.string())).to_pylist() == count_tokens_with(
        library, texts
    )


def test_whole_tokens_exclude_entries_unreachable_by_merges():
    token_ids = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    tokenizer = Tokenizer(models.BPE(token_ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    vocabulary = Vocabulary.prove(tokenizer.to_str())

    assert vocabulary.whole_tokens == token_ids.keys() - {"abc"}
    assert TokenCounter(vocabulary)(pa.array(["abc ab"])).to_pylist() == [3]


def test_rejects_bpe_dropout(vocabulary):
    definition = json.loads(vocabulary.definition)
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary.prove(json.dumps(definition))
