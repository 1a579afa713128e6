"""Fixtures for the training-data operators."""

from __future__ import annotations

from functools import cache

import pytest
from tokenizers import Tokenizer

from lexitally.llm.pii_examples import generate_labelled_examples
from lexitally.llm.shape_tagger import ShapeTagger
from lexitally.llm.token_ids import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tagger(spark):
    """Return a ``ShapeTagger`` trained on the built-in labelled examples."""
    return ShapeTagger.train(generate_labelled_examples(spark))


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the named tokenizer directly on a whole text."""

    @cache
    def load_tokenizer(name):
        tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
        tokenizer.encode_special_tokens = True
        return tokenizer

    return (
        lambda name, text: load_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
