import os
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from wafsift.llm.queries import RANK_FILE, TOKENIZER_FILE
from wafsift.llm.vocabulary import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.from_tokenizer_file(tokenizer_dir / TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@pytest.fixture(scope="session")
def by_ranks(tokenizer_dir) -> tiktoken.Encoding:
    ranks = Vocabulary.from_rank_file(tokenizer_dir / RANK_FILE).ranks
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
