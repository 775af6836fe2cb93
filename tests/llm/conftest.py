import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
