"""Small helpers that several corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of a text, for size counts: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def whole_text(column: str = "text") -> Column:
    """The text, with a null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def hashed_share(share: float, *columns: str, seed: int = 17) -> Column:
    """True for about this share of rows, always the same ones."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))
