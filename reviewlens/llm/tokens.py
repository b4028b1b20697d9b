"""Token counts by the whole-token shortcut.

Most words of a text are single entries of a tokenizer's vocabulary. Which
entries encode alone as one token is proven once, with the tokenizer itself;
such words are then counted by a lookup, and only the others are merged.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.decoders import ByteLevel
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel as BytePieces
from tokenizers.pre_tokenizers import Split

from reviewlens.llm.text import read

#: Where to look for characters that the shortcut may take: Latin scripts, punctuation and symbols.
SHORTCUT_BLOCKS = (range(0x21, 0x300), range(0x2000, 0x2C00))
REMEMBERED = 500_000


class PieceSizes(dict):
    """Tokens of each pre-token: 1 for the ``whole`` ones; any other is merged when first asked for.

    Merged ones are remembered, up to ``REMEMBERED`` short ones at a time.
    """

    def __init__(self, whole: frozenset[str], model: Model):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.model = whole, model
        self.as_bytes = BytePieces(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> int:
        size = len(self.model.tokenize(self.as_bytes.pre_tokenize_str(piece)[0][0]))
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        if len(piece) < 64:
            self[piece] = size
        return size


class TokenCounter:
    """Counts tokens exactly as the tokenizer at ``path`` gives them, without added special tokens.

    Made for vocabularies of lower-cased words with an end-of-word suffix,
    whose pre-tokens never span white space.
    """

    def __init__(self, path: str, whole: frozenset[str] | None = None):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(self.tokenizer.to_str())
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pattern = regex.compile(pattern)
        split = Split(Regex(pattern), "removed", invert=True)
        plain = [c for block in SHORTCUT_BLOCKS for c in map(chr, block) if self._agrees(c, split)]
        special = [re.escape(token["content"]) for token in spec["added_tokens"]]
        self._unusual = re.compile("|".join([rf"[^{re.escape(''.join(plain))} \t\n\r\f\v]", *special]))
        self.whole = self._whole_tokens(spec["model"]) if whole is None else whole
        self._sizes = PieceSizes(self.whole, self.tokenizer.model)

    def _agrees(self, char: str, split: Split) -> bool:
        """Whether lower-casing and splitting as done here treat ``char`` as the tokenizer does, whatever stands beside it."""
        sample = f"a{char}a {char}{char} 1{char}1 '{char}"
        pieces = [piece for piece, _ in split.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(sample))]
        return not unicodedata.category(char).startswith("M") and pieces == self._pattern.findall(sample.lower())

    def _merged(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _whole_tokens(self, model: dict) -> frozenset[str]:
        """The strings of the vocabulary that are one pre-token and encode alone as one token."""
        suffix, decoder = model["end_of_word_suffix"], ByteLevel()
        words = {decoder.decode([entry.removesuffix(suffix)]) for entry in model["vocab"] if entry.endswith(suffix)}
        return frozenset(w for w in words if self._pattern.findall(w) == [w] and self._merged(w) == 1)

    def count(self, text: str | None) -> int:
        """The tokens of a text; none for a null or empty one."""
        if not text:
            return 0
        total = 0
        if self._unusual.search(text):
            # No token spans white space, so words with unusual characters can be taken out and encoded alone.
            plain = []
            for word in re.split(r"[ \t\n\r\f\v]+", text):
                if self._unusual.search(word):
                    total += self._merged(word)
                else:
                    plain.append(word)
            text = " ".join(plain)
        return total + sum(map(self._sizes.__getitem__, self._pattern.findall(text.lower())))


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    A null text counts as empty. Repeated rows each get a result, and an empty
    table gives an empty one. ``tokenizer_path`` must be readable wherever
    tasks run; the proven vocabulary is shipped to them.
    """
    whole = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_path).whole)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer_path, whole.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    tokens = F.pandas_udf(count, "long")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """How many tokens every document has; by default for the word vocabulary in the folder ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read(spark, folder, "documents"), path)
